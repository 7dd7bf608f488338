"""Management reports built on the cleaned tables and business views."""
