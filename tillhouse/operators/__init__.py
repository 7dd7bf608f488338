"""Generic distributed DataFrame operators with no retail-specific logic."""
