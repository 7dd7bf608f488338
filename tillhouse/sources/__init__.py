"""Warehouse data sources: raw tables, CSV deliveries and message feeds."""
