"""Storage layer: the warehouse's Parquet tables and the shared scratch folder."""
