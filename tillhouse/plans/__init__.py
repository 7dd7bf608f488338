"""The three layers of the warehouse: raw (bronze), clean (silver) and business views (gold)."""
