"""Seller, product and department models, all fitted with joins and aggregations."""
