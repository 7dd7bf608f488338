"""Data quality audits of records dropped or merged in cleaning and issues still affecting metrics."""
