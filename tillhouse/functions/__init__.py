"""Column expressions for raw text parsing, date arithmetic, exact ratios and KPIs."""
