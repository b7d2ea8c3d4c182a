"""Column expressions for dates, hours and text parsing."""
