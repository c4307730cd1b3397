"""Stock levels, valuation and planning."""
