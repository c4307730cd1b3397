"""Event stream health and data quality monitoring."""
