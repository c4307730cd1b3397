"""Column expressions shared across business domains."""
