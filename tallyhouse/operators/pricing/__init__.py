"""Prices, promotions, tax and currencies."""
