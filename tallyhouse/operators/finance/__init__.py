"""Payments, payouts, tax and finance reports."""
