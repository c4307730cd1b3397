"""Loyalty points and tiers."""
