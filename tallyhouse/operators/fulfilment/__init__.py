"""Allocating, picking, shipping and tracking orders."""
