"""Readers for the shop's tables and raw feeds, and storage for job results."""
