"""Masking, erasure, export and retention of personal data."""
