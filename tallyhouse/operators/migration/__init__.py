"""Data migration from the legacy shop and replica synchronization."""
