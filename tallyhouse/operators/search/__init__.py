"""Search indexing, bulk retrieval and search analytics."""
