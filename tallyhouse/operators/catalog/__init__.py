"""Products, product attributes, and the category and location hierarchies."""
