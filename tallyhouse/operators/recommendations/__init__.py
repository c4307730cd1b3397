"""Related, similar and recommended products."""
