"""Review moderation, ratings and text models."""
