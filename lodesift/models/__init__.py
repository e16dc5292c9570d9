"""Models trained on ratings and word contexts. Each model is stored as a few tables."""
