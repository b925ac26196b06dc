"""Structured Streaming jobs over landing folders of the sales feed and footfall readings."""
