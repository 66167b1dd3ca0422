"""Structured Streaming loaders that keep silver, gold and monthly tables current."""
