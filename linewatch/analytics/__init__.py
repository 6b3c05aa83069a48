"""Batch analyses of bounded feeds. Each takes `Feeds` and returns a DataFrame."""
