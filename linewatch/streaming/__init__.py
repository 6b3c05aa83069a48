"""Structured Streaming jobs that update results incrementally as feed data arrives.

Reports must be processed however late they arrive, so no job uses a watermark to drop late data.
"""
