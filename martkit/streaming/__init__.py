"""Structured Streaming jobs.

Each job is a transformation or sink that works on any stream with the required columns. `monitors`
and `live_gold` run them on streaming file sources.
"""
