"""Structured Streaming jobs over the raw event feed.

``feed`` parses raw records with a declared schema and classifies the bad
ones; ``runner`` drives a stream through ``foreachBatch`` with exact
redelivery removal and idempotent per-batch writes; ``handlers`` holds the
per-batch logic of each streaming job.
"""
