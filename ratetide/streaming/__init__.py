"""Structured Streaming jobs for incoming files and quotes.

State is stored in warehouse tables. Bounding Spark's state store with a watermark would drop late
quotes, all of which must be processed, and per-key state would send the hottest symbol to a single
task. Each micro-batch reads and rewrites only the affected keys.
"""
