"""Structured Streaming jobs over a folder of arriving tweet-line files.

New files in the source folder are picked up as micro-batches in arrival
order.  Every job keeps its progress (offsets and operator state) in a
checkpoint folder, so a stopped job restarts where it left off, and writes
its output per batch id, so a batch retried after a failure replaces its own
earlier attempt instead of adding to it.
"""
