"""Incremental jobs on Structured Streaming.

Each job reads its input as a file stream, keeps its stored result current
batch by batch, and recovers from a stop through its checkpoint: the file
sink's log or idempotent batch writes make a restart neither lose nor repeat
rows.
"""
