"""Structured Streaming jobs that incrementally update tables from files, balls and messages.

Each job takes a streaming DataFrame and a `TableStore` and returns a writer; the caller sets the
trigger and starts it. Results do not depend on row order, micro-batch boundaries or restarts. Late
data is never dropped, so no job sets a watermark.
"""
