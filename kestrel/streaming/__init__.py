"""Structured Streaming jobs: running and windowed word counts, click totals.

Each job is a function from a feed stream (see :mod:`kestrel.sources.messages`)
to a started :class:`StreamingQuery`; transforms are shared with the batch jobs.
"""
