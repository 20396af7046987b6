"""kestrel: search-log, text, JSON, graph and click-stream analytics on Spark.

Every job is expressed with the DataFrame, SQL and Structured Streaming APIs so
that Catalyst plans it: operators are functions from DataFrames to DataFrames,
sources and sinks keep I/O apart from them, and ``kestrel.plans`` holds the
ready-made jobs that read a folder of tables and return their result.
"""

__version__ = "0.1.0"
