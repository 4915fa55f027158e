"""wiplake: PySpark jobs that compact, clean and report on landed work-in-progress tables.

The package turns folders of raw Parquet extracts from a plant's work-in-progress
system into compact zstd Parquet tables (monthly partitioned facts, compacted
masters with source-file lineage) and builds the plant's reports, graph queries,
streams and models on top of them with Spark's DataFrame and Structured
Streaming APIs.
"""

__version__ = "0.1.0"
