"""tidemark: parcel-network data engineering on Apache Spark.

Operators turn raw, changing tables into trustworthy reporting tables:
cleansing and deduplication, merges and change-data capture, slowly changing
dimensions, incremental loads, schema drift and quarantine, change feeds and
point-in-time queries, data-quality audits, skew-aware joins and file layout.
The ``plans`` package composes them into the raw-to-star-schema pipeline and
its reports; ``streaming`` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
