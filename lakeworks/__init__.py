"""lakeworks: lakehouse analytics on Spark.

Functions that take and return DataFrames for incremental ingestion, data-quality rules, upserts
with change feeds and past-state reads, star-schema and loan reporting, streaming joins and
windowed totals, file clustering and compaction, masking and entitlements, and classifier
selection with batch scoring.
"""

__version__ = "0.1.0"
