"""feedspark: Spark jobs that turn raw drug-catalogue feeds, CSV snapshots, survey
answers and product API logs into queryable tables.

Subpackages:

- ``functions``: Column expressions (fixed-width slicing, Unicode stripping, flags,
  implied-decimal prices, timestamps, JSON items).
- ``sources``: readers for line tables, text files, listings, CSV lines and events.
- ``operators``: DataFrame -> DataFrame building blocks (record parsing, skew-aware
  assembly of the wide table, dense numbering, keyed-table maintenance, as-of scans).
- ``sinks``: writers for Parquet, JSON Lines, column JSON, CSV snapshots and tables.
- ``plans``: the end-to-end jobs and reports, each a function of (spark, tables_dir).
- ``streaming``: Structured Streaming versions of the arrival-driven jobs.
"""

from feedspark.layout import M25, FeedLayout, RecordType, Field

__all__ = ["M25", "FeedLayout", "RecordType", "Field"]
