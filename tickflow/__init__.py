"""tickflow: retail purchase-ticket analytics on Apache Spark.

Purchase tickets arrive as JSON messages from a broker. tickflow parses and
validates them, enriches every basket item with store and product attributes
from a key/field/value lookup hash, computes hourly and sliding sales KPIs,
ranks best sellers, keeps keyed result tables current (last write wins), and
applies wide-column change logs. Every operator is a ``DataFrame -> DataFrame``
function, so the same code serves batch backfills and Structured Streaming.

Layout:

- ``tickflow.sources``   reading the feed, the lookup hash and the change log
- ``tickflow.functions`` column expressions (JSON fields, numbers, time buckets, keys)
- ``tickflow.operators`` parsing, enrichment, KPIs, rankings, tables, change logs, reports
- ``tickflow.streaming`` streaming jobs, keyed sinks and the end-to-end application
- ``tickflow.plans``     named queries over a folder of tables
"""

__version__ = "0.1.0"
