"""strandline: ingest, normalise, publish and land user-profile records on Spark.

The same column expressions and DataFrame transforms run over batch tables and
Structured Streaming queries. Sub-packages:

- ``functions``: ``Column -> Column`` building blocks (pseudonyms, lenient casts,
  JSON decoding and parsing).
- ``operators``: ``DataFrame -> DataFrame`` transforms (normalisation, fetch replay,
  synthetic users, deduplication, identity linking, history tables).
- ``sources`` and ``sinks``: topic, HTTP, table and NDJSON connectors.
- ``streaming``: landing queries, per-batch metrics and streaming aggregates.
- ``plans``: complete jobs over a folder of input tables.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
