"""keyedflow: Spark jobs over keyed, append-only event logs.

The library reads logs landed from a message broker (one row per record with
key, value, topic, partition, offset and timestamp) and derives the tables that
stream-processing applications keep: word counts, running balances, latest value
per key, retraction-aware counts, enrichment joins, document indexes and typed
records decoded across schema versions.

Layout:

* ``functions`` - Column expressions (decoding, lenient JSON, instants, tokens).
* ``sources``   - readers and writers: landed logs, topic folders, Avro files.
* ``operators`` - reusable DataFrame -> DataFrame operators (dedupe, latest by
  key, skew-safe running folds, joins, offsets, schemas, sketches).
* ``plans``     - the batch jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming forms of the jobs, restartable from
  their checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
