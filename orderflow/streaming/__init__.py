"""The lifecycle and feed jobs as checkpointed Structured Streaming queries.

Every query has its own checkpoint folder and writes through Spark's file
sink, whose ``_spark_metadata`` log commits each micro-batch exactly once, so
a restart from the checkpoint neither repeats nor loses rows.  Queries that
must keep a table current use ``foreachBatch`` with writes keyed by the batch
id, which makes a replayed batch overwrite its own output.
"""
