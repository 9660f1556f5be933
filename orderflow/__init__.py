"""orderflow: order-lifecycle processing on Spark.

Orders are nested documents (id, amount, orderDate, a history of tracking
entries and a list of payments) that move through six stages: validate,
fraud, payment, prepare, dispatch and deliver.  Each stage may reject an
order and appends one entry to the history of every order it passes on.

The package is organised as:

* ``orderflow.schema``     -- declared Spark schemas and the fixed vocabularies.
* ``orderflow.functions``  -- column expressions (wire dates, JSON codec, history).
* ``orderflow.operators``  -- DataFrame -> DataFrame operators (stages, gates,
  assembly, decoding, audits and reports).
* ``orderflow.sources``    -- reading tables and channel folders, writing channels.
* ``orderflow.plans``      -- whole jobs of the form ``job(spark, folder, ...)``.
* ``orderflow.streaming``  -- the same jobs as checkpointed Structured Streaming
  queries.
"""

__version__ = "0.1.0"
