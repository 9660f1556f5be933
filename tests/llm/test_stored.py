"""Tables in buckets are joined where they lie."""

from pyspark.sql import functions as F

from orderflow.llm.stored import stored, stored_in_buckets


def test_a_join_moves_only_the_other_side(spark):
    texts = spark.range(200).select(F.col("id").cast("string").alias("shard"), F.lit("text").alias("docs"))
    kept = stored_in_buckets(texts, "shard", 7, "texts")
    answers = stored(spark.range(100).select(F.col("id").cast("string").alias("shard"), F.lit(1).alias("bits")), "answers")
    joined = kept.join(answers.hint("shuffle_hash"), "shard", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1 and "Sort" not in plan
    assert joined.count() == 200 and joined.where("bits is null").count() == 100
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("texts_")]
