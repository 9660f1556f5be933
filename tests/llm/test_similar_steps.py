"""Steps of the similarity join, on texts made up for the tests."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from orderflow.llm import similar
from orderflow.llm.words import SLICE_BYTES, slices
from orderflow.operators.components import connected_components


def test_frequent_shingles_are_counted_in_all_documents(spark):
    docs = spark.range(0, 12000, 1, 1).select(
        F.when(F.col("id") < 500, F.concat(F.lit("shared"), F.col("id") % 50)).otherwise(F.concat(F.lit("alone"), "id")).alias("text"),
        F.col("id").alias("doc_id"),
    )
    assert len(similar.frequent_shingles(docs, 12000, similar.Likeness(4, 85))) == 50


def test_text_of_a_few_dozen_documents_is_frequent_among_any_number(spark):
    docs = spark.range(2000).select("id", F.concat(F.lit("shared"), F.col("id") % 50).alias("text"))
    assert len(similar.frequent_shingles(docs, 1_000_000, similar.Likeness(5, 80))) == 50


def test_words_of_a_large_family_are_found_in_slices(monkeypatch):
    texts = [f"text {i} " + f"w{i} x{i} y " * 100_000 for i in range(12)]
    found, sizes = similar.shingle_sets, []

    def watched(part, size):
        sizes.append(part.nbytes)
        return found(part, size)

    monkeypatch.setattr(similar, "shingle_sets", watched)
    sets = similar.sets_in_slices(pa.table({"text": texts}), 4)
    whole = found(pa.array(texts), 4)
    assert sets.codes.tolist() == whole.codes.tolist() and sets.begin.tolist() == whole.begin.tolist()
    assert max(sizes) < 2 * SLICE_BYTES < sum(sizes)


def test_a_round_of_components_stores_its_labels_once(spark, monkeypatch):
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 9)], "a long, b long")
    kind, stored = type(edges), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a, **b: stored.append(self) or checkpoint(self, *a, **b))
    found = {row["id"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 7: 7, 9: 7}
    assert len(stored) <= 4  # edges, first labels and two rounds


def test_finding_words_takes_little_memory_at_once():
    texts = pa.array(["some words of a rather common text " * 30] * 8000)
    batch = pa.record_batch([texts], names=["text"])
    tracemalloc.start()
    for part in slices([batch]):
        similar.shingle_sets(part["text"], 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
