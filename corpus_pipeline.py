"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents the stage before it kept, and
the folder with the other tables; its result is written and read again before
the next one starts, so a stage that fails can be run again by itself.
Document ids are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import leaks, packing, privacy, quality, similar
from orderflow.llm.queries import SEQUENCE_TOKENS, table, tokenizer_file
from orderflow.llm.stored import stored


LEAK_WORDS, LEAK_SHARE = 10, 0.2
"""Words in a row that show a leak, and the share of a text's words that does where shorter items were found."""


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, stored(quality.judge_quality(docs).where("not kept").select("doc_id"), "rejected"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by 80 % equal five-word shingles, keep the one with the smallest id."""
    linked = similar.link_similar(docs, similar.Likeness(size=5, percent=80))
    return _without(docs, stored(linked.where("component_id != doc_id").select("doc_id"), "copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a passage of the benchmark.

    Items of a few words also stand in clean texts, so they only count where
    they make up much of the text.
    """
    found = leaks.find_leaks(docs, table(spark, folder, "benchmark"))
    passage = F.exists("hits", lambda run: run["beyond"] - run["first"] >= LEAK_WORDS)
    leaked = (F.size("hits") > 0) & (passage | (leaks.count_hits() >= LEAK_SHARE * F.col("n_words")))
    return _without(docs, stored(found.where(leaked).select("doc_id"), "leaks"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by the names of their kinds."""
    return privacy.mask(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("similar_documents", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the folder's ``documents`` on."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
