"""The operators applied to whole tables of a folder.

Every function takes the session and a folder with the tables ``documents``
(doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html), and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import importance, language_model, leaks, main_text, packing, privacy, quality, repeats, similar, suffixes, urls, warc
from orderflow.llm.stored import stored
from orderflow.llm.unwanted import unwanted_rules
from orderflow.session import new_run_folder

SEQUENCE_TOKENS = 2048

SITE_RULES = [
    urls.site_rule("block", "net/"),
    urls.site_rule("allow", "example.net/en/"),
    urls.site_rule("block", "example.com/de/"),
    urls.site_rule("allow", "org/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return similar.link_similar(table(spark, folder, "documents"), similar.Likeness(size=4, percent=85))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and positions."""
    found = privacy.find_personal_data(table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in privacy.PATTERNS],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is worth keeping."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return quality.judge_quality(table(spark, folder, "documents")).select("doc_id", *columns)


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 50 bytes that an earlier document has."""
    kept = suffixes.remove_repeated_bytes(table(spark, folder, "documents"), 50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to web archives and list the records found there."""
    warc.use_warc(spark)
    pages = table(spark, folder, "pages")
    archive = new_run_folder(spark, "archive")
    repeated = stored(warc.repeated_payloads(pages), "repeated_payloads")
    warc.page_records(pages, repeated).write.format("warc").mode("append").save(archive)

    def page(name: str) -> Column:
        return F.substring_index(name, ":", -1).cast("long")

    return (
        spark.read.format("warc")
        .schema(warc.HEADERS)
        .load(archive)
        .select(
            page("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            page("refers_to").alias("refers_to"),
        )
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of 35 words that occur more than once."""
    kept = repeats.remove_repeats(table(spark, folder, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    found = leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    n_hit = leaks.count_hits()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return urls.judge_urls(table(spark, folder, "pages"), SITE_RULES + unwanted_rules())


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by its likeness to the benchmark, and the rank of the drawn ones."""
    found = importance.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model of nine tenths of them."""
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return language_model.score_documents(table(spark, folder, "documents")).select(*columns)
