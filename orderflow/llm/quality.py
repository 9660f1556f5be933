"""Quality rules: drop documents whose statistics stand out in their language and source.

Documents of one language and source have word counts, word lengths and
shares of symbols, capitals and repetition that vary together.  Their centre
and covariance are estimated from the most central three quarters of the
group (minimum covariance determinant), so that junk does not widen what
counts as normal.  The fewer documents a source has, the more the estimate of
its whole language counts for it.  A document is dropped if its distance from the centre,
measured in that covariance (Mahalanobis), is beyond a cutoff, or if it fails
a fixed rule.

Everything is an expression or aggregate on DataFrames; texts are read once
and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.stored import stored

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LEAST_WORDS = 50
MOST_REPEATED = 50
"""Percentage of words in repeated three-word windows beyond which a text fails."""

TRAITS = {
    "log_words": 0.5,
    "log_word_length": 0.08,
    "root_symbols": 0.035,
    "root_capitals": 0.05,
    "root_repeated": 0.12,
}
"""Transformed statistics, each with the least standard deviation assumed for it."""

CENTRAL = 0.75
"""Share of a group that its centre and covariance are estimated from."""

WIDENING = 1.4
"""Covariance of five normal variables over that of their central three quarters."""

STEPS = 3
"""Times the central part is chosen again from the last estimate."""

CUTOFF = 50.0
"""Squared distance beyond which a document stands out."""

LANGUAGE_WEIGHT = 30
"""Documents of its own that weigh as much for a group as the estimate of its language."""


def word_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and counts of every document's whole text.

    ``n_words`` and ``word_chars``: words and their characters; ``n_symbols``;
    ``n_capitals``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in three-word windows found more than
    once.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, CAPITALS, ""))).cast("long").alias("n_capitals"),
        lines.alias("_lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+")).alias("_words"),
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    coded = split.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > 2, windows).otherwise(F.array().cast("array<long>")).alias("_windows"),
    ).drop("_words", "_lines")
    return coded.withColumn("n_repeat_words", _covered_by_repeated("_windows")).drop("_windows")


def _covered_by_repeated(windows: str) -> Column:
    """Words in windows whose code occurs more than once in the array."""
    placed = F.sort_array(F.transform(windows, lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
    # Runs of equal codes: a window is repeated if a neighbour in this order has its code.
    pairs = F.zip_with(
        F.slice(placed, 1, F.size(windows) - 1),
        F.slice(placed, 2, F.size(windows) - 1),
        lambda a, b: F.when(a["code"] == b["code"], F.array(a["at"], b["at"])),
    )
    at = F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))
    words = F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(i, i + 2))))
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeated, F.size(words)).otherwise(0).cast("long")


def _share(part: str, whole: str) -> Column:
    return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))


def traits(counts: DataFrame) -> DataFrame:
    """Add the transformed statistics, and the language and group that they are compared in."""
    language = F.coalesce("lang", F.lit("\0"))
    group = F.concat_ws("\x01", language, F.coalesce("source", F.lit("\0")))
    return counts.withColumns(
        {
            "log_words": F.log1p(F.col("n_words").cast("double")),
            "log_word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
            "root_symbols": _share("n_symbols", "word_chars"),
            "root_capitals": _share("n_capitals", "word_chars"),
            "root_repeated": _share("n_repeat_words", "n_words"),
            "_language": language,
            "_group": group,
        }
    )


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``: squared, in the covariance ``L L'`` of the row's group."""
    known = rows.join(estimates, "_group", "left")
    names = list(TRAITS)
    for i, name in enumerate(names):
        left = F.col(name) - F.col(f"_mean{i}")
        for j in range(i):
            left -= F.col(f"_l{i}{j}") * F.col(f"_z{j}")
        known = known.withColumn(f"_z{i}", left / F.col(f"_l{i}{i}"))
    squares = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(1, len(names))), F.col("_z0") * F.col("_z0"))
    return known.select(*[F.col(f"`{name}`") for name in rows.columns], squares.alias("distance"))


def _estimate(rows: DataFrame, widening: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of every group's rows."""
    names = list(TRAITS)
    sums = [F.avg(name).alias(f"_mean{i}") for i, name in enumerate(names)]
    sums += [F.covar_pop(names[i], names[j]).alias(f"_c{i}{j}") for i in range(len(names)) for j in range(i + 1)]
    found = rows.groupBy("_group").agg(*sums)
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"_c{i}{j}") * widening
            for k in range(j):
                rest -= F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            if i == j:
                rest = F.sqrt(F.greatest(rest, F.lit(0.0)) + TRAITS[name] ** 2)
            else:
                rest = rest / F.col(f"_l{j}{j}")
            found = found.withColumn(f"_l{i}{j}", rest)
    return found.drop(*[f"_c{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def _central(rows: DataFrame) -> DataFrame:
    """The rows of each group whose distance is among the smallest."""
    limits = rows.groupBy("_group").agg(F.percentile_approx("distance", CENTRAL, 1000).alias("_limit"))
    return rows.join(limits, "_group").where("distance <= _limit").drop("_limit")


def normal_ranges(rows: DataFrame) -> DataFrame:
    """Robust centre and covariance factor of every group of ``traits`` rows.

    The first central part is chosen by the distance from the medians,
    trait by trait.
    """
    medians = rows.groupBy("_group").agg(
        *[F.percentile_approx(name, 0.5, 1000).alias(f"_median{i}") for i, name in enumerate(TRAITS)],
        *[F.percentile_approx(name, [0.25, 0.75], 1000).alias(f"_range{i}") for i, name in enumerate(TRAITS)],
    )
    near = rows.join(stored(medians, "medians"), "_group")
    terms = [
        F.pow((F.col(name) - F.col(f"_median{i}")) / (F.col(f"_range{i}")[1] - F.col(f"_range{i}")[0] + least), 2)
        for i, (name, least) in enumerate(TRAITS.items())
    ]
    near = near.select(*rows.columns, sum(terms[1:], terms[0]).alias("distance"))
    estimates = stored(_estimate(_central(near), WIDENING), "normal_ranges")
    for _ in range(STEPS):
        estimates = stored(_estimate(_central(_distance(rows, estimates)), WIDENING), "normal_ranges")
    return estimates


def _blended(rows: DataFrame) -> DataFrame:
    """Estimates for every group of ``rows``: its own and its language's, weighted by its number of documents."""
    both = F.explode(F.array("_group", "_language"))  # a group's name is longer than its language's
    own = normal_ranges(rows.where("not base_failed").withColumn("_group", both))
    names = [name for name in own.columns if name != "_group"]
    shared = own.select(F.col("_group").alias("_language"), *[F.col(name).alias(f"_shared{name}") for name in names])
    sizes = rows.groupBy("_language", "_group").agg(F.count_if(~F.col("base_failed")).alias("_n"))
    weight = F.col("_n") / (F.col("_n") + LANGUAGE_WEIGHT)
    # A mean of two Cholesky factors is the factor of a covariance again.
    blended = [F.coalesce(weight * F.col(name) + (1 - weight) * F.col(f"_shared{name}"), f"_shared{name}").alias(name) for name in names]
    return stored(sizes.join(shared, "_language").join(own, "_group", "left").select("_group", *blended), "blended_ranges")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts of every document with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than :data:`LEAST_WORDS` words, or too much
    repetition.  ``kept``: neither that nor farther than :data:`CUTOFF` from
    its group's centre.  Null languages and sources are groups like others.
    Only documents that pass the fixed rules take part in the estimates; in a
    language without any, ``distance`` is null.  Repeated documents each get a
    row; extra columns are left out.
    """
    rows = stored(traits(word_statistics(docs)), "word_statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    judged = _distance(rows, _blended(rows))
    stands_out = F.coalesce(F.col("distance") > CUTOFF, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~stands_out).drop("_group", "_language")
