"""Importance resampling against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import importance
from orderflow.llm.importance import Features

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def test_checksums_of_spans():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 9000, np.uint8)
    start = np.r_[rng.integers(0, 4000, 300), 0, 5, 64]
    end = np.r_[start[:300] + rng.integers(1, 400, 300), 9000, 69, 65]
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
    assert importance.span_checksums(data, start, end).tolist() == expected


def plain_ranks(docs, target, shortest, longest, buckets, percent, least, seed):
    def counted(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(run.encode()) % buckets for run in runs)

    own, aim = sum((counted(t)[1] for _, t in docs), Counter()), sum((counted(t)[1] for t in target), Counter())
    all_own, all_aim = own.total(), aim.total()

    def gain(b):
        return math.floor(1000 * math.log((aim[b] + 1) * (all_own + buckets) / ((own[b] + 1) * (all_aim + buckets))))

    rows = {}
    for name, text in docs:
        n_words, found = counted(text)
        h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(b) * n for b, n in found.items())
        rows[name] = [n_words, found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((name for name in rows if rows[name][0] >= least), key=lambda name: (-rows[name][3], name))
    for rank, name in enumerate(fit[: percent * len(fit) // 100], 1):
        rows[name][4] = rank
    return rows


@pytest.mark.parametrize("shortest, longest, buckets", [(1, 1, 10_000), (1, 3, 50)])
def test_ranks_equal_plain_python(spark, shortest, longest, buckets):
    rng = random.Random(2)
    vocabulary = ["River", "stone", "été", "42", "x" * 150, "Üb", "light", "of", "漢字" * 40]
    texts = [rng.choice([" ", ", ", "\n\x7f"]).join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)]
    docs = list(enumerate(texts + texts[:30] + [None, "", " ., ", "one"]))
    target = ["river river of light " * 5, None, "42 stones", "x" * 150]
    own = spark.createDataFrame([(i, t, "a", 1) for i, t in docs], "doc_id long, text string, weight string, _part int")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    features = Features(shortest, longest, buckets)
    found = importance.rank_documents(own.repartition(5), aim, features, percent=30, least_words=20, seed=7)
    expected = plain_ranks(docs, target, shortest, longest, buckets, 30, 20, 7)
    assert {r["doc_id"]: list(r)[1:] for r in found.collect()} == expected
    drawn = importance.draw_documents(own, aim, features=features, percent=30, least_words=20, seed=7)
    assert drawn.columns == own.columns
    assert {r["doc_id"] for r in drawn.collect()} == {i for i, row in expected.items() if row[4]}


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word " * 30), (2, "word")], "doc_id long, text string")
    assert importance.rank_documents(none, some).count() == 0
    assert [r["rank"] for r in importance.rank_documents(some, none, percent=100).orderBy("doc_id").collect()] == [1, None]
