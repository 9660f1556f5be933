"""The language model against a plain one that draws the same tables."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import language_model
from orderflow.llm.language_model import END, PitmanYor, draw_tables, pair_codes
from orderflow.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def test_tables_follow_the_restaurant_process():
    """Shares of table numbers against all ways to seat the customers one by one."""
    discount, openness, customers = 0.6, 0.8, 5
    ways = {(1,): 1.0}
    for _ in range(customers - 1):
        after = Counter()
        for tables, weight in ways.items():
            after[(*tables, 1)] += weight * openness
            for i, size in enumerate(tables):
                after[(*tables[:i], size + 1, *tables[i + 1 :])] += weight * (size - discount)
        ways = after
    expected = Counter()
    for tables, weight in ways.items():
        expected[len(tables)] += weight / sum(ways.values())
    codes = np.arange(1, 200_001, dtype=np.uint64)
    drawn = draw_tables(np.full(len(codes), customers), np.full(len(codes), openness), discount, codes, 1)
    for count in range(1, customers + 1):
        assert np.mean(drawn == count) == pytest.approx(expected[count], abs=0.005)
    # Many customers: against seating them one by one.
    rng, sizes = np.random.default_rng(1), []
    for _ in range(300):
        tables = 1
        for seated in range(1, 2000):
            tables += rng.random() < 0.8 / (0.8 + seated - discount * tables)
        sizes.append(tables)
    many = draw_tables(np.full(3000, 2000), np.full(3000, 0.8), discount, codes[:3000], 1)
    assert many.mean() > 1 and many.max() <= 2000 and many.mean() == pytest.approx(np.mean(sizes), rel=0.5)


def plain_scores(docs, by):
    texts = {name: [*WORD.findall((text or "").translate(LOWER)), None] for name, text in docs}
    held = {name: zlib.crc32(str(name).encode()) % 10 == 0 for name in texts}
    learned = [words for name, words in texts.items() if not held[name]]
    count = Counter(word for words in learned for word in words)
    pairs = Counter(pair for words in learned for pair in zip([None, *words], words))
    code = {None: END} | {word: find_words(pa.array([word])).codes[0] for words in texts.values() for word in words if word}
    words, n_tokens = list(count), count.total()

    def draw(sizes, openness, discount, codes, sweep):
        return dict(zip(sizes, draw_tables(np.array(list(sizes.values())), np.array(openness), discount, codes, sweep).tolist()))

    def codes(keys):
        return pair_codes(*(np.array([code[word] for word in side], np.uint64) for side in zip(*keys)))

    seatings, tables = [], dict.fromkeys(pairs, 1)
    for sweep in range(by.sweeps + 1):
        if sweep:
            tables = draw(pairs, [new(a) * top(b) for a, b in pairs], by.discount, codes(pairs), sweep)
        per_context, customers = Counter(), Counter(dict.fromkeys(words, 0))
        for (a, b), number in tables.items():
            per_context[a] += number
            customers[b] += number
        base = (by.top_strength + by.top_discount * len(words)) / (len(words) + 1)
        above = draw(customers, [base] * len(words), by.top_discount, np.array([code[w] for w in customers], np.uint64), sweep)
        unseen = (by.top_strength + by.top_discount * sum(above.values())) / (len(words) + 1)

        def new(a, per_context=per_context):
            return by.strength + by.discount * per_context[a]

        def top(b, customers=customers, above=above, unseen=unseen):
            return (customers[b] - by.top_discount * above.get(b, 0) + unseen) / (by.top_strength + customers.total())

        seatings.append((tables, new, top))

    def probability(a, b):
        found = [
            (pairs[a, b] - by.discount * tables.get((a, b), 0) + new(a) * top(b)) / (by.strength + count[a])
            for tables, new, top in seatings[-by.averaged :]
        ]
        return sum(found) / len(found)

    for context in [None, *words[:5]]:  # the words seen and one more share all probability
        assert sum(probability(context, word) for word in [*words, "never seen"]) == pytest.approx(1)
    for name, own in texts.items():
        base = sum(math.log10((count[w] + 0.1) / (n_tokens + 0.1 * (len(words) + 1))) for w in own)
        score = sum(math.log10(probability(a, b)) for a, b in zip([None, *own], own))
        yield name, (held[name], len(own), sum(count[w] > 0 for w in own), base, score, n_tokens)


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in ("River", "stone", "É") for b in range(12)] + ["a", "the"] * 9
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(120)]
    docs = list(enumerate([*texts, *texts[:20], None, "", " \n", "unheard-of", "the " * 900]))
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, shard string, score int")
    by = PitmanYor(sweeps=2, averaged=2)
    expected = dict(plain_scores(docs, by))
    for parts in (1, 5):
        found = {row[0]: tuple(row)[1:] for row in language_model.score_documents(frame.repartition(parts), by).collect()}
        assert found.keys() == expected.keys()
        for name, row in found.items():
            assert row[:3] == expected[name][:3] and row[5] == expected[name][5]
            assert row[3:5] == pytest.approx(expected[name][3:5], rel=1e-5)


def test_new_texts_are_less_surprising_than_by_single_words(spark):
    rng = random.Random(8)
    after = {i: rng.sample(range(80), 4) for i in range(80)}  # every word has few words that follow
    texts = []
    for _ in range(300):
        words = [rng.randrange(80)]
        while len(words) < 40:
            words.append(rng.choice(after[words[-1]]))
        texts.append(" ".join(f"w{word}" for word in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = language_model.score_documents(docs).where("held_out").selectExpr("sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()
    assert held_out[0] > -0.75 and held_out[1] < -1.8


def test_no_documents(spark):
    assert language_model.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
