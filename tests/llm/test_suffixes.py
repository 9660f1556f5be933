"""Steps of the removal of repeated strings, on texts made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import shards, suffixes


@pytest.mark.parametrize("size", [3, 8, 13, 50])
def test_neighbouring_suffixes_with_the_same_start(size):
    texts = [b"abracadabra" * 9, b"abracadabra" * 5 + b"bra", b"cadabra" * 9, b"\0\0\0\xff\xff" * 12]
    text = np.frombuffer(b"".join(texts), np.uint8)
    end = np.repeat(np.cumsum([len(t) for t in texts]), [len(t) for t in texts])
    order = suffixes.suffix_array(text, end)
    held = [text[i : end[i]].tobytes() for i in order]
    assert held == sorted(held)
    same = [False] + [len(a) >= size and len(b) >= size and a[:size] == b[:size] for a, b in zip(held, held[1:])]
    assert suffixes.same_strings(text, end, order, size).tolist() == same


def test_a_shard_sends_few_rows_however_many_strings_repeat():
    words = np.random.default_rng(1).integers(0, 10**9, 60_000)
    docs = pa.record_batch([pa.array([1, 2]), pa.array([" ".join(map(str, words))] * 2, pa.large_string())], names=["doc_id", "text"])
    count = 64 * docs.nbytes // shards.BUCKET_BYTES + 1  # as many buckets as 64 such shards have
    found = suffixes._Strings(docs, 50)
    sent = found.excerpts("s", np.zeros(len(found.seed_codes), bool), count)
    assert 1 < sent.num_rows <= count <= 8
    spans = suffixes.repeated_spans(pa.Table.from_batches([sent]), 50)
    gone = np.zeros(docs.nbytes, bool)
    for part in spans["spans"].to_pylist():
        for a, b in np.frombuffer(part, "<u4").reshape(-1, 2).tolist():
            gone[a:b] = True
    size = len(docs["text"][0].as_py())
    assert not gone[:size].any() and gone[size : 2 * size].all()
