"""Corpus operators against plain Python on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import leaks, main_text, packing, privacy, quality, repeats, similar, suffixes, urls, warc
from orderflow.llm.queries import SITE_RULES, tokenizer_file
from orderflow.llm.unwanted import unwanted_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "a b c", "\x00 ü ß 😀 x", "Same TEXT here. " * 30, "Same TEXT here. " * 30]


def _texts(n: int = 120) -> list:
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "the of and ré st ing".split() for b in "an er ion ou x é".split()]
    shared = [" ".join(rng.choices(words, k=45)) for _ in range(3)]
    texts = list(ODD)
    for _ in range(n):
        kind = rng.random()
        if kind < 0.2 and len(texts) > 20:
            copy = (rng.choice(texts[8:]) or "").split(" ")
            for _ in range(rng.choice([0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            text = " ".join(rng.choices(words, k=rng.choice([3, 8, 40, 90, 300])))
            texts.append(f"{text} {rng.choice(shared)}\n{text[:40]}" if kind > 0.7 else text)
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, in several partitions, with columns whose names operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else "en", "s", len(t or ""), i, "x") for i, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars long, length long, base string"
    return spark.createDataFrame(rows, names).repartition(3)


def _by_id(df):
    rows = {row["doc_id"]: row for row in df.collect()}
    return [rows[i] for i in sorted(rows)]


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    rows = packing.pack(packing.token_pieces(docs, tokenizer_file(), 64), 64).collect()
    ids = Counter()
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == ids[row["doc_id"]] and len(row["ids"]) == 4 * row["length"]
        ids[row["doc_id"]] += row["length"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = b"".join(r["ids"] for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == i)
        assert parts == b"".join(n.to_bytes(4, "little") for n in expected)
    sequences = {}
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 64
    assert len(sequences) <= 1 + 1.03 * sum(sequences.values()) / 64


def test_two_pieces_replace_the_smallest_if_they_fit_tighter():
    # 6 + 3 leaves 1; 2 + 2 instead of 3 leaves nothing.
    assert packing.fillings({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


@pytest.mark.parametrize("like", [similar.Likeness(4, 85), similar.Likeness(5, 80), similar.Likeness(2, 60)])
def test_similar_documents_are_those_of_all_pairs(docs, texts, like):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + like.size]) for i in range(max(1, len(words) - like.size + 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= like.percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = _by_id(similar.link_similar(docs, like))
    assert [(r["n_shingles"], r["component_id"]) for r in found] == [(len(s), g) for s, g in zip(sets, group)]


def test_repeated_passages_go_everywhere(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 12]) for w in words for i in range(len(w) - 11))
    for row, own in zip(_by_id(repeats.remove_repeats(docs, 12)), words):
        gone = {i + k for i in range(len(own) - 11) if seen[tuple(own[i : i + 12])] > 1 for k in range(12)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row["n_words"], row["n_removed"], row["text"]) == (len(own), len(gone), kept)


@pytest.mark.parametrize("size", [20, 50])
def test_repeated_strings_stay_in_the_first_document(docs, texts, size):
    seen = set()
    for row, text in zip(_by_id(suffixes.remove_repeated_bytes(docs, size)), texts):
        data = (text or "").encode()
        strings = [data[i : i + size] for i in range(len(data) - size + 1)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(size)}
        seen.update(strings)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(data), len(gone), spans, kept)


def test_leaks_are_whole_windows(spark, docs, texts):
    own = WORD.findall(texts[-1] or "") + WORD.findall(texts[20] or "")
    items = [(1, " ".join(own[:14])), (2, " ".join(own[5:8])), (3, None), (None, own[-1]), (4, "not there at all"), (5, ", .")]
    found = _by_id(leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for row, text in zip(found, texts):
        words, hit, names = split.findall((text or "").translate(lower)), set(), set()
        for name, item in items:
            item = split.findall((item or "").translate(lower))
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            at = [i for i in range(len(words)) if tuple(words[i : i + size]) in windows]
            hit |= {i + k for i in at for k in range(size)}
            names |= {name} if at and name else set()
        covered = {i for run in row["hits"] for i in range(run["first"], run["beyond"])}
        assert (row["n_words"], covered, row["items"]) == (len(words), hit, sorted(names))


def test_short_benchmark_items_do_not_drop_clean_documents(spark, scratch):
    passage = "which of these rivers falls over the oldest stones of all"
    spark.createDataFrame([(1, "Yes"), (2, "New York"), (3, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = " ".join(f"word{i}" for i in range(60))
    texts = [f"{clean} yes {clean} New York", f"{clean} {passage} {clean}", "New York yes or no", clean]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 3]


def test_quality_counts_and_junk(spark, texts):
    rng = random.Random(3)
    normal = [" ".join(rng.choices(["river", "stone", "light", "over", "a", "the", "falls"], k=rng.randint(90, 400))) for _ in range(200)]
    normal = [" ".join(w + str(rng.randint(0, 40)) * (i % 2) for i, w in enumerate(t.split())) for t in normal]
    junk = [t.replace(" ", " ### ") for t in normal[:5]]
    rows = [(i, t, "en", "s") for i, t in enumerate([*normal, *junk, *texts])]
    found = _by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    for row, (_, text, _, _) in zip(found, rows):
        text = text or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(row[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert all(r["kept"] for r in found[:200]) and not any(r["kept"] for r in found[200:205])


def test_small_sources_are_judged_in_their_own_language(spark):
    rng = random.Random(5)
    texts = [" ".join(f"{rng.choice(['river', 'stone', 'light'])}{rng.randint(0, 99)}" for _ in range(rng.randint(90, 400))) for _ in range(124)]
    marked = [t.replace(" ", "### ") for t in texts[60:]]  # usual in one language, junk in the other
    rows = [(i, t, "a" if i < 60 or i > 119 else "b", f"s{i % 3}") for i, t in enumerate(texts[:60] + marked)]
    found = _by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [row["kept"] for row in found] == [True] * 120 + [False] * 4


def test_personal_data_positions_and_masks(spark):
    # Made-up addresses, numbers and secrets.
    code = hashlib.sha1(b"made up").hexdigest()
    texts = [
        "😀 write a.b+c@mail.example.com_d@x.example.org now", "at 10.0.0.255 or 10.0.0.256, 1.2.3.4.5", "card 4111 1111-1111 1111.",
        "call +1 (555) 010-9999 or +12", f'token = "{code}"', None, "", " a@b.cd ",
    ]
    many = [(i + 100, f'here token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and {i} words') for i in range(60)]
    frame = spark.createDataFrame([*enumerate(texts), *many], "doc_id long, text string").withColumn("spans", F.lit("own"))
    spans = [[(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in _by_id(privacy.find_personal_data(frame))]
    assert spans[:4] == [
        [("email", 8, 30), ("email", 30, 46)], [("ip", 3, 13), ("ip", 29, 36)], [("card", 5, 24)], [("phone", 5, 22)],
    ]
    assert spans[4] == [("secret", 9, 49)] and spans[5:8] == [[], [], [("email", 2, 8)]]
    masked = _by_id(privacy.mask(frame))
    assert masked[0]["text"] == "😀 write <EMAIL><EMAIL> now" and masked[5]["text"] is None and masked[0]["spans"] == "own"
    assert masked[4]["text"] == 'token = "<SECRET>"'


def test_numbers_that_stand_together_are_masked(spark):
    # Made-up numbers and addresses.
    texts = [
        "call +1 (826) 555-4081 190.137.223.204 now", "pay 1234567812345678 4111111111111111 now", "pay 4111 1111 1111 1111 1234 5678 1234 5678 now",
        "call +44 20 7946 0958 10.0.0.1 now", "call +1 (826) 555-4081 4111 1111 1111 1111 now",
    ]
    alone = [f"call +1 (555) 01{i % 10}-{1000 + i} or 4111111111111111 and 12345678123456{i:02}" for i in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts + alone)), "doc_id long, text string")
    masked = [row["text"] for row in _by_id(privacy.mask(frame))]
    secret = ["555-4081", "4111111111111111", "4111 1111", "7946 0958", "555-4081"]
    assert not [text for text, number in zip(masked, secret) if number in text]
    assert masked[0] == "call <PHONE> <IP> now" and masked[3] == "call <PHONE> <IP> now" and "1111" not in masked[4]


def test_archives_give_pages_back(spark, scratch):
    warc.use_warc(spark)
    rows = [(5, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/", None), (4, "http://c/", ""), (9, "http://d/", "x" * 90_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.page_records(pages, warc.repeated_payloads(pages)).write.format("warc").mode("append").save(f"{scratch}/w")
    read = spark.read.format("warc").load(f"{scratch}/w")
    found = {int(r["record_id"].split(":")[-1]): r for r in read.collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {2: None, 3: None, 4: "urn:page:3", 5: "urn:page:2", 9: None}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(payload), warc.digest(payload))
        assert found[page_id]["payload"] == (None if page_id in (4, 5) else payload)
    assert read.where("record_type = 'revisit' and target_uri like 'http://a%'").count() == 1
    headers = spark.read.format("warc").schema(warc.HEADERS).load(f"{scratch}/w")
    assert headers.where("record_type = 'response'").count() == 3


def test_main_text_leaves_surroundings_out(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><header>Top</header><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>One <b>bold</b>\n line.<p>Two.<br>More."
        "<div class=ad>Buy now!</div><p>Three &lt;3.</article><section id=comments><p>First!</p></section><footer>&copy; x</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "A & B\nOne bold line.\nTwo. More.\nThree <3.", 2: "", 3: ""}


def test_layout_names_do_not_delete_the_article(spark):
    line = "The river falls over the old stones and the light goes with it, as it did every evening of that long summer. "
    article, menu = f"<h1>River</h1><p>{line * 6}<p>{line}", "<nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>"
    comments = f"<div class=comments><article><p>{line}</article></div>"
    pages = [
        f"{menu}<main><article>{article}</article></main><footer>End</footer>",
        f"{menu}<div class='content-sidebar-wrap'><main class='no-comments'><article>{article}</article></main><div class=sidebar>Read this too.</div></div>",
        f"{menu}<div class='content-sidebar-wrap'><article>{article}</article>{comments}</div>",
        f"{menu}<main><div class='has-sidebar'><div>{article}</div></div>{comments}</main>",
        f"{menu}<div id='sidebar-layout'><div>{article}</div></div><footer>End</footer>",
    ]
    frame = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(frame).collect()}
    assert found == dict.fromkeys(range(len(pages)), f"River\n{(line * 6).strip()}\n{line.strip()}")


def test_least_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 7)
        surplus = [rng.choice([-3.0, -1.5, -0.5, 0.7, 2.0]) for _ in range(n)]
        edges = {i: {} for i in range(n)}
        for i in range(n):
            for j in range(i):
                if rng.random() < 0.5:
                    edges[i][j] = edges[j][i] = rng.choice([0.5, 1.0, 2.0])

        def cost(kept):
            apart = sum(c for i in edges for j, c in edges[i].items() if i < j and kept[i] != kept[j])
            return apart + sum(abs(s) for s, keep in zip(surplus, kept) if keep != (s > 0))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.least_cut(surplus, {i: dict(e) for i, e in edges.items()})) == pytest.approx(best)


def test_url_rules(spark):
    expected = {
        "https://a.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/english": ("example.net", "/english", "net/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://casino-win.example.com?x": ("casino-win.example.com", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    found = urls.judge_urls(pages, SITE_RULES + [urls.word_rule("casino")]).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == list(expected.values())


def test_unwanted_sites_are_blocked_by_their_words(spark):
    # Made-up addresses.
    unwanted = [
        "http://www.best-bets.example.com/1", "http://discount-pills.example.com/", "http://ads.example.com/x", "http://click-tracker.example.com",
        "http://spam-shop.example.com/", "http://onlinecasinos.example.com/", "http://pharmacies.example.com/", "http://ad.example.com/",
        "http://a.example.com/Buy-Viagra.html", "http://a.example.com/en/cheap-pills", "http://a.example.com/freebets/",
    ]
    wanted = [
        "http://a.example.com/en/how-to-stop-spam", "http://a.example.com/order/tracking", "http://shops.example.ad/", "http://a.example.com/adult-education",
        "http://alphabet.example.com/", "http://a.example.com/pill/history", "http://essex.example.com/heads",
    ]
    pages = spark.createDataFrame(list(enumerate(unwanted + wanted)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in urls.judge_urls(pages, unwanted_rules()).collect()}
    assert [found[i] for i in range(len(found))] == ["block"] * len(unwanted) + ["allow"] * len(wanted)


def test_empty_tables(docs, spark):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack(packing.token_pieces(none, tokenizer_file(), 64), 64).count() == 0
    for result in (
        similar.link_similar(none, similar.Likeness(4, 85)), repeats.remove_repeats(none, 12), suffixes.remove_repeated_bytes(none, 50),
        leaks.find_leaks(none, benchmark), quality.judge_quality(none), privacy.find_personal_data(none), privacy.mask(none),
    ):
        assert result.count() == 0
    assert leaks.find_leaks(docs, benchmark).where("size(hits) > 0").count() == 0


def test_a_text_full_of_addresses(spark):
    # Made-up log lines.
    text = "\n".join(f"10.{i % 250}.{i // 250}.7 GET" for i in range(8000))
    found = privacy.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(found["base"]) == 8000 and found["base"][-1]["end"] == len(text) - 4
