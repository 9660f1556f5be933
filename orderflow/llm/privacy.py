"""Find and mask personal data and secrets in texts.

Four kinds of data are found by their format and checked (e-mail and IP
addresses, card and phone numbers).  Beyond those, generous patterns propose
further spans - long codes, groups of digits, and the single numbers where
several stand together, which may overlap - and boosted trees decide from each candidate's form and the words before it
whether it is a secret or a number to mask.

The trees learn from the candidates of all documents, counted by their
traits; candidates that a format check confirms, or that the text itself
names as a secret, are the examples.  Every fifth document is held out to set
the score from which on candidates are masked.

Texts are only handled by SQL expressions.  Positions come from marking the
matches in the text: a text split at the marks gives the lengths between.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.stored import stored

BEGIN, END = "", ""
"""Marks around matches; no pattern matches them, and they are taken out of texts first."""

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
"""Formats of the checked kinds, in the order in which spans at one place are listed."""

MASKS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "secret": "<SECRET>", "number": "<NUMBER>"}

CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+",
    "number": r"(?<![0-9])[0-9][0-9 ().-]{6,}[0-9]",
}
"""Generous patterns for what the trees decide on."""

_ADDRESS = r"(?<![0-9.+])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"

PARTS = {
    "card": r"(?<![0-9])(?=((?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])))",
    "phone": r"(?<![0-9+(])(?=((?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}"
    rf"|\+(?:[ ().-]{{0,2}}(?!{_ADDRESS})[0-9]){{9,15}})(?![0-9@])))",
}
"""Single numbers, for where the patterns above take several for one; found at every place where one can begin."""

TRAITS = {
    "a third of it are digits": lambda c: 3 * F.length(F.regexp_replace(c["value"], "[^0-9]", "")) >= F.length(c["value"]),
    "letters and digits": lambda c: c["value"].rlike("[A-Za-z]") & c["value"].rlike("[0-9]"),
    "hexadecimal": lambda c: c["value"].rlike("^[0-9A-Fa-f]+$"),
    "24 characters or more": lambda c: F.length(c["value"]) >= 24,
    "32 characters or more": lambda c: F.length(c["value"]) >= 32,
    "has separators": lambda c: c["value"].rlike("[ ().-]"),
    "four dotted numbers": lambda c: c["value"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$"),
    "9 to 15 digits": lambda c: F.length(F.regexp_replace(c["value"], "[^0-9]", "")).between(9, 15),
    "12 to 19 digits": lambda c: F.length(F.regexp_replace(c["value"], "[^0-9]", "")).between(12, 19),
    "valid check digit": lambda c: F.call_function("luhn_check", F.regexp_replace(c["value"], "[^0-9]", "")),
    "plus before": lambda c: c["before"].rlike(r"\+$") | c["value"].startswith("+"),
    "quote before": lambda c: c["before"].rlike("[\"'`]$"),
    "assignment before": lambda c: c["before"].rlike("[=:][ \"'`]*$"),
    "named a secret": lambda c: c["before"].rlike("(?i)(?:token|secret|key|passw(?:or)?d|auth|credential)"),
    "named a number": lambda c: c["before"].rlike("(?i)(?:phone|tel|fax|mobile|card|account|iban)"),
}
"""What the trees know of a candidate; kept as the bits of one number."""

CONTEXT = 24
"""Characters before a candidate that its traits look at."""

GROUP = 256
"""Matches that are put together at a time; a list is copied when it grows."""

STRETCH = 2048
"""Characters of text whose spans are compared with each other."""

TREES, RATE = 30, 0.3
PRECISION = 0.95
"""Share of masked candidates that must be right among the held-out documents."""


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _beside(spans: Column, use: Callable[[Callable], Column]) -> Column:
    """``use`` of a function that tells whether some of ``spans`` passes a test with a given span.

    Spans are dealt to stretches of text first, so that a span is only compared
    with those around it.
    """
    last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))

    def stretch(number: Column) -> Column:
        return F.filter(spans, lambda s: (s["start"] < (number + 1) * STRETCH) & (s["end"] > number * STRETCH))

    def place(at: Column) -> Column:
        return F.floor(at / STRETCH).cast("int")

    def search(stretches: Column) -> Column:
        def some(span: Column, test: Callable[[Column, Column], Column]) -> Column:
            near = F.slice(stretches, place(span["start"]) + 1, place(span["end"]) - place(span["start"]) + 1)
            return F.exists(near, lambda others: F.exists(others, lambda other: test(other, span)))

        return use(some)

    return _bound(F.transform(F.sequence(F.lit(0), place(last)), stretch), search)


def _marked_spans(text: Column, pattern: str, ahead: bool = False) -> Column:
    """Matches as an array of ``start``, ``end`` (code points), ``value`` and ``before``.

    With ``ahead`` the pattern only looks ahead, at its first group, so that matches may overlap.
    """
    # A group ahead is put before the text that it is a copy of.
    parts = F.split(F.regexp_replace(text, pattern, f"{BEGIN}${int(ahead)}{END}"), BEGIN)
    kind = "array<struct<start:int,end:int,value:string,before:string>>"

    def step(state: Column, part: Column) -> Column:
        size = F.instr(part, END) - 1
        span = F.struct(
            state["at"].alias("start"),
            (state["at"] + size).alias("end"),
            F.substring_index(part, END, 1).alias("value"),
            state["before"].alias("before"),
        )
        passed = F.substring(part, size + 2, F.length(part)) if ahead else F.translate(part, END, "")
        before = F.concat(state["before"], passed) if ahead else passed
        return F.struct(
            (state["at"] + F.length(passed)).alias("at"),
            F.right(before, F.lit(CONTEXT)).alias("before"),
            F.array_append(state["found"], span).alias("found"),
        )

    def found_in(parts: Column) -> Column:
        def group(state: Column, number: Column) -> Column:
            start = F.struct(state["at"].alias("at"), state["before"].alias("before"), F.array().cast(kind).alias("found"))
            after = F.aggregate(F.slice(parts, number * GROUP + 2, F.lit(GROUP)), start, step)
            return _bound(
                after, lambda end: F.struct(end["at"].alias("at"), end["before"].alias("before"), F.array_append(state["groups"], end["found"]).alias("groups"))
            )

        first = F.struct(
            F.length(parts[0]).alias("at"), F.right(parts[0], F.lit(CONTEXT)).alias("before"), F.array().cast(f"array<{kind}>").alias("groups")
        )
        numbers = F.sequence(F.lit(0), F.floor(F.size(parts) / GROUP).cast("int"))
        return F.aggregate(numbers, first, group, lambda state: F.flatten(state["groups"]))

    found = _bound(parts, found_in)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(kind))


def _checked(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _kept(kind: str, span: Column) -> Column:
    order = [*PATTERNS, *CANDIDATES].index(kind)
    return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind).alias("kind"))


def add_candidates(docs: DataFrame) -> DataFrame:
    """Add ``base`` (checked spans) and ``candidates`` (proposed ones with their traits).

    Replaces columns of these names.  A null text has no spans.
    """
    clean = docs.withColumn("_clean", F.translate(F.coalesce("text", F.lit("")), BEGIN + END, "??"))
    marked = clean.withColumns(
        {f"_{kind}": _marked_spans(F.col("_clean"), pattern) for kind, pattern in (PATTERNS | CANDIDATES).items()}
    )
    # Whatever is a single number also lies in a group of digits; most texts have none.
    grouped = F.when(F.size("_number") > 0, F.col("_clean")).otherwise("")
    marked = marked.withColumn("_grouped", grouped).withColumns(
        {f"_{kind}_part": _marked_spans(F.col("_grouped"), pattern, ahead=True) for kind, pattern in PARTS.items()}
    )

    def checked(kind: str) -> Column:
        return F.transform(F.filter(f"_{kind}", lambda s: _checked(kind, s["value"])), lambda s: _kept(kind, s))

    def proposed(kind: str, column: str) -> Column:
        return F.transform(column, lambda c: F.struct(_kept(kind, c).alias("span"), _bits(c).alias("traits")))

    return marked.withColumns(
        {
            "base": F.array_sort(F.concat(*map(checked, PATTERNS))),
            "candidates": F.concat(*[proposed(kind, f"_{kind}") for kind in CANDIDATES], *[proposed(kind, f"_{kind}_part") for kind in PARTS]),
        }
    ).drop("_clean", "_grouped", *[f"_{kind}" for kind in PATTERNS | CANDIDATES], *[f"_{kind}_part" for kind in PARTS])


def _bits(candidate: Column) -> Column:
    return sum((F.when(test(candidate), 1 << i).otherwise(0) for i, test in enumerate(TRAITS.values())), F.lit(0))


def _has(traits: int, name: str) -> int:
    return traits >> list(TRAITS).index(name) & 1


def _overlaps(span: Column, other: Column) -> Column:
    return (span["start"] < other["end"]) & (other["start"] < span["end"])


def _holds(span: Column, other: Column) -> Column:
    longer = span["end"] - span["start"] > other["end"] - other["start"]
    return (span["start"] <= other["start"]) & (other["end"] <= span["end"]) & (longer | (span["order"] < other["order"]))


def boosted_trees(examples: dict[tuple[int, bool], int]) -> list[tuple[int, int, int, list[float]]]:
    """Trees of depth two, fitted to ``(traits, is personal) -> count``.

    Each tree asks for one trait and, by the answer, for a second one; its
    four values are added to the log odds.  Each is a Newton step on the
    logistic loss.
    """
    trees: list[tuple[int, int, int, list[float]]] = []
    for _ in range(TREES):
        slope: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
        for (traits, personal), n in examples.items():
            p = 1 / (1 + math.exp(-score(traits, trees)))
            slope[traits][0] += n * (personal - p)
            slope[traits][1] += n * p * (1 - p)

        def split(rows: dict[int, list[float]]) -> tuple[float, int, list[float]]:
            best = (-1.0, 0, [0.0, 0.0])
            for bit in range(len(TRAITS)):
                sums = [[0.0, 1.0], [0.0, 1.0]]
                for traits, (g, h) in rows.items():
                    sums[traits >> bit & 1][0] += g
                    sums[traits >> bit & 1][1] += h
                best = max(best, (sum(g * g / h for g, h in sums), bit, [RATE * g / h for g, h in sums]))
            return best

        def tree(first: int) -> tuple[float, tuple[int, int, int, list[float]]]:
            sides = [split({t: s for t, s in slope.items() if t >> first & 1 == side}) for side in (0, 1)]
            return sides[0][0] + sides[1][0], (first, sides[0][1], sides[1][1], sides[0][2] + sides[1][2])

        trees.append(max(tree(first) for first in range(len(TRAITS)))[1])
    return trees


def score(traits: int, trees: list[tuple[int, int, int, list[float]]]) -> float:
    """Log odds that a candidate with these traits is personal."""
    total = 0.0
    for first, no, yes, values in trees:
        side = traits >> first & 1
        total += values[2 * side + (traits >> (yes if side else no) & 1)]
    return total


def learn(found: DataFrame) -> list[int]:
    """Traits of the candidates to mask, learned from rows with ``base`` and ``candidates``.

    Counts of trait combinations are all that leaves the documents.
    """
    def examples_of(some: Callable) -> Column:
        return F.transform("candidates", lambda c: F.struct(c["traits"].alias("traits"), some(c["span"], _overlaps).alias("checked")))

    # Overlaps are found inside the row: next to every candidate, the list of spans would be copied as often.
    rows = found.select(F.inline(_beside(F.col("base"), examples_of)), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held_out"))
    counts = rows.groupBy("traits", "checked", "held_out").count().collect()
    examples: dict[bool, dict[tuple[int, bool], int]] = {True: defaultdict(int), False: defaultdict(int)}
    for row in counts:
        named = _has(row["traits"], "named a secret") and _has(row["traits"], "assignment before")
        # Numbers that would pass a check if they stood alone.
        card = _has(row["traits"], "12 to 19 digits") and _has(row["traits"], "valid check digit")
        phone = _has(row["traits"], "9 to 15 digits") and _has(row["traits"], "plus before")
        examples[row["held_out"]][row["traits"], row["checked"] or bool(named or card or phone)] += row["count"]
    trees = boosted_trees(examples[False])
    ranked = sorted({t for part in examples.values() for t, _ in part}, key=lambda t: -score(t, trees))
    right = wrong = 0
    masked: list[int] = []
    for i, traits in enumerate(ranked):
        right += examples[True].get((traits, True), 0)
        wrong += examples[True].get((traits, False), 0)
        if score(traits, trees) > 0 and right >= PRECISION * (right + wrong):
            masked = ranked[: i + 1]
    return masked


def select_spans(found: DataFrame, masked: list[int]) -> DataFrame:
    """Add ``spans``: the checked ones and the masked candidates beside them."""
    fits = _beside(F.col("base"), lambda some: F.filter("candidates", lambda c: c["traits"].isin(masked) & ~some(c["span"], _overlaps)))
    chosen = found.withColumn("_chosen", F.transform(fits, lambda c: c["span"]))
    # A candidate within another one is left out; of equal ones the first kind stays.
    clear = _beside(F.col("_chosen"), lambda some: F.filter("_chosen", lambda s: ~some(s, _holds)))
    return chosen.withColumn("spans", F.array_sort(F.concat("base", clear))).drop("_chosen")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every document.

    Spans are structs of ``start``, ``order``, ``end`` and ``kind``, sorted;
    positions count code points, ends are exclusive.  Repeated documents each
    get a row.
    """
    found = stored(add_candidates(docs.select("doc_id", "text")).drop("text"), "personal_data")
    return select_spans(found, learn(found)).drop("candidates")


def mask(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind's mask; null texts stay null.

    Of overlapping spans, the text from the first one's start to the last
    one's end is replaced by the first one's mask.
    """
    masked = learn(stored(add_candidates(docs.select("doc_id", "text")).drop("text"), "personal_data"))
    names = F.create_map(*[F.lit(x) for pair in MASKS.items() for x in pair])
    rows = docs.select(F.struct("*").alias("_row"), "text")
    found = select_spans(add_candidates(rows), masked)

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.array_append(state["parts"], F.concat(between, F.element_at(names, span["kind"]))))
            .otherwise(state["parts"])
            .alias("parts"),
        )

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.aggregate(
        "spans",
        first,
        step,
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(F.col("text"), state["at"] + 1, F.length("text"))),
    )
    text = F.when(F.size("spans") > 0, text).otherwise(F.col("text"))
    return found.select(*[(text if name == "text" else F.col("_row")[name]).alias(name) for name in docs.columns])
