"""Repair the turns of conversations at the least cost.

A conversation is in order when its roles are an optional system turn and then
user and assistant by turns, or when it is empty.  Turns can be kept, given
another role, deleted, or inserted without text; blank and repeated turns must
go, and keeping a turn that breaks off costs extra.  Of all cheapest repairs
the one whose letters (``D``, ``I``, ``K``, ``R``) come first is taken.

What may follow depends only on the last role, so a conversation is always in
one of four states.  The costs of reaching each state by the middle and of
going on from there give the best state in the middle; each half is then
solved alone (Hirschberg's method), which needs no table of all turns.

Turns stand in the order of their number, null first, then role and text.  Null
roles and texts count as one blank.  No step but the last brings the texts of a
conversation together: turns are sorted and compared by Spark, and one letter a
turn is enough to plan the repair.  The last step reads a conversation's texts
in order, one batch at a time.  Only ``conv_id``, ``turn``, ``role`` and
``text`` are read, so further columns may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.stored import stored, stored_in_order

WHITE_SPACE = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua?"
"""First letters of the roles that matter; the last stands for all others."""

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
LETTERS = "".join(chr(ord("a") + i) for i in range(16))
"""A letter for every fault and initial: four for sound turns, four for blank ones, and so on."""

TO_INITIAL = str.maketrans(LETTERS, INITIALS * 4)

RETURNED, DELETED, INSERTED, TRUNCATION = 1, 2, 5, 5
"""Costs of another role, a deletion, an insertion, and of keeping a turn that breaks off."""

FAR = 40
"""A state that costs so much more than another is never on a cheapest way: few edits lead from the other to its place."""

SCRIPT_TO_AUDIT = str.maketrans("UAua", "RRII")
"""A script says which role a turn gets (``U``, ``A``) and which is inserted (``u``, ``a``)."""

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Vector = tuple[tuple[int, int] | None, ...]
"""For each state its cost above the cheapest and its place among the states' letters."""


def _insertions(state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, script and next state of no, one and two inserted turns."""
    script = ""
    for count in range(3):
        yield count * INSERTED, script, state
        state, script = (ASSISTANT, script + "a") if state == USER else (USER, script + "u")


@lru_cache(maxsize=None)
def steps(state: int, letter: str) -> dict[int, tuple[int, str]]:
    """The cheapest way over one turn from ``state`` to each next state: cost and script."""
    fault, initial = divmod(LETTERS.index(letter), 4)
    found: dict[int, tuple[int, str]] = {}

    def offer(after: int, cost: int, script: str) -> None:
        audit = script.translate(SCRIPT_TO_AUDIT)
        if after not in found or (cost, audit) < (found[after][0], found[after][1].translate(SCRIPT_TO_AUDIT)):
            found[after] = (cost, script)

    for cost, inserted, now in _insertions(state):
        offer(now, cost + DELETED, inserted + "D")
        if fault in (BLANK, DUPLICATE):
            continue
        cost += TRUNCATION * (fault == TRUNCATED)
        after, role = (ASSISTANT, "A") if now == USER else (USER, "U")
        offer(after, cost + RETURNED, inserted + role)
        if INITIALS[initial] == "s" and now == START:
            offer(SYSTEM, cost, inserted + "K")
        elif INITIALS[initial] == role.lower():
            offer(after, cost, inserted + "K")
    return found


@lru_cache(maxsize=None)
def forward(reached: Vector, letter: str) -> Vector:
    """Costs of the states after one more turn."""
    best: dict[int, tuple[int, int, str]] = {}
    for state, entry in enumerate(reached):
        if entry:
            for after, (cost, script) in steps(state, letter).items():
                way = (entry[0] + cost, entry[1], script.translate(SCRIPT_TO_AUDIT))
                best[after] = min(way, best.get(after, way))
    least = min(way[0] for way in best.values())
    ranks = sorted(best, key=lambda state: best[state][1:])
    return tuple(
        (best[state][0] - least, ranks.index(state)) if state in best and best[state][0] - least <= FAR else None for state in range(4)
    )


@lru_cache(maxsize=None)
def backward(rest: Vector, letter: str) -> Vector:
    """Costs of going on from the states before a turn."""
    best = {}
    for state in range(4):
        ways = [rest[after][0] + cost for after, (cost, _) in steps(state, letter).items() if rest[after]]
        if ways:
            best[state] = min(ways)
    least = min(best.values())
    return tuple((best[state] - least, 0) if state in best and best[state] - least <= FAR else None for state in range(4))


def _only(state: int) -> Vector:
    return tuple((0, 0) if other == state else None for other in range(4))


def _crossing(reached: Vector, rest: Vector) -> int:
    """The state on the cheapest way, of several the one whose letters so far come first."""
    return min((a[0] + b[0], a[1], state) for state, (a, b) in enumerate(zip(reached, rest)) if a and b)[2]


def repair_script(letters: str) -> str:
    """The cheapest repair of a conversation given by one letter a turn."""
    endings = {state: (cost, script) for state in range(4) for cost, script, end in reversed([*_insertions(state)]) if end in (START, ASSISTANT)}
    reached = _only(START)
    for letter in letters:
        reached = forward(reached, letter)
    last = _crossing(reached, tuple((endings[state][0], 0) for state in range(4)))
    scripts = []
    parts = [(0, len(letters), START, last)] if letters else []
    while parts:
        begin, end, first, final = parts.pop()
        if end - begin == 1:
            scripts.append(steps(first, letters[begin])[final][1])
            continue
        middle = (begin + end) // 2
        reached, rest = _only(first), _only(final)
        for i in range(begin, middle):
            reached = forward(reached, letters[i])
        for i in range(end - 1, middle - 1, -1):
            rest = backward(rest, letters[i])
        crossing = _crossing(reached, rest)
        parts += [(middle, end, crossing, final), (begin, middle, first, crossing)]
    return "".join(scripts) + endings[last][1]


def repair_cost(letters: str, script: str) -> int:
    """What the edits of a script cost."""
    kept = (letter for letter, edit in zip(letters, script.translate({ord("u"): None, ord("a"): None})) if edit != "D")
    truncated = sum(LETTERS.index(letter) // 4 == TRUNCATED for letter in kept)
    audit = script.translate(SCRIPT_TO_AUDIT)
    return RETURNED * audit.count("R") + DELETED * audit.count("D") + INSERTED * audit.count("I") + TRUNCATION * truncated


def _turns(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)


ORDER = ["conv_id", "turn", "role", "text"]
"""Null comes first, as Spark sorts it."""


def letter_column(repeated: Column) -> Column:
    """The letter of a turn, from its initial, last character and whether it is repeated."""
    initial = F.position("_initial", F.lit(INITIALS[:3]))
    initial = F.when((initial == 0) | (F.col("_initial") == ""), 4).otherwise(initial)
    fault = (
        F.when(F.col("_last") == "", BLANK)
        .when(repeated, DUPLICATE)
        .when(F.col("_last").isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED)
    )
    return F.substring(F.lit(LETTERS), fault * 4 + initial, F.lit(1))


def conversation_letters(turns: DataFrame) -> DataFrame:
    """Letters and missing turn numbers of every conversation.

    A turn is repeated when an earlier one has the same role and text.  Letters
    are first put together in the parts of the sorted table, then, a byte a
    turn, in the conversation.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("_last")
    content = F.md5(F.concat_ws("\n", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role").cast("string"), "role", "text"))
    rows = _turns(turns).withColumns({"_initial": F.left("role", F.lit(1)), "_last": last, "_content": content})
    places = stored_in_order(rows, ORDER, ["conv_id", "turn", "_initial", "_last", "_content"], "turns")
    place = F.struct("_part", "_row")
    firsts = places.groupBy("_content").agg(F.min(place).alias("_first"))
    judged = places.join(firsts, "_content").withColumn("_letter", letter_column(F.col("_first") != place))
    parts = judged.groupBy("conv_id", "_part").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_row", "_letter"))), lambda row: row["_letter"]), "").alias("letters"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("different"),
    )
    # A turn number at the end of one part and the start of the next counts once.
    before, after = F.slice("_parts", 1, F.size("_parts") - 1), F.slice("_parts", 2, F.size("_parts"))
    shared = F.size(F.filter(F.zip_with(before, after, lambda a, b: a["high"] == b["low"]), lambda same: same))
    return (
        parts.groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("_part", "letters", "low", "high"))).alias("_parts"),
            (F.max("high") - F.min("low") + 1).alias("_span"),
            F.sum("different").alias("_different"),
        )
        .select(
            "conv_id",
            F.array_join(F.col("_parts.letters"), "").alias("letters"),
            F.coalesce(F.col("_span") - F.col("_different") + shared, F.lit(0)).cast("long").alias("gaps"),
        )
    )


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for letters in batch.column("letters").to_pylist():
            initials, script = letters.translate(TO_INITIAL), repair_script(letters)
            legal = sum(map(initials.count, ("su", "ua", "au")))
            faults = [sum(map(letters.count, LETTERS[4 * fault : 4 * fault + 4])) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            rows.append([*faults, len(letters) - 1 - legal, repair_cost(letters, script), script.translate(SCRIPT_TO_AUDIT), script])
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 5 + [pa.string()] * 2)] if rows else []
        if rows:
            names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "script"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns], names)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and its cost for every conversation with turns."""
    return stored(conversation_letters(turns).mapInArrow(_plan, f"{REPORT}, script string"), "repairs")


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's plan followed by its turns in order, together in one partition."""
    rows = _turns(turns).withColumn("script", F.lit(None).cast("string"))
    heads = plans.select("conv_id", "script")
    return (
        rows.unionByName(heads, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("script").isNull(), *ORDER[1:])
    )


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Edited turns: conversation, edit, turn, role and text, batch by batch."""
    conversation, edits = None, iter("")
    for batch in batches:
        found = []
        for name, turn, role, text, script in zip(*(column.to_pylist() for column in batch.columns)):
            if script is not None:
                found += _inserted(conversation, edits)
                conversation, edits = name, iter(script)
                found.append((name, None, None, None, None))
                continue
            edit = next(edits)
            while edit in "ua":
                found.append((name, "I", None, "user" if edit == "u" else "assistant", ""))
                edit = next(edits)
            role = {"U": "user", "A": "assistant"}.get(edit, role)
            found.append((name, edit.translate(SCRIPT_TO_AUDIT), turn, role, text))
        yield found
    yield _inserted(conversation, edits)


def _inserted(conversation: int | None, edits: Iterator[str]) -> list[tuple]:
    return [(conversation, "I", None, "user" if edit == "u" else "assistant", "") for edit in edits]


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every turn with its edit, and the inserted ones, numbered by ``step`` in a conversation.

    Deleted turns are listed with edit ``D``: leave them out to get the
    repaired conversations.
    """

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = 0
        for rows in _edited(batches):
            edited = []
            for row in rows:
                step = step + 1 if row[1] else 0
                if row[1]:
                    edited.append((row[0], step, *row[1:]))
            if edited:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*edited), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "step", "edit", "turn", "role", "text"])

    return _with_plans(turns, plans).mapInArrow(edit, "conv_id long, step long, edit string, turn long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as ``role:text`` lines."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, digests = [], []
        for rows in _edited(batches):
            for name, edit, _, role, text in rows:
                if edit is None:
                    names.append(name)
                    digests.append(hashlib.sha256())
                    separator = b""
                elif edit != "D":
                    digests[-1].update(separator + f"{role}:{text}".encode())
                    separator = b"\n"
            if len(names) > 1:
                done = [found.hexdigest() for found in digests[:-1]]
                yield pa.RecordBatch.from_arrays([pa.array(names[:-1], pa.int64()), pa.array(done)], ["conv_id", "repaired_sha256"])
                names, digests = names[-1:], digests[-1:]
        if names:
            done = [found.hexdigest() for found in digests]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(done)], ["conv_id", "repaired_sha256"])

    return _with_plans(turns, plans).mapInArrow(digest, "conv_id long, repaired_sha256 string")
