"""Allow or block page addresses by pattern rules.

A rule is a regular expression with the literal tokens that every address it
fits must contain.  Rules are indexed by the one of their tokens that is
rarest in the addresses at hand; an address looks up its own tokens and only
runs the expressions found there.  So the cost per address does not grow with
the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in ``host`` + ``path``; of several rules that fit, the longest ``name`` decides."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = True


def site_rule(verdict: str, site: str) -> Rule:
    """A rule like ``example.com/de/``: the host, its subdomains, and paths that begin so."""
    host, slash, path = site.partition("/")
    whole = re.findall(TOKEN, host) + re.findall(f"(?<![A-Za-z0-9])({TOKEN})(?![A-Za-z0-9]|$)", path)
    pattern = r"^(?:[^/?#]*\.)?" + re.escape(host) + (re.escape(slash + path) if slash else "(?:/|$)")
    return Rule(site, verdict, pattern, tuple(whole))


def word_rule(word: str, in_path: bool = False, beside: tuple[str, ...] = ()) -> Rule:
    """Block hosts that have ``word`` as a part of their own.

    Paths count as well with ``in_path``, or where one of the words ``beside`` stands next to it.
    """
    pattern = rf"^(?:[^/]*[^a-z0-9/])?{word}(?:[^a-z0-9]|$)"
    if in_path:
        pattern = rf"(?i:(?<![a-z0-9]){word}(?![a-z0-9]))"
    elif beside:
        near = "|".join(beside)
        pattern += rf"|/(?i:(?:.*[^a-z0-9])?(?:(?:{near})[^a-z0-9/]{word}|{word}[^a-z0-9/](?:{near}))(?![a-z0-9]))"
    return Rule(word, "block", pattern, (word,), site=False)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rare_tokens(addresses: DataFrame, rules: list[Rule]) -> dict[str, list[Rule]]:
    """The rules by their rarest token; ``addresses`` has ``host`` and ``path``."""
    known = sorted({token for rule in rules for token in rule.tokens})
    tokens = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(f"({TOKEN})"))))
    counted = addresses.select(tokens.alias("token")).where(F.col("token").isin(known)).groupBy("token").count()
    seen = {row["token"]: row["count"] for row in counted.collect()}  # no more than the rules' own tokens
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda token: (seen.get(token, 0), token)), []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``matched`` of every page.

    The longest fitting site rule decides and is named in ``rule``; otherwise
    a fitting word rule blocks; otherwise the address is allowed.  ``matched``
    names the deciding rule of either kind.  A null address, or one without
    ``://``, has an empty host and path and is allowed.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.fillna("", ["host", "path"])
    index = rare_tokens(parts, rules)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = cache(re.compile)  # most rules are never looked up
        for batch in batches:
            decided = []
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()):
                address = host + path
                tokens = set(re.findall(TOKEN, address.lower()))
                fits = [r for t in tokens for r in index.get(t, ()) if compiled(r.pattern).search(address)]
                decided.append(max(fits, key=lambda r: (r.site, len(r.name), r.name), default=None))
            yield pa.record_batch(
                [
                    *(batch[name] for name in ("page_id", "host", "path")),
                    pa.array([r.name if r and r.site else None for r in decided], pa.string()),
                    pa.array([r.verdict if r else "allow" for r in decided], pa.string()),
                    pa.array([r.name if r else None for r in decided], pa.string()),
                ],
                names=["page_id", "host", "path", "rule", "verdict", "matched"],
            )

    key = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {key}, host string, path string, rule string, verdict string, matched string")
