"""Find credentials with regular expressions, behind a trigram index.

Most texts hold no secret, and most patterns need a fixed word. From each pattern a Boolean query
over trigrams is derived: all trigrams of a mandatory literal, or those of any branch of an
alternative. Each batch of texts gets an inverted index of the trigrams in these queries; the
postings are intersected, and only the texts left are searched with the pattern itself. Patterns
without a mandatory trigram, such as long hexadecimal runs, search every text. The index lies
with its texts, so no text is moved.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as sre, _parser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import map_with_ids, read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: The kinds that every scan counts, in the order in which equal starts are listed.
BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Further formats of well-known services.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: All clauses must hold; a clause holds if all trigrams of any of its sets occur. No clause: every text.
Query = list[list[frozenset[str]]]


def _spelled(node: list, needed: list[set[str]], most: int = 64) -> set[str] | None:
    """All strings that a parsed pattern can match, in lower case, or None if it can't be listed.

    Whatever is sure to occur in between goes to `needed`: sets of strings, one of each set.
    """
    now, whole = {""}, True
    for op, arg in node:
        options = None
        if op is sre.LITERAL:
            options = {chr(arg).lower()}
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
            options = {chr(c).lower() for _, c in arg}
        elif op is sre.SUBPATTERN:
            options = _spelled(arg[-1], needed, most)
        elif op is sre.BRANCH:
            parts = [_spelled(b, [], most) for b in arg[1]]
            options = None if None in parts else set().union(*parts)
        elif op is sre.MAX_REPEAT and arg[:2] == (0, 1) and (once := _spelled(arg[2], [], most)) is not None:
            options = {""} | once
        if options is not None and len(options) * len(now) <= most:
            now = {s + o for s in now for o in options}
        else:
            needed += [now] + ([options] if options else [])
            now, whole = {""}, False
    if whole:
        return now
    needed.append(now)
    return None


def trigram_query(pattern: str) -> Query:
    """The trigrams without which the pattern can't match."""
    needed: list[set[str]] = []
    whole = _spelled(list(_parser.parse(pattern)), needed)
    query = []
    for strings in needed + ([whole] if whole else []):
        if all(len(s) > 2 for s in strings):
            sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            query.append(sorted((x for x in sets if not any(y < x for y in sets)), key=sorted))
    return query


class TrigramIndex:
    """Postings of a batch of texts: for each trigram, the texts that hold it, listed when first asked for."""

    def __init__(self, texts: list[str]):
        self.texts, self.postings = [t.lower() for t in texts], {}

    def posting(self, trigram: str) -> set[int]:
        if trigram not in self.postings:
            self.postings[trigram] = {i for i, t in enumerate(self.texts) if trigram in t}
        return self.postings[trigram]

    def candidates(self, query: Query) -> set[int]:
        found = set(range(len(self.texts)))
        for clause in query:
            held = set()
            for trigrams in clause:
                both = found
                for t in sorted(trigrams):
                    both = both & self.posting(t)
                    if not both:
                        break
                held |= both
            found = held
        return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """id and spans (kind, start, end in code points, in order of start and rule) for every row.

    Matches of a rule are leftmost and don't overlap; too short ones are dropped after matching.
    A null text counts as empty. Rows that repeat an id are scanned one by one.
    """
    queries = [trigram_query(r.pattern) for r in rules]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = [re.compile(r.pattern) for r in rules]
        for b in batches:
            texts = [t or "" for t in b["text"]]
            index = TrigramIndex(texts)
            spans: list[list[tuple]] = [[] for _ in texts]
            for n, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for i in index.candidates(query):
                    spans[i] += [(m.start(), n, rule.kind, m.end()) for m in pattern.finditer(texts[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            yield pd.DataFrame({"id": b["id"], "spans": [[{"kind": k, "start": s, "end": e} for s, _, k, e in sorted(x)] for x in spans]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_with_ids(rows, run, "spans array<struct<kind:string,start:int,end:int>>")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of all secrets in every document."""
    base = [r.kind for r in BASE_RULES]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_secrets(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
