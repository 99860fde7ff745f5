"""A quality classifier that two views of a document train together.

One classifier sees only the words of a text, the other only its metadata and layout: source,
language, length, lines, capitals and symbols. Both start from a bounded sample of labelled
documents. In each round both score every other document of the corpus, and each hands those it is
most sure of, as counts of tokens, to the other view, which learns from them. Held-out labels then
calibrate and combine the two scores. Every document is scored, in place.
"""

from __future__ import annotations

import math
import operator
import re
import sys
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import map_with_ids, read_table, stored

#: Runs of letters and runs of symbols.
_TOKENS = re.compile(r"[^\W\d_]+|[^\w\s]+")
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_NOT = {chars: bytes(b for b in range(256) if b not in chars) for chars in (_CAPITALS, _SYMBOLS)}


def text_tokens(text: str | None) -> set[str]:
    """Words and symbol runs, and the first four letters of longer words, which inflected forms share."""
    tokens = set(_TOKENS.findall((text or "").lower()))
    return tokens | {t[:4] + "-" for t in tokens if len(t) > 4}


def metadata_tokens(text: str | None, source: str | None, lang: str | None) -> set[str]:
    """Metadata and layout as tokens: numbers become classes of doubling size."""
    raw = (text or "").encode()
    share = lambda chars: round(20 * len(raw.translate(None, _NOT[chars])) / max(1, len(raw)))
    words = raw.split()
    again = round(10 * sum(map(operator.eq, words, words[1:])) / max(1, len(words)))
    return {f"source={source}", f"lang={lang}", f"repeats={again}", f"length={len(raw).bit_length()}", f"lines={raw.count(10).bit_length()}",
            f"capitals={share(_CAPITALS)}", f"symbols={share(_SYMBOLS)}"}


class Counts:
    """How many good (0) and bad (1) documents there are, and how many of them hold each token."""

    def __init__(self) -> None:
        self.docs, self.seen = [0.0, 0.0], (Counter(), Counter())

    def add(self, tokens: Collection[str], bad: int) -> None:
        self.docs[bad] += 1
        self.seen[bad].update(tokens)

    def __add__(self, other: Counts) -> Counts:
        """Both together; `other` weighs at most a tenth as much as this one, however many documents it counts."""
        weight = min(1.0, sum(self.docs) / 10 / max(1.0, sum(other.docs)))
        out = Counts()
        out.docs = [a + weight * b for a, b in zip(self.docs, other.docs)]
        for total, mine, more in zip(out.seen, self.seen, other.seen):
            total.update(mine)
            for t, n in more.items():
                total[t] += weight * n
        return out


@dataclass
class View:
    """Evidence for a bad document: a log-odds weight for each token that bad documents have far more often."""

    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: Counts, least_z: float = 8.0, least_docs: int = 10, least_ratio: float = 3.0) -> View:
        """Tokens count if their share of the bad documents is `least_ratio` times that of the good ones, and
        larger by `least_z` standard errors."""
        (n0, n1), seen = counts.docs, counts.seen
        out = {}
        for t in seen[0].keys() | seen[1].keys() if n0 and n1 else ():
            a, b = seen[0][t], seen[1][t]
            p = (a + b) / (n0 + n1)
            if a + b >= least_docs and p < 1 and b / n1 >= least_ratio * a / n0 \
                    and b / n1 - a / n0 >= least_z * math.sqrt(p * (1 - p) * (1 / n0 + 1 / n1)):
                out[t] = math.log((b + 0.5) / (n1 + 1)) - math.log((a + 0.5) / (n0 + 1))
        return cls(out)

    def score(self, tokens: Collection[str]) -> float:
        return sum(self.weights[t] for t in self.weights.keys() & tokens)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


@dataclass
class QualityModel:
    words: View
    meta: View
    weights: tuple[float, float, float]

    def good(self, text: str | None, source: str | None, lang: str | None) -> float:
        """Probability that the document is good."""
        a, b, c = self.weights
        z = a * squashed(self.words.score(text_tokens(text))) + b * squashed(self.meta.score(metadata_tokens(text, source, lang))) + c
        return 1 / (1 + math.exp(max(-30.0, min(30.0, z))))


def squashed(score: float) -> float:
    """Log odds beyond 10 say no more: evidence that repeats itself must not drown the other view."""
    return max(-10.0, min(10.0, score))


def lend(rows: Iterable[tuple[Collection[str], Collection[str], float]], views: list[View], limits: list[float], share: float) -> tuple[Counts, Counts]:
    """What each view learns from the documents that the other one is sure of.

    rows: text tokens, metadata tokens, a draw between 0 and 1. Documents that reach a view's limit
    are bad. Of those without evidence in either view, which all look equally good, the draws pick `share`.
    """
    out = (Counts(), Counts())
    for *tokens, draw in rows:
        scores = [view.score(t) for view, t in zip(views, tokens)]
        for v in (0, 1):
            if scores[v] >= limits[v] or (max(scores) < 1 and draw < share):
                out[1 - v].add(tokens[1 - v], int(scores[v] >= limits[v]))
    return out


def co_train(known: list[tuple], exchange: Callable[[list[View], list[float], float], tuple[Counts, Counts]], rounds: int = 2, sure: float = 0.02) -> QualityModel:
    """Fit both views. known: distinct text tokens, distinct metadata tokens, label (1 bad, 0 good).

    `exchange` applies `lend` to the other documents. A view is sure of a bad document whose score
    only the share `sure` of the labelled ones reaches, and of as large a share of good ones. Every
    fourth labelled row is held out for the calibration. Without both classes among the labels
    everything counts as good.
    """
    train, held = [r for i, r in enumerate(known) if i % 4], known[::4]
    if len({r[2] for r in train}) < 2 or len({r[2] for r in held}) < 2:
        return QualityModel(View(), View(), (0.0, 0.0, -30.0))
    labelled = (Counts(), Counts())
    for *tokens, bad in train:
        for v in (0, 1):
            labelled[v].add(tokens[v], bad)
    views = [View.fit(c) for c in labelled]
    for _ in range(rounds):
        limits = [max(4.0, float(np.quantile([views[v].score(r[v]) for r in train], 1 - sure))) for v in (0, 1)]
        views = [View.fit(a + b) for a, b in zip(labelled, exchange(views, limits, sure))]
    x = np.array([[squashed(views[v].score(r[v])) for v in (0, 1)] for r in held])
    return QualityModel(*views, tuple(_logistic(x, np.array([r[2] for r in held])).tolist()))


def lend_all(docs: DataFrame, views: list[View], limits: list[float], share: float, least_share: float = 0.005) -> tuple[Counts, Counts]:
    """`lend` over a whole table: each task counts the tokens of its documents, and Spark adds the counts up.

    Only tokens that `least_share` of the good or of the bad documents hold reach the driver. Rarer
    ones could not pass the test for evidence, and a document has only so many frequent ones.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((text_tokens(r[0]), metadata_tokens(*r[:3]), r[3]) for b in batches for r in zip(b["text"], b["source"], b["lang"], b["draw"]))
        for view, c in enumerate(lend(rows, views, limits, share)):
            tokens = [None, *(c.seen[0].keys() | c.seen[1].keys())]
            yield pd.DataFrame({"view": view, "token": tokens, **{k: [c.docs[y], *(c.seen[y][t] for t in tokens[1:])] for y, k in enumerate(("good", "bad"))}})

    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    counts = stored(docs.select("text", "source", "lang", draw.alias("draw")).mapInPandas(run, "view int, token string, good double, bad double")
                    .groupBy("view", "token").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "lent-tokens")
    out = (Counts(), Counts())
    for r in counts.where("token is null").collect():
        out[r.view].docs = [r.good, r.bad]
    frequent = [(F.col("view") == v) & ((F.col("good") > least_share * c.docs[0]) | (F.col("bad") > least_share * c.docs[1])) for v, c in enumerate(out)]
    for r in counts.where(F.col("token").isNotNull() & (frequent[0] | frequent[1])).collect():
        out[r.view].seen[0][r.token], out[r.view].seen[1][r.token] = r.good, r.bad
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = 10_000, rounds: int = 2) -> QualityModel:
    """Train on about `labelled` labelled documents, picked by a hash of the id, and on all others without their labels.

    A document is good if its quality is 1 and it isn't toxic. Only token sets of the sample
    reach the driver, and its bound holds at every size of the corpus. Labels of unknown documents
    and labels without a quality are left out; documents without an id take part unlabelled.
    """
    known = labels.where("doc_id is not null and quality is not null") \
        .groupBy("doc_id").agg(F.max(((F.col("quality") != 1) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")).alias("bad"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    known = stored(known.where(place < min(1.0, labelled / max(1, labels.count()))), "labelled-sample")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"bad": b["bad"], "words": [" ".join(text_tokens(t)) for t in b["text"]],
                                "meta": [[*metadata_tokens(*r)] for r in zip(b["text"], b["source"], b["lang"])], "id": b["id"]})

    rows = docs.join(F.broadcast(known), "doc_id").select(F.col("doc_id").alias("id"), "text", "source", "lang", "bad")
    sample = map_with_ids(rows, run, "bad int, words string, meta array<string>").collect()
    sample.sort(key=lambda r: (r.id, r.words))
    shared = sys.intern  # most tokens stand in many documents; one copy of each keeps the sample small
    others = docs.join(F.broadcast(known), "doc_id", "left_anti")
    return co_train([(tuple(map(shared, r.words.split())), tuple(map(shared, r.meta)), r.bad) for r in sample],
                    lambda *how: lend_all(others, *how), rounds)


def score_quality(docs: DataFrame, model: QualityModel, score_col: str = "quality_score") -> DataFrame:
    """The rows with `score_col`, the probability that the document is good; it replaces a column of that name.

    Null and empty texts are scored by their metadata; every row gives one row.
    """
    @F.pandas_udf("double")
    def good(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        return pd.Series([model.good(*r) for r in zip(text, source, lang)], dtype="float64")

    return docs.withColumn(score_col, good("text", "source", "lang"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every document."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels"))) \
        .select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are more likely good than bad. Each row is judged by itself, with or without an id or a text."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, "_good").where("_good >= 0.5").select(*docs.columns)
