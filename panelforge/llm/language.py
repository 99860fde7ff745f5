"""Language identification by unigram pieces, summed over all segmentations.

A public tokenizer's vocabulary gives the pieces. Each language has a probability for each piece,
and a word's probability is the sum over all ways to cut it into pieces, found by a forward pass
over its letters. Expectation maximisation on word counts fits the probabilities: each pass spreads
a word's count over its pieces in proportion to the segmentations that use them.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import map_with_ids, read_table, stored

_LETTERS = regex.compile(r"\p{L}+")
#: Letters that one forward pass covers, so that probabilities stay within a double. Longer runs take several
#: passes, each of which begins with the scaled result of the last.
PART = 40
#: Words whose scores a task remembers, and characters of text that it looks at together.
_REMEMBERED, _TOGETHER = 400_000, 4_000_000
_CHUNK = 4096


def parts_of(word: str) -> list[str]:
    """Letter runs of a word as the model learns from them: long ones in parts."""
    return [w[i:i + PART] for w in _LETTERS.findall(word) for i in range(0, len(w), PART)]


def public_pieces(path: str | None = None) -> list[str]:
    """Letter-only pieces of a sentencepiece vocabulary, in lower case, without the word-start mark.

    `path` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if _LETTERS.fullmatch(p))


def _rolled(h: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of strings one letter longer; 64-bit overflow is part of the hash."""
    return (h ^ letters) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)


def _letters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)


class PieceModel:
    """Piece probabilities for each language: `p` has a row for each piece, then one for unknown letters."""

    def __init__(self, pieces: list[str], langs: list[str], p: np.ndarray | None = None):
        self.langs, self.pieces = langs, pieces
        self.longest = max(map(len, pieces), default=1)
        self.p = np.full((len(pieces) + 1, len(langs)), 1 / (len(pieces) + 1)) if p is None else p
        hashes = np.zeros(len(pieces), np.uint64)
        for n, piece in enumerate(pieces):
            for x in _letters([piece]):
                hashes[n:n + 1] = _rolled(hashes[n:n + 1], x)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 22, bool)  # by the top bits; most strings that are no piece stop here
        self.maybe[hashes >> np.uint64(42)] = True

    def _arcs(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """word, start, end, piece of every piece in every word; single letters always have an arc."""
        lengths = np.array([len(w) for w in words])
        letters, word = _letters(words), np.arange(len(words)).repeat(lengths)
        first, last = (np.cumsum(lengths) - lengths)[word], np.cumsum(lengths)[word]
        at, h, arcs = np.arange(len(letters)), np.zeros(len(letters), np.uint64), []
        for n in range(1, self.longest + 1):
            inside = at + n <= last[at]
            at = at[inside]
            h = _rolled(h[inside], letters[at + n - 1])
            hit = np.arange(len(at)) if n == 1 else np.flatnonzero(self.maybe[h >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.hashes, h[hit]), max(0, len(self.hashes) - 1))
            real = self.hashes[place] == h[hit] if len(self.hashes) else np.zeros(len(hit), bool)
            piece = np.where(real, self.order[place] if len(self.order) else 0, len(self.pieces))
            if n > 1:
                hit, piece = hit[real], piece[real]
            start = at[hit] - first[at[hit]]
            arcs.append((word[at[hit]], start, start + n, piece))
        return tuple(np.concatenate(x) for x in zip(*arcs))

    def _forward(self, words: list[str], arcs: tuple[np.ndarray, ...], back: bool = False, known: np.ndarray | None = None) -> np.ndarray:
        """Probability of each prefix (or of the rest from each place on) of each word, over all segmentations.

        `known` gives the values of the first places, which are then not computed.
        """
        word, start, end, piece = arcs
        ends = np.array([len(w) for w in words])
        out = np.zeros((len(words), ends.max(initial=0) + 1, len(self.langs)))
        if known is None:
            out[np.arange(len(words)), ends if back else 0] = 1
        else:
            out[:, :known.shape[1]] = known
            word, start, end, piece = (x[end >= known.shape[1]] for x in arcs)
        to, source = (start, end) if back else (end, start)
        order = np.argsort(to.astype(np.uint8), kind="stable")
        edges = np.searchsorted(to[order], np.arange(out.shape[1] + 1))
        for place in range(out.shape[1] - 1, -1, -1) if back else range(out.shape[1]):
            at = order[edges[place]:edges[place + 1]]
            if len(at):
                add = out[word[at], source[at]] * self.p[piece[at]]
                for k in range(len(self.langs)):
                    out[:, place, k] += np.bincount(word[at], add[:, k], len(words))
        return out

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """A row for each word, a column for each language."""
        out = np.zeros((len(words), len(self.langs)))
        lengths = np.array([len(w) for w in words], int)
        order = np.argsort(lengths, kind="stable")
        order, long = np.split(order, [np.count_nonzero(lengths <= PART)])
        for a in range(0, len(order), _CHUNK):  # words of like length, so few that their tables stay in the cache
            part = [words[i] for i in order[a:a + _CHUNK]]
            ahead = self._forward(part, self._arcs(part))
            out[order[a:a + _CHUNK]] = np.log(ahead[np.arange(len(part)), [len(w) for w in part]])
        for a in range(0, len(long), _CHUNK):
            out[long[a:a + _CHUNK]] = self._long_words([words[i] for i in long[a:a + _CHUNK]])
        return out

    def _long_words(self, words: list[str]) -> np.ndarray:
        """The same for words of over PART letters, a few letters of all of them at a time.

        A step needs the prefixes that a piece can reach back to. They are scaled to 1 after each step.
        """
        out, step, at = np.zeros((len(words), len(self.langs))), max(8, PART - self.longest), 0
        alive, known = np.arange(len(words)), np.ones((len(words), 1, len(self.langs)))
        while len(alive):
            back = known.shape[1] - 1
            part = [words[i][at - back:at + step] for i in alive]
            ahead = self._forward(part, self._arcs(part), known=known)
            lengths, at = np.array([len(w) for w in part]), at + step
            done = np.array([len(words[i]) <= at for i in alive])
            out[alive[done]] += np.log(ahead[done, lengths[done]])
            known = ahead[~done, max(0, back + step - self.longest):back + step + 1]
            alive, scale = alive[~done], known.max(axis=1, initial=0)
            out[alive] += np.log(scale)
            known = known / scale[:, None]
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used if each word's counts (a column per language) are spread over its segmentations."""
        arcs = self._arcs(words)
        word, start, end, piece = arcs
        ahead, behind = self._forward(words, arcs), self._forward(words, arcs, back=True)
        share = ahead[word, start] * self.p[piece] * behind[word, end] / behind[word, 0]
        used = np.zeros_like(self.p)
        np.add.at(used, piece, share * counts[word])
        return used


def fit_languages(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  documents: int = 1000, passes: int = 2) -> PieceModel:
    """Learn piece probabilities from about `documents` documents of each language, picked by a hash of the id.

    Word counts and each pass over them are Spark jobs; the driver gets one number per piece and
    language. Rows without a language or without letters teach nothing.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return PieceModel(pieces, [])
    share = F.element_at(F.create_map(*[F.lit(x) for k in langs for x in (k, min(1.0, documents / sizes[k]))]), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < share)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            seen = Counter((lang, w) for lang, t in zip(b["lang"], b["text"]) for w in t.lower().split())
            yield pd.DataFrame([(k, p, n) for (k, w), n in seen.items() for p in parts_of(w)], columns=["lang", "word", "n"])

    words = stored(sample.mapInPandas(count, "lang string, word string, n long")
                   .groupBy("word").pivot("lang", langs).sum("n").na.fill(0), "language-words")
    columns = words.columns[1:]
    model = PieceModel(pieces, langs)
    for _ in range(passes):
        def expect(batches: Iterator[pd.DataFrame], model: PieceModel = model) -> Iterator[pd.DataFrame]:
            used = sum((model.expected_counts(b["word"].tolist(), b[columns].to_numpy(float)) for b in batches), np.zeros_like(model.p))
            yield pd.DataFrame({"piece": np.arange(len(used)), "used": used.tolist()})

        used = np.zeros_like(model.p)
        totals = words.mapInPandas(expect, "piece long, used array<double>").select("piece", F.posexplode("used").alias("lang", "n")) \
            .groupBy("piece", "lang").agg(F.sum("n").alias("n")).where("n > 0")
        for r in totals.collect():
            used[r.piece, r.lang] = r.n
        model = PieceModel(pieces, langs, (used + 0.01) / (used + 0.01).sum(axis=0))
    return model


class _WordScores:
    """Log probabilities of words as they stand in texts, remembered up to a number of words."""

    def __init__(self, model: PieceModel):
        self.model, self.place, self.used = model, {}, 0
        self.table = np.zeros((_REMEMBERED, len(model.langs) + 1))

    def totals(self, texts: list[list[str]]) -> np.ndarray:
        """For each text the sum over its words; the last column counts letter runs."""
        new = list({w for t in texts for w in t if w not in self.place})
        if self.used + len(new) > len(self.table):
            new = list({w for t in texts for w in t})
            self.place, self.used = {}, 0
            if len(new) > len(self.table):
                self.table = np.zeros((len(new), self.table.shape[1]))
        parts = [_LETTERS.findall(w) for w in new]
        flat, owner = [p for x in parts for p in x], np.arange(len(new)).repeat([len(x) for x in parts])
        once = {p: i for i, p in enumerate(dict.fromkeys(flat))}
        scores = np.column_stack([self.model.log_probabilities(list(once)), np.ones(len(once))])[[once[p] for p in flat]]
        rows = self.table[self.used:self.used + len(new)]
        for k in range(rows.shape[1]):
            rows[:, k] = np.bincount(owner, scores[:, k], len(new))
        self.place.update(zip(new, range(self.used, self.used + len(new))))
        self.used += len(new)
        return np.array([self.table[[self.place[w] for w in t]].sum(axis=0) for t in texts])


def identify(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang, score for every row: the likeliest language and its posterior probability at equal priors.

    A null text, one without a letter, or a model without languages gives `und` and 0. Ties go to
    the first language in order.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _WordScores(model)
        for b in batches:
            size = b["text"].str.len().fillna(0).cumsum() // _TOGETHER
            for _, part in b.groupby(size.to_numpy()):
                totals = words.totals([(t or "").lower().split() for t in part["text"]])
                logs, known = totals[:, :-1], (totals[:, -1] > 0) & bool(model.langs)
                best = logs.argmax(axis=1) if model.langs else np.zeros(len(part), int)
                score = [1 / np.exp(x - x[k]).sum() if ok else 0.0 for x, k, ok in zip(logs, best, known)]
                yield pd.DataFrame({"id": part["id"], "lang": [model.langs[k] if ok else "und" for k, ok in zip(best, known)], "score": score})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_with_ids(rows, run, "lang string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that the language model never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()), public_pieces())
    return identify(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"), "score")
