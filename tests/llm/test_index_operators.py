"""Exact deduplication, the Merkle manifest and ranked search against brute-force versions.

The documents are made up for these tests and hold odd rows: nulls, empty texts, copies, lone sources, a long text.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pytest

from panelforge.llm import exact, lexical, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, path string, score double"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
WORDS = "Alpha beta2 Gamma delta ÉTÉ straße naïve iota Kappa lambda_mu nu-xi".split()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    r = random.Random(8)
    texts = [None, "", " \n", "One two", "One two", "x" * 70_000 + " Alpha"]
    texts += [" ".join(r.choices(WORDS, weights=range(1, 12), k=r.randint(1, 40))) for _ in range(700)]
    texts += r.sample(texts, 60)
    ids = r.sample(range(-50, 3000), len(texts) - 1) + [2**53 + 1]
    source = lambda i: "lone" if i == 9 else None if i % 7 == 0 else "big" if i % 2 else f"s{i % 19}"
    return [(d, t, None if i % 3 else "en", source(i), None if t is None else len(t), 1, "p", 0.5) for i, (d, t) in enumerate(zip(ids, texts))]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(documents, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    items = [(1, "alpha Beta2 alpha"), (2, "ÉTÉ, straße; nu"), (3, None), (4, "unheard-of-word"), (5, " ".join(WORDS)), (None, "kappa"), (1, "iota")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_the_largest_id_stands_for_each_text(spark, folder, documents):
    got = {r.doc_id: r[1:] for r in exact.run_exact_dedup(spark, folder).collect()}
    groups = {}
    for d in documents:
        groups.setdefault(d[1] or "", []).append(d[0])
    assert got == {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}


def test_index_outlives_its_session_and_takes_only_new_texts(spark, tmp_path):
    rows = lambda *pairs: exact.text_digests(spark.createDataFrame(pairs, "doc_id long, text string"))
    path = str(tmp_path / "index")
    first = exact.DigestIndex(spark, path, 3)
    first.add(rows((1, "a"), (2, "a"), (3, None), (None, "b")))
    spark.sql(f"DROP TABLE {first.table}")  # as in a new session: only the files remain
    index = exact.DigestIndex(spark, path, 3)
    later = rows((8, "a"), (9, "c"), (None, "b"), (None, "d"))
    for _ in range(2):
        index.add(later)
    assert index.read().count() == 5
    got = {(r.id, r.keep_id, r.group_size) for r in exact.exact_copies(later, index).collect()}
    assert got == {(8, 2, 1), (9, 9, 1), (None, None, 1)}


def test_a_delivery_moves_alone(spark, tmp_path):
    index = exact.DigestIndex(spark, str(tmp_path / "index"))
    new = spark.range(9).selectExpr("id", "binary(string(id)) AS digest").groupBy("digest").count()
    plan = new.join(index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def tree(nodes):
    """Root and each node's siblings by level, built run by run."""
    siblings, place, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for i, p in enumerate(place):
            siblings[i].append((runs[p // 16][:p % 16], runs[p // 16][p % 16 + 1:]))
        level, place = [sha("".join(r)) for r in runs], [p // 16 for p in place]
    return level[0], siblings


def test_manifest_equals_a_tree_built_in_memory(spark, folder, documents):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d, text: sha("".join(map(value, (d[0], d[3], d[2], d[4], text))))
    sources = {}
    for d in sorted(documents):
        sources.setdefault(d[3], []).append(d)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(d, d[1]) for d in sources[s]]) for s in order]
    root, upper = tree([t[0] for t in trees])
    want = {}
    for s, (subroot, siblings), above in zip(order, trees, upper):
        for d, path in zip(sources[s], siblings):
            path, text = path + above, d[1]
            if text and zlib.crc32(str(d[0]).encode()) % 5 == 0:
                text = text.translate(LOWER)
            node = leaf(d, text)
            for before, after in path:
                node = sha("".join(before + [node] + after))
            want[d[0]] = (leaf(d, d[1]), subroot, root, sha("".join("".join(b + a) for b, a in path)), node, node == root)
    got = {r.doc_id: r[1:] for r in manifest.run_manifest(spark, folder).collect()}
    assert got == want and {w[-1] for w in want.values()} == {True, False}


def test_manifest_lists_an_id_once_and_returns_rows_without_one(spark):
    rows = spark.createDataFrame([("a", 1, "y", 1), ("a", 1, "x", 2), ("a", 130, "z", 3), (None, None, "w", 4)], "g string, k long, leaf string, root long") \
        .drop("root")
    got = {(r.k, r.leaf, r.root) for r in manifest.manifest(rows, "g", "k", "leaf").collect()}
    assert got == {(1, "x", sha("xz")), (130, "z", sha("xz")), (None, "w", None)}
    assert manifest.manifest(rows.where("false"), "g", "k", "leaf").count() == 0


def ranked(documents, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    held = [(d[0], Counter(words(d[1]))) for d in documents]
    n, total, df = sum(bool(c) for _, c in held), sum(c.total() for _, c in held), Counter(w for _, c in held for w in c)
    out = set()
    for item, terms in items.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(words(terms))}
        scores = []
        for i, c in held:
            length = 100 - 50 + 50 * c.total() * n // total
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length)) for t, w in weight.items()), i))
        best = [(i, -s) for s, i in sorted(scores) if s < 0][:50]
        out |= {(item, rank, i, s) for rank, (i, s) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("shard_bytes", [lexical.SHARD_BYTES, 20_000])
def test_search_equals_scoring_every_document(spark, folder, documents, shard_bytes):
    index = lexical.lexical_index(spark.read.parquet(f"{folder}/documents.parquet").coalesce(1), shard_bytes=shard_bytes)
    assert (index.where("term IS NULL").count() > 1) == (shard_bytes < lexical.SHARD_BYTES)
    got = {tuple(r) for r in lexical.search(index, spark.read.parquet(f"{folder}/benchmark.parquet")).collect()}
    assert got == ranked(documents, {1: "alpha Beta2 alpha iota", 2: "ÉTÉ, straße; nu", 3: None, 4: "unheard-of-word", 5: " ".join(WORDS), None: "kappa"})


def test_search_of_no_documents_or_queries_is_empty(spark, folder):
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    assert lexical.search(lexical.lexical_index(docs.where("false")), items).count() == 0
    assert lexical.search(lexical.lexical_index(docs), items.where("false")).count() == 0
    assert lexical.run_lexical_search(spark, folder).columns == ["item_id", "rank", "doc_id", "score"]
