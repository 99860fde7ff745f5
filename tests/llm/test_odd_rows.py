"""Ids beside nulls, repeated rows and columns with the operators' own names. All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelforge.llm import credentials, decontaminate, lines, mixing, quality, simhash, substrings, topk

BIG = 2**53 + 1  # no double holds this number
WORDS = [f"word{i}" for i in range(500)]


def sentence(r, n):
    return " ".join(r.choice(WORDS) for _ in range(n))


def test_large_ids_beside_a_null_stay_exact(spark):
    text = sentence(random.Random(1), 30)
    docs = spark.createDataFrame([(None, text), (BIG, text), (BIG + 2, None)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(None, text), (BIG, text)], "item_id long, text string").coalesce(1)
    ids = [None, BIG, BIG + 2]
    for rows in (credentials.find_secrets(docs), simhash.fingerprints(docs), substrings.remove_repeated_strings(docs)):
        assert sorted((r.id for r in rows.collect()), key=str) == sorted(ids, key=str)
    found = {(r.id, r.item) for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {(i, k) for i in (None, BIG) for k in (None, BIG)}
    assert {r.doc.id for r in lines._line_table(docs, "doc_id", "text", 5).collect()} == set(ids)


def test_a_row_without_an_id_loses_to_all_others(spark):
    text = sentence(random.Random(2), 30)
    docs = spark.createDataFrame([(None, text), (BIG, text)], "doc_id long, text string").coalesce(1)
    got = {r.id: (r.n_removed, r.n_spans) for r in substrings.remove_repeated_strings(docs).collect()}
    assert got == {BIG: (0, 0), None: (len(text), 1)}


def test_a_fingerprint_without_an_id_links_its_neighbours(spark, monkeypatch):
    points = [(1, "0"), (None, "1111"), (2, "11111111"), (None, "1" * 40)]
    rows = spark.createDataFrame([(i, int(b, 2)) for i, b in points], "id long, fp long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *a: rows)
    got = {r.fp: r.component for r in simhash.near_duplicates(rows).collect()}
    assert got == {0: 1, 15: 1, 255: 1, 2**40 - 1: None}


def test_repeated_rows_cost_no_more_runs_than_one(spark):
    r = random.Random(3)
    a, b = "\n".join(sentence(r, 12) for _ in range(2)), sentence(r, 12)
    docs = spark.createDataFrame([(5, a)] * 30 + [(7, f"{a}\n{b}")], "doc_id long, text string")
    assert sorted((x.doc.id, x.pos, x.n) for x in lines.repeated_runs(docs).collect()) == [(7, 0, 1), (7, 1, 1)]
    got = [(x.doc_id, x.text) for x in lines.drop_repeated_lines(docs).collect()]
    assert sorted(got) == [(5, a)] * 30 + [(7, b)]


def test_mix_without_ids_reaches_its_targets(spark):
    r = random.Random(4)
    texts = [sentence(r, r.randint(1, 60)) for _ in range(900)]
    docs = spark.createDataFrame([(None, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    target = {x.source: x.target for x in mixing.mix_sources(docs).collect()}
    taken = dict.fromkeys(target, 0)
    for x in mixing.mixed_documents(spark, docs, "").collect():
        taken[x.source] += len(x.text.split())
    assert taken == {s: pytest.approx(t, abs=180) for s, t in target.items()}


def test_stages_accept_tables_that_have_their_columns(spark, tmp_path):
    r = random.Random(5)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, sentence(r, 20), "en", "s", 1, "mine", "mine", "mine") for i in range(8)],
                                 "doc_id long, text string, lang string, source string, n_chars long, copy string, lines_removed string, quality_score string")
    for stage in (quality.good_documents, lines.documents_without_repeated_lines):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and {tuple(x)[5:] for x in out.collect()} == {("mine",) * 3}
    mixed = mixing.mixed_documents(spark, docs, str(tmp_path))
    assert sorted(mixed.columns) == sorted(docs.columns) and {x["copy"] for x in mixed.collect()} <= {1, 2}


def test_words_are_learned_from_unlabelled_documents_with_bad_layout(spark):
    """No labelled document has `newspam`; it only stands beside capitals, which the labels call bad."""
    r = random.Random(6)
    kinds = {"good": lambda: sentence(r, 40), "word": lambda: sentence(r, 40) + " oldspam", "layout": lambda: sentence(r, 40).upper()}
    labelled = [(i, kinds[k](), k) for i, k in enumerate(r.choice(["good", "good", "word", "layout"]) for _ in range(1200))]
    others = [(2000 + i, kinds[k]() + (" newspam" if k == "layout" else ""), k) for i, k in enumerate(r.choice(["good", "good", "layout"]) for _ in range(600))]
    docs = spark.createDataFrame([(i, t, "s", "en") for i, t, _ in labelled + others], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(k == "good"), 0) for i, _, k in labelled], "doc_id long, quality int, toxic int")
    test = sentence(r, 40) + " newspam"
    alone, together = (quality.fit_quality(docs, labels, rounds=n) for n in (0, 2))
    assert alone.good(test, "s", "en") > 0.5 > together.good(test, "s", "en")
    assert together.good(sentence(r, 40), "s", "en") > 0.5


def test_top_k_in_small_parts_equals_one_part(spark, monkeypatch):
    r = np.random.default_rng(7)
    vectors = spark.createDataFrame([(i, r.integers(-9, 9, 8).tolist()) for i in range(300)], "id long, v array<long>")
    queries = vectors.where("id % 50 = 0")
    whole = sorted(map(tuple, topk.top_k(vectors, queries, 5).collect()))
    monkeypatch.setattr(topk, "SCORES", 40)
    block = topk._Block([1, 2, 3, 4], [[1] * 8] * 4, 5)
    parts = [len(p) for p in block.slices([vectors.limit(25).toPandas()])]
    assert parts == [10, 10, 5]
    assert sorted(map(tuple, topk.top_k(vectors, queries, 5).collect())) == whole
