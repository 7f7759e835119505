"""Decisions per row: hosts with a record, large benchmarks, rows that share an id."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from strata.llm import decontaminate, host_rules
from tests.llm.conftest import prose


def plain_passages(text: str | None, items: list[tuple]) -> tuple[int, list[int], list[str]]:
    """Every window of every item looked for at every place."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    of_text, hits, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(13, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        at = [i for i in range(len(of_text) - size + 1) if size and tuple(of_text[i : i + size]) in windows]
        hits.update(i + k for i in at for k in range(size))
        ids |= {item_id} - {None} if at else set()
    return len(of_text), sorted(hits), sorted(ids)


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 300])
def test_passages_equal_a_plain_search(spark, docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [("q1", texts[1][200:400]), ("q2", texts[1][300:500]), ("q3", "ONE"), ("q4", None), ("q5", "?!")]
    items += [(None, "again and again and again"), ("q6", texts[0][1000:1900]), ("q6", texts[9][:90])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    # ids are shared or missing on purpose
    shared = docs.selectExpr("if(doc_id % 2 = 0, NULL, 7) AS doc_id", "text", "doc_id AS number", "source AS n_words")
    found = decontaminate.find_passages(shared, benchmark, with_rows=True).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.row.number]
        assert (r.n_words, r.hit_words, r.item_ids) == plain_passages(text, items)
        covered = [text[s.start : s.end] for s in r.spans]
        assert sum(plain_passages(c, [])[0] for c in covered) == len(r.hit_words)
        runs = sum(b - a > 1 for a, b in zip(r.hit_words, r.hit_words[1:])) + bool(r.hit_words)
        assert len(r.spans) == runs


def test_a_host_record_decides(spark):
    # made-up hosts: one full of symbols, one that never has any, and one with three documents
    broken = lambda i: prose(i, 80) + "# " * 20
    rows = [(i, broken(i) if i % 2 else prose(i, 80), "bad") for i in range(400)]
    rows += [(1000 + i, prose(1000 + i, 80), "clean") for i in range(400)]
    rows += [(2000 + i, prose(2000 + i, 80), "small") for i in range(2)]
    rows += [(3000 + i, broken(7), host) for i, host in enumerate(["bad", "clean", "small"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    records = {r.host: r for r in host_rules.host_records(host_rules.measure(docs)).collect()}
    mean = records["small"].symbols_mean
    assert records["clean"].symbols_rate < 0.02 < 0.4 < records["bad"].symbols_rate
    assert abs(records["small"].symbols_rate - mean) < abs(1 / 3 - mean)  # drawn towards all hosts
    kept = {r.doc_id: r.kept for r in host_rules.judge_documents(docs).collect()}
    assert (kept[3000], kept[3001], kept[3002]) == (False, True, False)
    assert all(kept[i] for i in range(1000, 1400))


def test_rows_that_share_an_id_are_judged_apart(spark):
    rows = [(None, prose(1, 80), "a", 1), (None, "two words", "a", 2), (5, None, None, 3), (5, prose(2, 80), None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    found = host_rules.judge_documents(docs, with_rows=True)
    assert Counter(r.row.n_words for r in found.where("kept").collect()) == {1: 1, 4: 1}
