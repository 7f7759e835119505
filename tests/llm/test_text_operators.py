"""Each text operator against a plain computation of the same thing."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import (
    context_tree, decontaminate, host_rules, mixing, near_duplicates, repeated_passages, simple8b, token_files,
    token_totals,
)
from strata.sources.io import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_by_id(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def by_id(found):
    return {r.doc_id: r for r in found.collect()}


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize(
    "values",
    [[], [0], [50256] * 1025, list(range(3000)), [2**64 - 1, 1, 2**60, 2**60 - 1, 2**64 - 1, 2**64 - 1, 0], [1] * 5000],
)
def test_packed_integers_come_back(values):
    words, begins = simple8b.encode(np.array(values, dtype=np.uint64))
    assert simple8b.decode(words, begins, len(values)).tolist() == values


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tokenizer_path):
    from tokenizers import Tokenizer

    path = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer_path, shards=4)
    found = by_id(token_files.read_token_files(spark, path, with_ids=True))
    plain, start = Tokenizer.from_file(tokenizer_path), 0
    for doc_id, text in sorted(texts_by_id(docs).items()):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        row = found[doc_id]
        assert row.ids == ids and row.start == start and row.n_tokens == len(ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("common_runs", [1, repeated_passages.COMMON_RUNS])
def test_repeated_passages_are_cut(docs, common_runs):
    words = {i: WORD.findall(t or "") for i, t in texts_by_id(docs).items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    found = by_id(repeated_passages.remove_repeated_passages(docs, common_runs))
    removed = 0
    for i, w in words.items():
        gone = {p for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for p in range(k, k + 50)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(w), len(gone), kept)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        removed += len(gone)
    assert removed > 6000


def test_a_task_knows_copies_of_what_it_packed():
    met = repeated_passages._Earliest()
    # the first one, its own repeat, a later copy, an earlier document, and what was a copy before
    assert [met.is_copy(7, i) for i in (5, 5, 9, 3, 5)] == [False, False, True, False, True]


def test_benchmark_passages_are_found_with_their_place(spark, docs):
    source = texts_by_id(docs)[1]
    items = [("q1", source[200:400]), ("q2", "ONE"), ("q3", None), ("q4", "?!"), (None, "again and again again and")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(decontaminate.find_passages(docs, benchmark))
    assert found[1].item_ids == ["q1"] and len(found[1].hit_words) > 20
    place = found[1].spans[0]
    assert source[place.start : place.end].lower() in source[190:410].lower()
    assert found[5].item_ids == ["q2"] and found[5].spans[0] == (0, 3)
    assert found[2].n_words == 0 and found[2].hit_words == []


def test_quality_measures(docs):
    found = by_id(host_rules.judge_documents(docs))
    for i, text in texts_by_id(docs).items():
        w = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = list(zip(w, w[1:], w[2:]))
        counts = Counter(runs)
        repeated = len({p for k, r in enumerate(runs) if counts[r] > 1 for p in range(k, k + 3)})
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), repeated)
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(w) < 50 or 100 * repeated > 50 * len(w))
        assert not (row.kept and row.base_failed)


def test_mix_meets_targets_and_repeats_itself(spark):
    sizes = [(i, "abc"[i % 3] if i % 7 else None, 1 + i * 37 % 90) for i in range(3000)]
    rows = spark.createDataFrame(sizes, "id long, source string, size long").withColumn("payload", F.col("id"))
    found = mixing.sample_copies(rows).collect()
    assert sorted(found) == sorted(mixing.sample_copies(rows.repartition(5)).collect())
    source = {i: s for i, s, _ in sizes}
    taken, totals, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3
        taken[source[r.payload]] += r.copies * r["size"]
        totals[source[r.payload]] += r["size"]
        targets[source[r.payload]] = r.target
    assert sum(targets.values()) == pytest.approx(sum(totals.values()))
    for s, target in targets.items():
        assert target <= 3 * totals[s] + 1e-6 and taken[s] == pytest.approx(target, rel=0.01)


def test_near_copies_share_a_class(docs):
    texts = texts_by_id(docs)
    shingles = {}
    for i, text in texts.items():
        w = WORD.findall(text or "")
        shingles[i] = Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            shared = sum((shingles[a] & shingles[b]).values())
            if a < b and shared and shared / sum((shingles[a] | shingles[b]).values()) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert {i: r.class_id for i, r in by_id(near_duplicates.near_duplicate_classes(docs)).items()} == root


@pytest.mark.parametrize("block_bytes, largest", [(near_duplicates.BLOCK_BYTES, 1000), (20_000, 100)])
def test_edited_copies_meet_through_an_original_with_a_middle_id(spark, monkeypatch, block_bytes, largest):
    """Copies are like their original but not like each other; the texts are made up for the test."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    rows, groups = [], {0: 20, 10_000: largest}
    for first, n_copies in groups.items():
        original = [f"w{first}x{k}" for k in range(200)]
        for i in range(n_copies + 1):
            words = list(original)
            for k in np.random.default_rng(first + i).choice(200, 3, replace=False) if i != n_copies // 2 else ():
                words[k] = f"edit{i}x{k}"
            rows.append((first + i, " ".join(words)))
    found = by_id(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert Counter(r.class_id for r in found.values()) == {first: n + 1 for first, n in groups.items()}


def test_context_tree_probabilities_add_up(docs):
    scorer = context_tree.TreeScorer(context_tree.node_estimates(context_tree.learn_tree(docs)).toArrow())
    for context in (b"the t", b"\n\n\n\n\n", b"\xff\x00zz9"):
        codes = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], dtype=np.uint64)
        assert (10.0 ** scorer.log10(codes)).sum() == pytest.approx(1, abs=1e-4)


def test_scores_rest_on_every_node_of_the_tree(docs):
    nodes = {(r.depth, r.node): r for r in context_tree.node_estimates(context_tree.learn_tree(docs)).collect()}

    def log10(context, byte):
        total = 0.0
        for i in range(8):
            left, mixed, last = 1.0, 0.0, 0.5
            for depth in range(6):
                suffix = int.from_bytes(context[5 - depth :])
                node = nodes.get((depth, suffix << 8 | 1 << i | byte >> 8 - i))
                if node is None:
                    break
                last = node.one
                mixed, left = mixed + left * node.own_weight * last, left * (1 - node.own_weight)
            mixed += left * last
            total += np.log10(mixed if byte >> 7 - i & 1 else 1 - mixed)
        return total

    found = by_id(context_tree.score_texts(docs))
    for i, text in texts_by_id(docs).items():
        if len(text or "") < 3000:
            modelled = b"\n" * 5 + context_tree.tokens_as_bytes((text or "").encode())
            plain = sum(log10(modelled[k - 5 : k], modelled[k]) for k in range(5, len(modelled)))
            assert found[i].score == pytest.approx(plain, rel=1e-6)


def test_baseline_scores(docs):
    texts = {i: WORD.findall((t or "").lower()) + [None] for i, t in texts_by_id(docs).items()}
    counts = Counter(w for i, ws in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    found = by_id(context_tree.score_texts(docs))
    for i, ws in texts.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
        assert found[i].score < 0


def test_token_totals_follow_changes_once(spark):
    schema = "source string, lang string, tokenizer string, change string, n_tokens long, old_n_tokens long"
    batch = lambda *rows: spark.createDataFrame([("a", None, "v1", *r) for r in rows], schema)
    totals = token_totals.TokenTotals(spark, new_run_dir(spark, "test-totals"))
    assert totals.read().count() == 0
    assert totals.commit("1", batch(("insert", 10, None), ("insert", 5, None)))
    second = batch(("revise", 7, 10), ("delete", 5, None), ("insert", None, None))
    assert totals.commit("2", second) and not totals.commit("2", second)
    assert [tuple(r) for r in totals.read().collect()] == [("a", None, "v1", 2, 7)]
    with pytest.raises(Exception, match="unknown change"):
        totals.commit("3", batch(("update", 1, 1)))


def test_empty_tables_give_empty_results(spark, no_docs, tokenizer_path):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    path = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(no_docs, path, tokenizer_path)
    for found in (
        token_files.read_token_files(spark, path),
        repeated_passages.remove_repeated_passages(no_docs),
        decontaminate.find_passages(no_docs, benchmark),
        host_rules.judge_documents(no_docs),
        mixing.mix_documents(no_docs),
        near_duplicates.near_duplicate_classes(no_docs),
        context_tree.score_texts(no_docs),
    ):
        assert found.count() == 0


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} <= set(texts_by_id(docs))


def test_positions_are_found_with_and_without_shared_slots():
    for size in (1, 2, 3, 1000, 50_000):
        values = np.unique(np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64))
        wanted = np.random.default_rng(0).permutation(np.repeat(np.arange(len(values)), 2))
        assert (context_tree.Positions(values).find(values[wanted]) == wanted).all()
