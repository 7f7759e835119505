"""Packing into sequences against plain tokenization and exhaustive search."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import bin_completion, packing


def fewest_by_trying_all(sizes: list[int], capacity: int) -> int:
    best, sizes = len(sizes), sorted(sizes, reverse=True)

    def place(i: int, filled: list[int]) -> None:
        nonlocal best
        if len(filled) >= best:
            return
        if i == len(sizes):
            best = len(filled)
            return
        for k, level in enumerate(filled):
            if level + sizes[i] <= capacity and level not in filled[:k]:
                place(i + 1, [*filled[:k], level + sizes[i], *filled[k + 1 :]])
        place(i + 1, [*filled, sizes[i]])

    place(0, [])
    return best


def test_no_packing_needs_fewer_bins():
    best_fit_misses = 0
    for seed in range(800):
        draw = random.Random(seed)
        capacity = draw.choice([10, 20, 37, 100])
        top = int(capacity * draw.choice([0.5, 0.7, 1]))
        sizes = [draw.randint(capacity // 8, top) for _ in range(draw.randint(0, 11))]
        counts = np.bincount(np.array(sizes, dtype=np.int64), minlength=capacity + 1)
        packed = bin_completion.pack_sizes(counts)
        assert all(n > 0 and sum(s * k for s, k in filling) <= capacity for filling, n in packed)
        found = [s for filling, n in packed for s, k in filling for _ in range(n * k)]
        assert sorted(found) == sorted(sizes)
        best = fewest_by_trying_all(sizes, capacity)
        assert sum(n for _, n in packed) == best >= bin_completion.fewest_bins(counts)
        best_fit_misses += sum(n for _, n in bin_completion.best_fit(counts)) > best
    assert best_fit_misses > 3  # so the search earned its keep


def test_many_items_cost_no_more_than_few():
    counts = np.zeros(2049, dtype=np.int64)
    counts[[1, 500, 1548, 2048]] = 10**12, 10**10, 10**10, 7
    packed = bin_completion.pack_sizes(counts)
    assert sum(n for _, n in packed) == bin_completion.fewest_bins(counts) and len(packed) < 20


@pytest.mark.parametrize("length", [64, 2048])
def test_sequences_hold_all_documents(docs, length):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = docs.unionByName(docs.where("doc_id = 1").selectExpr("NULL AS doc_id", *docs.columns[1:]))
    packed = packing.pack_pieces(packing.cut_documents(rows, path, length, with_ids=True), length)
    sequences = {r.sequence_id: r for r in packing.join_sequences(packed).collect()}
    assert all(len(r.ids) <= length for r in sequences.values())
    pieces = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: r.piece):
        assert sequences[r.sequence_id].ids[r.offset : r.offset + r.length] == r.ids
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        assert r.start == sum(len(p) for p in pieces[r.doc_id]) and r.piece == len(pieces[r.doc_id])
        assert r.length == length or r.piece == 0
        pieces[r.doc_id].append(r.ids)
    for row in rows.collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert [i for piece in pieces[row.doc_id] for i in piece] == ids
    filled = sum(len(r.ids) for r in sequences.values())
    assert filled == sum(len(p) for of_doc in pieces.values() for p in of_doc)


def test_nothing_to_pack(no_docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack_pieces(packing.cut_documents(no_docs, path)).count() == 0
