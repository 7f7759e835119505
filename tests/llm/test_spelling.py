"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    found, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        found[word] = n, len(near)
    for word, (n, n_near) in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = forms[word], root, n, n_near, counts.get(forms[word])
    return found


@pytest.mark.parametrize("seed", range(4))
def test_equals_comparing_all_words(spark, seed):
    # made-up words over few letters, so that many are one edit apart, with runs of equal letters
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé𝄞"[: 2 + seed % 3], k=draw.randint(1, 7))) for _ in range(250)}
    counts = {w: draw.choice([3, 3, 4, 6, 7, 12, 13, 50, 200]) for w in words}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x")], "word string, n long, form string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(table).collect()}
    assert found == expected(counts)


def test_long_ways_to_the_usual_form(spark):
    chain = [("a" * i, 2**i) for i in range(1, 30)]
    found = spelling.group_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.root for r in found} == {"a" * 29}


def test_words_of_odd_texts(docs, no_docs):
    texts = [r.text or "" for r in docs.collect()]
    caps = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(caps) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    wanted = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    runs = lambda rows: rows.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert {r.word: r.n for r in spelling.count_words(runs(docs)).collect()} == wanted
    assert spelling.group_variants(spelling.count_words(runs(no_docs))).count() == 0


def test_only_plain_capitals_are_lowered(spark):
    row = spark.createDataFrame([("ÀBC-Éd x2Y",)], "text string").select(spelling.letter_runs(F.col("text")).alias("runs")).first()
    assert row.runs == ["Àbc", "Éd", "x", "y"]
