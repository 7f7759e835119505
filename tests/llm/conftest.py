"""Small made-up documents with the oddities that corpora hold."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, kept boolean, size int"
SYLLABLES = "an er in ou th st re ing ly tion ea of he sh wh ble".split()


def prose(seed: int, n_words: int) -> str:
    """Invented words in sentences and lines."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n_words)]
    return "".join(w + (".\n" if draw.random() < 0.08 else " ") for w in words)


@pytest.fixture(scope="session")
def docs(spark):
    """Copies, edited copies, shared passages, empty and NULL fields, one long text, clashing columns."""
    long_text, passage = prose(1, 6000), prose(2, 70)
    texts = [long_text, prose(3, 200), None, "", " \t\n", "one", "a b\x0bc\r\n", long_text, "tab\tnbsp\xa0é ñ…<|x|>"]
    base = prose(4, 300).split()
    texts += [" ".join(base[:i] + ["edited"] + base[i + 1 :]) for i in range(0, 300, 30)]
    texts += [prose(10 + i, 60) + passage + prose(40 + i, 60) for i in range(4)]
    texts += ["again and again " * 40, "x " * 49, "### $$$ &&& " * 30]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
