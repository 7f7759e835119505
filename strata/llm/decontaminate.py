"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to words of letters and digits in lower case (A to Z only; other characters
outside ASCII count as letters). Every run of 13 consecutive words of a benchmark item is a
pattern, or the whole item where it is shorter. The automaton reads words, not characters, so a
document is scanned once whatever the number of patterns, and word positions map straight back
to the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import texts_of
from strata.sources.io import new_run_dir, write_and_read

WINDOW = 13
#: Benchmark text per automaton. A larger benchmark is scanned for in several blocks of items.
BLOCK_BYTES = 8_000_000

_WORD = re.compile(rb"[^ ]+")
_NORMAL = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isdigit() or 0x61 <= c <= 0x7A else 0x20
    for c in range(256)
)
_FOUND = [
    T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.IntegerType())),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
]
_PLACE = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_SPANS = T.StructField("spans", T.ArrayType(_PLACE))
_automata: dict[str, PassageFinder] = {}


def normal_words(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return (text or b"").translate(_NORMAL).split()


class PassageFinder:
    """An automaton over the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        import ahocorasick

        self._number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = normal_words(None if text is None else text.encode())
            numbers = [self._number.setdefault(w, len(self._number) + 1) for w in words]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                held = owners.setdefault(tuple(numbers[i : i + window]), set())
                if item_id is not None:
                    held.add(item_id)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, ids in owners.items():
            self._automaton.add_word(pattern, (len(pattern), ids))
        self._automaton.make_automaton()
        self._shortest = min(map(len, owners), default=0)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Positions of all words inside a passage, and the items the passages belong to."""
        if not self._shortest or len(words) < self._shortest:
            return np.zeros(0, dtype=np.int32), set()
        number = self._number
        covered, ids = set(), set()
        for last, (length, owner) in self._automaton.iter(tuple([number.get(w, 0) for w in words])):
            covered.update(range(last - length + 1, last + 1))
            ids |= owner
        return np.array(sorted(covered), dtype=np.int32), ids


def _spans(text: bytes, hits: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that the hit words stretch over."""
    cuts = np.flatnonzero(np.diff(hits) > 1)
    firsts, lasts = hits[np.r_[0, cuts + 1]], hits[np.r_[cuts, len(hits) - 1]]
    places = [m.span() for m in _WORD.finditer(text.translate(_NORMAL))]
    at = lambda i: len(text[:i].decode())
    return [{"start": at(places[a][0]), "end": at(places[b][1])} for a, b in zip(firsts, lasts)]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, with_rows: bool = False) -> DataFrame:
    """Scan every document (``doc_id``, ``text``) for passages of ``benchmark`` (``item_id``, ``text``).

    Returns one row per row of ``docs``, whether or not it shares its id with others: ``doc_id``,
    ``n_words``, ``hit_words`` (positions of words inside any occurring window), ``item_ids`` (sorted
    as strings) and ``spans`` (character ranges in the original text). NULL and empty texts have no
    words and match nothing; a benchmark item without an id still marks words. Other columns are
    ignored, or returned in ``row`` with all the rest if ``with_rows`` is set.

    One automaton holds ``BLOCK_BYTES`` of benchmark. A larger one is dealt to several automata, whose
    findings are put together row by row, with the same result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    kept = ["doc_id", *(["row"] if with_rows else [])]
    row = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if with_rows else []
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"), *row)

    def scan(texts: DataFrame, part: DataFrame, columns: list[str], with_spans: bool) -> DataFrame:
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in part.collect()])  # one block
        fields = [*[texts.schema[c] for c in columns], *_FOUND, *([_SPANS] if with_spans else [])]
        return texts.mapInArrow(_scanner(shared, window, columns, with_spans), T.StructType(fields))

    if blocks == 1:
        return scan(rows, items, kept, True)
    rows = write_and_read(rows.withColumn("number", F.monotonically_increasing_id()), new_run_dir(spark, "numbered-texts"))
    block_of = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = [scan(rows.select("number", "text"), items.where(block_of == k), ["number"], False) for k in range(blocks)]
    together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    merged = reduce(DataFrame.unionByName, found).groupBy("number").agg(
        F.max("n_words").alias("n_words"), together("hit_words"), together("item_ids")
    )
    rows = rows.join(merged, "number")
    columns = [*kept, *[f.name for f in _FOUND]]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.array(h, dtype=np.int32) for h in batch.column("hit_words").to_pylist()]
            yield _with_spans(batch.select(columns), texts_of(batch), hits)

    return rows.mapInArrow(place, T.StructType([*[rows.schema[c] for c in columns], _SPANS]))


def _with_spans(batch: pa.RecordBatch, texts: list[bytes | None], hits: list[np.ndarray]) -> pa.RecordBatch:
    spans = [_spans(text, found) if len(found) else [] for text, found in zip(texts, hits)]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "spans"])


def _scanner(shared, window: int, kept: list[str], with_spans: bool):
    key = uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _automata:
            _automata.clear()
            _automata[key] = PassageFinder(shared.value, window)
        finder = _automata[key]
        for batch in batches:
            texts = texts_of(batch)
            n_words, hit_words, item_ids = [], [], []
            for text in texts:
                words = normal_words(text)
                hits, ids = finder.find(words)
                n_words.append(len(words))
                hit_words.append(hits)
                item_ids.append(sorted(ids))
            found = pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in kept], pa.array(n_words, pa.int64()),
                    pa.array(hit_words, pa.list_(pa.int32())), pa.array(item_ids, pa.list_(pa.string())),
                ],
                [*kept, *[f.name for f in _FOUND]],
            )
            yield _with_spans(found, texts, hit_words) if with_spans else found

    return scan


def is_contaminated(n_hit, n_words):
    """True when passages cover at least a twentieth of a document's words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
