"""Exact removal of long passages that an earlier document already holds.

A window is 50 consecutive words. Within each window the smallest hash of any 8 consecutive words
is its *minimiser*; consecutive windows that share a minimiser make one run. Equal windows have
equal minimisers, so runs can be dealt to buckets by minimiser and compared there:

1. every document lists its minimisers (a few bytes per run); those seen in one document only
   are dropped, which spares most of the text any further move;
2. the remaining runs travel as one packed string of words each to their bucket. A task remembers
   the runs it has packed: a later document's copy of one is known to be repeated and travels as
   a word range without text, so a passage in many documents reaches its bucket once per task;
3. in the bucket, sorting brings equal strings and then equal windows together, and each window
   learns the smallest ``doc_id`` it starts in. Sorts spill to disk, so a bucket may be large;
4. the covered word ranges go back to their documents.

Where a common phrase stands in ever new surroundings, its minimiser has as many different runs as
documents. The windows of such a minimiser are dealt out one by one, as hashes, so no task gets
them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import hash_words, run_hashes, slices, texts_of
from strata.sources.io import new_run_dir, write_and_read

WINDOW = 50
MINIMISER_WORDS = 8
#: Runs of one minimiser above which its windows are dealt out one by one.
COMMON_RUNS = 10_000
#: Runs and windows a task remembers; it starts afresh when it has met as many.
REMEMBERED = 200_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have, out = 1, values
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def window_runs(
    hashes: np.ndarray, offsets: np.ndarray, window: int = WINDOW, span: int = MINIMISER_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: text number, first word, windows in the run, minimiser.

    ``hashes`` and ``offsets`` are the words of the texts as :func:`hash_words` gives them.
    """
    n = len(hashes)
    if n < window:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    starts = np.arange(n - span + 1)
    lowest = _sliding_min(run_hashes(hashes, starts, starts + span), window - span + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = owner[: n - window + 1] == owner[window - 1 :]  # windows never cross documents
    begins = whole.copy()
    begins[1:] &= (lowest[1:] != lowest[:-1]) | (owner[1 : n - window + 1] != owner[: n - window])
    first = np.flatnonzero(begins)
    so_far = np.concatenate(([0], np.cumsum(whole)))
    lengths = so_far[np.append(first[1:], len(whole))] - so_far[first]
    return owner[first], first - offsets[owner[first]], lengths, lowest[first]


def _list_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc_id").to_numpy(zero_copy_only=False), texts_of(batch)
        for a, b in slices(texts):
            owner, _, _, lowest = window_runs(*hash_words(texts[a:b]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[a:b][owner], pa.int64()), pa.array(lowest.view(np.int64))],
                ["doc_id", "minimiser"],
            )


class _Earliest:
    """The smallest document each hash was met in so far, for a bounded number of hashes."""

    def __init__(self) -> None:
        self.seen: dict[int, int] = {}

    def is_copy(self, value: int, doc_id: int) -> bool:
        """True if an earlier document is known to have ``value``."""
        known = self.seen.get(value)
        if known is None and len(self.seen) >= REMEMBERED:
            self.seen.clear()
        if known is None or doc_id < known:
            self.seen[value] = doc_id
        return known is not None and known < doc_id


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    earliest = _Earliest()
    for batch in batches:
        batch = batch.filter(batch.column("minimisers").is_valid())
        ids, texts = batch.column("doc_id").to_pylist(), texts_of(batch)
        wanted, common = batch.column("minimisers").to_pylist(), batch.column("common").to_pylist()
        for a, b in slices(texts):
            hashes, offsets = hash_words(texts[a:b])
            owner, first, lengths, lowest = window_runs(hashes, offsets)
            begin, lowest = offsets[owner] + first, lowest.view(np.int64)
            contents = run_hashes(hashes, begin, begin + lengths + WINDOW - 1).view(np.int64)
            edges = np.searchsorted(owner, np.arange(b - a + 1))
            rows = []
            for i in range(b - a):
                doc_id, words, spread = ids[a + i], texts[a + i].split(), set(common[a + i])
                own = np.arange(edges[i], edges[i + 1])
                for r in own[np.isin(lowest[own], np.array(wanted[a + i], dtype=np.int64))].tolist():
                    at, n, minimiser = int(first[r]), int(lengths[r]), int(lowest[r])
                    if earliest.is_copy(int(contents[r]), doc_id):
                        rows.append((doc_id, at, n + WINDOW - 1, doc_id, True, None))
                    elif minimiser in spread:
                        starts = np.arange(begin[r], begin[r] + n)
                        for k, value in enumerate(run_hashes(hashes, starts, starts + WINDOW).view(np.int64).tolist()):
                            rows.append((doc_id, at + k, WINDOW, value, earliest.is_copy(value, doc_id), None))
                    else:
                        rows.append((doc_id, at, n + WINDOW - 1, minimiser, False, b" ".join(words[at : at + n + WINDOW - 1])))
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns[:4]]
                    + [pa.array(columns[4], pa.bool_()), pa.array(columns[5], pa.binary()).cast(pa.string())],
                    ["doc_id", "first_word", "length", "bucket", "known_copy", "packed"],
                )


def repeated_ranges(docs: DataFrame, common_runs: int = COMMON_RUNS) -> DataFrame:
    """Word ranges of each document that an earlier document (smaller ``doc_id``) also holds.

    Returns ``doc_id`` and ``ranges``, an array of (first word, end) that may overlap, for the
    documents that have any. ``common_runs`` decides how work is dealt to tasks, never the result.
    """
    spark = docs.sparkSession
    listed = docs.where("doc_id is not null and text is not null").mapInArrow(
        _list_minimisers, "doc_id long, minimiser long"
    )
    listed = write_and_read(listed, new_run_dir(spark, "minimisers"))
    shared = (
        listed.groupBy("minimiser")
        .agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"), F.count(F.lit(1)).alias("runs"))
        .where("lowest < highest")
        .select("minimiser", F.when(F.col("runs") > common_runs, F.col("minimiser")).alias("common"))
    )
    wanted = listed.join(shared, "minimiser").groupBy("doc_id").agg(
        F.collect_set("minimiser").alias("minimisers"), F.collect_set("common").alias("common")
    )
    # A left join like the one that cuts the ranges out: both read the same shuffle of the texts.
    runs = docs.join(wanted, "doc_id", "left").mapInArrow(
        _pack_runs, "doc_id long, first_word long, length long, bucket long, known_copy boolean, packed string"
    )
    runs = runs.repartition("bucket")  # one shuffle serves both comparisons below
    # Equal strings first: only the earliest document's copy needs its windows looked at. A window that
    # travels alone has a bucket of its own and no string, so this settles it as well.
    same = Window.partitionBy("bucket", "string_hash")
    runs = runs.withColumn("string_hash", F.xxhash64("packed")).withColumn("earliest", F.min("doc_id").over(same))
    copied = F.col("known_copy") | (F.col("doc_id") > F.col("earliest"))
    runs = runs.withColumn("copied", copied).where("copied or packed is not null")
    digests = F.transform(
        F.array(F.split("packed", " ")),
        lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(F.slice(w, i + 1, WINDOW))),
    )[0]
    windows = runs.select(
        "bucket", "doc_id", "first_word", "copied",
        F.when(F.col("copied"), F.col("length")).otherwise(WINDOW).alias("length"),
        F.posexplode(F.when(F.col("copied"), F.array(F.lit(None).cast("long"))).otherwise(digests)).alias("at", "window_hash"),
    )
    alike = Window.partitionBy("bucket", "window_hash")
    begin = F.col("first_word") + F.col("at")
    return (
        windows.withColumn("seen_in", F.min("doc_id").over(alike))
        .where("copied or seen_in < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(begin.alias("first"), (begin + F.col("length")).alias("end"))).alias("ranges"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, digests, kept_texts = [], [], [], []
        for text, ranges in zip(texts_of(batch), batch.column("ranges").to_pylist()):
            words = (text or b"").split()
            n_words.append(len(words))
            if ranges:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, [r["first"] for r in ranges], 1)
                np.add.at(change, [r["end"] for r in ranges], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept_texts.append(b" ".join(words))
            digests.append(hashlib.sha256(kept_texts[-1]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                pa.array(digests, pa.string()), pa.array(kept_texts, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, common_runs: int = COMMON_RUNS) -> DataFrame:
    """Drop every word covered by a 50-word window that also starts in an earlier document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by one space)
    and its ``kept_sha256``. Windows are judged on the input, not on what is left. NULL and empty
    texts have no words. Rows that share a ``doc_id`` count as one document and lose the same
    ranges; a row without one is kept whole and does not count as an earlier document.
    ``common_runs`` is that of :func:`repeated_ranges`.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.join(repeated_ranges(docs, common_runs), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
