"""Tell the language of a text by its nearest centroid.

Texts become vectors of letter n-gram frequencies (two and three bytes of UTF-8, lower case), weighted
by how rare each n-gram is among all training texts and scaled to length one. A language is several
centroids, found by clustering a bounded sample of its texts, because prose, lists and headlines of one
language look different. A text goes to the centroid with the largest cosine; where that cosine is
below what the centroid's own texts reach, the text is flagged as not like anything learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import LOWER, slices, texts_of
from strata.sources.io import new_run_dir, write_and_read

FEATURES = 8192
CLUSTERS = 4
#: Texts per language that are clustered. Document frequencies cover all training texts.
SAMPLE_PER_LANGUAGE = 1000

#: Texts per array of counts, which has a row of ``FEATURES`` cells for each, however short.
_ROWS = 200
#: Letters of ASCII and every byte of other characters; the rest separates words.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in LOWER)


def ngram_counts(texts: list[bytes | None]) -> np.ndarray:
    """One row of hashed n-gram counts per text."""
    plain = [b" " + b" ".join((t or b"").translate(_PLAIN).split()) + b" " for t in texts]
    joined = np.frombuffer(b"".join(plain) + b" ", dtype=np.uint8)
    # capital letters of Latin-1, written as 0xC3 and 0x80 to 0x9E, become small ones
    after = np.concatenate(([False], joined[:-1] == 0xC3)) & (joined >= 0x80) & (joined <= 0x9E)
    code = (joined + after.astype(np.uint8) * np.uint8(0x20)).astype(np.uint32)
    lengths = np.fromiter(map(len, plain), dtype=np.int64, count=len(plain))
    row = np.repeat(np.arange(len(texts)) * FEATURES, lengths)
    pairs = code[:-1] << 8 | code[1:]
    triples = pairs[:-1] << 8 | code[2:]
    spread = lambda x: (x * np.uint32(2654435761) >> np.uint32(32 - 13)).astype(np.int64)
    n = len(row)
    inside = np.concatenate((row[1:] == row[:-1], [False]))  # an n-gram never spans two texts
    places = np.concatenate(((row + spread(pairs[:n]))[inside], (row[:-1] + spread(triples[: n - 1]))[inside[:-1] & np.append(inside[1:-1], False)]))
    return np.bincount(places, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)


def vectors(texts: list[bytes | None], rarity: np.ndarray) -> np.ndarray:
    """Damped frequencies times rarity, scaled to length one (zero for a text without letters)."""
    weighted = np.log1p(ngram_counts(texts)).astype(np.float32) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        texts = texts_of(batch)
        for a, b in slices(texts, rows=_ROWS):
            held += (ngram_counts(texts[a:b]) > 0).sum(axis=0)
            n += b - a
    if n:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate(([n], held)))], ["feature", "n"]
        )


def _cluster(rarity: np.ndarray):
    def centroids(sample: pd.DataFrame) -> pd.DataFrame:
        """Spherical k-means from evenly spread texts; a sample's order is fixed by its ids."""
        sample = sample.sort_values(["order", "text"])
        texts = [t.encode() for t in sample["text"]]
        x = np.concatenate([vectors(texts[a:b], rarity) for a, b in slices(texts, rows=_ROWS)])
        centres = x[np.linspace(0, len(x) - 1, min(CLUSTERS, len(x))).astype(int)]
        for _ in range(10):
            nearest = np.argmax(x @ centres.T, axis=1)
            sums = np.stack([x[nearest == k].sum(axis=0) if np.any(nearest == k) else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        cosine = x @ centres.T
        nearest = np.argmax(cosine, axis=1)
        reach = [np.quantile(own, 0.01) / 2 if len(own := cosine[nearest == k, k]) else 1.0 for k in range(len(centres))]
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "reach": reach, "centre": list(centres.astype(np.float32))})

    return centroids


def _sample(texts: DataFrame) -> DataFrame:
    """The texts of each language that come first by ``order``, a hash of each row.

    They are chosen by their hashes alone, so only chosen texts ever leave the task that reads them.
    """
    first = Window.partitionBy("lang").orderBy("order")
    ranked = texts.select("lang", "order").withColumn("rank", F.row_number().over(first))
    chosen = ranked.where(F.col("rank") <= SAMPLE_PER_LANGUAGE).select("lang", "order").distinct()
    # stored first: then Spark knows how small it is before it plans the join
    chosen = write_and_read(chosen, new_run_dir(texts.sparkSession, "sampled-texts"))
    return texts.join(chosen, ["lang", "order"]).dropDuplicates(["lang", "order"]).select("lang", "text", "order")


def learn_languages(texts: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Learn from ``texts`` (``doc_id``, ``text``, ``lang``): rarity, and per centroid language, centre, reach.

    Rows without text or language teach nothing. The model's size depends on the number of languages only.
    """
    texts = texts.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    found = texts.select("text").mapInArrow(_document_frequencies, "feature long, n long")
    counts = {r.feature: r.n for r in found.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(-1, 0)
    rarity = np.array([np.log((1 + total) / (1 + counts.get(i, 0))) + 0.1 for i in range(FEATURES)], dtype=np.float32)
    sample = _sample(texts.where(F.col("text").rlike("\\p{L}")).withColumn("order", F.xxhash64("doc_id", "text")))
    rows = sample.groupBy("lang").applyInPandas(_cluster(rarity), "lang string, reach double, centre array<float>").collect()
    rows.sort(key=lambda r: (r.lang, r.reach))
    centres = np.array([r.centre for r in rows], dtype=np.float32).reshape(len(rows), FEATURES)
    return rarity, [r.lang for r in rows], centres, np.array([r.reach for r in rows])


def identify(docs: DataFrame, model: tuple[np.ndarray, list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """The nearest language of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``accepted`` (whether the text
    lies within the centroid's reach). A text without letters, or any text when nothing was learned, is
    ``und`` with score 0. Whole texts count; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, names, centres, reach = shared.value
        for batch in batches:
            texts = texts_of(batch)
            languages, scores, accepted = [], [], []
            for a, b in slices(texts, rows=_ROWS):
                cosine = vectors(texts[a:b], rarity) @ centres.T if names else np.zeros((b - a, 1))
                best = np.argmax(cosine, axis=1)
                for text, k, score in zip(texts[a:b], best, np.clip(cosine.max(axis=1), 0, 1)):
                    known = bool(names and text) and any(map(str.isalpha, text.decode()))
                    languages.append(names[k] if known else "und")
                    scores.append(float(score) if known else 0.0)
                    accepted.append(known and bool(score >= reach[k]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean"
    )
