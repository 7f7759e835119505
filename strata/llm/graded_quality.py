"""Grade texts with ordinal regression over hashed words.

Raters give ordered grades. One weight per hashed word adds up to a text's score, and ordered
thresholds on that score separate the grades (a cumulative logit), so all grades share what is
learned about words. A text gets its expected grade and the probability of reaching a wanted grade.

Words are runs of one kind of character (letters, digits, other) in lower case, so marks glued to
words are features of their own; the first letters of a word are a second feature, which related
words share. Frequencies are taken per word of text, which makes long and short texts
comparable and lets a few very telling words count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import LOWER, hash_runs, mix, slices, texts_of
from strata.sources.io import new_run_dir, write_and_read

FEATURE_BITS = 18
#: Rated texts the model is fitted to, the first by a hash of their ids.
SAMPLE = 10_000
#: Rated texts a feature must occur in; rarer ones would only be learned by heart.
MIN_TEXTS = 20
PENALTY = 1e-3
#: Brings frequencies to a range in which the fit converges.
SCALE = 16.0
#: White space, letters (and all beyond ASCII), digits, other marks.
_KINDS = np.array(
    [0 if c in (9, 10, 11, 12, 13, 32) else 1 if c >= 0x80 or chr(c).isalpha() else 2 if chr(c).isdigit() else 3
     for c in range(256)], dtype=np.uint8,
)
_STEM_BYTES = 6


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows: text number, feature and value, one entry per distinct feature of a text."""
    texts = [t and t.translate(LOWER) for t in texts]
    words, offsets = hash_runs(texts, _KINDS)
    stems, _ = hash_runs(texts, _KINDS, _STEM_BYTES)
    lengths = np.diff(offsets)
    owner = np.tile(np.repeat(np.arange(len(texts)), lengths), 2)
    hashes = np.concatenate((words, mix(stems)))
    keys = owner << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    owner = keys >> FEATURE_BITS
    return owner, keys & (1 << FEATURE_BITS) - 1, SCALE * np.sqrt(counts / lengths[owner])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(grades: int):
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        """Full-batch Adam on the likelihood of the grades, with a small penalty on weights."""
        sample = sample.sort_values(["order", "text", "grade"])
        texts, grade = [t.encode() for t in sample["text"]], sample["grade"].to_numpy()
        parts = [(a, features(texts[a:b])) for a, b in slices(texts)]
        row = np.concatenate([a + p[0] for a, p in parts])
        column = np.concatenate([p[1] for _, p in parts])
        value = np.concatenate([p[2] for _, p in parts])
        size = 1 << FEATURE_BITS
        common = np.bincount(column, minlength=size)[column] >= MIN_TEXTS
        row, column, value = row[common], column[common], value[common]
        reached = np.array([(grade >= k).mean() for k in range(1, grades)]).clip(1e-3, 1 - 1e-3)
        # thresholds start where the shares of grades put them and stay in order by adding steps
        start = -np.log(reached / (1 - reached))
        parameters = np.concatenate((np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-2))))
        first, second = np.zeros_like(parameters), np.zeros_like(parameters)
        for step in range(1, 201):
            weights, cuts = parameters[:size], parameters[size:]
            thresholds = np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))
            score = np.bincount(row, weights[column] * value, len(texts))
            above = np.concatenate((np.ones((1, len(texts))), _sigmoid(score - thresholds[:, None]), np.zeros((1, len(texts)))))
            slope = above * (1 - above)
            at = np.arange(len(texts))
            likely = np.maximum(above[grade, at] - above[grade + 1, at], 1e-9)
            by_score = (slope[grade, at] - slope[grade + 1, at]) / likely
            by_threshold = np.array(
                [((grade + 1 == k) * slope[k] - (grade == k) * slope[k]) @ (1 / likely) for k in range(1, grades)]
            )
            by_cut = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate(([1.0], np.exp(cuts[1:])))
            gradient = np.concatenate((np.bincount(column, by_score[row] * value, size), by_cut)) / len(texts)
            gradient[:size] -= PENALTY * weights
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            parameters += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        cuts = parameters[size:]
        thresholds = np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))
        return pd.DataFrame({"weights": [parameters[:size].astype(np.float32)], "thresholds": [thresholds]})

    return fit


def learn_grades(docs: DataFrame, ratings: DataFrame, grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit word weights and thresholds to texts (``doc_id``, ``text``) with ``ratings`` (``doc_id``, ``grade``).

    Grades go from 0 to ``grades - 1``. Ratings without a grade or a text teach nothing; with none
    left, every grade is equally far away. The sample is chosen from the ratings alone, so only its
    own texts leave the tasks that read them.
    """
    rated = ratings.select("doc_id", "grade").where("doc_id is not null and grade is not null")
    rated = rated.withColumn("order", F.xxhash64("doc_id"))
    # hashes are spread evenly: this share of them holds the first ones, and few others are sorted
    share = min(1.0, 2 * SAMPLE / max(1, rated.count()))
    early = rated.where(F.col("order") <= int(-(2**63) + share * (2**64 - 2**12)))
    chosen = early.orderBy("order", "doc_id", "grade").limit(SAMPLE)
    # stored first: then Spark knows how small it is before it plans the join
    chosen = write_and_read(chosen, new_run_dir(docs.sparkSession, "sampled-ratings"))
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    sample = texts.groupBy("doc_id", "grade", "order").agg(F.min("text").alias("text"))
    found = sample.groupBy().applyInPandas(_fit(grades), "weights array<float>, thresholds array<double>").first()
    if found is None:
        return np.zeros(1 << FEATURE_BITS, dtype=np.float32), np.zeros(grades - 1)
    return np.array(found.weights, dtype=np.float32), np.array(found.thresholds)


def grade_texts(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], wanted: int, least: float = 0.5) -> DataFrame:
    """Grade every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``expected_grade``, ``tail_probability`` (of grade ``wanted`` or better) and
    ``selected`` (that probability is at least ``least``). A NULL or empty text scores as a text
    without any telling word and is never selected. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            texts = texts_of(batch)
            expected, tail, selected = [], [], []
            for a, b in slices(texts):
                row, column, value = features(texts[a:b])
                score = np.bincount(row, weights[column] * value, b - a)
                above = _sigmoid(score[:, None] - thresholds)
                expected.append(above.sum(axis=1))
                tail.append(above[:, wanted - 1])
                selected.append((above[:, wanted - 1] >= least) & (np.bincount(row, minlength=b - a) > 0))
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *[pa.array(np.concatenate(x)) for x in (expected, tail, selected)]],
                    ["doc_id", "expected_grade", "tail_probability", "selected"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        grade, "doc_id long, expected_grade double, tail_probability double, selected boolean"
    )
