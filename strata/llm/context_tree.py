"""Score texts with a byte-level context tree, next to a plain word-frequency baseline.

Context-tree weighting predicts each byte as eight binary decisions. Every decision has one
Krichevsky-Trofimov estimate per context length, from no context to the last five bytes, and the
estimates are mixed by how well each length explained the training texts: a node of the tree
weighs its own block probability against the product of its children's.

Training counts byte sequences over the whole corpus and adds them up level by level as Spark
aggregations. All nodes take part in scoring. The tree grows with the corpus, so it is dealt into parts
by the last three bytes of the context; only nodes of shorter contexts, whose number the alphabet
bounds, are sent to every executor. Documents are dealt into blocks of a few megabytes; each block asks
the parts for the log-probabilities of its own distinct byte sequences.

The baseline needs the training count of every word, a table without bound as well. Each block asks for
the counts of its own distinct words only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import LOWER, hash_words, slices, texts_of
from strata.sources.io import new_run_dir, write_and_read

DEPTH = 5
#: Bytes of context that decide in which part of the tree a node lies.
PART_DEPTH = 3
BLOCK_BYTES = 12_000_000
_CHUNK_BYTES = 8_000_000
_CHUNK_CODES = 200_000
_SPREAD = 2_654_435_761
_SPREAD_64 = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the end of a text among word hashes.
_END = np.uint64(0x5BF0A8B1457695E2)


def is_held_out(doc_id) -> bool:
    """One document in ten, by the checksum of its id, is never learned from."""
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def tokens_as_bytes(text: bytes | None) -> bytes:
    """The lower-cased words joined by one space, then the end mark: what the tree models."""
    return b" ".join((text or b"").translate(LOWER).split()) + b"\n"


def byte_sequences(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts, the five bytes before it and itself as one number.

    Each text starts after end marks, so no context reaches into another text.
    """
    gap = b"\n" * DEPTH
    joined = np.frombuffer(gap + gap.join(texts), dtype=np.uint8)
    codes = np.zeros(len(joined) - DEPTH, dtype=np.uint64)
    for i in range(DEPTH + 1):
        codes = (codes << np.uint64(8)) | joined[i : len(joined) - DEPTH + i]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    keep = np.ones(len(codes), dtype=bool)
    for i in range(DEPTH):
        keep[begins[1:] - DEPTH + i] = False
    return codes[keep]


def distinct(codes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Asking for counts makes numpy sort, not hash: far faster here."""
    return np.unique(codes, return_counts=True)[0]


class Positions:
    """Finds where values lie in an ascending array that holds them all.

    A table of hashes answers nearly every question with one look; values that share a slot with
    another one are searched for.
    """

    def __init__(self, values: np.ndarray):
        self._values = values
        self._shift = np.uint64(64 - len(values).bit_length() - 2)
        self._slots = np.zeros(1 << (64 - int(self._shift)), dtype=np.int32)
        self._slots[self._slot(values)] = np.arange(len(values), dtype=np.int32)

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return values * _SPREAD_64 >> self._shift

    def find(self, wanted: np.ndarray) -> np.ndarray:
        at = self._slots[self._slot(wanted)]
        missed = np.flatnonzero(self._values[at] != wanted)
        at[missed] = np.searchsorted(self._values, wanted[missed])
        return at


def _learned_texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return [t for t, i in zip(texts_of(batch), batch.column("doc_id").to_pylist()) if not is_held_out(i)]


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learned = _learned_texts(batch)
        for a, b in slices(learned, _CHUNK_BYTES):
            codes, counts = np.unique(byte_sequences([tokens_as_bytes(t) for t in learned[a:b]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "n"])


def _log_gamma(z):
    """Logarithm of the gamma function for z >= 0.5, by Stirling's series three steps up."""
    x = z + 3
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - F.log(z * (z + 1) * (z + 2))


def learn_tree(docs: DataFrame) -> DataFrame:
    """The tree's nodes: ``depth``, ``node`` (context and decisions so far), estimate and own weight.

    Levels are written one after another, each summed from the one below.
    """
    spark = docs.sparkSession
    sequences = docs.mapInArrow(_count_sequences, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    context = F.shiftright("code", 8)
    decided = F.expr("shiftleft(1L, i) + shiftright(code & 255L, 8 - i)")
    level = (
        sequences.select("code", "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i"))
        .select(
            (context * 256 + decided).alias("node"), "n",
            F.expr("shiftright(code & 255L, 7 - i) & 1L").alias("bit"),
        )
        .groupBy("node")
        .agg(F.sum(F.col("n") * (1 - F.col("bit"))).alias("n0"), F.sum(F.col("n") * F.col("bit")).alias("n1"))
        .withColumn("below", F.lit(None).cast("double"))
    )
    levels = []
    for depth in range(DEPTH, -1, -1):
        if depth < DEPTH:
            shorter = F.col("node").bitwiseAND((1 << (8 * (depth + 1))) - 1)
            level = levels[-1].groupBy(shorter.alias("node")).agg(
                F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("log_weighted").alias("below")
            )
        own = _log_gamma(F.col("n0") + 0.5) + _log_gamma(F.col("n1") + 0.5) - _log_gamma(F.col("n0") + F.col("n1") + 1.0)
        level = level.withColumn("own", own - float(np.log(np.pi)))
        gain = F.greatest(F.least(F.col("below") - F.col("own"), F.lit(700.0)), F.lit(-700.0))
        weighted = F.when(F.col("below").isNull(), F.col("own")).otherwise(
            F.greatest("own", "below") + F.log1p(F.exp(-F.abs(gain))) - float(np.log(2))
        )
        level = level.select(
            F.lit(depth).alias("depth"), "node", "n0", "n1", weighted.alias("log_weighted"),
            F.when(F.col("below").isNull(), 1.0).otherwise(1 / (1 + F.exp(gain))).alias("own_weight"),
        )
        levels.append(write_and_read(level, new_run_dir(spark, f"tree-level-{depth}")))
    tree = levels[0]
    for other in levels[1:]:
        tree = tree.unionByName(other)
    return tree


def node_estimates(tree: DataFrame) -> DataFrame:
    """What scoring needs of the nodes: ``depth``, ``node``, ``one`` (probability of a 1) and ``own_weight``."""
    return tree.select("depth", "node", ((F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1.0)).alias("one"), "own_weight")


class TreeScorer:
    """Log-probabilities of bytes after their contexts, from tables of :func:`node_estimates`."""

    def __init__(self, *tables: pa.Table):
        column = lambda name: np.concatenate([t.column(name).to_numpy() for t in tables])
        depths, nodes, ones, weights = map(column, ("depth", "node", "one", "own_weight"))
        self._levels = []
        for depth in range(DEPTH + 1):
            at = np.flatnonzero(depths == depth)
            at = at[np.argsort(nodes[at])]
            self._levels.append((nodes[at].astype(np.uint64), ones[at], weights[at]))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Base-10 log-probability of each sequence's last byte given the bytes before it."""
        total = np.zeros(len(codes))
        byte = codes & np.uint64(255)
        for i in range(8):
            decided = np.uint64(1 << i) + (byte >> np.uint64(8 - i))
            left = np.ones(len(codes))  # weight not yet given to a shorter context
            mixed = np.zeros(len(codes))
            last = np.full(len(codes), 0.5)
            known = np.ones(len(codes), dtype=bool)
            for depth, (nodes, ones, weights) in enumerate(self._levels):
                if not len(nodes):
                    break
                context = codes >> np.uint64(8) & np.uint64((1 << (8 * depth)) - 1)
                wanted = context << np.uint64(8) | decided
                at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                known &= nodes[at] == wanted
                last = np.where(known, ones[at], last)
                share = np.where(known, weights[at], 0.0) * left
                mixed += share * last
                left -= share
            mixed += left * last  # the longest known context takes what is left
            bit = byte >> np.uint64(7 - i) & np.uint64(1)
            total += np.log10(np.where(bit == 1, mixed, 1 - mixed))
        return total


def _list_sequences(parts: int):
    """Per block and part of the tree, the distinct byte sequences to score, as packed numbers."""

    def list_block(block: pa.Table) -> pa.Table:
        texts = [tokens_as_bytes(t) for t in texts_of(block.combine_chunks())]
        codes = distinct(np.concatenate([distinct(byte_sequences(texts[a:b])) for a, b in slices(texts)]))
        # The same part as ``_part_of_node`` gives.
        suffix = codes >> np.uint64(8) & np.uint64((1 << 8 * PART_DEPTH) - 1)
        part = (suffix * np.uint64(_SPREAD) >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        found, firsts = np.unique(part[order], return_index=True)
        return pa.table({
            "block": pa.array(np.full(len(found), block.column("block")[0].as_py(), dtype=np.int64)),
            "part": pa.array(found.astype(np.int64)),
            "codes": pa.array([c.tobytes() for c in np.split(codes[order], firsts[1:])], pa.binary()),
        })

    return list_block


def _part_of_node(parts: int):
    suffix = F.shiftright("node", 8).bitwiseAND((1 << 8 * PART_DEPTH) - 1)
    return F.shiftright(suffix * F.lit(_SPREAD), 20) % F.lit(parts)


def _part_scorer(short: Broadcast):
    """Scores what all blocks ask of one part of the tree, each distinct sequence once."""

    def score(asked: pa.Table, nodes: pa.Table) -> pa.Table:
        wanted = [np.frombuffer(c, dtype=np.uint64) for c in asked.column("codes").to_pylist()]
        codes = distinct(np.concatenate(wanted))
        tree = TreeScorer(short.value, nodes)
        logs = np.concatenate([tree.log10(codes[i : i + _CHUNK_CODES]) for i in range(0, len(codes), _CHUNK_CODES)])
        logs = logs.astype(np.float32)
        found = [logs[np.searchsorted(codes, w)].tobytes() for w in wanted]
        return pa.table({"block": asked.column("block"), "codes": asked.column("codes"), "logs": pa.array(found, pa.binary())})

    return score


def score_sequences(blocked: DataFrame, tree: DataFrame, parts: int) -> DataFrame:
    """Log-probabilities of the byte sequences of each ``block`` of texts: packed ``codes`` and ``logs``."""
    nodes = node_estimates(tree)
    short = blocked.sparkSession.sparkContext.broadcast(nodes.where(F.col("depth") < PART_DEPTH).toArrow())
    long = nodes.where(F.col("depth") >= PART_DEPTH).withColumn("part", _part_of_node(parts))
    asked = blocked.groupBy("block").applyInArrow(_list_sequences(parts), "block long, part long, codes binary")
    return asked.groupBy("part").cogroup(long.groupBy("part")).applyInArrow(
        _part_scorer(short), "block long, codes binary, logs binary"
    )


def _word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    return hash_words([t and t.translate(LOWER) for t in texts])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of distinct words, per chunk of text; the end of a text is a word too."""
    for batch in batches:
        learned = _learned_texts(batch)
        for a, b in slices(learned, _CHUNK_BYTES):
            parts = [_word_hashes(learned[a + c : a + d])[0] for c, d in slices(learned[a:b])]
            words, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words, _END).view(np.int64)), pa.array(np.append(counts, b - a))], ["word", "n"]
            )


def _list_words(block: pa.Table) -> pa.Table:
    texts = texts_of(block.combine_chunks())
    words = distinct(np.concatenate([_word_hashes(texts[a:b])[0] for a, b in slices(texts)] + [np.array([_END])]))
    return pa.table({
        "block": pa.array(np.full(len(words), block.column("block")[0].as_py(), dtype=np.int64)),
        "word": pa.array(words.view(np.int64)),
    })


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from nine tenths of ``docs`` (``doc_id``, ``text``) and score every row.

    Returns, per row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in training texts), ``train_tokens``, ``base_score`` (word frequencies with 0.1 added),
    ``score`` (the context tree's log10 probability of the same words and end) and
    ``bits_per_byte``. NULL and empty texts are just an end. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = write_and_read(
        docs.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
        new_run_dir(spark, "word-counts"),
    )
    train_tokens, distinct = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    tree = learn_tree(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) + 1
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    wanted = blocked.groupBy("block").applyInArrow(_list_words, "block long, word long")
    vocabulary = wanted.join(counts, "word", "left").select("block", "word", F.coalesce("n", F.lit(0)).alias("n"))
    known = vocabulary.unionByName(score_sequences(blocked, tree, blocks), allowMissingColumns=True)
    score = _block_scorer(int(train_tokens), int(distinct))
    return blocked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score,
        """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double, bits_per_byte double""",
    )


def _block_scorer(train_tokens: int, distinct: int):
    total = np.log10(train_tokens + 0.1 * (distinct + 1))

    def score(block: pa.Table, facts: pa.Table) -> pa.Table:
        sequences, vocabulary = facts.filter(facts["codes"].is_valid()), facts.filter(facts["word"].is_valid())
        codes = np.frombuffer(b"".join(sequences.column("codes").to_pylist()), dtype=np.uint64)
        code_logs = np.frombuffer(b"".join(sequences.column("logs").to_pylist()), dtype=np.float32)
        order = np.argsort(codes)
        codes, code_logs = codes[order], code_logs[order]
        known = vocabulary.column("word").to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, seen = known[order], vocabulary.column("n").to_numpy()[order]
        logs = np.log10(seen + 0.1)
        word_at, code_at = Positions(known), Positions(codes)
        end = np.searchsorted(known, _END)
        ids, texts = block.column("doc_id").to_pylist(), texts_of(block.combine_chunks())
        n_tokens, n_known, base, scores, sizes = [], [], [], [], []
        for a, b in slices(texts):
            words, offsets = _word_hashes(texts[a:b])
            at = word_at.find(words)
            per_text = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])
            n_tokens.append(np.diff(offsets) + 1)
            n_known.append(per_text(seen[at] > 0) + int(seen[end] > 0))
            base.append(per_text(logs[at]) + logs[end] - n_tokens[-1] * total)
            modelled = [tokens_as_bytes(t) for t in texts[a:b]]
            lengths = np.fromiter(map(len, modelled), dtype=np.int64, count=b - a)
            firsts = np.cumsum(lengths) - lengths
            scores.append(np.add.reduceat(code_logs[code_at.find(byte_sequences(modelled))].astype(np.float64), firsts))
            sizes.append(lengths)
        score = np.concatenate(scores)
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "held_out": [is_held_out(i) for i in ids],
            "n_tokens": np.concatenate(n_tokens), "n_known": np.concatenate(n_known).astype(np.int64),
            "train_tokens": np.full(len(ids), train_tokens), "base_score": np.concatenate(base),
            "score": score, "bits_per_byte": -score / np.log10(2) / np.concatenate(sizes),
        })

    return score
