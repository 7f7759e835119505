"""Near-duplicate documents by order MinHash.

A document is a set of 5-word shingles, each labelled with its occurrence number so that repeats
count. For each of 16 hash functions the two smallest labelled shingles are taken *in text order*;
documents agree on such a pair only if both shingles are shared and follow each other the same way,
which makes the sketch sensitive to edits and moves, not just to the vocabulary.

Equal texts are one class from the start, so only distinct texts are compared. In each bucket of an
equal sketch value every text is first paired with the smallest and the largest document id only; the
number of pairs stays linear in the size of the bucket. Pairs are then checked on their texts.
Texts are checked against their likeliest partner first; of all other pairs only those that are
still in different classes need a check. Buckets that then still hold several classes are compared in
whole, block against block, so every two texts that share enough sketch values end up in one class or
have been compared.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.words import hash_words, mix, run_hashes, slices, texts_of
from strata.sources.io import new_run_dir, write_and_read

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
#: Sketch values two texts must share. At similarity 0.8 fewer than 3 of 16 occur once in 30,000 pairs.
SHARED_SKETCHES = 3
#: Text per block where a bucket is compared in whole; a task holds two blocks.
BLOCK_BYTES = 8_000_000

_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def labelled_shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, labelled by occurrence, and where each text's begin.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    begins = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(begins[-1]) - begins[owner] + offsets[owner]
    hashes = run_hashes(words, starts, np.minimum(starts + SHINGLE, offsets[owner + 1]))
    keyed = mix(hashes + owner.astype(np.uint64))
    order = np.argsort(keyed, kind="stable")
    same = np.concatenate(([False], keyed[order][1:] == keyed[order][:-1]))
    run = np.arange(len(order))
    occurrence = np.empty(len(order), dtype=np.uint64)
    occurrence[order] = run - np.maximum.accumulate(np.where(same, 0, run))
    return mix(hashes ^ mix(occurrence)), begins


def order_sketches(texts: list[bytes | None]) -> np.ndarray:
    """One row of sketch values per text; texts without words get zeros."""
    shingles, begins = labelled_shingles(texts)
    out = np.zeros((len(texts), SKETCHES), dtype=np.uint64)
    counts = np.diff(begins)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    firsts, counts = begins[:-1][filled], counts[filled]
    for i, seed in enumerate(_SEEDS):
        ranks = mix(shingles ^ seed)
        places = []
        for _ in range(2):
            lowest = np.minimum.reduceat(ranks, firsts)
            found = np.flatnonzero(ranks == np.repeat(lowest, counts))
            place = found[np.searchsorted(found, firsts)]
            ranks[place] = _LAST
            places.append(place)
        ahead, behind = np.minimum(*places), np.maximum(*places)
        out[filled, i] = mix(mix(shingles[ahead]) + shingles[behind] + seed)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc_id"), texts_of(batch)
        for a, b in slices(texts):
            content = [hashlib.blake2b(b" ".join(t.split()), digest_size=16).digest() for t in texts[a:b]]
            sketches = pa.array(order_sketches(texts[a:b]).view(np.int64).reshape(-1))
            rows = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * SKETCHES, pa.int32()), sketches)
            yield pa.RecordBatch.from_arrays([ids[a:b], pa.array(content, pa.binary()), rows], ["doc_id", "content", "sketch"])


def similarity(a: bytes, b: bytes) -> float:
    """Shared shingles over all shingles of two texts, counting only those that align in order.

    Labelled shingles are unique, so the best alignment is the longest increasing run of matching
    positions. Matches far off the diagonal cannot belong to an alignment that reaches
    ``SIMILARITY`` and are left out of the band.
    """
    shingles, begins = labelled_shingles([a, b])
    cut = begins[1]
    n = len(shingles)
    _, i, j = np.intersect1d(shingles[:cut], shingles[cut:], assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= n * (1 - SIMILARITY) / (1 + SIMILARITY)
    i, j = i[near], j[near]
    matched = len(i)
    if not n or matched / (n - matched) < SIMILARITY:
        return matched / (n - matched) if n else 0.0
    path = j[np.argsort(i)]
    if np.any(path[1:] < path[:-1]):
        tails: list[int] = []
        for place in path.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        matched = len(tails)
    return matched / (n - matched)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [similarity(a, b) >= SIMILARITY for a, b in zip(texts_of(batch, "text_a"), texts_of(batch, "text_b"))]
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _check_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough, written."""
    with_texts = pairs.select("a", "b")
    for side in ("a", "b"):
        with_texts = with_texts.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    checked = with_texts.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long")
    return write_and_read(checked, new_run_dir(pairs.sparkSession, "similar-pairs"))


def candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Pairs of texts (``doc_id``, ``sketch``) worth a check: ``a`` < ``b`` and ``shared`` sketch values."""
    values = sketches.select("doc_id", F.explode(F.array_distinct("sketch")).alias("value"))
    ends = values.groupBy("value").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    joined = values.join(ends, "value")
    pairs = joined.select(F.col("low").alias("a"), F.col("doc_id").alias("b")).unionByName(
        joined.select(F.col("doc_id").alias("a"), F.col("high").alias("b"))
    )
    pairs = pairs.where("a < b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    shared = F.size(F.array_intersect("sketch_a", "sketch_b"))
    return pairs.select("a", "b", shared.alias("shared")).where(F.col("shared") >= SHARED_SKETCHES)


def _open_buckets(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Where texts (``doc_id``, ``sketch``) of different classes may still have to meet: ``value``, ``doc_id``, ``root``.

    In a bucket of up to three texts all have been paired already. Two texts that share enough values
    also share one that is not among the last of either, in any order common to all texts; the last
    ones, which are the largest buckets, are therefore left out.
    """
    rooted = sketches.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    values = rooted.select("doc_id", F.coalesce("root", "doc_id").alias("root"), F.explode("sketch").alias("value"))
    buckets = values.groupBy("value").agg(F.count("root").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    members = values.join(buckets.where("n > 3 and low < high").select("value", "n"), "value")
    held = members.groupBy("doc_id", "root").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("held"))
    held = held.where(F.size("held") >= SHARED_SKETCHES)
    firsts = F.slice("held", 1, F.size("held") - (SHARED_SKETCHES - 1))
    return held.select(F.explode(firsts["value"]).alias("value"), "doc_id", "root")


def _deal_blocks(members: DataFrame) -> DataFrame:
    """Give each text (``value``, ``doc_id``, ``root``, ``size``) a row for every block it has to meet.

    A class larger than a block has blocks of its own, which need not meet each other; all other
    classes of a bucket share blocks. Rows with equal ``value``, ``left`` and ``right`` belong in one task.
    """
    classes = members.groupBy("value", "root").agg(F.sum("size").alias("size"))
    large = F.col("size") > BLOCK_BYTES
    pools = classes.groupBy("value").agg(F.sum(F.when(~large, F.col("size"))).alias("pooled"))
    classes = classes.join(pools, "value").select(
        "value", "root", F.when(large, F.col("root")).alias("own"),
        F.ceil(F.when(large, F.col("size")).otherwise(F.col("pooled")) / BLOCK_BYTES).alias("parts"),
    )
    blocks = classes.select("value", "own", "parts").distinct().select(
        "value", F.explode(F.expr("transform(sequence(0L, parts - 1), part -> struct(own, part))")).alias("other")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")
    placed = members.join(classes, ["value", "root"]).select("value", "doc_id", "root", F.struct("own", part).alias("block"))
    return placed.join(blocks, "value").where("coalesce(block.own <> other.own, true)").select(
        "value", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "doc_id", "root", (F.col("block") <= F.col("other")).alias("is_left"),
    )


def _link_classes(block: pa.Table) -> pa.Table:
    """Similar texts of different classes in two blocks, or in one; each link joins two classes."""
    block = block.combine_chunks()
    ids, texts = block.column("doc_id").to_pylist(), texts_of(block)
    sketches = np.array(block.column("sketch").to_pylist(), dtype=np.int64)
    classes = np.unique(block.column("root").to_numpy(), return_inverse=True)[1]
    is_left = np.array(block.column("is_left").to_pylist(), dtype=bool)
    parts = [labelled_shingles(texts[a:b]) for a, b in slices(texts)]
    counts = np.concatenate([np.diff(begins) for _, begins in parts])
    begins = np.cumsum(counts) - counts
    numbers = np.unique(np.concatenate([shingles for shingles, _ in parts]), return_inverse=True)[1]
    marked = np.zeros(len(numbers), dtype=np.int32)
    links = []
    for i in range(len(texts) - 1):
        apart = classes[i + 1 :] != classes[i]
        if not is_left.all():
            apart &= is_left[i + 1 :] != is_left[i]
        others = i + 1 + np.flatnonzero(apart)
        others = others[(sketches[others] == sketches[i]).sum(axis=1) >= SHARED_SKETCHES]
        if not len(others):
            continue
        own = numbers[begins[i] : begins[i] + counts[i]]
        marked[own] = 1
        lengths = counts[others]
        firsts = np.cumsum(lengths) - lengths
        places = np.repeat(begins[others] - firsts, lengths) + np.arange(lengths.sum())
        matched = np.add.reduceat(marked[numbers[places]], firsts)
        marked[own] = 0
        # Shared shingles in any order bound those in order from above.
        for j in others[matched / (counts[i] + lengths - matched) >= SIMILARITY]:
            if classes[j] != classes[i] and similarity(texts[i], texts[j]) >= SIMILARITY:
                links.append((ids[i], ids[j]))
                classes[classes == classes[j]] = classes[i]
    return pa.table({side: pa.array([link[k] for link in links], pa.int64()) for k, side in enumerate("ab")})


def _compare_buckets(sketches: DataFrame, roots: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between classes that pairs with the ends of a bucket have left apart."""
    spark = docs.sparkSession
    members = write_and_read(_open_buckets(sketches, roots), new_run_dir(spark, "open-buckets"))
    ids = write_and_read(members.select("doc_id").distinct(), new_run_dir(spark, "open-ids"))
    texts = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = texts.join(sketches.join(ids, "doc_id", "left_semi"), "doc_id")
    texts = write_and_read(texts.select("doc_id", "text", "sketch"), new_run_dir(spark, "open-texts"))
    sizes = texts.select("doc_id", F.octet_length("text").cast("long").alias("size"))
    dealt = _deal_blocks(members.join(sizes, "doc_id")).join(texts, "doc_id")
    links = dealt.groupBy("value", "left", "right").applyInArrow(_link_classes, "a long, b long")
    return write_and_read(links, new_run_dir(spark, "bucket-links"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are near copies of each other.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its
    class) and ``copy_of`` (the smallest ``doc_id`` with the same words). Classes are the connected
    components of pairs that share at least 0.8 of their 5-word shingles in order. Texts under five
    words only match equal ones; texts without words, NULL ones and rows without ``doc_id`` are
    classes of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    worded = docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike("[^ \t-\r]"))
    sketched = write_and_read(
        worded.mapInArrow(_sketch, "doc_id long, content binary, sketch array<long>"), new_run_dir(spark, "sketches")
    )
    texts = sketched.groupBy("content").agg(F.min("doc_id").alias("copy_of"), F.min("sketch").alias("sketch"))
    sketches = texts.select(F.col("copy_of").alias("doc_id"), "sketch")
    pairs = write_and_read(candidate_pairs(sketches), new_run_dir(spark, "pairs"))
    # Written first: Spark then knows how few ids there are and need not move all texts to find theirs.
    involved = write_and_read(
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), new_run_dir(spark, "compared-ids")
    )
    compared = write_and_read(
        worded.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), new_run_dir(spark, "compared-texts")
    )

    likeliest = pairs.groupBy("b").agg(F.max(F.struct("shared", -F.col("a"))).alias("best"))
    likeliest = likeliest.select((-F.col("best.col2")).alias("a"), "b")
    found = _check_pairs(likeliest, compared)
    roots = connected_components(found)
    rest = pairs.join(likeliest, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        root = roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        rest = rest.join(root, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    more = _check_pairs(rest.where("root_a <> root_b"), compared)
    found = found.unionByName(more)
    links = _compare_buckets(sketches, connected_components(found), worded)
    roots = connected_components(found.unionByName(links))

    classes = texts.join(roots, texts["copy_of"] == roots["node"], "left").select(
        "content", "copy_of", F.coalesce("root", "copy_of").alias("class_id")
    )
    placed = sketched.join(classes, "content").select("doc_id", "class_id", "copy_of")
    alone = docs.where(F.col("doc_id").isNull() | ~F.coalesce(F.col("text").rlike("[^ \t-\r]"), F.lit(False)))
    return placed.unionByName(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("copy_of")))
