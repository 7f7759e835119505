"""Pack tokenized documents into training sequences of a fixed length, leaving as little room as possible.

A document longer than a sequence is cut into full pieces, of which only the first may be shorter.
Which sizes go together is decided from the number of pieces of each size alone, a table of at most
one row per token of a sequence whatever the corpus (see :mod:`strata.llm.bin_completion`). Every
piece then finds its place from its size and its number among the pieces of that size; those numbers
come from counts per task, so pieces of one size are never gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bin_completion import Packing, pack_sizes
from strata.llm.tokenizing import encoder, share_tokenizer
from strata.sources.io import new_run_dir, write_and_read

_DOCS_AT_ONCE = 100


def cut_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """The pieces of all documents (``doc_id``, ``text``), written and read back.

    ``end_id`` closes every document, so a NULL or empty text is that id alone. Repeated rows and
    rows without an id are documents of their own; other columns are ignored. Returns ``doc_id``,
    ``piece`` from 0, ``start`` (ids of the document before it), ``length``, ``ids_crc32`` of the ids
    as little-endian 32-bit integers, on request the ``ids``, and ``task`` with ``number``, which
    counts the pieces of one length in a task from 0.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    fields = [
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("number", pa.int64()),
    ]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    if with_ids:
        fields, schema = [*fields, ("ids", pa.list_(pa.int64()))], f"{schema}, ids array<long>"
    names = [name for name, _ in fields]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, text_encoder = TaskContext.get().partitionId(), encoder(shared)
        seen = [0] * (length + 1)
        for batch in batches:
            for doc_ids, texts in _few(batch):
                rows = []
                for doc_id, text in zip(doc_ids, texts):
                    blob = text_encoder.encode([text])[0] + end
                    n = len(blob) // 4
                    start = 0
                    for piece, stop in enumerate(range((n - 1) % length + 1, n + 1, length)):
                        ids, size = blob[4 * start : 4 * stop], stop - start
                        row = (doc_id, piece, start, size, zlib.crc32(ids), task, seen[size])
                        rows.append((*row, np.frombuffer(ids, dtype="<u4").tolist()) if with_ids else row)
                        seen[size] += 1
                        start = stop
                columns = [pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays(columns, names)

    pieces = docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(cut, schema)
    return write_and_read(pieces, new_run_dir(spark, "pieces"))


def _few(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
    """A batch in parts of a few documents, so that few texts and pieces are held at once."""
    for begin in range(0, batch.num_rows, _DOCS_AT_ONCE):
        part = batch.slice(begin, _DOCS_AT_ONCE)
        yield part.column("doc_id").to_pylist(), part.column("text").to_pylist()


def places(packing: Packing, length: int) -> dict[str, np.ndarray]:
    """Where the pieces of each size go, as runs of pieces that share a filling.

    Run ``i`` begins with piece number ``first[i]`` of its size, ``size_begins`` says where the runs
    of each size start. Its pieces fill ``sequence[i]`` onwards, ``times[i]`` to a sequence, from
    ``offset[i]`` on.
    """
    runs: list[list[tuple[int, int, int, int]]] = [[] for _ in range(length + 1)]
    placed, sequence = [0] * (length + 1), 0
    for filling, n in packing:
        offset = 0
        for size, times in filling:
            runs[size].append((placed[size], sequence, times, offset))
            placed[size] += n * times
            offset += size * times
        sequence += n
    table = np.array([run for of_size in runs for run in of_size], dtype=np.int64).reshape(-1, 4)
    begins = np.concatenate(([0], np.cumsum([len(of_size) for of_size in runs])))
    return {"size_begins": begins, **dict(zip(("first", "sequence", "times", "offset"), table.T.copy()))}


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give each piece of :func:`cut_documents` its ``sequence_id`` and its ``offset`` there.

    Sequences are numbered from 0 and filled from their start without gaps. All else stays.
    """
    spark = pieces.sparkSession
    # one row per task and length: a few thousand numbers for each task that read the corpus
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = write_and_read(counts, new_run_dir(spark, "piece-counts"))
    sizes = np.zeros(length + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``length`` rows
        sizes[row["length"]] = row["n"]
    shared = spark.sparkContext.broadcast(places(pack_sizes(sizes), length))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size, number):
        import pandas as pd

        runs = shared.value
        size, number = size.to_numpy(), number.to_numpy()
        run = np.zeros(len(size), dtype=np.int64)
        for one in np.unique(size):
            begin, end = runs["size_begins"][one : one + 2]
            here = size == one
            run[here] = begin + np.searchsorted(runs["first"][begin:end], number[here], side="right") - 1
        sequences, beside = np.divmod(number - runs["first"][run], runs["times"][run])
        return pd.DataFrame({
            "sequence_id": runs["sequence"][run] + sequences, "offset": runs["offset"][run] + beside * size
        })

    found = pieces.join(before, ["length", "task"]).withColumn("at", place("length", F.col("before") + F.col("number")))
    kept = [c for c in pieces.columns if c not in ("task", "number")]
    return found.select(*kept, "at.sequence_id", "at.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves, from packed pieces with ``ids``.

    Returns ``sequence_id``, its ``ids``, and ``doc_ids`` with the ``offsets`` at which their pieces
    begin. A group is one sequence, so its size is bounded.
    """
    piece = F.struct("offset", "doc_id", "ids")
    return packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces")).select(
        "sequence_id", F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias("offsets"),
    )
