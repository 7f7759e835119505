"""Quality rules judged with the record of each document's host.

Every document is measured against a few rules. Two of them decide alone: too few words, or mostly
repeated words. The others can be broken by a good text too, such as an article full of formulas,
so they do not count on a host with a record of keeping them. A host's failure rates are shrunk
towards the rate of all hosts by a beta prior fitted to the hosts themselves, so a host with three
documents gets no verdict of its own and is judged like the average one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import count_chars, let, word_array
from strata.sources.io import new_run_dir, write_and_read

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A rule does not count on a host that breaks it, after shrinking, less than this times as often as
#: all hosts together.
TRUSTED_BELOW = 0.5

#: Rules that count unless the host is trusted on them: conditions over the measured columns.
HOST_RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "exclamations": "n_exclamations > 0.5 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and n_dup_lines > 0.3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three words that occur twice or more in the text."""

    def covered(hashes):
        # positions sorted by hash: equal runs become neighbours
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def neighbours(s):
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1))

        found = F.transform(let(places, neighbours), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.size(F.array_distinct(F.flatten(found)))

    def repeated(w):
        at = F.sequence(F.lit(0), F.size(w) - 3)
        hashes = F.transform(at, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(F.size(words) >= 3, repeated(words)).otherwise(0)


def measure(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """The measured columns of every document (``doc_id``, ``text``, ``source``), without its text.

    With ``with_rows``, all its own columns come along in one column, ``row``.
    """
    row = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if with_rows else []
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    counts = let(
        word_array(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    line_counts = let(
        lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup"))
    )
    return docs.select(
        docs["doc_id"], docs["source"].alias("host"), counts.alias("counts"), line_counts.alias("line_counts"),
        count_chars(text, SYMBOLS).alias("n_symbols"), count_chars(text, "!").alias("n_exclamations"), *row,
    ).select(
        "doc_id", "host", "counts.*", "n_symbols", "n_exclamations",
        F.col("line_counts.n_lines").cast("long").alias("n_lines"),
        F.col("line_counts.n_dup").cast("long").alias("n_dup_lines"), *(["row"] if with_rows else []),
    )


def host_records(measured: DataFrame) -> DataFrame:
    """Shrunk failure rate of every host and rule: one row per host, one ``<rule>_rate`` column each,
    beside the rate of all documents, ``<rule>_mean``.

    For each rule the hosts' rates are taken as draws from a beta distribution with the mean of all
    documents and the variance that the hosts show beyond chance.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in HOST_RULES.items()],
    )
    overall = hosts.agg(*[(F.sum(r) / F.sum("n")).alias(f"{r}_mean") for r in HOST_RULES])
    with_mean = hosts.join(overall)  # one row of means
    spread = with_mean.agg(
        *[
            (F.avg((F.col(r) / F.col("n") - F.col(f"{r}_mean")) ** 2)
             - F.avg(F.col(f"{r}_mean") * (1 - F.col(f"{r}_mean")) / F.col("n"))).alias(f"{r}_spread")
            for r in HOST_RULES
        ]
    )
    rates = []
    for r in HOST_RULES:
        mean = F.col(f"{r}_mean")
        strength = F.greatest(mean * (1 - mean) / F.greatest(F.col(f"{r}_spread"), F.lit(1e-6)) - 1, F.lit(1.0))
        rates.append(((F.col(r) + mean * strength) / (F.col("n") + strength)).alias(f"{r}_rate"))
    return with_mean.join(spread).select("host", *rates, *[f"{r}_mean" for r in HOST_RULES])


def judge_documents(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """Measure all documents and decide which to keep.

    Returns one row per row of ``docs``: ``doc_id``, the measured columns, ``base_failed`` (too
    short or mostly repeated), ``broken_rules`` (rules that count on its host and that it breaks)
    and ``kept``. A NULL or empty text has no words and fails. Documents without a source share one
    host. Every row is judged by itself, whether or not it shares its id or text with others. Other
    columns are ignored, or returned in ``row`` with all the rest if ``with_rows`` is set.
    """
    measured = write_and_read(measure(docs, with_rows), new_run_dir(docs.sparkSession, "measures"))
    # stored first: then Spark knows how small it is and need not move the rows to join it
    records = write_and_read(host_records(measured), new_run_dir(docs.sparkSession, "host-records"))
    records = records.withColumnRenamed("host", "record_host")
    judged = measured.join(records, measured["host"].eqNullSafe(records["record_host"]))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    counts = lambda name: F.col(f"{name}_rate") >= TRUSTED_BELOW * F.col(f"{name}_mean")
    broken = F.array_compact(F.array(*[F.when(F.expr(rule) & counts(name), name) for name, rule in HOST_RULES.items()]))
    judged = judged.withColumn("base_failed", base_failed).withColumn("broken_rules", broken)
    return judged.select(
        *measured.columns, "base_failed", "broken_rules", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept")
    )
