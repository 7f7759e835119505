"""Group spelling variants: words one edit apart, led to the form that occurs most often.

Every word gets a terminator and all its rotations (its permuterm entries). In sorted order, words
that differ in one character stand next to each other in the rotation that ends with that character:
they share the whole prefix before it. A word that lacks the character is exactly that prefix. So an
edit becomes a group of rotations with one common prefix, found by one sort, without comparing words.

A group holds at most one word per character of the alphabet and one word without it, so no group
grows with the corpus. Each word of a group emits its number of neighbours there and the best of
them, never pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.io import new_run_dir, write_and_read

#: Ends a word in its rotations; no word may contain it.
TERMINATOR = "\0"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """Maximal runs of letters (A-Z, a-z, U+00C0 to U+00FF) of a text, with A-Z lower-cased.

    A NULL or empty text has none.
    """
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    small = lambda run: F.translate(run, _CAPITALS, _CAPITALS.lower())
    return F.transform(runs, lambda run: F.when(run.rlike("[A-Z]"), small(run)).otherwise(run))


def count_words(runs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its occurrences ``n`` from one row per occurrence (``word``).

    Words shorter than ``min_length`` characters or rarer than ``min_count`` are left out, as are
    NULLs.
    """
    long_enough = runs.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word as the prefix it shares with its neighbours, and what is beyond it.

    ``role`` is ``whole`` where the rotation is the prefix itself, ``cut`` where its last character
    is skipped, and ``first`` for a cut whose character differs from the one before it. Dropping any
    character of a run of equal ones gives the same word, so only the first of a run counts as
    dropped.
    """
    word, i = F.col("word"), F.col("i")
    starts = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    tail = F.concat(F.substr(word, i + 1), F.lit(TERMINATOR))
    repeated = (i > 1) & (F.substr(word, i, F.lit(1)) == F.substr(word, i - 1, F.lit(1)))
    whole = starts.select("word", "n", F.concat(tail, F.substr(word, F.lit(1), i)).alias("prefix"), F.lit("whole").alias("role"))
    cut = starts.where("i > 0").select(
        "word", "n", F.concat(tail, F.substr(word, F.lit(1), i - 1)).alias("prefix"),
        F.when(repeated, "cut").otherwise("first").alias("role"),
    )
    return whole.unionByName(cut)


def near_words(words: DataFrame) -> DataFrame:
    """For words (``word``, ``n``) with others one inserted, deleted or replaced character away.

    Returns one row per word and group of rotations: ``word``, ``n``, ``n_near`` (neighbours in that
    group; no neighbour is in two groups) and ``best`` (``rank``, minus its occurrences, and
    ``word``), the neighbour of most occurrences, the smaller word in a tie.
    """
    member = F.struct((-F.col("n")).alias("rank"), "word", "role")
    groups = (
        _rotations(words)
        .groupBy("prefix")
        .agg(F.array_sort(F.collect_list(member)).alias("members"))
        .where(F.size("members") > 1)
    )

    def best_two(keep) -> Column:
        return F.slice(F.filter("members", keep), 1, 2)

    groups = groups.select(
        "members",
        F.filter("members", lambda m: m["role"] == "whole").alias("whole"),
        best_two(lambda m: m["role"] != "whole").alias("cuts"),
        best_two(lambda m: m["role"] == "first").alias("firsts"),
        F.size(F.filter("members", lambda m: m["role"] != "whole")).alias("n_cuts"),
        F.size(F.filter("members", lambda m: m["role"] == "first")).alias("n_firsts"),
    )
    member = F.col("member")
    others = F.filter("cuts", lambda m: m["word"] != member["word"])
    near = (
        F.when(member["role"] == "whole", F.col("firsts"))
        .when(member["role"] == "first", F.concat(others, "whole"))
        .otherwise(others)
    )
    n_near = (
        F.when(member["role"] == "whole", F.col("n_firsts"))
        .when(member["role"] == "first", F.col("n_cuts") - 1 + F.size("whole"))
        .otherwise(F.col("n_cuts") - 1)
    )
    return (
        groups.select("*", F.explode("members").alias("member"))
        .select(
            member["word"].alias("word"), (-member["rank"]).alias("n"), n_near.cast("long").alias("n_near"),
            F.array_min(F.transform(near, lambda m: F.struct(m["rank"].alias("rank"), m["word"].alias("word")))).alias("best"),
        )
        .where("n_near > 0")
    )


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of each word.

    ``words`` has distinct ``word`` and its occurrences ``n``; other columns are ignored and a NULL
    word is left out. A word's ``form`` is its near word of most occurrences (in a tie the smaller
    one in code-point order) if that occurs at least ``times`` times as often, else NULL; ``form_n``
    are its occurrences. ``root`` is where following forms ends, the word itself if it has none.
    ``n_near`` counts the near words. ``times`` must exceed 1, so that forms never lead in a circle.
    """
    if times <= 1:
        raise ValueError("times must be greater than 1")
    spark = words.sparkSession
    words = write_and_read(words.select("word", "n").where("word is not null"), new_run_dir(spark, "words"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).alias("best"))
    found = near_words(words).unionByName(alone).groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    often = -F.col("best.rank") >= times * F.col("n")
    found = found.select(
        "word", F.when(often, F.col("best.word")).alias("form"), "n", "n_near",
        F.when(often, -F.col("best.rank")).alias("form_n"),
    )
    found = write_and_read(found, new_run_dir(spark, "variants"))
    roots = _follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _follow(links: DataFrame) -> DataFrame:
    """Follow links (``word``, ``root``) to their ends, doubling the steps taken in each round.

    Occurrences grow by a factor at every step, so the longest way has a few dozen steps and the
    rounds are its logarithm.
    """
    spark = links.sparkSession
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        moved = write_and_read(moved, new_run_dir(spark, "roots"))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links
