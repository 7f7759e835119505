"""Learned operators on held-out texts, with made-up languages and ratings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import graded_quality, language_id
from tests.llm.conftest import prose

LANGUAGES = {"aa": "ka lo mi tu re", "bb": "sch ung eit ver ö", "cc": "xi zhu qing bao"}


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(7)
    rows = []
    for i in range(240):
        lang = sorted(LANGUAGES)[i % 3]
        words = ["".join(draw.choices(LANGUAGES[lang].split(), k=3)) for _ in range(30)]
        rows.append((i, " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def languages(labelled):
    return language_id.learn_languages(labelled.where("doc_id < 180"))


@pytest.fixture(scope="module")
def ratings(spark):
    # ratings are made up: grade 0 holds a rude word, grade 1 marks glued to words
    marks = {0: "rudeword ", 1: "&& ", 2: "fine "}
    return spark.createDataFrame([(i, prose(i, 60) + marks[i % 3] * 3, i % 3) for i in range(300)], "doc_id long, text string, grade int")


def test_languages_of_unseen_texts(labelled, languages):
    unseen = labelled.where("doc_id >= 180")
    found = {r.doc_id: r for r in language_id.identify(unseen, languages).collect()}
    assert all(found[r.doc_id].lang_pred == r.lang for r in unseen.collect())
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts_and_their_languages(spark, labelled, languages):
    long = labelled.where("doc_id = 0").first().text * 500
    texts = [None, "", "12 !?", "² ½ 12 ① Ⅷ", long, long, "ü"]
    odd = spark.createDataFrame([(i // 2, t, "xx", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    found = language_id.identify(odd, languages).collect()
    assert sorted(r.lang_pred for r in found) == ["aa", "aa", "bb", "und", "und", "und", "und"]
    assert all(r.accepted is False and r.score == 0 for r in found if r.lang_pred == "und")
    assert language_id.identify(odd.where("false"), languages).count() == 0


def test_short_texts_take_little_memory():
    import tracemalloc

    texts = [b"ab"] * 10_000
    tracemalloc.start()
    for a, b in language_id.slices(texts, rows=language_id._ROWS):
        language_id.vectors(texts[a:b], np.ones(language_id.FEATURES, dtype=np.float32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000


def test_repeated_training_texts_and_missing_ids(labelled):
    again = labelled.unionByName(labelled.where("doc_id = 3")).selectExpr("if(doc_id < 6, NULL, doc_id) AS doc_id", "text", "lang")
    model = language_id.learn_languages(again)
    assert {r.lang_pred for r in language_id.identify(labelled.where("lang = 'cc'"), model).collect()} == {"cc"}


def test_nothing_learned_is_undetermined(labelled):
    model = language_id.learn_languages(labelled.where("false"))
    assert {r.lang_pred for r in language_id.identify(labelled, model).collect()} == {"und"}


def test_grades_of_unseen_texts(ratings):
    model = graded_quality.learn_grades(ratings.drop("grade"), ratings.where("doc_id < 200"), 3)
    unseen = ratings.where("doc_id >= 200")
    grade = {r.doc_id: r.grade for r in unseen.collect()}
    found = {r.doc_id: r for r in graded_quality.grade_texts(unseen, model, wanted=2).collect()}
    assert sum(found[i].selected == (g == 2) for i, g in grade.items()) >= 95
    mean = lambda g: sum(found[i].expected_grade for i, x in grade.items() if x == g)
    assert mean(0) < mean(1) < mean(2)


def test_grades_of_odd_texts(spark, ratings, docs, no_docs):
    twice = ratings.unionByName(ratings.where("doc_id < 5")).unionByName(ratings.selectExpr("doc_id", "text", "NULL AS grade"))
    plain, again = (graded_quality.learn_grades(ratings.drop("grade"), r.select("doc_id", "grade"), 3) for r in (ratings, twice.distinct()))
    assert np.array_equal(plain[0], again[0]) and np.array_equal(plain[1], again[1])
    found = graded_quality.grade_texts(docs, plain, wanted=2).collect()
    empty = {r.doc_id for r in docs.collect() if not (r.text or "").strip()}
    assert len(found) == docs.count() and not any(r.selected for r in found if r.doc_id in empty)
    assert all(0 <= r.tail_probability <= 1 and 0 <= r.expected_grade <= 2 for r in found)
    assert graded_quality.grade_texts(no_docs, plain, wanted=2).count() == 0
    untaught = graded_quality.learn_grades(no_docs, ratings.where("false"), 3)
    assert {r.expected_grade for r in graded_quality.grade_texts(docs, untaught, wanted=2).collect()} == {1.0}
