"""Extract loading on small hand-made objects: CSV quoting, headers, tokens and type widening."""

from __future__ import annotations

import pytest
from ledgerflow.operators.survey import language_pairs, salaries_by_language

P = "extracts/survey/"


def _null_safe(row):
    return tuple((v is None, str(v)) for v in row)


def test_salaries_by_language_count_each_respondent_once(spark):
    answers = spark.createDataFrame(
        [
            (" Brazil ", "Python", "python; SQL ;;", None, 10.0),
            ("BRAZIL", "SQL", None, "Python", 30.0),
            ("brazil", "Python", None, None, None),
            ("", "Python", None, None, 5.0),
            (None, " ", "Go", None, None),
            ("Peru", None, None, "", 7.0),
        ],
        "country string, main_language string, languages string, languages_1 string, salary_usd double",
    )
    got = {tuple(r) for r in salaries_by_language(answers).collect()}
    assert got == {
        ("brazil", "python", 3, 2, 20.0),
        ("brazil", "sql", 2, 2, 20.0),
        (None, "python", 1, 1, 5.0),
        (None, "go", 1, 0, None),
    }


def test_language_pairs_compare_with_chance(spark):
    used = [["a", "b"], ["a", "b", "c"], ["a"], ["c"], []]
    got = language_pairs(spark.createDataFrame([(x,) for x in used], "languages array<string>")).collect()
    assert {(r.language_a + r.language_b, r.respondents, round(r.share_of_a, 4), r.share_of_b, round(r.lift, 4)) for r in got} == {
        ("ab", 2, 0.6667, 1.0, 1.3333),
        ("ac", 1, 0.3333, 0.5, 0.6667),
        ("bc", 1, 0.5, 0.5, 1.0),
    }
