"""Insights from the stacked survey answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANGUAGE_COLUMNS = ["main_language", "languages", "languages_1"]


def clean_country() -> Column:
    country = F.lower(F.trim("country"))
    return F.when(country != "", country)


def named_languages() -> Column:
    """The programming languages an answer names, in lower case, each once."""
    named = F.split(F.concat_ws(";", *LANGUAGE_COLUMNS), ";")
    return F.array_remove(F.array_distinct(F.transform(named, lambda part: F.lower(F.trim(part)))), "")


def salaries_by_language(answers: DataFrame) -> DataFrame:
    """Respondents, those with a salary and their exact median salary per country and programming language.

    Every row is a respondent and counts once per language, however often and in whatever letter case it is named. An
    empty country is null. Equal salaries are counted before the median is taken, so a popular language's many rows
    shrink to its distinct salaries before they meet.
    """
    per_salary = (
        answers.select(
            clean_country().alias("country"),
            F.explode(named_languages()).alias("language"),
            "salary_usd",
        )
        .groupBy("country", "language", "salary_usd")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    return per_salary.groupBy("country", "language").agg(
        F.sum("people").alias("respondents"),
        F.coalesce(F.sum(F.when(F.col("salary_usd").isNotNull(), F.col("people"))), F.lit(0)).alias("with_salary"),
        F.percentile("salary_usd", 0.5, F.col("people")).alias("median_salary"),
    )


def current_respondents(answers: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per respondent: the answer from the latest delivered object, which replaces earlier ones entirely.

    ``answers`` holds the stacked extracts with their ``origin`` (object and line). Objects delivered at the same time are
    ordered by key, lines of an object by number. ``deliveries`` counts all answers of the respondent, repeated ones too.
    Answers without a respondent id are left out.
    """
    current = F.struct(
        clean_country().alias("country"),
        F.coalesce("age", "Age").cast("string").alias("age"),
        F.col("years_code").cast("string").alias("years_code"),
        F.sort_array(named_languages()).alias("languages"),
        F.col("salary_usd").cast("double").alias("salary_usd"),
        *[F.col(name).cast("string").alias(name) for name in ("remote", "employment", "comment")],
        F.col("origin.object_key").alias("object_key"),
    )
    delivered = F.struct("last_modified", "origin.object_key", "origin.line_no")
    times = objects.select(F.col("object_key").alias("delivered_key"), "last_modified")
    return (
        answers.filter("respondent_id is not null")
        .join(times, F.col("origin.object_key") == F.col("delivered_key"))
        .select("respondent_id", current.alias("current"), delivered.alias("delivered"))
        .groupBy("respondent_id")
        .agg(F.max_by("current", "delivered").alias("current"), F.count(F.lit(1)).alias("deliveries"))
        .select("respondent_id", "current.*", "deliveries")
    )


def language_pairs(languages: DataFrame) -> DataFrame:
    """Languages used together, and how much more often than chance would have it.

    ``languages`` has one sorted list per respondent; those without a language are left out. Give a stored table: it is
    read several times. A ``lift`` of 1 means that knowing one language says nothing about the other.
    """
    used = languages.filter(F.size("languages") > 0)
    n = used.count()
    users = used.select(F.explode("languages").alias("language")).groupBy("language").agg(F.count(F.lit(1)).alias("users"))
    later = F.slice("languages", F.col("place") + 2, F.size("languages"))
    pairs = (
        used.select("languages", F.posexplode("languages").alias("place", "language_a"))
        .select("language_a", F.explode(later).alias("language_b"))
        .groupBy("language_a", "language_b")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(users.select(F.col("language").alias(f"language_{side}"), F.col("users").alias(side)), f"language_{side}")
    share = F.col("respondents").cast("double")
    return pairs.select(
        "language_a",
        "language_b",
        "respondents",
        (share / F.col("a")).alias("share_of_a"),
        (share / F.col("b")).alias("share_of_b"),
        (share * n / (F.col("a").cast("double") * F.col("b"))).alias("lift"),
    )
