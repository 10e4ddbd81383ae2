"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: how often one of its documents should appear on average so that the sources end
up with their target weights. Every document draws its own number of copies from a Poisson distribution with that
mean, so no source has to be counted out or held together. The draw inverts the distribution at a number hashed from
the document, which makes it repeatable on any cluster and after a lost task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def uniform_hash(*columns: Column | str) -> Column:
    """A number in [0, 1) with 53 random bits, fixed by the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def poisson_count(rate: Column, u: Column) -> Column:
    """The smallest k at which the Poisson distribution with mean ``rate`` reaches ``u``.

    Terms are built from their logarithms, so large rates do not underflow. The search covers 12 standard deviations
    and 40 counts on both sides of the mean; outside them lies less than 1e-16 of the distribution.
    """
    spread = F.ceil(12 * F.sqrt(rate) + 40)
    lowest = F.floor(rate) - spread
    # From 100 on, Stirling's series gives the logarithm of a factorial to double precision.
    first = F.when(lowest >= 100, lowest).otherwise(0)
    series = 1 / (12 * first) - 1 / (360 * F.pow(first, F.lit(3))) + 1 / (1260 * F.pow(first, F.lit(5)))
    log_first = first * F.log(rate / first) + first - rate - 0.5 * F.log(2 * math.pi * first) - series
    log_p = F.when(first > 0, log_first).otherwise(-rate)
    start = F.struct(log_p.alias("log_p"), F.exp(log_p).alias("cdf"), first.alias("count"))

    def step(acc, k):
        log_p = acc["log_p"] + F.log(rate) - F.log(k)
        below = acc["cdf"] <= u
        return F.struct(
            log_p.alias("log_p"),
            F.when(below, acc["cdf"] + F.exp(log_p)).otherwise(acc["cdf"]).alias("cdf"),
            F.when(below, k).otherwise(acc["count"]).alias("count"),
        )

    drawn = F.aggregate(F.sequence(first + 1, F.floor(rate) + spread), start, step, lambda acc: acc["count"])
    return F.when(rate > 0, drawn).otherwise(0)


def exploded_copies(rows: DataFrame, highest_rate: float, part_copies: int = 1000) -> DataFrame:
    """Each of ``rows`` (``u``, ``copies``) as often as ``copies`` says, numbered from 0 in ``copy_no``.

    Copies are made in parts of ``part_copies``. Where a document may have several parts, they are dealt over all tasks
    first, so no task makes all copies of a document that stands for a whole source.
    """
    parts = F.ceil(F.col("copies") / part_copies)
    rows = rows.filter("copies > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    if highest_rate > part_copies:
        # A fixed number of tasks: by their size before the copies are made, Spark would merge the parts into few.
        rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "u", "part")
    first = F.col("part") * part_copies
    copies = F.sequence(first, F.least(first + part_copies, "copies") - 1)
    return rows.withColumn("copy_no", F.explode(copies)).drop("part", "copies")


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None, size: float) -> DataFrame:
    """Mean copies per document of each source, so that ``size`` times the input comes out at the target weights."""
    counts = checkpointed(docs.groupBy(F.coalesce("source", F.lit("")).alias("mix_source")).agg(F.count("*").alias("n")))
    if weights is None:
        weight = F.lit(1.0)
    else:
        weight = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for w in weights.items() for x in w]), "mix_source"), F.lit(0.0))
    counts = counts.withColumn("weight", weight)
    totals = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not totals["weight"]:
        return counts.select("mix_source", F.lit(0.0).alias("mix_rate"))
    target = size * totals["n"] / totals["weight"]
    return counts.select("mix_source", (F.col("weight") * target / F.col("n")).alias("mix_rate"))


def drawn_copies(docs: DataFrame, weights: Mapping[str, float] | None, size: float, seed: int) -> DataFrame:
    """The copies that :func:`mix_sources` draws, in their order: rows of ``docs`` as structs ``doc``, and ``copy_no``."""
    rates = checkpointed(repetition_rates(docs, weights, size))
    source = F.coalesce("source", F.lit(""))
    u = uniform_hash(F.lit(seed), "doc_id", "text")
    rows = docs.select(F.struct("*").alias("doc"), source.alias("mix_source"), u.alias("u"))
    rows = rows.join(rates, "mix_source").withColumn("copies", poisson_count(F.col("mix_rate"), F.col("u")))
    highest = rates.agg(F.max("mix_rate")).first()[0] or 0.0
    rows = exploded_copies(rows.select("doc", "u", "copies"), highest)
    rows = rows.withColumn("order_key", F.xxhash64(F.lit(seed + 1), "u", "copy_no"))
    return rows.repartition("order_key").sortWithinPartitions("order_key").select("doc", "copy_no")


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, seed: int = 17
) -> DataFrame:
    """Return ``docs`` replicated to the target weights of their sources, in a random order over the whole corpus.

    ``weights`` maps sources to relative weights; a source that it leaves out gets none. Without it, all sources get
    the same weight. The result has about ``size`` times the input's rows, with the columns of ``docs`` and
    ``copy_no`` (from 0), which replaces a column of that name. A null source is a source named ''. Rows repeated in the
    input draw the same count. An empty table stays empty.

    The order is that of a number hashed for each copy: copies are dealt over all partitions by it and sorted within
    them. Copies of one document go separate ways, and a hot source is spread like any other.
    """
    rows = drawn_copies(docs, weights, size, seed)
    return rows.select(F.col("doc").dropFields("copy_no").alias("doc"), "copy_no").select("doc.*", "copy_no")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents mixed so that every source weighs the same, with their own columns."""
    return drawn_copies(docs, None, 1.0, 17).select("doc.*")
