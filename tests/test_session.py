"""Session settings that the jobs rely on."""

from __future__ import annotations

from ledgerflow.session import configure

SPLIT = "spark.sql.files.maxPartitionBytes"
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
JOINED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_stay_small_unless_the_cluster_sets_their_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    configure(session)
    assert (session.conf.get(SPLIT), session.conf.get(FIRST_PARTITIONS)) == ("16m", "200")
    sized = spark.newSession()
    sized.conf.set(SPLIT, "1m")
    sized.conf.set("spark.sql.shuffle.partitions", "900")
    configure(sized)
    assert (sized.conf.get(SPLIT), sized.conf.get(FIRST_PARTITIONS)) == ("1m", "900")


def test_shuffle_partitions_are_joined_to_small_tasks_unless_the_cluster_sets_their_size(spark):
    session, sized = spark.newSession(), spark.newSession()
    sized.conf.set(JOINED, "48m")
    for each in (session, sized):
        configure(each)
    assert (session.conf.get(JOINED), sized.conf.get(JOINED)) == ("16m", "48m")
