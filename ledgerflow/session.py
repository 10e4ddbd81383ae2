"""Session helpers: building a session, finding the shared work folder, and stored stages."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SPLIT_BYTES = "16m"
# Ledger cells take about twelve times as much memory while they are grouped as they do in a shuffle.
TASK_BYTES = "16m"
# More than 200 would be sorted in memory before they are sent.
SHUFFLE_PARTITIONS = 200


def build_session(app_name: str = "ledgerflow", master: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    UTC session time, ANSI mode and adaptive execution are required by the jobs; on a cluster the
    remaining sizing comes from the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.caseSensitive", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the session settings the jobs depend on to an existing session.

    Column names are case-sensitive: extracts may carry both ``age`` and ``Age``, and they are two
    columns. Times are UTC.

    A task's memory must not grow with the tables. Ledger lines take about eight bytes each in Parquet, so a file split of
    Spark's default size holds millions of accounts and dates to group; and a fixed number of shuffle partitions makes each
    of them larger. Unless the cluster sets its own sizes, splits are small, and shuffles start from many partitions, of
    which adaptive execution joins small ones up to the size of a split. Tables are written with zstd, as most are stages
    that are read once or twice.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.caseSensitive", "true")
    partitions = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.parquet.compression.codec": "zstd",
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream progress below it. A local session without the
    setting gets a fresh folder of its own; a cluster session without it is an error, because a
    machine-local folder is not visible to the executors.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of a job; nothing else writes there."""
    return f"{work_root(spark)}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared work root and read it back.

    This cuts the lineage (a lost executor recomputes from the written files, not the whole
    upstream plan), evaluates ``df`` exactly once, and gives the planner the real size of the
    result for its join choices. Used before a table is rewritten from data derived from it.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    for made in _open_scopes:
        made.append(path)
    with case_sensitive_names(spark):
        df.write.parquet(path)
        return spark.read.parquet(path)


_open_scopes: list[list[str]] = []


@contextmanager
def stages_dropped_after(spark: SparkSession):
    """Remove the stages that :func:`checkpointed` stores inside the block once the block ends.

    For jobs whose result is a written table: nothing that outlives the block may read the stages.
    """
    made: list[str] = []
    _open_scopes.append(made)
    try:
        yield
    finally:
        _open_scopes.pop()
        for path in made:
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def only_result_kept(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Store the result of ``build`` like :func:`checkpointed`, and remove the stages that were stored on the way to it."""
    path = run_folder(spark, "stage")
    with stages_dropped_after(spark), case_sensitive_names(spark):
        build().write.parquet(path)
    for made in _open_scopes:
        made.append(path)
    with case_sensitive_names(spark):
        return spark.read.parquet(path)


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str):
    """Give a session setting another value while the block runs, then restore it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def case_sensitive_names(spark: SparkSession):
    """Match column names case-sensitively while the block runs, then restore the setting.

    Spark compares column names ignoring case by default, which would treat two columns such as
    ``age`` and ``Age`` as one when writing or reading a table that holds both.
    """
    return changed_setting(spark, "spark.sql.caseSensitive", "true")
