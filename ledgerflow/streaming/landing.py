"""Stream loader for CSV extracts: load each object once, as soon as all of its lines have landed.

Two streams run from one checkpoint folder:

* the line stream is copied into a staged-lines table by the file sink, which commits each
  micro-batch exactly once;
* the object-listing stream drives loading. An object is complete when its staged lines add up to
  its size in bytes (UTF-8 text plus one newline per line); zero-byte objects are skipped.
  Complete objects move their lines into the raw store, and the stacked table is updated.

Every step of a micro-batch can be replayed without effect: stores are appended by key, the
schema is derived from per-object statistics stored by key, and the stacked table is compared
with the schema on disk. When new objects leave the schema unchanged, their typed rows are
appended; when they add a column, widen a type or move a column, the table is rewritten from the
raw store. The stored table keeps ``object_key`` and ``line_no`` so appends are idempotent;
:func:`read_loaded_table` returns only the data columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import landing as ops
from ledgerflow.operators.type_summaries import object_column_stats, stacked_schema
from ledgerflow.session import case_sensitive_names, checkpointed, stages_dropped_after
from ledgerflow.sinks.files import append_unseen, path_exists
from ledgerflow.sources import landing as src
from ledgerflow.sources import schemas
from ledgerflow.streaming.common import file_stream, for_each_batch, run_until_caught_up

PROVENANCE = ["object_key", "line_no"]


class StreamLoadPaths:
    """Folders of one stream loader: state tables under ``state`` and the loaded table ``table``."""

    def __init__(self, state: str, table: str):
        self.staged_lines = f"{state}/staged_lines"
        self.registry = f"{state}/registry"
        self.loaded = f"{state}/loaded"
        self.raw = f"{state}/raw_lines"
        self.object_stats = f"{state}/object_stats"
        self.checkpoints = f"{state}/checkpoints"
        self.table = table


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def stored_schema(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Data columns and types of the stacked table on disk (empty when it does not exist yet)."""
    if not path_exists(spark, path):
        return []
    with case_sensitive_names(spark):
        fields = spark.read.parquet(path).schema.fields
    return [(f.name, f.dataType.simpleString()) for f in fields if f.name not in PROVENANCE]


def typed_rows(lines: DataFrame, heads: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Typed stacked rows with their provenance key."""
    aligned = src.data_lines(lines, heads).select(
        *PROVENANCE,
        F.map_from_entries(
            F.transform("pairs", lambda p: F.struct(p["names"], src.null_if_token(p["fields"])))
        ).alias("row"),
    )
    return aligned.select(
        *PROVENANCE, *[ops.typed_value(F.col("row").getItem(name), t).alias(name) for name, t in schema]
    )


def register_objects(batch: DataFrame, paths: StreamLoadPaths, prefix: str) -> None:
    """Note the objects of one micro-batch of the listing; replaying it changes nothing."""
    listed = src.objects_under(batch, prefix).select("object_key", "size_bytes", "skipped")
    append_unseen(listed, paths.registry, ["object_key"], [F.col("size_bytes").desc()])


def load_complete_objects(spark: SparkSession, paths: StreamLoadPaths) -> None:
    """Load every noted object whose lines are all in and that is not loaded yet."""
    if not path_exists(spark, paths.registry):
        return
    registry = spark.read.parquet(paths.registry)
    loaded = _read_or_empty(spark, paths.loaded, "object_key string, skipped boolean")
    pending = registry.join(loaded.select("object_key"), "object_key", "left_anti")
    staged = _read_or_empty(spark, paths.staged_lines, schemas.LANDING_LINES)
    landed = (
        staged.join(pending.select("object_key"), "object_key")
        .groupBy("object_key")
        .agg(F.sum(F.octet_length("line") + 1).alias("landed_bytes"))
    )
    complete = checkpointed(
        pending.join(landed, "object_key", "left")
        .filter(F.col("skipped") | (F.coalesce("landed_bytes", F.lit(0)) == F.col("size_bytes")))
        .select("object_key", "skipped")
    )
    if complete.limit(1).count() == 0:
        return
    usable = complete.filter(~F.col("skipped")).select("object_key")
    if usable.limit(1).count() > 0:
        new_lines = staged.join(usable, "object_key")
        append_unseen(new_lines, paths.raw, ["object_key", "line_no"], [F.col("line")])
        update_table(spark, paths, usable)
    append_unseen(complete, paths.loaded, ["object_key"], [F.col("skipped")])


def update_table(spark: SparkSession, paths: StreamLoadPaths, usable: DataFrame) -> None:
    """Add newly loaded objects to the stacked table, rewriting it only when the schema changes."""
    raw = spark.read.parquet(paths.raw)
    new_raw = raw.join(usable, "object_key")
    new_heads = src.headers(new_raw, usable)
    append_unseen(object_column_stats(new_heads, new_raw), paths.object_stats, ["object_key", "column_name"], [F.col("position")])
    schema = stacked_schema(spark.read.parquet(paths.object_stats))
    with case_sensitive_names(spark):
        if stored_schema(spark, paths.table) == schema:
            append_unseen(typed_rows(new_raw, new_heads, schema), paths.table, PROVENANCE, [F.col("object_key")])
        else:
            heads = src.headers(raw, raw.select("object_key").distinct())
            typed_rows(raw, heads, schema).write.mode("overwrite").parquet(paths.table)


class _ObjectHandler:
    def __init__(self, paths: StreamLoadPaths, prefix: str):
        self.paths = paths
        self.prefix = prefix

    def __call__(self, batch: DataFrame, _epoch: int) -> None:
        register_objects(batch, self.paths, self.prefix)


def landing_stream_load(
    spark: SparkSession,
    objects_source: str,
    lines_source: str,
    paths: StreamLoadPaths,
    prefix: str = src.EXTRACT_PREFIX,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run both streams until they have caught up with the landed files."""
    lines = file_stream(spark, lines_source, schemas.LANDING_LINES, max_files_per_trigger)
    run_until_caught_up(
        lines.writeStream.format("parquet").option("path", paths.staged_lines), f"{paths.checkpoints}/lines"
    )
    objects = file_stream(spark, objects_source, schemas.LANDING_OBJECTS, max_files_per_trigger)
    run_until_caught_up(for_each_batch(objects, _ObjectHandler(paths, prefix)), f"{paths.checkpoints}/objects")
    with stages_dropped_after(spark):
        load_complete_objects(spark, paths)


def read_loaded_table(spark: SparkSession, paths: StreamLoadPaths) -> DataFrame:
    """The stacked table as loaded so far: data columns only, in first-seen order."""
    with case_sensitive_names(spark):
        return spark.read.parquet(paths.table).drop(*PROVENANCE)
