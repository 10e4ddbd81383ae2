"""Line deduplication by a tree of line templates, as log parsers use it.

A line descends a tree of fixed depth: by its number of tokens, then by its leading tokens, then by the stretches of
text that follow. Fields that vary are generalised on the way: tokens with a digit count as one wildcard, and any one of
the stretches may differ. Lines that meet in a node share a template. A template that recurs across documents is
boilerplate or a copied passage; it stays in the first document that has it and is dropped from all others. Lines too
short or too numeric to generalise are compared on their exact tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

_DIGIT = re.compile(r"\d")


def template_nodes(line: str, leading: int, stretches: int, min_tokens: int) -> list[int]:
    """The tree nodes of a line: one for each stretch that is left open; none for a blank line.

    A line too short or too numeric to generalise has a single node, made of its exact tokens.
    """
    from xxhash import xxh3_64_intdigest

    tokens = line.split()
    n = len(tokens)
    if not n:
        return []
    exact = " ".join(tokens)
    if _DIGIT.search(line):
        tokens = ["*" if _DIGIT.search(t) else t for t in tokens]
    if n < min_tokens or tokens.count("*") * 2 > n:
        return [xxh3_64_intdigest(exact) - 2**63]
    lead = f"{n} {' '.join(tokens[:leading])}"
    bounds = [leading + (n - leading) * i // stretches for i in range(stretches + 1)]
    parts = [" ".join(tokens[a:b]) for a, b in zip(bounds, bounds[1:])]
    nodes = (f"{lead}\n{i}\n" + "\n".join(parts[:i] + parts[i + 1 :]) for i in range(stretches))
    return [xxh3_64_intdigest(node) - 2**63 for node in nodes]


def shortened_rows(docs: DataFrame, min_tokens: int, leading: int, stretches: int) -> DataFrame:
    """The rows of ``docs`` as structs ``doc``, their texts without repeated lines, and the count ``dropped_lines``."""
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id", text).alias("doc_key")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, doc_key, number, node)
                for doc_id, doc_key, text in zip(batch["doc_id"], batch["doc_key"], batch["text"])
                for number, line in enumerate(text.split("\n"))
                for node in template_nodes(line, leading, stretches, min_tokens)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "doc_key", "line_no", "node"])

    # Ids travel as text: pandas would turn whole numbers beside a null into floats.
    lines = docs.select(F.col("doc_id").cast("string"), key, text.alias("text")).mapInPandas(
        parse, "doc_id string, doc_key long, line_no int, node long"
    )
    doc = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "doc_key").alias("doc")
    lines = checkpointed(lines.select(doc, "line_no", "node"))
    nodes = lines.groupBy("node").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    shared = checkpointed(nodes.filter("first != last").select("node", "first"))
    later = lines.join(shared, "node").filter("doc != first")
    repeated = later.groupBy("doc.doc_key").agg(F.collect_set("line_no").alias("repeated"))
    rows = docs.select(F.struct("*").alias("doc"), key).join(repeated, "doc_key", "left")
    rows = rows.withColumn("lines", F.when(F.col("repeated").isNotNull(), F.split("doc.text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated")
    rest = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    rest = F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(rest)
    return rows.select(
        F.col("doc").withField("text", rest).alias("doc"), F.coalesce(F.size("repeated"), F.lit(0)).alias("dropped_lines")
    )


def drop_repeated_templates(
    docs: DataFrame, min_tokens: int = 8, leading: int = 2, stretches: int = 3
) -> DataFrame:
    """Return ``docs`` without lines whose template an earlier document has, and the count ``dropped_lines``.

    Documents are ordered by doc_id. Lines of fewer than ``min_tokens`` tokens, and lines mostly made of numbers, are
    dropped only where an earlier document has exactly the same tokens in a line. Blank lines and lines repeated within one
    document stay. Rows repeated in the input count as one document and are treated alike. A null text stays null. All
    other columns are kept as they are, but for one named ``dropped_lines``, which is replaced.
    """
    rows = shortened_rows(docs, min_tokens, leading, stretches)
    return rows.select(F.col("doc").dropFields("dropped_lines").alias("doc"), "dropped_lines").select("doc.*", "dropped_lines")


def documents_without_repeats(
    docs: DataFrame, min_tokens: int = 8, leading: int = 2, stretches: int = 3
) -> DataFrame:
    """The documents without repeated lines, with their own columns; documents with no text left are gone.

    ``n_chars``, where the input has it, follows the shorter text.
    """
    rows = shortened_rows(docs, min_tokens, leading, stretches).filter("dropped_lines = 0 or doc.text rlike '[^ \\t-\\r]'")
    if "n_chars" in docs.columns:
        length = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        length = F.when(F.col("dropped_lines") > 0, length).otherwise(F.col("doc.n_chars"))
        rows = rows.select(F.col("doc").withField("n_chars", length).alias("doc"))
    return rows.select("doc.*")
