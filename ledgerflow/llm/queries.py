"""The corpus operators as jobs over a folder of tables: each takes (spark, folder) and reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import (
    collocations,
    line_templates,
    main_text,
    mixing,
    near_duplicates,
    packing,
    quality,
    quality_classifier,
    secrets,
    sharding,
    vector_search,
    warc,
    whitening,
)
from ledgerflow.sources.tables import read_table


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_spans(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents replicated so that every source weighs the same, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.sharded_documents(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive of all pages, as read back from it."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template an earlier document has."""
    return line_templates.drop_repeated_templates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that every document belongs to."""
    return near_duplicates.similar_texts(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return vector_search.neighbours_of_every_twentieth(read_table(spark, folder, "embeddings"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one, by a model of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality_classifier.score_documents(documents, labels)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four components of largest variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
