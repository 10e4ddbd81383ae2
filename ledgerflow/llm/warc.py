"""Content-addressed web archive: every payload stored once, record headers kept apart and exact.

An archive is a folder with two tables. ``payloads`` holds each distinct payload under its SHA-256. ``headers`` holds
the header bytes of every WARC record as they were written, with the digest of the payload they belong to. Original
records come back by joining the two; every payload is checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed, run_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it: 40 bits, or 8 symbols, at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(captured_at: str) -> Column:
    """The WARC and HTTP header lines of a record, up to the payload."""
    revisit = F.col("page_id").isNotNull() & ~F.col("is_response")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n_bytes", F.lit("\r\n\r\n")
    )
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    # A line break in an address would end its header line.
    address = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("response_id"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) into ``folder``, which must not hold an archive yet.

    Among pages with equal payloads the one with the largest page_id is the response and the others revisit it. A
    null html is an empty payload. Rows repeated with the same page_id become one response and revisits of it; a row
    without a page_id is always a response of its own. Other columns are ignored. Payloads are reduced to one per
    digest before they are shuffled, so a page copied millions of times costs each task one copy.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    pages.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    records = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        "url",
        "digest",
        F.octet_length("payload").cast("long").alias("n_bytes"),
        base32_sha1(F.col("payload")).alias("sha1"),
    )
    records = checkpointed(records)
    last = F.max(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "row"))).alias("last")
    responses = records.groupBy("digest").agg(last)
    records = records.join(responses, "digest").withColumns(
        {"is_response": F.col("last.row") == F.col("row"), "response_id": F.col("last.page_id")}
    )
    headers = records.select("page_id", "digest", _headers(captured_at).alias("header"))
    headers.write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records back: ``page_id``, ``header``, ``payload``, its size and its SHA-1 in base32.

    A record's bytes are the header, the payload unless it is a revisit, and two line breaks. Reading fails when a
    stored payload does not match its digest.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "digest"))
    payloads = payloads.select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(intact, base32_sha1(F.col("payload"))).otherwise(damaged).alias("payload_digest"),
    )
    headers = spark.read.schema("page_id long, digest string, header string").parquet(f"{folder}/headers")
    return headers.join(payloads, "digest").drop("digest")


def record_bytes() -> Column:
    """A restored record exactly as a WARC file holds it."""
    payload = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), payload, F.lit(b"\r\n\r\n"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages, read the archive back and describe each record from what was stored."""
    folder = run_folder(pages.sparkSession, "archive")
    write_archive(pages, folder)
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    return read_archive(pages.sparkSession, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        F.nullif(field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>"), F.lit("")).cast("long").alias("refers_to"),
    )
