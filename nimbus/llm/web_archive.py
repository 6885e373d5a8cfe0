"""Content-addressed web archive: each payload is stored once, record headers are kept beside it.

``payloads`` holds one row per SHA-256 digest with the bytes; ``records`` holds
the exact WARC header of every page with that digest. Reading verifies each
payload against its digest and joins the two tables back into records. A page
whose payload another page already stores is a ``revisit`` of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.session import job
from nimbus.sources.tables import read_table, run_dir

CAPTURED_AT = "1970-01-01T00:00:00Z"
REVISIT_FROM = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each ten hex digits are eight base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def store_pages(
    pages: DataFrame, path: str, revisit_from: int = REVISIT_FROM, captured_at: str = CAPTURED_AT
) -> tuple[DataFrame, DataFrame]:
    """Write the archive of ``pages`` (page_id, url, html) below ``path``; returns its records and payloads.

    Of equal payloads of at least ``revisit_from`` bytes, the page with the
    smallest id is the response and the others revisit it; shorter payloads are
    all responses. A null html is an empty payload, a null url an empty target,
    and line breaks in a url are percent-encoded. Repeated rows of the smallest
    page are responses too. Pages without an id revisit the page that has one.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored = pages.groupBy("digest").agg(F.min("page_id").alias("holder"), F.first("payload").alias("payload"))
    stored.write.option("compression", "zstd").parquet(f"{path}/payloads")
    payloads = spark.read.schema(stored.schema).parquet(f"{path}/payloads")

    described = pages.select("page_id", "url", "digest", F.length("payload").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    described = described.join(payloads.select("digest", "holder"), "digest")
    revisit = (F.col("size") >= revisit_from) & F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    target = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("holder")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
    ]
    records = described.select("digest", F.concat_ws(BREAK, *fields).alias("header"))
    records.write.option("compression", "zstd").parquet(f"{path}/records")
    return spark.read.schema(records.schema).parquet(f"{path}/records"), payloads


def header_field(name: str) -> Column:
    """The value of a header line, or null where the record has no such line."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(F.col("header").contains(f"{BREAK}{name}: "), value)


def page_of(uri: Column) -> Column:
    return F.regexp_extract(uri, r"<urn:page:(-?\d*)>", 1).try_cast("long")


def verified(payloads: DataFrame) -> DataFrame:
    """The payloads, read again and hashed; one that doesn't fit its digest fails the job."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged.cast("binary"))
    return payloads.select("digest", checked.alias("payload"))


def warc_records(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """The original records: header, an empty line, and for a response its payload, as column ``record``.

    Written with ``BREAK * 2`` between them they are a WARC file.
    """
    held = header_field("WARC-Type") == "response"
    block = F.when(held, F.col("payload")).otherwise(F.lit(b""))
    head = F.encode(F.concat("header", F.lit(BREAK * 2)), "UTF-8")
    return records.join(verified(payloads), "digest").select(F.concat(head, block).alias("record"))


def read_pages(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """What the archive says of each page; digest and size are those of the verified payload."""
    facts = verified(payloads).select(
        "digest", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    return records.join(facts, "digest").select(
        page_of(header_field("WARC-Record-ID")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        page_of(header_field("WARC-Refers-To")).alias("refers_to"),
    )


@job
def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of the ``pages`` table and read the archive back."""
    return read_pages(*store_pages(read_table(spark, data_dir, "pages"), run_dir(spark, "web-archive")))
