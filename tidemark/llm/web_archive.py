"""A content-addressed web archive in the WARC record format.

The archive is two tables. ``payloads`` has the bytes of each distinct payload once, under
their SHA-256. ``records`` has the exact header bytes of every record and the digest of its
payload. Joining the two gives back each original record, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import shared_folder

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The digits of base 32 as Spark writes them and as RFC 4648 does.
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of some bytes in base 32, as WARC headers write it."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def record_uri(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(">"))


def _header(date: str) -> Column:
    """The WARC and HTTP headers of a record, up to where its payload begins."""
    revisit = F.col("refers_to").isNotNull()
    url = F.coalesce(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), F.regexp_replace(record_uri("page_id"), "[<>]", ""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(END * 2))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_uri("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_uri("refers_to"), F.lit(f"{END}WARC-Profile: {PROFILE}"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), http)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Of records with equal payloads of at least ``least_bytes``, that of the largest id is the
    response and the others revisit it; rows that share this id are all responses. A null
    ``html`` is an empty payload, a null ``url`` becomes the record's own name, and line
    ends in an url are escaped. ``date`` is the time of the crawl. Two payloads of one
    digest but different length or SHA-1 stop the job.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    facts = rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"))
    facts.write.parquet(f"{folder}/facts")
    facts = pages.sparkSession.read.parquet(f"{folder}/facts")

    mark = F.struct("payload_bytes", "payload_digest")
    same = F.when(F.min(mark) == F.max(mark), F.max("page_id")).otherwise(F.raise_error(F.lit("different payloads have one digest")))
    heads = facts.groupBy("digest").agg(same.alias("head"))
    refers_to = F.when((F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("head")), F.col("head"))
    records = facts.join(heads, "digest").withColumn("refers_to", refers_to)
    records.select("page_id", "digest", _header(date).cast("binary").alias("header")).write.parquet(f"{folder}/records")
    rows.groupBy(F.sha2("payload", 256).alias("digest")).agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads, each checked against its digest."""
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    return spark.read.parquet(f"{folder}/payloads").select("digest", sound.alias("payload"))


def _field(name: str, pattern: str) -> Column:
    return F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: {pattern}\r\n", 1)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive says of each record: ``page_id``, size and digest of the full payload, type and what it refers to.

    Size and digest are those of the stored bytes; a header that tells another digest stops the job.
    """
    contents = _payloads(spark, folder).select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("stored_digest"))
    records = spark.read.parquet(f"{folder}/records").join(contents, "digest")
    told = _field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)")
    return records.select(
        "page_id",
        "payload_bytes",
        F.when(told == F.col("stored_digest"), told).otherwise(F.raise_error(F.lit("a header and its payload differ"))).alias("payload_digest"),
        _field("WARC-Type", "([a-z]+)").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").try_cast("long").alias("refers_to"),
    )


def original_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as it stands in a WARC file (``record``), and its full ``payload``, revisits included."""
    block = F.when(_field("WARC-Type", "([a-z]+)") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    joined = spark.read.parquet(f"{folder}/records").join(_payloads(spark, folder), "digest")
    return joined.select("page_id", F.concat("header", block, F.lit((END * 2).encode())).alias("record"), "payload")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the whole ``pages`` table, then read the archive back."""
    folder = shared_folder(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_records(spark, folder)
