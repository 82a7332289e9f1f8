"""A web archive that stores every payload once.

An archive folder holds two Parquet tables.  ``payloads`` has each distinct
payload under its SHA-256 digest; ``records`` has one row per captured page
with the exact WARC and HTTP header text of its record and the digest of its
payload.  A join of the two gives the original records back.  Reading checks
every payload against its digest.

The first capture of a payload, the one with the smallest id, is a
``response`` record; later ones are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of ``payload`` in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uuid(*parts: Column) -> Column:
    return F.regexp_replace(
        F.md5(F.concat_ws(" ", *[p.cast("string") for p in parts])), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )


def _headers(id_col: str, captured: str) -> Column:
    """Header text of a record, up to and including the empty line before its payload."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(BREAK * 2),
    )
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", "")),  # null: no such line
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), _uuid(F.col(id_col), F.col("digest")), F.lit(">")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(
            revisit, F.concat(F.lit("WARC-Refers-To: <urn:uuid:"), _uuid(F.col("refers_to"), F.col("digest")), F.lit(">"))
        ),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")),
    ]
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(BREAK * 2), http)


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    html_col: str = "html",
    url_col: str = "url",
    min_bytes: int = 0,
    captured: str = "1970-01-01T00:00:00Z",
) -> None:
    """Archive ``pages`` in ``folder``, which must not exist yet.

    A null payload counts as an empty one.  Payloads of under ``min_bytes``
    are responses however often they occur.  Rows that repeat the smallest id
    of a payload are responses too; a row without an id is one only if no row
    with an id has its payload.  Other columns are ignored.
    """
    payload = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    captures = pages.select(
        F.col(id_col), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    # Payloads meet by digest, copies combined before the shuffle.
    captures.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(
        f"{folder}/payloads"
    )
    described = captures.select(
        id_col,
        "url",
        "digest",
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    first = described.groupBy("digest").agg(F.min(id_col).alias("first_id"))
    again = (F.col("payload_bytes") >= min_bytes) & ~F.col(id_col).eqNullSafe(F.col("first_id"))
    records = (
        described.join(first, "digest")
        .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(again, F.col("first_id")))
        .withColumn("headers", _headers(id_col, captured))
    )
    records.select(id_col, "record_type", "refers_to", "digest", "headers").write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record with its payload.

    Columns: the id, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest``, ``payload`` and ``record``, the WARC record as it
    stands in an archive file (a revisit's without the payload).  A payload
    that does not match its digest fails the query.
    """
    found = F.col("payload")
    sound = F.when(F.sha2(found, 256) == F.col("digest"), found).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    )
    payloads = (
        spark.read.parquet(f"{folder}/payloads")
        .withColumn("payload", sound)
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .withColumn("payload_digest", base32_sha1(F.col("payload")))
    )
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (
        spark.read.parquet(f"{folder}/records")
        .join(payloads, "digest")
        .withColumn("record", F.concat(F.encode("headers", "UTF-8"), body, F.lit((BREAK * 2).encode())))
        .drop("digest", "headers")
    )
