"""Store web pages in a WARC archive, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupcast.llm.bloom import BloomFilter
from cupcast.llm.warc_source import read_warc, write_warc
from cupcast.operators.lookups import lookup
from cupcast.scratch import materialize, materialized

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_page_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row, dated `date` (default: now).

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest id
    is written as a response and the rest as revisits that refer to it. Null ids rank lowest, and
    ties produce exactly one response. Null html becomes an empty payload, payloads are never
    truncated, and a null url becomes "about:blank". Empty input produces an empty directory.
    Extra columns are ignored, regardless of name.

    Only candidate duplicates are shuffled; all other pages are written directly.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    duplicate_filter = BloomFilter.of_repeats(hashed, "sha1")
    is_candidate = duplicate_filter.may_hold("sha1") & (
        F.length("payload") >= min_revisit_bytes
    )
    with_row_id = hashed.withColumn("row", F.monotonically_increasing_id())
    keyed = with_row_id.withColumn("own", F.struct("page_id", "row", "url"))
    with materialized(keyed.where(is_candidate)) as candidates:
        responses = candidates.groupBy("sha1").agg(F.max("own").alias("response"))
        resolved = lookup(candidates, responses, ["sha1"]).unionByName(
            keyed.where(~is_candidate).withColumn("response", F.col("own"))
        )
        write_warc(_build_records(resolved, date or datetime.now(UTC)), path)


def read_page_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` per record.

    Size and digest are computed from the stored payload. A revisit takes them from the response it
    references, and its `refers_to` is that response's page id.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")
    responses = materialize(
        read_warc(spark, path, where="record_type = 'response'")
        .withColumn("sha1", F.sha1("payload"))
        .select(
            page_id,
            F.length("payload").cast("long").alias("payload_bytes"),
            _hex_to_base32("sha1").alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisits = read_warc(
        spark, path, where="record_type = 'revisit'", blocks=False
    ).select(page_id, "record_type", F.col("refers_to").alias("record_id"))
    originals = responses.withColumnRenamed("page_id", "refers_to").drop("record_type")
    resolved = lookup(revisits, originals, ["record_id"])
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _build_records(pages: DataFrame, date: datetime) -> DataFrame:
    is_revisit = F.col("own.row") != F.col("response.row")
    warc_date = F.lit(date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    headers = {
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _target_uri("response")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
    }
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("own", warc_date).alias("record_id"),
        warc_date.alias("date"),
        _target_uri("own").alias("target_uri"),
        F.concat(F.lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
        F.when(is_revisit, _record_id("response", warc_date)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(HTTP_HEAD), F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _target_uri(page_col: str) -> Column:
    return F.coalesce(F.col(f"{page_col}.url"), F.lit("about:blank"))


def _record_id(page_col: str, warc_date: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without reading it."""
    digest = F.md5(
        F.concat_ws(" ", warc_date, "sha1", f"{page_col}.row", f"{page_col}.page_id")
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to base 32, mapping every ten hex digits to eight characters."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_col, n, 10), 16, 32), 8, "0")
        for n in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)
