"""Write crawled pages to WARC archives with payload deduplication, and read their metadata back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.warc import read_warc, write_warc
from listing_lake.operators.grouping import join_null_safe
from listing_lake.sources.scratch import broadcast_if_small, materialize

# Below this size a reference takes more space than the payload.
MIN_DEDUP_BYTES = 100

_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
    crawled_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, ignoring other columns.

    The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads
    of at least ``min_dedup_bytes``, the one with the smallest id is written as a ``response`` and
    the rest as ``revisit`` records that refer to it. A page with a null id is a response that is
    never referenced, and a page with a null URL has no target URI. Duplicate rows produce duplicate
    records. Only digests are shuffled, unless there are too many revisits to broadcast.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.unhex(F.sha2("payload", 256)), "size": F.octet_length("payload")}
    )
    digests = hashed_pages.filter(F.col("size") >= min_dedup_bytes).select(
        "page_id", "digest"
    )
    digests = materialize(digests, "digests")
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = (
        join_null_safe(digests, originals, ["digest"])
        .filter("original < page_id")
        .distinct()
    )
    is_revisit = F.col("original").isNotNull()
    warc_date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = hashed_pages.join(
        broadcast_if_small(revisits), ["page_id", "digest"], "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _record_id("page_id").alias("warc_record_id"),
        F.lit(warc_date).alias("warc_date"),
        F.col("url").alias("warc_target_uri"),
        F.col("page_id").cast("string").alias("warc_page_id"),
        F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))).alias(
            "warc_payload_digest"
        ),
        F.when(is_revisit, _record_id("original")).alias("warc_refers_to"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("warc_profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_HTTP_HEADERS), F.col("size").cast("string")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest`` and ``record_type`` per record.

    Size and SHA-256 are computed from the stored payload. A revisit takes both from the response
    it references, with that page's id in ``refers_to``; all three are null if the response is
    missing.
    """
    page_id = F.col("warc_page_id").try_cast("long").alias("page_id")
    headers = ["warc_type", "warc_page_id", "warc_record_id", "warc_refers_to"]
    responses = read_warc(
        spark, path, [*headers, "payload"], "warc_type = 'response'"
    ).select(
        "warc_record_id",
        page_id,
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    responses = materialize(responses, "responses")
    revisits = read_warc(spark, path, headers, "warc_type = 'revisit'").select(
        page_id, F.col("warc_refers_to").alias("warc_record_id")
    )
    originals = responses.distinct().withColumnRenamed("page_id", "refers_to")
    resolved = join_null_safe(revisits, originals, ["warc_record_id"], "left")
    return (
        responses.withColumn("record_type", F.lit("response"))
        .unionByName(resolved.withColumn("record_type", F.lit("revisit")), True)
        .drop("warc_record_id")
    )


def _record_id(id_column: str) -> Column:
    """Build a deterministic, name-based UUID from the page's id and payload digest."""
    name = F.concat_ws(" ", F.col(id_column).cast("string"), F.hex("digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
