"""Write web pages to WARC files in which equal payloads are stored once, and read them back.

Only headers, not pages, decide what is stored: they are grouped by payload digest, and the page
with the smallest id is the original. Its record is a response. The other pages with that
payload become revisit records, which refer to it. On reading, revisits are resolved by joining
them to the responses they refer to. Spark's own writer puts the files in place, so a lost task
leaves no partial archive behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import map_rows, shared_folder, table

END = "\r\n"
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 digest in base 32: every five hexadecimal digits make four letters."""
    digest = F.sha1(payload.cast("binary"))
    return F.concat(*(
        F.translate(F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0"), HEX32, BASE32) for at in range(1, 41, 5)
    ))


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, digest and the id of the page that holds the payload's original.

    Payloads of under `least_bytes` bytes are originals wherever they occur.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    payloads = payloads.withColumn("digest", payload_digest(F.col("payload")))
    originals = payloads.filter(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("of")).agg(F.min("page_id").alias("original"))
    return payloads.join(originals, F.col("digest") == F.col("of"), "left").drop("of")


def records(payloads: DataFrame) -> DataFrame:
    """One WARC record per row, as text without its closing blank lines."""
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    lines = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(revisit, PROFILE),
        "WARC-Refers-To": F.when(revisit, name("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header = F.concat_ws(END, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in lines.items()))
    return payloads.select(F.concat(header, F.lit(END * 2), block).alias("value"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write `pages` to new gzip-compressed WARC files in `folder`, a new folder that all executors reach."""
    records(with_originals(pages, least_bytes)).write.text(folder, compression="gzip", lineSep=END * 2)


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the content block of each record."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        yield fields, archive.read(int(fields["Content-Length"]))


def read_archives(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Per record: page_id, length and digest of the full payload, record_type, refers_to.

    The payload of a response is measured as read. A revisit gets what its original has.
    """

    def rows(files: Iterator[dict]) -> Iterator[tuple]:
        for file in files:
            with gzip.open(io.BytesIO(file["content"])) as archive:
                for fields, block in parse(archive):
                    page, original = (fields.get(k, "")[10:-1] or None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    digest, size = fields["WARC-Payload-Digest"][5:], None
                    if fields["WARC-Type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                    yield page, size, digest, fields["WARC-Type"], original

    files = spark.read.format("binaryFile").load(folder).select("content")
    found = map_rows(files, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string", rows)
    originals = found.filter("record_type = 'response'").groupBy(
        F.col("page_id").alias("of"), F.col("payload_digest").alias("of_digest")
    ).agg(F.max("payload_bytes").alias("of_bytes"))
    resolved = found.join(originals, (F.col("refers_to") == F.col("of")) & (F.col("payload_digest") == F.col("of_digest")), "left")
    return resolved.select(
        F.col("page_id").cast(id_type), F.coalesce("payload_bytes", "of_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast(id_type),
    )


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write `pages` to archives in `folder` and return what reading them back gives.

    A null html counts as empty, and so has an empty payload. Every row gives a record. Rows
    that repeat an original's id and payload are responses like it. Among pages without an id,
    equal payloads are all responses.
    """
    write_archives(pages, folder, least_bytes)
    return read_archives(pages.sparkSession, folder, pages.schema["page_id"].dataType.simpleString())


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages, written to archives in the shared folder and read back."""
    return archive_pages(table(spark, root, "pages"), f"{shared_folder(spark)}/archives-{uuid4().hex}")
