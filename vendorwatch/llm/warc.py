"""Web archives: writing captures as WARC records, reading archives, and assembling transactions.

A capture is a response, or a revisit of an equal payload, with the request and
metadata records that are concurrent to it. Records are written with Spark's
text writer, one per row, so files appear whole and once whatever executors are
lost; the blank lines that end a record are the writer's line separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.tables import read_columns, run_folder

END = "\r\n"
GZIP = b"\x1f\x8b"
RECORD = (
    "record_id string, type string, target_uri string, concurrent_to array<string>, refers_to string, "
    "payload_digest string, payload_bytes long, fields map<string,string>, payload binary"
)


def base32_sha1(text: Column) -> Column:
    """SHA-1 in upper-case base 32; 5 hex digits make 4 of its digits."""
    hexed = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, *parts: Column) -> Column:
    """A stable record URI made from what identifies a capture."""
    name = F.md5(F.concat_ws("\x1f", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("\x00")) for p in parts]))
    pieces = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *pieces), F.lit(">"))


def record(fields: dict[str, Column | str], block: Column) -> Column:
    """One record as text, without the blank lines behind it; a null field is left out."""
    lines = [F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v.cast("string")) for k, v in fields.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, size), F.lit(END * 2), block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 3000) -> None:
    """Write every page as a request, a response or revisit, and a metadata record.

    Takes page_id, url and html; null html is an empty payload. Of captures with
    equal payloads of at least `min_revisit_bytes`, the one with the smallest
    page_id holds the payload and the others refer to it. Rows that repeat a page
    write equal records and read back as one capture.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    firsts = (
        rows.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "url")).alias("first"))
    )
    rows = rows.join(firsts, "digest", "left")
    own = record_id("response", F.col("page_id"), F.col("digest"), F.col("url"))
    first = record_id("response", F.col("first.page_id"), F.col("digest"), F.col("first.url"))
    again = F.coalesce(first != own, F.lit(False))
    common = {
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.when(F.col("url") != "", F.col("url")),
    }
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(END * 2),
        F.when(again, F.lit("")).otherwise(F.col("html")),
    )
    request = record(
        {"WARC-Type": "request", "WARC-Record-ID": record_id("request", own), "WARC-Concurrent-To": own, **common}
        | {"Content-Type": "application/http; msgtype=request"},
        F.lit(f"GET / HTTP/1.1{END * 2}"),
    )
    response = record(
        {"WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": own, **common}
        | {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Refers-To": F.when(again, first),
            "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type": "application/http; msgtype=response",
        },
        answer,
    )
    about = F.concat_ws(
        END,
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
        F.concat(F.lit("first-page-id: "), F.when(again, F.col("first.page_id").cast("string"))),
    )
    metadata = record(
        {"WARC-Type": "metadata", "WARC-Record-ID": record_id("metadata", own), "WARC-Concurrent-To": own, **common}
        | {"Content-Type": "application/warc-fields"},
        about,
    )
    rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write.option("lineSep", END * 2).option(
        "maxRecordsPerFile", records_per_file
    ).text(path, compression="gzip")


def parse_records(content: bytes) -> Iterator[tuple[list[tuple[str, str]], memoryview]]:
    """Header fields and block of each record, by the lengths that the records state.

    A record whose length can't be read, or goes beyond the file, is left out, and
    the next one is looked for behind its header.
    """
    view, at = memoryview(content), 0
    while (start := content.find(b"WARC/", at)) >= 0:
        stop = content.find(b"\r\n\r\n", start)
        if stop < 0:
            return
        lines = content[start:stop].decode("utf-8", "replace").split(END)[1:]
        fields = [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)]
        size, at = whole_number(dict(fields).get("content-length")), stop + 4
        if size is not None and at + size <= len(content):
            yield fields, view[at : at + size]
            at += size


def whole_number(text: str | None) -> int | None:
    """The value of a header field that counts bytes; None where it is absent or damaged."""
    return int(text) if text and text.isascii() and text.isdigit() else None


def fields_of(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(END))
    return {k.strip().lower(): v.strip() for k, colon, v in pairs if colon}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of archives, gzipped or not, each file read by one task.

    Returns the columns of `RECORD`. `payload` has the HTTP body, or is null for
    other records and where `payloads` is false. `payload_bytes` and `payload_digest`
    of a response are those of the body as read, so a damaged one shows; a revisit,
    which has no body, gives the values that its headers state.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.string()) for n in ("record_id", "type", "target_uri")]
            + [("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string())]
            + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
        )
        for batch in batches:
            for content in batch.column("content"):
                data, rows = content.as_py(), []
                if data.startswith(GZIP):
                    data = gzip.decompress(data)
                for pairs, block in parse_records(data):
                    head, size, body, fields = dict(pairs), None, None, {}
                    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    if head.get("content-type", "").startswith("application/http"):
                        top, _, body = bytes(block).partition(b"\r\n\r\n")
                        fields = fields_of(top)
                        if head.get("warc-type") == "response":
                            size, digest = len(body), base64.b32encode(hashlib.sha1(body).digest()).decode()
                        else:
                            size = whole_number(fields.get("content-length"))
                        body = body if payloads else None
                    elif head.get("content-type") == "application/warc-fields":
                        fields = fields_of(bytes(block))
                    row = [head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri")]
                    row += [[v for k, v in pairs if k == "warc-concurrent-to"], head.get("warc-refers-to")]
                    row += [digest, size, [*fields.items()], body]
                    rows.append(row)
                columns = zip(*rows) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, and the requests and metadata concurrent to it.

    Either side may name the other in its concurrent-to fields. Records that
    repeat an id count once. A capture without requests or metadata has empty
    lists; requests and metadata of no capture are left out.
    """
    answer = F.col("type").isin("response", "revisit")
    whole = F.struct("record_id", "type", "fields").alias("record")
    answers = records.filter(answer).dropDuplicates(["record_id"])
    others = records.filter(~answer).select("record_id", whole, "concurrent_to")
    named = others.select(F.explode("concurrent_to").alias("capture"), "record")
    naming = records.filter(answer & (F.size("concurrent_to") > 0)).select(
        F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("record_id")
    )
    linked = named.unionByName(naming.join(others, "record_id").select("capture", "record"))

    def of(kind: str) -> Column:
        return F.filter("records", lambda r: r["type"] == kind).alias(kind)

    grouped = (
        linked.groupBy("capture", F.col("record.record_id").alias("id"))
        .agg(F.first("record").alias("record"))
        .groupBy("capture")
        .agg(F.collect_list("record").alias("records"))
        .select("capture", of("request"), of("metadata"))
    )
    none = F.array().cast(grouped.schema["request"].dataType)
    return answers.join(grouped, answers["record_id"] == grouped["capture"], "left").select(
        F.struct(*[c for c in answers.columns if c != "concurrent_to"]).alias("response"),
        F.coalesce("request", none).alias("requests"),
        F.coalesce("metadata", none).alias("metadata"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read those back, and return each capture's record type and payload."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url", "html")
    path = run_folder(spark, "archives")
    write_archives(pages, path)
    read = captures(read_archives(spark, path, payloads=False))
    about = F.col("metadata")[0]["fields"]
    kind = pages.schema["page_id"].dataType
    return read.select(
        about["page-id"].cast(kind).alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.element_at(about, "first-page-id").cast(kind).alias("refers_to"),
    )
