"""WARC archives: written from pages, and read back as whole captures.

A capture is several records: the request, the response, and metadata about
both. The latter two name the response in WARC-Concurrent-To. Reading joins
them by those names into one nested row for each capture. Of pages with equal
payloads only the first is archived in full; the others are revisit records,
which name the first and carry the payload's digest and length.

Files are written by Spark's text writer, one record of that writer for each
archive file, with the blank line that ends a WARC record as its line end. So
the files are WARC 1.1, compressed by gzip, lie wherever Spark can write, and
stay below a bounded size.
"""

import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.llm.storage import fresh_folder, table

FILE_BYTES = 48_000_000
BATCH_BYTES = 16_000_000
END = b"\r\n\r\n"
RECORDS = """record_id string, record_type string, concurrent_to string, refers_to string, uri string, date string,
    payload_digest string, payload_bytes long, payload binary, fields map<string, string>"""


def _record(kind: str, name: str, content_type: str, block: bytes, date: str, headers) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", date), *headers,
             ("Content-Type", content_type), ("Content-Length", len(block))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines if v not in (None, "")) + "\r\n").encode() + block


def _capture(page_id: int, url: str, payload: bytes, digest: str, first: int | None, date: str) -> list[bytes]:
    """Request, response or revisit, and metadata of one page."""
    url = "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or "")
    host, slash, path = url.partition("://")[2].partition("/")
    response, http = f"urn:capture:{page_id}:response", "application/http; msgtype="
    together = ("WARC-Concurrent-To", f"<{response}>")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    about = [("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if first is None:
        main = _record("response", response, http + "response", head + payload, date, about)
    else:
        about += [("WARC-Refers-To", f"<urn:capture:{first}:response>"),
                  ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        main = _record("revisit", response, http + "response", head, date, about)
    asked = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    return [
        _record("request", f"urn:capture:{page_id}:request", http + "request", asked, date, [("WARC-Target-URI", url), together]),
        main,
        _record("metadata", f"urn:capture:{page_id}:metadata", "application/warc-fields", f"page: {page_id}\r\n".encode(), date, [together]),
    ]


def write_archives(pages: DataFrame, path: str, least_revisit: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a capture for every page_id of ``pages`` (page_id, url, html) under ``path``.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at
    least ``least_revisit`` bytes the one with the smallest page_id is stored.
    page_id names a capture: of rows that repeat one, the first by digest counts.
    Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html, 256).alias("digest")
    own = pages.select("page_id", digest, "url", html.alias("html"))
    own = own.groupBy("page_id").agg(F.min(F.struct("digest", "url", "html")).alias("v")).select("page_id", "v.*")
    # The same choice without payloads, so that those are shuffled once.
    sized = pages.select("page_id", digest, F.octet_length(html).alias("size"))
    sized = sized.groupBy("page_id").agg(F.min(F.struct("digest", "size")).alias("v")).select("page_id", "v.*")
    sized = sized.where(F.col("size") >= least_revisit).select("page_id", "digest")
    first = sized.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Digests alone find the revisits, so a payload shared by very many pages is never gathered.
    again = sized.join(first, "digest").where("page_id > first").select("page_id", "first")
    captures = own.join(again, "page_id", "left")

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for page, url, payload, digest, first in zip(*(c for c in batch.columns)):
                held += _capture(page.as_py(), url.as_py(), payload.as_py().encode(), digest.as_py(), first.as_py(), date)
                size += sum(map(len, held[-3:]))
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([END.join(held)], pa.binary())], ["content"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([END.join(held)], pa.binary())], ["content"])

    files = captures.select("page_id", "url", "html", "digest", "first").mapInArrow(run, "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", END.decode()).text(path, compression="gzip")


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in block.split(b"\r\n") if b":" in line)
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def parse_records(content: bytes, with_payload: bool = True):
    """The records of an archive file as dictionaries. A record that is cut off ends the file."""
    at = content.find(b"WARC/")
    while 0 <= at < len(content):
        split = content.find(END, at)
        if split < 0:
            return
        head = _headers(content[at:split])
        length = int(head.get("content-length", "0")) if head.get("content-length", "0").isdigit() else 0
        start, stop = split + 4, split + 4 + length
        if stop > len(content):
            return
        block, kind = content[start:stop], head.get("warc-type")
        fields, payload, size = {}, b"", 0
        if "application/http" in head.get("content-type", ""):
            answer, _, payload = block.partition(END)
            fields = _headers(answer)
            size = len(payload)
            if kind == "revisit" and fields.get("content-length", "").isdigit():
                size = int(fields["content-length"])
        elif "warc-fields" in head.get("content-type", ""):
            fields = _headers(block)
        else:
            payload, size = block, length
        told = head.get("warc-payload-digest", "").removeprefix("sha256:") or None
        yield {
            "record_id": head.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "concurrent_to": head.get("warc-concurrent-to", "").strip("<>") or None,
            "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
            "payload_digest": told if kind == "revisit" else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": size, "payload": payload if with_payload and kind != "revisit" else None, "fields": list(fields.items()),
        }
        at = content.find(b"WARC/", stop)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archive files under ``path``, plain or compressed by gzip."""
    files = spark.read.format("binaryFile").load(path).where("length > 4").select("content")
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "refers_to", "uri", "date", "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                held, size, content = [], 0, content.as_buffer().to_pybytes()
                if content.startswith(b"\x1f\x8b"):
                    content = gzip.decompress(content)
                for record in parse_records(content, with_payload):
                    held.append(record)
                    size += 1000 + len(record["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return files.mapInArrow(run, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit record, with its request and metadata nested.

    Requests and metadata belong to the record they name in WARC-Concurrent-To;
    of several of a kind the first by record id is nested and ``n_requests`` and
    ``n_metadata`` tell how many there are. A response without any has nulls
    there. Records that name none, or one that isn't there, give no row.
    """
    main = records.where(F.col("record_type").isin("response", "revisit"))
    beside = records.where(F.col("record_type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
    nested = F.struct("record_id", "uri", "date", "fields")
    request, metadata = (F.when(F.col("record_type") == k, F.col("record_id")) for k in ("request", "metadata"))
    joined = beside.groupBy("concurrent_to").agg(
        F.min_by(nested, request).alias("request"), F.min_by(nested, metadata).alias("metadata"),
        F.count(request).alias("n_requests"), F.count(metadata).alias("n_metadata"))
    response = F.struct("record_id", "record_type", "uri", "date", "payload_digest", "payload_bytes", "refers_to", "payload", "fields")
    return main.select("record_id", response.alias("response")).join(
        joined.withColumnRenamed("concurrent_to", "record_id"), "record_id", "left").select(
        F.col("record_id").alias("capture_id"), "request", "response", "metadata",
        F.coalesce("n_requests", F.lit(0)).alias("n_requests"), F.coalesce("n_metadata", F.lit(0)).alias("n_metadata"))


def run_archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all pages and tells from the archives what became of each."""
    path = fresh_folder(spark, "warc")
    write_archives(table(spark, tables, "pages"), path)
    found = captures(read_records(spark, path, with_payload=False))
    return found.select(
        F.col("metadata.fields")["page"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", F.nullif(F.regexp_extract("response.refers_to", r"^urn:capture:(-?\d+):", 1), F.lit("")).cast("long").alias("refers_to"),
        F.col("request.uri").alias("uri"))
