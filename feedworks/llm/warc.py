"""Web archives: WARC records in ZIP packages, written and read by many tasks.

Each writing task makes one or more packages with two stored members: the records, each compressed on its
own, and an index of their places.  Readers find both through the package's directory, cut the records into
ranges of a few MB and read those in parallel, so a large package is not the work of one task.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.inputs import checkpointed, table
from feedworks.llm.zip_archive import members, open_store, read_range, stored_start
from feedworks.session import shared_root

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
SMALLEST_REVISIT = 1000
PACKAGE_BYTES = 1 << 30
MOST_TASKS = 10_000
RANGE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def choose_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """Add each page's payload size and digest, and the page that a repeated payload refers to.

    Of equal payloads of at least ``smallest`` bytes the one with the largest ``page_id`` is stored in full.
    A null html counts as an empty payload.  Only payloads that do repeat take part in the join.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = (rows.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                .withColumn("payload_digest", F.sha1("payload")))
    full = (rows.filter(F.col("payload_bytes") >= smallest).groupBy("payload_digest")
            .agg(F.max("page_id").alias("full_id"), F.count("*").alias("n"))
            .filter("n > 1").drop("n"))
    return (rows.join(full, "payload_digest", "left")
                .withColumn("refers_to", F.when(F.col("page_id") < F.col("full_id"), F.col("full_id")))
                .drop("full_id"))


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str) -> int | None:
    text = uri.strip("<>").rpartition(":")[2]
    return int(text) if text else None


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers only."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _page_uri(page_id), "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _page_uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
               "Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def parse_record(data: bytes) -> dict:
    """Page, payload size and digest, and kind of one record; a payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    kind = fields["warc-type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    refers = fields.get("warc-refers-to")
    return {"page_id": _page_of(fields["warc-record-id"]),
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest,
            "record_type": kind, "refers_to": _page_of(refers) if refers else None,
            "url": fields.get("warc-target-uri"),
            "payload": payload if kind == "response" else None}


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write pages from :func:`choose_revisits` as packages in ``folder``; returns ``path`` and ``n_records``.

    ``folder`` is a path or URI that every executor can reach.  Each attempt of a task writes files of its
    own, and only those of the attempts that count are returned.
    """
    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", io.StringIO(), 0
            with store.open_output_stream(f"{root}/{name}") as out, \
                    zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                n = 0
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                        data = packer.compress(record(*(row[c] for c in columns), date))
                        data += packer.flush()
                        member.write(data)
                        index.write(json.dumps({"offset": at, "length": len(data)}) + "\n")
                        at += len(data)
                        n += 1
                        row = next(rows, None)
                package.writestr(INDEX, index.getvalue())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [n]})

    return checkpointed(pages.select(*columns).mapInArrow(run, "path string, n_records long"))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of whole records, of about RANGE_BYTES each, in every package."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, inner = open_store(path)
            with store.open_input_file(inner) as file:
                found = members(file)
                base = stored_start(file, found[RECORDS])
                listing = found[INDEX]
                lines = read_range(file, stored_start(file, listing), listing.size).splitlines()
            starts, lengths, size = [], [], RANGE_BYTES
            for place in map(json.loads, lines):
                if size >= RANGE_BYTES:
                    starts.append(base + place["offset"])
                    lengths.append([])
                    size = 0
                lengths[-1].append(place["length"])
                size += place["length"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(starts)), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.list_(pa.int64()))], ["path", "start", "lengths"])


def read_packages(packages: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record of the packages whose ``path`` is given.

    ``with_payload`` adds ``url`` and ``payload`` (null for revisits).
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()),
                        *[("url", pa.string()), ("payload", pa.binary())] * with_payload])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, inner = open_store(part["path"])
                with store.open_input_file(inner) as file:
                    data = read_range(file, part["start"], sum(part["lengths"]))
                rows, at = [], 0
                for n in part["lengths"]:
                    rows.append(parse_record(zlib.decompress(data[at:at + n], 31)))
                    at += n
                yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = checkpointed(packages.select("path").mapInArrow(_ranges, "path string, start long, lengths array<long>"))
    # The list is small, so without a number of its own it would end up in one task.
    return ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS), "path", "start").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
             + ", url string, payload binary" * with_payload)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and read the archives back: size, digest and kind of each page's record.

    An empty table gives no packages and no rows.  Pages that repeat an id get a record each; a page without
    an id is stored in full and read back without one.
    """
    folder = f"{shared_root(spark)}/feedworks-llm/archive-{uuid.uuid4().hex}"
    return read_packages(write_packages(choose_revisits(table(spark, root, "pages")), folder))
