"""Web archives: writes pages as WARC records, reads them back and merges their index.

Archives are packed text files whose records end in two line breaks, so Spark's
text writer makes them.  A page whose payload another page also has is stored once;
the others are revisit records that point to it.

Each archive yields one run of captures in order of URL key and time.  The runs
are cut into key ranges, and each range merges its pieces of all runs with a
loser tree, which gives the captures of the whole crawl in one global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm.stored import stored
from sillage.llm.url_filter import canonical
from sillage.operators.joins import join_small
from sillage.sources.workspace import new_folder

ARCHIVE_BYTES = 8 << 20
BREAK = "\r\n"
CAPTURES = ("page_id long, url string, url_key string, captured_at string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, archive string, offset long")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(html: pa.Array) -> pa.Array:
    return pa.array([digest((x or "").encode()) for x in html.to_pylist()], pa.string())


def write_archives(pages: DataFrame, min_bytes: int = 0) -> str:
    """Writes one record per row of ``pages`` (page_id, url, html, captured_at) and returns the archives' folder.

    Of equal payloads of at least ``min_bytes``, that of the largest page_id is
    stored.  Null payloads are empty; rows that repeat a page are all written.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "captured_at", payload.alias("html"),
                        F.octet_length(payload).cast("long").alias("bytes"),
                        F.arrow_udf(_digests, "string")("html").alias("digest"))
    payloads = stored(rows.select("page_id", "bytes", "digest"), "archive")
    mean = payloads.agg(F.avg("bytes")).first()[0] or 0
    repeated = stored(payloads.filter(F.col("bytes") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "archive")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    clean_url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def line(name: str, value: F.Column) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK)), F.lit(""))

    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
        line("WARC-Target-URI", clean_url), line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Payload-Length", F.col("bytes")),
        line("Content-Length", F.octet_length(body)), F.lit(BREAK), body)
    folder = new_folder(pages.sparkSession, "warc")
    # only repeated payloads are joined, so pages are written where they are read
    join_small(rows, repeated, ["digest"], "left").select(record.alias("record")).write.options(
        lineSep=BREAK * 2, compression="gzip", maxRecordsPerFile=int(ARCHIVE_BYTES / (mean + 500)) + 1).text(folder)
    return folder


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked archive, header fields and content of each record; its length says where the next one starts."""
    at = 0
    while at < len(archive):
        split = archive.index(b"\r\n\r\n", at)
        fields = dict(x.split(": ", 1) for x in archive[at:split].decode().split(BREAK)[1:])
        end = split + 4 + int(fields["Content-Length"])
        yield at, fields, archive[split + 4 : end]
        at = end + 4


def _page(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in CAPTURES.split(", "))
                        if n != "url_key"])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = []
            for offset, fields, payload in records(gzip.decompress(content.as_py())):
                stored_here = fields["WARC-Type"] == "response"
                rows.append((_page(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), fields.get("WARC-Date"),
                             fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
                             len(payload) if stored_here else int(fields["WARC-Payload-Length"]),
                             digest(payload) if stored_here else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             path.rsplit("/", 1)[-1], offset))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of a match, and the overall winner comes next.

    Replacing the winner replays only the matches on its way to the root, one
    comparison per level.
    """

    def __init__(self, runs: list[Iterator]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [0] * len(runs)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.winner] is not None:
            best = self.winner
            yield self.heads[best]
            self.heads[best] = next(self.runs[best], None)
            node = (best + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], best):
                    best, self.losers[node] = self.losers[node], best
                node //= 2
            self.winner = best


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key range: its rows arrive run by run, each in order."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    keys = list(zip(table.column("url_key").to_pylist(), table.column("captured_at").to_pylist(),
                    table.column("page_id").to_pylist(), range(table.num_rows)))
    keys = [tuple((x is not None, x) if x is not None else (False, 0) for x in k[:3]) + k[3:] for k in keys]
    archive = table.column("archive").to_pylist()
    runs = [iter(list(run)) for _, run in groupby(keys, key=lambda k: archive[k[3]])]
    order = [key[3] for key in LoserTree(runs)]
    yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches()


def captures(spark: SparkSession, folder: str) -> DataFrame:
    """CAPTURES of all archives in ``folder``, in order of URL key, time and page."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    read = files.mapInArrow(_captures, CAPTURES.replace("url_key string, ", "")).withColumn("url_key", canonical("url"))
    columns = [c.split()[0] for c in CAPTURES.split(", ")]
    runs = stored(read.select(*columns).sortWithinPartitions("archive", "url_key", "captured_at", "page_id"), "archive")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merged, CAPTURES)


def capture_histories(pages: DataFrame) -> DataFrame:
    """Archives ``pages`` (page_id, url, html, captured_at) and returns the merged index of what was written."""
    return captures(pages.sparkSession, write_archives(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")
