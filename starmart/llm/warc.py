"""Web archives (WARC) and the ordered capture history of every URL.

Pages are written as gzip-compressed WARC records, one archive per task. A payload that
several pages share is stored once; the others become revisit records that refer to it.

Reading an archive back gives a run of index entries, sorted by URL key and capture time.
The runs of all archives are merged externally: the shuffle hands every task its range of
keys from every run, and the task merges the sorted pieces with a loser tree. The number
of ranges grows with the index, so no task holds a large one. Each range is in order, and
the ranges follow each other, so the whole index is.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared_files import reading, written
from starmart.operators.keys import lookup
from starmart.session import materialize, scratch_path

# Shorter payloads are always stored; a revisit record would save nothing.
LEAST_SHARED_BYTES = 1000
COMPRESSION_LEVEL = 4
READ_BYTES = 1 << 16
# Index entries that a task merges at most, about; each takes a kilobyte of memory.
ENTRIES_PER_RANGE = 200_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = (
    "url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long, length long"
)


def url_key(url: str | None) -> str:
    """Sort key that keeps the pages of a host together: com,example)/path?query.

    Scheme, port, fragment, a leading www. and letter case make no difference.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    key = ",".join(reversed(host.removeprefix("www.").split("."))) + ")" + (parts.path or "/")
    return (key + ("?" + parts.query if parts.query else "")).lower()


def record(page_id: int | None, url: str | None, captured: str, payload: bytes, original: int | None) -> bytes:
    """One compressed WARC record: a response, or a revisit of the page `original`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", captured),
        ("WARC-Target-URI", None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", None if original is None else f"<urn:page:{original}>"),
        ("WARC-Profile", None if original is None else REVISIT_PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    gzip = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, 31)
    return gzip.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + gzip.flush()


def records(source) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, compressed length, fields, block) of every record of an archive."""
    offset, held = 0, source.read(READ_BYTES)
    while held:
        gzip, parts, start = zlib.decompressobj(31), [], offset
        while not gzip.eof:
            if not held:
                raise EOFError("the archive ends inside a record")
            parts.append(gzip.decompress(held))
            offset += len(held) - len(gzip.unused_data)
            held = gzip.unused_data or source.read(READ_BYTES)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        lines = head.decode("utf-8").split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        yield start, offset - start, fields, rest[: int(fields["Content-Length"])]


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def entry(archive: str, offset: int, length: int, fields: dict[str, str], block: bytes) -> dict:
    """The index entry of a record; a stored payload must agree with its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record at {offset} of {archive}")
    return {
        "url_key": url_key(fields.get("WARC-Target-URI")), "captured": fields["WARC-Date"],
        "page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": digest, "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")), "archive": archive, "offset": offset, "length": length,
    }


def merge(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """(run, position) of all items of sorted runs in ascending order, by a loser tree.

    Each inner node keeps the loser of its match, so the next item costs one path of
    comparisons. Of equal items, that of the earlier run comes first.
    """
    k = len(runs)
    at = [0] * k
    losers: list[int | None] = [None] * k

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (x == y and a < b)

    def play(run: int) -> int | None:
        """Sends a run up from its leaf; the first to reach a node waits for an opponent."""
        node = (run + k) // 2
        while node:
            if losers[node] is None:
                losers[node] = run
                return None
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = None
    for run in range(k):
        top = play(run)
        winner = top if top is not None else winner
    while winner is not None and at[winner] < len(runs[winner]):
        yield winner, at[winner]
        at[winner] += 1
        winner = play(winner)


def _shared(pages: DataFrame) -> DataFrame:
    """Digest of payloads that several pages share, and the page that stores each."""
    return (
        pages.where((F.octet_length("payload") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
        .groupBy(F.sha2("payload", 256).alias("content"))
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )


def write_archives(pages: DataFrame, captured: Column, folder: str) -> DataFrame:
    """Writes a record for every row of `pages` (page_id, url, html); returns the archives' paths.

    `captured` is the time of capture. Of pages with equal payloads of at least
    `LEAST_SHARED_BYTES`, the one with the largest page_id stores the payload. Null html
    is an empty payload; rows without page_id always store theirs.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        F.date_format(F.coalesce(captured, F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
    )
    shared = materialize(_shared(rows))
    long_enough = F.when(F.octet_length("payload") >= LEAST_SHARED_BYTES, F.sha2("payload", 256))
    marked = lookup(rows.withColumn("content", long_enough), shared, "content", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with written(path) as out:
            for batch in batches:
                columns = [batch[c] for c in ("page_id", "url", "captured", "payload", "original")]
                for row in zip(*columns):
                    page_id, url, time, payload, original = (v.as_py() for v in row)
                    repeats = original is not None and page_id is not None and page_id != original
                    out.write(record(page_id, url, time, payload, original if repeats else None))
        yield pa.RecordBatch.from_pydict({"archive": [path]})

    return materialize(marked.select("page_id", "url", "captured", "payload", "original").mapInArrow(run, "archive string"))


def capture_runs(archives: DataFrame) -> DataFrame:
    """The index entries of every archive, each archive's in order."""
    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                with reading(path) as source:
                    found = [entry(path, *r) for r in records(source)]
                found.sort(key=lambda e: (e["url_key"], e["captured"], e["offset"]))
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(n, "archive").mapInArrow(run, INDEX)


def merged_index(runs: DataFrame) -> DataFrame:
    """All runs in one order of URL key, capture time and place, dealt in ranges of it."""
    order = ["url_key", "captured", "archive", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [b for b in batches if b.num_rows]
        if not pieces:
            return
        table = pa.Table.from_batches(pieces)
        keys = list(zip(*(table[c].to_pylist() for c in order)))
        # A run's piece ends where the next key is smaller.
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
        parts = [keys[a:b] for a, b in zip(cuts, cuts[1:])]
        yield from table.take([cuts[r] + i for r, i in merge(parts)]).combine_chunks().to_batches()

    # The order has no ties, so even the captures of a single URL are divided.
    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // ENTRIES_PER_RANGE))
    return runs.repartitionByRange(ranges, *order).mapInArrow(run, INDEX)


def archived(pages: DataFrame, captured: Column, folder: str | None = None) -> DataFrame:
    """Writes archives of the pages, reads them back and returns their merged index.

    One row per row of `pages`, with the columns of `INDEX`: payload_bytes and
    payload_digest (hex SHA-1) are those of the full payload, record_type is response or
    revisit, and refers_to the page that stores a revisit's payload. An empty table gives
    an empty index; other columns are ignored.
    """
    archives = write_archives(pages, captured, folder or scratch_path(pages.sparkSession, "archives"))
    return merged_index(materialize(capture_runs(archives)))
