"""Web captures as WARC archives with a globally ordered index.

Archives are written and read by Spark's text source: a record ends in two line breaks, which
is the separator of that source, so an archive is a stream that no task holds as a whole, on any
store that Spark can reach. Each is compressed, which keeps it in one task when it is read; the
reader takes the length of a payload from its header, so payloads may hold any text.

Of captures with equal payloads of at least a given size the one with the smallest id keeps the
payload; the others are ``revisit`` records that refer to it.

The captures of one archive are sorted by URL key and time: each archive is a sorted run. For
the index the runs are dealt by ranges of that order, and a loser tree merges the runs' parts of
each range. Null payloads and URLs count as empty.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint

END = "\r\n\r\n"
_FIELDS = {
    "record_id": pa.int64(), "url": pa.string(), "captured_at": pa.string(), "record_type": pa.string(),
    "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    "archive": pa.string(), "position": pa.int64(),
}
RECORD = (
    "record_id long, url string, captured_at string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, archive string, position long"
)
_ORDER = ("url_key", "captured_at", "record_id")


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's labels from the last to the first, then path and query."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/?#:]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(rest, r"^[^/?#]*([^#]*)", 1))


def with_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the smallest id with the same payload, null for that one itself.

    ``captures`` has the columns record_id (unique), url, captured_at and payload (string)."""
    payload = F.coalesce("payload", F.lit("")).cast("binary")
    known = reliable_checkpoint(captures.select("record_id", F.sha2(payload, 256).alias("same"), F.length(payload).alias("size")))
    first = known.where(F.col("size") >= least_bytes).groupBy("same").agg(F.min("record_id").alias("refers_to"), F.count("*").alias("n"))
    again = known.join(reliable_checkpoint(first.where("n > 1").drop("n")), "same").where("record_id != refers_to")
    return captures.join(again.select("record_id", "refers_to"), "record_id", "left")


def _base32(digest: Column) -> Column:
    """Upper-case base 32 of a hexadecimal SHA-1, 40 bits at a time."""
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write(captures: DataFrame, folder: str) -> None:
    """Write captures with ``refers_to`` as one archive per partition, each sorted by URL key and time."""
    payload = F.coalesce("payload", F.lit(""))
    size, repeated = F.length(payload.cast("binary")), F.col("refers_to").isNotNull()

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))

    def urn(record: Column) -> Column:
        return F.concat(F.lit("<urn:capture:"), record.cast("string"), F.lit(">"))

    head = F.concat(
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(repeated, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.col("record_id"))),
        header("WARC-Date", F.col("captured_at")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.sha1(payload.cast("binary"))))),
        header("WARC-Payload-Length", size),
        F.when(repeated, F.concat(
            header("WARC-Refers-To", urn(F.col("refers_to"))),
            header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        header("Content-Length", F.when(repeated, 0).otherwise(size)),
        F.lit(END),
    )
    record = F.concat(head, F.when(repeated, "").otherwise(payload))
    clean = captures.withColumn("url", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""))
    ordered = clean.withColumn("url_key", url_key(F.col("url"))).sortWithinPartitions(*_ORDER)
    ordered.select(record).write.option("lineSep", END).option("compression", "gzip").text(folder)


def records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, int, dict[str, str], bytes]]:
    """(archive, position, header, payload) of each record, from the archives' texts between separators.

    Putting the separators back gives the stream of an archive, of which the payload's length
    says how much belongs to it."""
    end = END.encode()
    archive, at, rest = None, 0, b""
    while True:
        if rest:  # a payload that ends like a separator leaves the next header behind
            head, rest = rest[: -len(end)], b""
        else:
            path, head = next(pieces, (None, b""))
            if path is None:
                return
            if path != archive:
                archive, at = path, 0
        fields = dict(line.partition(": ")[::2] for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        length = int(fields["Content-Length"])
        body, size = [], 0
        while size < length + len(end):
            path, piece = next(pieces, (None, b""))
            if path != archive:
                raise ValueError(f"archive {archive} breaks off in record {at}")
            body += [piece, end]
            size += len(piece) + len(end)
        text = b"".join(body)
        rest = text[length + len(end) :]
        yield archive, at, fields, text[:length]
        at += 1


def _number(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:capture:").removesuffix(">")) if urn else None


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index lines of the records in a partition of archive pieces; fails if a payload is damaged."""
    pieces = (
        (path, piece or b"")
        for batch in batches
        for path, piece in zip(batch.column("archive").to_pylist(), batch.column("piece").to_pylist(), strict=True)
    )
    rows = []
    for archive, at, fields, payload in records(pieces):
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"archive {archive}: the payload of record {at} is damaged")
        rows.append((
            _number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Date"], fields["WARC-Type"],
            _number(fields.get("WARC-Refers-To")), int(fields["WARC-Payload-Length"]), digest, archive, at,
        ))
        if len(rows) == 10_000:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FIELDS.values(), strict=True)], list(_FIELDS))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One line for each record of the archives in a folder: the columns of RECORD."""
    pieces = spark.read.option("lineSep", END).text(folder)
    return pieces.select(
        F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary").alias("piece")
    ).mapInArrow(_described, RECORD)


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node holds the run that lost its match there."""
    size = len(runs)
    if not size:
        return
    heads = [next(run, None) for run in runs]

    def behind(a: int, b: int) -> bool:
        return heads[a] is None or heads[b] is not None and heads[b] < heads[a]

    losers, won = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = won[2 * node], won[2 * node + 1]
        won[node], losers[node] = (b, a) if behind(a, b) else (a, b)
    best = won[1]
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + size) // 2
        while node:
            if behind(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def capture_history(index: DataFrame) -> DataFrame:
    """Merge the archives' sorted runs of index lines into one history, ordered by URL key, time and
    id over all partitions. Extra columns stay."""
    lines = reliable_checkpoint(index.withColumn("url_key", url_key(F.col("url"))))
    dealt = lines.repartitionByRange(*_ORDER).sortWithinPartitions("archive", "position")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        keys = list(zip(*(table.column(c).to_pylist() for c in (*_ORDER, "archive")), range(len(table)), strict=True))
        borders = [0, *(i for i in range(1, len(keys)) if keys[i][3] != keys[i - 1][3]), len(keys)]
        runs = [((*k[:3], k[4]) for k in keys[a:b]) for a, b in zip(borders, borders[1:], strict=False)]
        yield from table.take([k[3] for k in merged(runs)]).to_batches()

    return dealt.mapInArrow(merge, lines.schema)
