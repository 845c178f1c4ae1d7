"""WARC archives: write pages as records, and read archives back by verified record boundaries.

Writing: every page becomes a record. Of pages with equal payloads of at least
``MIN_REVISIT_BYTES``, the one with the smallest id holds the payload and the others
refer to it (revisit records). Files are written by Spark, so a lost executor leaves
no broken file behind.

Reading, of versions 1.0 and 1.1: archives are cut at every occurrence of the record magic, wherever a split
of the input begins, so large files are read by many tasks. A payload may hold the
magic too. So each task only proposes candidates: where a record would start, and by
its content length, where its successor would. From the start of each file, pointer
jumping then follows these links, twice as far in each round, and only candidates that
are reached are records. Payloads that hold the magic are put together from their
pieces in a second read.

Null payloads are empty. Pages with a null id are written and read back with a null id.
Repeated rows of the smallest id all hold the payload. A record whose header cannot be
read ends its file's chain; what follows it is not returned.
"""

from __future__ import annotations

import hashlib
import re
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskflow.operators.joins import lookup_join
from caskflow.session import checkpoint_dir

MIN_REVISIT_BYTES = 100
# What every record begins with, whether of version 1.0 or 1.1, and how the first line goes on.
MAGIC = "WARC/1."
_VERSIONS = (b"0\r\n", b"1\r\n")
# What a revisit record declares that refers to a record with an equal payload.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records and pieces of a file meet in stretches of so many bytes.
_STRETCH = 1 << 16
_LINKS_PER_TASK = 200_000
_FIELDS = {
    "record_type": re.compile(rb"^WARC-Type: *(\S+)", re.M | re.I),
    "page_id": re.compile(rb"^WARC-Record-ID: *<urn:page:(-?\d+)>", re.M | re.I),
    "refers_to": re.compile(rb"^WARC-Refers-To: *<urn:page:(-?\d+)>", re.M | re.I),
    "digest": re.compile(rb"^WARC-Payload-Digest: *sha256:([0-9a-f]{64})", re.M | re.I),
}
_LENGTH = re.compile(rb"^Content-Length: *(\d+)", re.M | re.I)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row (page_id, url, html) of ``pages`` below ``folder``, which must not exist."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    sized = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.col("url").cast("string"), r"[\r\n]", " ").alias("url"),
        payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    firsts = (
        sized.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("digest", "first_id")
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    def line(name: str, *value) -> Column:
        """A header line, or nothing when its value is null."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), page, F.lit(">")),
        line("WARC-Date", written),
        line("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        line("WARC-Refers-To", F.lit("<urn:page:"), F.when(revisit, F.col("first_id").cast("string")), F.lit(">")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
        F.lit("\r\n"),
    )
    lookup_join(sized, firsts, ["digest"]).select(record.alias("value")).write.option("lineSep", "\r\n").text(folder)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between two magics: file, block of the split, and raw bytes, in file order within a task."""
    return (
        spark.read.option("lineSep", MAGIC)
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").cast("binary").alias("bytes"),
        )
    )


def _placed(batches):
    """(batch, place of each piece in its block, counted from the block's first piece)."""
    current, at = None, 0
    for batch in batches:
        places = []
        for file, block, size in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist(), pc.binary_length(batch.column(2)).to_pylist()
        ):
            if (file, block) != current:
                current, at = (file, block), 0
            places.append(at)
            at += size + len(MAGIC)
        yield batch, places


def _candidates(pieces: DataFrame) -> DataFrame:
    """Per piece: its place and size, the header's fields, the record's length, and its payload's digest if complete."""
    names = ["file", "block", "place", "size", "length", "payload_bytes", "payload_digest", *_FIELDS]

    def scan(batches):
        for batch, places in _placed(batches):
            rows = []
            for piece in batch.column(2):
                piece = piece.as_py()
                head = piece.find(b"\r\n\r\n") + 4
                found = _LENGTH.search(piece, 0, head) if head > 3 and piece.startswith(_VERSIONS) else None
                if not found:
                    rows.append((len(piece), None, None, None, *[None] * len(_FIELDS)))
                    continue
                size, payload = int(found[1]), piece[head : head + int(found[1])]
                digest = hashlib.sha256(payload).hexdigest() if len(payload) == size else None
                fields = [(m := pattern.search(piece, 0, head)) and m[1].decode() for pattern in _FIELDS.values()]
                rows.append((len(piece), len(MAGIC) + head + size + 4, size, digest, *fields))
            kinds = [pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * (1 + len(_FIELDS))]
            columns = zip(*rows) if rows else ([] for _ in kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(places, pa.int64())]
                + [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                names,
            )

    return pieces.mapInArrow(
        scan,
        "file string, block long, place long, size long, length long, payload_bytes long, payload_digest string, "
        + ", ".join(f"{name} string" for name in _FIELDS),
    )


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (file, start) that the chain of records from the start of their file reaches."""
    # Links are small rows: with so many in a task, a round writes few files.
    tasks = max(1, -(-candidates.count() // _LINKS_PER_TASK))
    links = candidates.filter("length is not null").selectExpr("file", "start", "start + length as next")
    links = links.join(candidates.selectExpr("file", "start as next"), ["file", "next"])
    links = links.coalesce(tasks).checkpoint(eager=True)
    reached = candidates.filter("start = 0").select("file", "start").coalesce(tasks).checkpoint(eager=True)
    while not links.isEmpty():
        further = reached.join(links, ["file", "start"]).selectExpr("file", "next as start")
        reached = reached.unionByName(further).coalesce(tasks).checkpoint(eager=True)
        onward = links.selectExpr("file", "start as next", "next as far")
        links = links.join(onward, ["file", "next"]).selectExpr("file", "start", "far as next")
        links = links.coalesce(tasks).checkpoint(eager=True)
    return reached


def _joined_payloads(pieces: DataFrame, blocks: DataFrame, broken: DataFrame) -> DataFrame:
    """Digests of the payloads that hold the magic, from a second read.

    ``broken`` has a row per piece: file, start, and ``record``, the start of its record.
    """

    def place(batches):
        for batch, places in _placed(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places, pa.int64())], ["file", "block", "bytes", "place"]
            )

    placed = pieces.mapInArrow(place, "file string, block long, bytes binary, place long")
    found = lookup_join(
        lookup_join(placed, blocks, ["file", "block"]).selectExpr("file", "place + base as start", "bytes"),
        broken,
        ["file", "start"],
        "inner",
    )
    whole = found.groupBy("file", "record", "payload_bytes", "payload_at").agg(
        F.sort_array(F.collect_list(F.struct("start", "bytes"))).alias("pieces")
    )
    text = F.array_join(F.transform("pieces", lambda x: x["bytes"].cast("string")), MAGIC).cast("binary")
    payload = F.substring(text, F.col("payload_at").cast("int") + 1, F.col("payload_bytes").cast("int"))
    return whole.select("file", F.col("record").alias("start"), F.sha2(payload, 256).alias("joined_digest"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    checkpoint_dir(spark)
    pieces = _pieces(spark, folder)
    proposed = _candidates(pieces).checkpoint(eager=True)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # A piece starts behind its magic; the piece before the first magic of a file is empty.
    blocks = (
        proposed.groupBy("file", "block")
        .agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes"))
        .select("file", "block", (F.coalesce(F.sum("bytes").over(before), F.lit(0)) - len(MAGIC)).alias("base"))
        .checkpoint(eager=True)
    )
    candidates = lookup_join(proposed, blocks, ["file", "block"]).withColumn("start", F.col("place") + F.col("base"))
    candidates = candidates.filter("start >= 0").drop("block", "place", "base").checkpoint(eager=True)
    reached = _reachable(candidates.select("file", "start", "length"))
    records = candidates.join(reached, ["file", "start"]).filter("length is not null").checkpoint(eager=True)

    torn = records.filter("payload_digest is null").select("file", "start", "length", "payload_bytes")
    if not torn.isEmpty():
        inside = (
            torn.withColumnRenamed("start", "record")
            .withColumn("stretch", F.explode(F.expr(f"sequence(record div {_STRETCH}, (record + length - 1) div {_STRETCH})")))
            .join(candidates.selectExpr("file", "start", f"start div {_STRETCH} as stretch"), ["file", "stretch"])
            .filter("start >= record and start < record + length")
            .withColumn("payload_at", F.col("length") - F.col("payload_bytes") - 4 - len(MAGIC))
            .select("file", "start", "record", "payload_bytes", "payload_at")
        )
        joined = _joined_payloads(pieces, blocks, inside)
        records = (
            records.join(joined, ["file", "start"], "left")
            .withColumn("payload_digest", F.coalesce("payload_digest", "joined_digest"))
            .drop("joined_digest")
        )
    records = records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
    # Repeated ids may stand for different payloads, so the digest tells which one is meant.
    full = records.filter("record_type = 'response'").selectExpr("page_id refers_to", "payload_digest digest", "payload_bytes")
    sizes = full.groupBy("refers_to", "digest").agg(F.max("payload_bytes").alias("full_bytes"))
    revisits = records.filter("record_type = 'revisit'").join(sizes, ["refers_to", "digest"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.filter("record_type <> 'revisit'").select(columns).unionByName(
        revisits.selectExpr("page_id", "full_bytes payload_bytes", "digest payload_digest", "record_type", "refers_to")
    )


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
