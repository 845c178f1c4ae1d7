"""Token ids in training order: fixed-stride binary shards that a trainer reads front to back.

1. Documents are turned into token ids and packed into sequences of equal length, each
   document closed by a separator id. Sequences are stored, so their numbers stay the
   same whatever happens to the executors later.
2. A keyed Feistel permutation gives every sequence its slot in the training order.
   It permutes the next power of four; a slot beyond the last sequence is permuted
   again until it falls inside (cycle-walking). No sort of the corpus is needed. The same
   key gives the same order for the same files, as long as Spark splits them alike.
3. Sequences are moved to the shard that holds their slot and written in slot order.

A shard is a file of records of ``sequence_length + 1`` little-endian ids; the last id of
a record is always 0 and only ends it. Slot ``s`` lies in shard ``s // per_shard``, at
record ``s % per_shard``, so a reader can start or resume anywhere by seeking.

Null and empty texts give a separator only. Repeated rows are written again. The last
sequence of a task is filled up with separators; ``n_tokens`` tells how many ids count.
"""

from __future__ import annotations

import base64
import os
import uuid

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from caskflow.llm.text import mix
from caskflow.session import checkpoint_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 2048
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROUNDS = 6
_RECORD_END = "\x00\x00"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token -> id of a rank file; by default ``VOCABULARY_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Text -> 16-bit ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.separator = len(ranks)
        if self.separator >= 1 << 16:
            raise ValueError("ids of this vocabulary do not fit into 16 bits")
        self.encoding = tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        """The ids of a text, as little-endian bytes."""
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u2").tobytes()


def pack_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int) -> DataFrame:
    """Sequences (part, place, n_tokens, doc_ids, ids) in the order in which each task reads the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches):
        encoder = Encoder(shared.value)
        closing, size = encoder.separator.to_bytes(2, "little"), 2 * length
        # The number of the partition parts its sequences from others, also when the task is done again.
        part, place, rest, doc_ids = TaskContext.get().partitionId(), 0, b"", []

        def rows(found):
            columns = [[part] * len(found), *(zip(*found) if found else ([],) * 4)]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["part", "place", "n_tokens", "doc_ids", "ids"]
            )

        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                rest += encoder.ids(text.as_py() or "") + closing
                at = 0
                while len(rest) - at >= size:
                    found.append((place, length, doc_ids, rest[at : at + size]))
                    at += size
                    place += 1
                    doc_ids = [doc_id] if len(rest) > at else []
                rest = rest[at:]
            yield rows(found)
        if rest:
            yield rows([(place, len(rest) // 2, doc_ids, rest + closing * (length - len(rest) // 2))])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scan, "part long, place long, n_tokens long, doc_ids array<long>, ids binary"
    )


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequence ``numbers`` in a keyed permutation of 0 to ``count`` - 1."""
    half = max(1, -(-max(count - 1, 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(_ROUNDS + 1))
    slots, outside = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while outside.any():
        left, right = slots[outside] >> shift, slots[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        slots[outside] = (left << shift) | right
        outside = slots >= np.uint64(count)
    return slots.astype(np.int64)


def training_slot(number: Column, count: int, key: int) -> Column:
    """``permute`` as a column function."""

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), count, key))

    return slot(number)


@F.arrow_udf(BinaryType())
def _squeezed(ids: pa.Array) -> pa.Array:
    """Compressed ids, as ids move through the network."""
    squeeze = zstandard.ZstdCompressor().compress
    return pa.array([squeeze(x) for x in ids.to_pylist()], pa.binary())


@F.arrow_udf(BinaryType())
def _unsqueezed(ids: pa.Array) -> pa.Array:
    restore = zstandard.ZstdDecompressor().decompress
    return pa.array([restore(x) for x in ids.to_pylist()], pa.binary())


def write_shards(
    docs: DataFrame,
    folder: str,
    ranks: dict[bytes, int],
    key: int = 0,
    length: int = SEQUENCE_LENGTH,
    per_shard: int = SEQUENCES_PER_SHARD,
) -> DataFrame:
    """Write the shards below ``folder`` (a new one) and return their index.

    The index has a row per sequence: ``slot``, ``shard``, ``byte_offset`` in the shard,
    ``n_tokens`` and ``doc_ids``, the documents that it holds a part of.
    """
    spark = docs.sparkSession
    (
        pack_sequences(docs, ranks, length)
        .write.option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", "6")
        .parquet(f"{folder}/sequences")
    )
    packed = spark.read.parquet(f"{folder}/sequences")
    parts = packed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    count = packed.count()
    # One row per task that packed sequences.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    slots = packed.join(F.broadcast(parts), "part").withColumn(
        "slot", training_slot(F.col("before") + F.col("place"), count, key)
    )
    placed = slots.withColumn("shard", F.floor(F.col("slot") / per_shard))
    (
        placed.select("shard", "slot", _squeezed("ids").alias("ids"))
        .repartitionById(max(1, -(-count // per_shard)), F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", _unsqueezed("ids").cast("string").alias("value"))
        .write.partitionBy("shard")
        .option("lineSep", _RECORD_END)
        .text(f"{folder}/shards")
    )
    stride = 2 * (length + 1)
    return placed.select(
        "slot", "shard", (F.col("slot") % per_shard * stride).alias("byte_offset"), "n_tokens", "doc_ids"
    )


def read_slots(
    spark: SparkSession,
    folder: str,
    first: int,
    last: int,
    length: int = SEQUENCE_LENGTH,
    per_shard: int = SEQUENCES_PER_SHARD,
) -> DataFrame:
    """The sequences (slot, ids) of the slots from ``first`` up to but not including ``last``."""
    stride = 2 * (length + 1)
    shards = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(f"{folder}/shards")
        .filter(F.col("shard").between(first // per_shard, (last - 1) // per_shard))
    )
    record = F.explode(F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1))
    return (
        shards.select("shard", "content", record.alias("record"))
        .select(
            (F.col("shard") * per_shard + F.col("record")).alias("slot"),
            F.substring("content", F.col("record") * stride + 1, F.lit(2 * length)).alias("ids"),
        )
        .filter(F.col("slot").between(first, last - 1))
    )


def shard_folder(spark: SparkSession) -> str:
    """A new folder for shards in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/token-shards-{uuid.uuid4().hex}"
