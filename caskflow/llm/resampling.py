"""Importance resampling: draw the documents whose words look most like a target's texts.

A text's features are its runs of 1 to ``longest`` consecutive terms, repeats counted. Each
falls into one of ``buckets`` hash buckets. How much more frequent a bucket is in the target
than in the documents gives its gain, and a document's weight is the sum of its features'
gains. With Gumbel noise added, the highest scores are a sample drawn without replacement,
in proportion to the exponentials of the weights.

1. Count the features per bucket, in the documents and in the target.
2. Hold the gains as one array, look every feature up in it, and store the scores.
3. Find the lowest score drawn by bisection: each job counts the stored scores above some
   thresholds and so halves the interval a few times. Rows that tie at that score are told
   apart by ``doc_id`` in the same way.
4. Range-partition the drawn rows to number them.

The driver only receives one number per bucket, and counts. Noise depends on the seed and
``doc_id`` alone, so reruns agree. Null texts have no features and weigh 0. A null
``doc_id`` counts as an empty text in the noise and comes last among ties; rows that repeat
both an id and a score are interchangeable, and as many are drawn as there is room for. An
empty target leaves the gains to the smoothing; an empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.llm.terms import text_terms
from caskflow.operators.ordering import global_rank
from caskflow.session import checkpoint_dir

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024

_SCALE = 1000
# One job of the search for a threshold halves the interval this often.
_HALVINGS = 5


def feature_buckets(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of texts: the bucket of each feature, the text it is from, and each text's number of terms."""
    for terms, bounds in text_terms(column):
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(len(sizes)), sizes)
        found, owners, runs = [], [], terms
        for n in range(1, longest + 1):
            if n > 1:
                runs = pc.binary_join_element_wise(runs[:-1], terms[n - 1 :], b" ")
            whole = text[: len(runs)] == text[n - 1 :]
            coded = runs.dictionary_encode()
            hashes = np.fromiter(map(zlib.crc32, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
            found.append((hashes % buckets)[coded.indices.to_numpy(zero_copy_only=False)[whole]])
            owners.append(text[: len(runs)][whole])
        yield np.concatenate(found), np.concatenate(owners), sizes


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in feature_buckets(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(seen: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares, target to documents, in thousandths, rounded down."""
    all_seen, all_wanted = int(seen.sum()) + len(seen), int(wanted.sum()) + len(seen)
    ratios = [((t + 1) * all_seen) / ((s + 1) * all_wanted) for s, t in zip(seen.tolist(), wanted.tolist())]
    return np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def _gumbel(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-float(_SCALE)) * F.log(-F.log(uniform)))


def highest_cut(rows: DataFrame, value: str, wanted: int) -> int | None:
    """The highest whole number that at least ``wanted`` values reach; None if there are fewer values."""
    ends = rows.agg(F.min(value).alias("low"), F.max(value).alias("high"), F.count(value).alias("n")).first()
    if ends["n"] < wanted or wanted <= 0:
        return None
    low, high = ends["low"], ends["high"] + 1  # enough values reach low, too few reach high
    while high - low > 1:
        step = max(1, (high - low) >> _HALVINGS)
        cuts = list(range(low + step, high, step))
        counts = rows.agg(*[F.count_if(F.col(value) >= cut).alias(f"c{k}") for k, cut in enumerate(cuts)]).first()
        passed = sum(count >= wanted for count in counts)
        low, high = ([low] + cuts)[passed], (cuts + [high])[passed]
    return low


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = BUCKETS,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Every document with its weight, its score and, if drawn, its rank among the drawn.

    ``percent`` of the documents with at least ``least_words`` terms are drawn. ``docs`` needs
    ``doc_id`` (a whole number) and ``text``, ``target`` needs ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, all long.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, owners, sizes in feature_buckets(batch.column(1), longest, buckets):
                weights = np.zeros(len(sizes), np.int64)
                np.add.at(weights, owners, gains[found])
                features = np.bincount(owners, minlength=len(sizes))
                ids = batch.column(0)[at : at + len(sizes)]
                at += len(sizes)
                columns = [ids, pa.array(sizes >= least_words), pa.array(features), pa.array(weights)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "open", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id long, open boolean, n_features long, weight long"
    )
    scores = (
        weighed.withColumn("score", F.col("weight") + _gumbel(F.col("doc_id"), seed))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    eligible = scores.filter("open")
    wanted = eligible.count() * percent // 100
    cut = highest_cut(eligible, "score", wanted)
    if cut is None:
        return scores.select(*columns, unranked)
    # Of the rows at the cut, those with the smallest ids fill what is left.
    room = wanted - eligible.filter(F.col("score") > cut).count()
    tied = eligible.filter(F.col("score") == cut).select((-F.col("doc_id")).alias("minus_id"))
    last = highest_cut(tied, "minus_id", room)
    small = F.lit(True) if last is None else F.coalesce(F.col("doc_id") <= -last, F.lit(False))
    reached = F.col("open") & ((F.col("score") > cut) | ((F.col("score") == cut) & small))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    ranked = global_rank(scores.filter(reached), order, "place")
    # More rows than wanted reach the cut only where rows repeat an id and a score.
    rank = F.when(F.col("place") <= wanted, F.col("place").cast("long")).alias("rank")
    return ranked.select(*columns, rank).unionByName(scores.filter(~reached).select(*columns, unranked))
