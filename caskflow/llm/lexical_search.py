"""Ranked lexical search: the best documents for each query, by rare words that recur in short texts.

The score of a document sums, over the query's distinct terms, the term's weight (rarer in
the documents is higher) times its saturated count, lower for longer documents. All of it
is whole-number arithmetic, so reruns agree.

1. Count the documents, their terms, and for each query term the documents that hold it.
2. Build an index in blocks of documents. A block lists for each term the documents with it
   and their impacts (what the term adds to their scores). Terms of one query are paired up,
   and for each pair the block lists the documents that hold both, with the highest joint
   impact.
3. Search each block. A document with both terms of a pair gets at most the joint maximum,
   one with either at most the higher single maximum; both are usually well below the sum
   of two single maxima. From these bounds the search picks the cheapest lists to open such
   that no document outside of them can reach the best scores found so far, and scores the
   documents in them exactly. A block whose bounds are too low is skipped.
4. Merge the best of all tasks.

Queries are taken in blocks of bounded size, each searched in all documents; the driver and
every task hold one block's terms. Null or empty texts have no terms: as queries they find
nothing, as documents they are never found. Every row of the queries is a query of its own,
and every row of the documents a document, also where ids repeat. Equal scores go to the
smaller ``doc_id``, null last.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.llm.terms import text_terms
from caskflow.session import checkpoint_dir

TOP = 10
# Parameters of the score, in hundredths and thousandths: how strongly length counts, and how fast counts saturate.
LENGTH_PERCENT = 90
SATURATION = 8
# Bounds of one block of queries, and of one block of the index.
BLOCK_QUERIES = 5_000
BLOCK_CHARS = 5_000_000
INDEX_BYTES = 8_000_000

_NO_ID = 2**63 - 1
# Columns of a block: for terms and pairs, the numbers of those held, and where each one's list of documents ends.
_INDEX = {
    "doc_ids": pa.int64(),
    "terms": pa.int32(),
    "term_ends": pa.int64(),
    "docs": pa.int32(),
    "impacts": pa.int64(),
    "pairs": pa.int32(),
    "pair_ends": pa.int64(),
    "pair_docs": pa.int32(),
    "joint_maxima": pa.int64(),
}


@dataclass
class Queries:
    """One block of queries: their ids, and each one's distinct terms as places in ``vocabulary``."""

    ids: list
    vocabulary: pa.Array
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table) -> Queries:
        ids, found = rows.column(0).to_pylist(), []
        for terms, bounds in text_terms(rows.column(1).combine_chunks()):
            found += [terms[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        vocabulary = pa.concat_arrays([*found, pa.array([], pa.binary())]).unique()
        places = [np.unique(pc.index_in(terms, vocabulary).to_numpy(zero_copy_only=False)) for terms in found]
        return cls(ids, vocabulary, places)

    def pair_up(self, weights: np.ndarray) -> np.ndarray:
        """Distinct pairs of terms, and sets ``pairs`` and ``singles`` of each query.

        A query's terms are paired in the order of their weights: frequent ones, whose lists
        are long and often meet, with each other.
        """
        numbers: dict[tuple[int, int], int] = {}
        self.pairs, self.singles = [], []
        for terms in self.terms:
            ordered = terms[np.argsort(weights[terms], kind="stable")].tolist()
            both = [tuple(sorted(x)) for x in zip(ordered[0::2], ordered[1::2])]
            self.pairs.append(np.array([numbers.setdefault(x, len(numbers)) for x in both], np.int64))
            self.singles.append(np.array(ordered[2 * len(both) :], np.int64))
        return np.array(list(numbers), np.int64).reshape(-1, 2)


def _postings(column: pa.Array, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of texts: (term, text, count) of each known term in each text, by term, and all texts' lengths."""
    for terms, bounds in text_terms(column, INDEX_BYTES):
        lengths = np.diff(bounds)
        known = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
        keys = known.astype(np.int64) * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
        keys, counts = np.unique(keys[known >= 0], return_counts=True)
        yield keys // len(lengths), keys % len(lengths), counts, lengths


def _statistics(docs: DataFrame, vocabulary: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents per term of the vocabulary."""
    size = len(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for terms, _, _, lengths in _postings(batch.column(1), shared.value):
                total[:size] += np.bincount(terms, minlength=size)
                total[size:] += np.count_nonzero(lengths), lengths.sum()
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["what", "n"])

    found = np.zeros(size + 2, np.int64)
    for row in docs.mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n").alias("n")).collect():
        found[row["what"]] = row["n"]
    return int(found[size]), int(found[size + 1]), found[:size]


def _impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    relative = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * lengths * n_docs) // max(n_terms, 1)
    return weights * ((1_000_000_000 * counts) // (1000 * counts + SATURATION * relative))


def build_index(
    docs: DataFrame, vocabulary: pa.Array, pairs: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int
) -> DataFrame:
    """One row per block of documents: its lists for single terms and for pairs of terms."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, pairs, weights))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pairs, weights = shared.value
        for batch in batches:
            at = 0
            for terms, texts, counts, lengths in _postings(batch.column(1), vocabulary):
                impacts = _impacts(weights[terms], counts, lengths[texts], n_docs, n_terms)
                held, starts = np.unique(terms, return_index=True)
                ends = np.append(starts[1:], len(terms))
                place = np.full(len(vocabulary), -1)
                place[held] = np.arange(len(held))
                lists = [(texts[a:b], impacts[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                both, both_docs, joint = [], [], []
                single = np.zeros(len(lengths), np.int64)
                for number in np.flatnonzero((place[pairs] >= 0).all(axis=1)).tolist():
                    (first, its_impacts), (second, more) = (lists[k] for k in place[pairs[number]])
                    single[first] = its_impacts + 1
                    common = single[second] > 0
                    if common.any():
                        both.append(number)
                        both_docs.append(second[common])
                        joint.append(int((single[second] - 1 + more)[common].max()))
                    single[first] = 0
                ids = batch.column(0)[at : at + len(lengths)].fill_null(_NO_ID)
                at += len(lengths)
                pair_ends = np.cumsum([len(x) for x in both_docs])
                pair_docs = np.concatenate([*both_docs, texts[:0]])
                columns = [ids, held, ends, texts, impacts, both, pair_ends, pair_docs, joint]
                cells = [
                    pa.ListArray.from_arrays([0, len(x)], (x if isinstance(x, pa.Array) else pa.array(x)).cast(kind))
                    for x, kind in zip(columns, _INDEX.values())
                ]
                yield pa.RecordBatch.from_arrays(cells, list(_INDEX))

    schema = ", ".join(f"{name} array<{'long' if kind == pa.int64() else 'int'}>" for name, kind in _INDEX.items())
    return docs.mapInArrow(build, schema)


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, row: dict[str, np.ndarray], n_terms: int, n_pairs: int) -> None:
        self.ids, self.docs = row["doc_ids"], row["docs"]
        self.impacts, self.pair_docs = row["impacts"], row["pair_docs"]
        self.ends, self.starts = self._spread(row["terms"], row["term_ends"], n_terms)
        self.pair_ends, self.pair_starts = self._spread(row["pairs"], row["pair_ends"], n_pairs)
        self.maxima, self.joint = np.zeros(n_terms, np.int64), np.zeros(n_pairs, np.int64)
        if len(self.impacts):
            self.maxima[row["terms"]] = np.maximum.reduceat(self.impacts, self.starts[row["terms"]])
        self.joint[row["pairs"]] = row["joint_maxima"]

    @staticmethod
    def _spread(held: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the list of each number ends and starts; those not held are empty."""
        all_ends, all_starts = np.zeros(size, np.int64), np.zeros(size, np.int64)
        all_ends[held], all_starts[held] = ends, np.concatenate([[0], ends[:-1]])
        return all_ends, all_starts

    def candidates(self, singles: np.ndarray, pairs: np.ndarray, members: np.ndarray, least: int) -> np.ndarray:
        """The documents that can reach ``least``, and maybe others.

        Each list takes a part of the highest score possible out of the reach of documents
        outside of it: a pair's common list what both terms add to the better one, its two
        single lists the rest. Lists that take most for their length are opened first.
        """
        first, second = members[pairs].T
        one = np.maximum(self.maxima[first], self.maxima[second])
        more = np.maximum(self.joint[pairs] - one, 0)
        sizes, pair_sizes = self.ends - self.starts, self.pair_ends - self.pair_starts
        parts = np.concatenate([self.maxima[singles], one, more])
        left = int(parts.sum())
        if left < least or left == 0:
            return np.empty(0, np.int64)
        costs = np.concatenate([sizes[singles], sizes[first] + sizes[second], pair_sizes[pairs]])
        order = np.argsort(costs / np.maximum(parts, 1e-9), kind="stable")
        beyond = left - np.cumsum(parts[order])
        opened = order[: int(np.argmax(beyond < max(least, 1))) + 1]
        seen = np.zeros(len(self.ids), bool)
        for k in opened.tolist():
            if k < len(singles):
                seen[self._list(singles[k])] = True
            elif k < len(singles) + len(pairs):
                seen[self._list(first[k - len(singles)])] = True
                seen[self._list(second[k - len(singles)])] = True
            else:
                pair = pairs[k - len(singles) - len(pairs)]
                seen[self.pair_docs[self.pair_starts[pair] : self.pair_ends[pair]]] = True
        return np.flatnonzero(seen)

    def _list(self, term: int) -> np.ndarray:
        return self.docs[self.starts[term] : self.ends[term]]

    def scores(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The exact scores of ``docs`` for a query's terms."""
        total = np.zeros(len(self.ids), np.int64)
        for start, end in zip(self.starts[terms].tolist(), self.ends[terms].tolist()):
            held = self.docs[start:end]
            if 20 * len(docs) < end - start:  # a few documents are looked up, many are added up at once
                at = np.minimum(np.searchsorted(held, docs), end - start - 1)
                total[docs] += np.where(held[at] == docs, self.impacts[start + at], 0)
            else:
                total[held] += self.impacts[start:end]
        return total[docs]


def search_index(index: DataFrame, queries: Queries, pairs: np.ndarray, top: int) -> DataFrame:
    """The ``top`` documents of each query, with their ranks."""
    shared = index.sparkSession.sparkContext.broadcast((queries, pairs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, pairs = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.ids)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].values.to_numpy() for name in batch.schema.names}
                block = Block(row, len(queries.vocabulary), len(pairs))
                for number, terms in enumerate(queries.terms):
                    scores, ids = best[number]
                    least = int(scores[-1]) if len(scores) == top else 1
                    docs = block.candidates(queries.singles[number], queries.pairs[number], pairs, least)
                    if not len(docs):
                        continue
                    found = block.scores(terms, docs)
                    good = found >= least
                    scores = np.concatenate([scores, found[good]])
                    ids = np.concatenate([ids, block.ids[docs[good]]])
                    order = np.lexsort((ids, -scores))[:top]
                    best[number] = scores[order], ids[order]
        owners = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        columns = [np.concatenate([x[part] for x in best] or [[]]).astype(np.int64) for part in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(owners), *map(pa.array, columns)], ["query", "doc_id", "score"])

    found = index.mapInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    names = index.sparkSession.createDataFrame([*enumerate(queries.ids)], "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Per query row of ``items`` (``item_id``, ``text``), its best documents with a score above 0.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    items = items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text")
    size = items.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars")).first()
    blocks = max(1, -(-size["n"] // BLOCK_QUERIES), -(-(size["chars"] or 0) // BLOCK_CHARS))
    found = None
    for k in range(blocks):
        queries = Queries.of(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow())
        n_docs, n_terms, held_by = _statistics(docs, queries.vocabulary)
        ratios = [(2 * n_docs + 2) / (2 * held + 1) for held in held_by.tolist()]
        weights = np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)
        pairs = queries.pair_up(weights)
        folder = f"{checkpoint_dir(spark)}/lexical-index-{uuid.uuid4().hex}"
        build_index(docs, queries.vocabulary, pairs, weights, n_docs, n_terms).write.parquet(folder)
        part = search_index(spark.read.parquet(folder), queries, pairs, top)
        found = part if found is None else found.unionByName(part)
    return found
