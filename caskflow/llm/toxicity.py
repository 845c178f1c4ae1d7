"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Fitting takes at most ``max_examples`` labelled documents, chosen by a hash of their
id, with one example per distinct text, so copies do not outvote other texts. Every word
of the examples is a term. Its IDF, counted over all documents, is scaled by how clearly
the word is tied to the label (chi-squared), so that words that happen to be shared weigh
little beside telling ones, but none is left out. Words that no example has are one
further term.

Each text is compared with all examples, so none that is left out is nearer than one that
is taken. The most frequent words of the examples form a dense matrix, which a matrix
product handles for many texts at once; the others lie in an inverted index.

Neighbours vote by closeness. The vote is turned into a probability by a logistic
curve fitted to the votes that the examples get from each other. A text that shares
no word with the vocabulary, such as an empty one, gets the share of toxic examples
among such texts.

Labels that are null are ignored, conflicting labels of a document are averaged, and
rows are scored one by one, so repeated rows are kept. Without any labelled example
of both kinds every score is the share of toxic labels, or 0 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import InitVar, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.text import Words, hashed_words

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
# From this chi-squared value on, which chance hardly gives, a word has its full weight.
FULL_ASSOCIATION = 30.0
# The part of its weight that a word has without any tie to the label.
_LEAST_WEIGHT = 0.02
# So many of the most frequent words are in the dense matrix.
_DENSE_TERMS = 512
# Texts are compared with the examples in batches of this many.
_BATCH = 64
# Votes weigh 1 / (this + distance).
_NEAREST = 0.05


def _term_counts(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of the terms in a block of texts, ordered by text and term.

    Terms are numbered as in the vocabulary. All other words of a text count as one more
    term, but only where the text has some term of the vocabulary.
    """
    if not vocabulary.size:
        return (np.empty(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), vocabulary.size - 1)
    at = np.flatnonzero(vocabulary[place] == words.hashes)
    text = np.searchsorted(words.bounds, at, "right") - 1
    terms = vocabulary.size + 1
    cells, counts = np.unique(text * terms + place[at], return_counts=True)
    known = np.bincount(text, minlength=len(words))
    others = np.diff(words.bounds) - known
    mixed = np.flatnonzero((known > 0) & (others > 0))
    cells = np.concatenate([cells, mixed * terms + vocabulary.size])
    counts = np.concatenate([counts, others[mixed]])
    order = np.argsort(cells)
    return cells[order] // terms, cells[order] % terms, counts[order]


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors of weighted terms; ``idf`` holds the terms' weights."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    rows: InitVar[tuple[np.ndarray, np.ndarray, np.ndarray]]
    without_terms: float

    def __post_init__(self, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        example, term, count = rows
        weight = self._unit(example, term, count, len(self.ids))
        found = np.bincount(term, minlength=len(self.idf))
        frequent = np.argsort(-found, kind="stable")[:_DENSE_TERMS]
        self.column = np.full(len(self.idf), -1, np.int32)
        self.column[frequent] = np.arange(frequent.size)
        column = self.column[term]
        self.dense = np.zeros((frequent.size, len(self.ids)), np.float32)
        self.dense[column[column >= 0], example[column >= 0]] = weight[column >= 0]
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.example, self.weight = example[rare].astype(np.int32), weight[rare]
        self.first = np.searchsorted(term[rare], np.arange(len(self.idf) + 1))
        self.slope, self.offset = 1.0, 0.0
        votes = [vote for vote, _ in self._votes(example, term, weight, len(self.ids), leave_out=True)]
        self._calibrate(np.array(votes), self.toxic)

    def _unit(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
        """Weights of the terms of ``size`` texts, as unit vectors."""
        weight = (1 + np.log(count)) * self.idf[term]
        norm = np.sqrt(np.bincount(text, weight**2, minlength=size))
        return (weight / norm[text]).astype(np.float32)

    def cosines(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
        """Cosine of each of ``size`` unit vectors with every example."""
        column = self.column[term]
        frequent = column >= 0
        vectors = np.zeros((size, len(self.dense)), np.float32)
        vectors[text[frequent], column[frequent]] = weight[frequent]
        out = vectors @ self.dense
        text, term, weight = text[~frequent], term[~frequent], weight[~frequent].astype(np.float32)
        first = self.first[term]
        length = self.first[term + 1] - first
        at = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
        cell = np.repeat(text.astype(np.int64) * len(self.ids), length) + self.example[at]
        np.add.at(out.reshape(-1), cell, np.repeat(weight, length) * self.weight[at])
        return out

    @staticmethod
    def _best(cosines: np.ndarray) -> np.ndarray:
        """The nearest examples by their cosines, best first; those that share no term are not near."""
        least = 0.0
        if len(cosines) > NEIGHBOURS:
            least = max(0.0, np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] - 1e-5)
        near = np.flatnonzero(cosines > least)
        return near[np.lexsort((near, -np.round(cosines[near], 6)))[:NEIGHBOURS]]

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples to a unit vector and their cosines, best first."""
        cosines = self.cosines(np.zeros(len(terms), np.int64), terms, weights, 1)[0]
        near = self._best(cosines)
        return near, cosines[near]

    def _votes(
        self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, size: int, leave_out: bool = False
    ) -> Iterator[tuple[float, np.ndarray]]:
        """Per text: toxic share among the nearest examples, weighted by closeness, and those examples.

        With ``leave_out`` the texts are the examples, and none is its own neighbour.
        """
        prior = (self.toxic.sum() + 1) / (len(self.toxic) + 2)
        for start in range(0, size, _BATCH):
            end = min(start + _BATCH, size)
            own = slice(*np.searchsorted(text, [start, end]))
            cosines = self.cosines(text[own] - start, term[own], weight[own], end - start)
            if leave_out:
                cosines[np.arange(end - start), np.arange(start, end)] = 0
            for row in cosines:
                near = self._best(row)
                closeness = 1 / (_NEAREST + np.maximum(0, 1 - row[near].astype(float)))
                yield float((closeness @ self.toxic[near] + prior) / (closeness.sum() + 1)), near

    def _calibrate(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve from log-odds of votes to labels, with a slight pull towards no change."""
        x = np.stack([np.log(votes / (1 - votes)), np.ones(len(votes))])
        start = beta = np.array([1.0, 0.0])

        def loss(b: np.ndarray) -> float:
            odds = b @ x
            return float(np.sum(np.logaddexp(0, odds) - toxic * odds) + (b - start) @ (b - start) / 2)

        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
            slope = x @ (toxic - p) - (beta - start)
            step = np.linalg.solve((x * p * (1 - p)) @ x.T + np.eye(2), slope)
            while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
                step /= 2
            beta = beta + step
        self.slope, self.offset = float(beta[0]), float(beta[1])

    def scores(
        self, text: np.ndarray, term: np.ndarray, count: np.ndarray, size: int
    ) -> Iterator[tuple[float, list[int]]]:
        """Per text: probability that it is toxic, and the ids of the examples that say so."""
        has_terms = np.bincount(text, minlength=size) > 0
        votes = self._votes(text, term, self._unit(text, term, count, size), size)
        for known, (vote, near) in zip(has_terms.tolist(), votes):
            odds = self.slope * np.log(vote / (1 - vote)) + self.offset
            yield (float(1 / (1 + np.exp(-odds))), self.ids[near].tolist()) if known else (self.without_terms, [])


def _vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the examples, sorted, and the part of its IDF that each weighs."""

    def scan(batches):
        for batch in batches:
            label, at = np.array(batch.column(1).to_pylist(), np.int64), 0
            for words in hashed_words(batch.column(0), lower=True, bare=True):
                text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
                order = np.lexsort((text, words.hashes))
                word, text = words.hashes[order], text[order]
                new = np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])[: len(word)]
                word, toxic = word[new], label[at + text[new]]
                at += len(words)
                values, place = np.unique(word, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(values.view(np.int64)),
                        pa.array(np.bincount(place, toxic, minlength=values.size).astype(np.int64)),
                        pa.array(np.bincount(place, minlength=values.size).astype(np.int64)),
                    ],
                    ["word", "toxic", "n"],
                )

    size = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = float(size["n"]), float(size["toxic"] or 0)
    words = examples.select("text", "toxic").mapInArrow(scan, "word long, toxic long, n long")
    table = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    surprise = F.col("toxic") * n - F.col("n") * toxic
    spread = F.col("n") * (n - F.col("n")) * toxic * (n - toxic)
    association = F.when(spread > 0, surprise * surprise * n / spread).otherwise(0.0)
    found = table.select("word", association.alias("association")).toArrow()
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    tied = np.minimum(1.0, found["association"].to_numpy()[order] / FULL_ASSOCIATION)
    return words[order], _LEAST_WEIGHT + (1 - _LEAST_WEIGHT) * tied


def _inverse_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """IDF of each term over all documents; the term for all other words has that of a word in none."""

    def scan(batches):
        found, n = np.zeros(vocabulary.size + 1, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for words in hashed_words(batch.column(0), lower=True, bare=True):
                np.add.at(found, _term_counts(words, vocabulary)[1], 1)
        terms = np.flatnonzero(found[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(terms, -1)), pa.array(np.append(found[terms], n))], ["term", "n"]
        )

    counts = docs.select("text").mapInArrow(scan, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = counts.toArrow()
    frequency = np.zeros(vocabulary.size + 2)
    frequency[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex | float:
    """An index of labelled examples (``labels``: doc_id, toxic), or the toxic share if it can't tell anything."""
    sample = (
        labels.filter("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg((F.avg("toxic") >= 0.5).cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.join(F.broadcast(sample), "doc_id")
        .groupBy(F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
        .agg(F.min(F.struct("doc_id", "toxic", "text")).alias("first"))
        .select("first.*")
        .checkpoint(eager=True)
    )
    vocabulary, tied = _vocabulary(examples)

    def scan(batches):
        for batch in batches:
            at = 0
            for words in hashed_words(batch.column(2), lower=True, bare=True):
                text, term, count = _term_counts(words, vocabulary)
                cut = np.searchsorted(text, np.arange(1, len(words)))
                part = batch.slice(at, len(words))
                at += len(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        *[pa.array(np.split(x.astype(np.int32), cut), pa.list_(pa.int32())) for x in (term, count)],
                    ],
                    ["doc_id", "toxic", "terms", "counts"],
                )

    found = (
        examples.select("doc_id", "toxic", "text")
        .mapInArrow(scan, "doc_id long, toxic long, terms array<int>, counts array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    ids, toxic = found["doc_id"].to_numpy(), found["toxic"].to_numpy().astype(float)
    length = pc.list_value_length(found["terms"]).to_numpy()
    base, filled = float(toxic.mean()) if len(ids) else 0.0, length > 0
    if not filled.any() or toxic.min() == toxic.max():
        return base
    return ExampleIndex(
        vocabulary,
        _inverse_frequencies(docs, vocabulary) * np.append(tied, _LEAST_WEIGHT),
        ids[filled],
        toxic[filled],
        (
            np.repeat(np.arange(filled.sum(), dtype=np.int32), length[filled]),
            pc.list_flatten(found["terms"]).to_numpy(),
            pc.list_flatten(found["counts"]).to_numpy(),
        ),
        float((toxic[~filled].sum() + base) / ((~filled).sum() + 1)),
    )


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Per document: ``doc_id``, ``score`` from 0 to 1, and ``evidence``, the ids of its nearest examples."""
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    index = fit(docs, labels, max_examples)
    if isinstance(index, float):
        return docs.select("doc_id", F.lit(index).alias("score"), F.array().cast("array<long>").alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches):
        model = shared.value
        for batch in batches:
            scores, evidence = [], []
            for words in hashed_words(batch.column(1), lower=True, bare=True):
                for score, near in model.scores(*_term_counts(words, model.vocabulary), len(words)):
                    scores.append(score)
                    evidence.append(near)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"],
            )

    return docs.mapInArrow(scan, "doc_id long, score double, evidence array<long>")
