"""Language identification by Bayesian fusion of text, declared language, address suffix and host.

Four kinds of evidence are combined into one posterior per document:

* the text, by a naive Bayes model of byte trigrams trained on all documents with
  the language each one declares;
* the language that the document's markup declares, which is right most of the time;
* the suffix of its address (``.fr``), as a prior over languages;
* its host, as a prior that falls back to the suffix's, and that one to the corpus's,
  the fewer documents there are (hierarchical smoothing).

Both priors are grouped counts of the language that the text alone suggests, so a
host's habit of declaring a wrong language does not feed itself. Every declared
language takes part, however rare. What is sent to the tasks grows with the number
of languages and their distinct trigrams, not with that of documents.

A document is rejected when it holds no letter, or when no language is likelier than
all others together. Null texts, declarations and addresses are missing evidence.
Repeated rows are kept and judged alike. With no declared language in the whole
table, there is nothing to learn from and every document is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.llm.text import byte_blocks
from caskflow.operators.joins import lookup_join
from caskflow.session import checkpoint_dir

# Trigrams are hashed into this many cells.
_CELLS = 1 << 14
# Neighbouring trigrams overlap, so each counts as a third of an observation.
_TRIGRAM_WEIGHT = 1 / 3
# A language's trigram shares start from the corpus's, which count as this many trigrams.
_CORPUS_TRIGRAMS = 2000.0
# How many declarations are made for the text; the others are as if drawn from all declarations.
_DECLARED_RIGHT = 0.9
# A prior counts as much as this many documents of a host or suffix.
_PRIOR_DOCUMENTS = 20.0
# Trigram counts are held for this many languages at a time.
_LANGUAGE_BLOCK = 64

# Lower-cases A-Z and turns every other ASCII character but letters into a space.
_FOLD = np.array(
    [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8
)


def _cells(raw: np.ndarray) -> np.ndarray:
    """The cell of the trigram that starts at each byte but the last two."""
    folded = _FOLD[raw].astype(np.uint32)
    code = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(18)


@dataclass
class LanguageModel:
    """The declared languages, in alphabetical order, with their share of the declarations and their trigrams.

    A text's log likelihood in a language, less the one in the corpus as a whole, is
    ``per_trigram`` for each of its trigrams plus the ``gains`` of those the language has.
    """

    languages: list[str]
    shares: np.ndarray
    per_trigram: np.ndarray
    cells: list[np.ndarray]
    gains: list[np.ndarray]

    def evidence(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text in each language, and whether the text has letters."""
        cells = _cells(raw) if raw.size > 2 else np.empty(0, np.uint32)
        letters = np.concatenate([[0], np.cumsum(_FOLD[raw] != 32)])
        first = np.minimum(offsets[:-1], cells.size)
        last = np.maximum(first, np.minimum(offsets[1:] - 2, cells.size))
        scores = (last - first)[:, None] * self.per_trigram
        run = np.zeros(cells.size + 1)
        for k, (own, gains) in enumerate(zip(self.cells, self.gains)):
            row = np.zeros(_CELLS, np.float32)
            row[own] = gains
            np.cumsum(row[cells], dtype=np.float64, out=run[1:])
            scores[:, k] += run[last] - run[first]
        return scores * _TRIGRAM_WEIGHT, letters[offsets[1:]] > letters[offsets[:-1]]


def trigram_counts(docs: DataFrame, text: str, declared: str, languages: list[str]) -> DataFrame:
    """How often each trigram cell occurs in the documents that declare each language: ``k``, ``cell``, ``n``."""
    index = {language: k for k, language in enumerate(languages)}

    def rows(totals):
        for k, counts in totals.items():
            cell = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(cell.size, k), pa.int32()), pa.array(cell, pa.int32()), pa.array(counts[cell])],
                ["k", "cell", "n"],
            )

    def count(batches):
        totals = {}
        for batch in batches:
            labels = np.array([index.get(x, -1) for x in batch.column(1).to_pylist()])
            at = 0
            for raw, offsets in byte_blocks(batch.column(0)):
                of_texts = labels[at : at + len(offsets) - 1]
                at += len(offsets) - 1
                cells = _cells(raw) if raw.size > 2 else np.empty(0, np.uint32)
                label = np.repeat(of_texts, np.diff(offsets))[: cells.size]
                for k in np.unique(of_texts[of_texts >= 0]).tolist():
                    if k not in totals and len(totals) == _LANGUAGE_BLOCK:
                        yield from rows(totals)
                        totals = {}
                    totals[k] = totals.get(k, 0) + np.bincount(cells[label == k], minlength=_CELLS)
        yield from rows(totals)

    return (
        docs.select(text, declared)
        .mapInArrow(count, "k int, cell int, n long")
        .groupBy("k", "cell")
        .agg(F.sum("n").alias("n"))
    )


def language_model(docs: DataFrame, text: str, declared: str) -> LanguageModel:
    """What all documents tell about the languages they declare."""
    rows = docs.filter(F.col(declared).isNotNull()).groupBy(declared).count().collect()
    found = sorted((r[declared], r["count"]) for r in rows)
    languages, documents = [x for x, _ in found], np.array([n for _, n in found], float)
    counts = trigram_counts(docs, text, declared, languages).checkpoint(eager=True)
    of_corpus = counts.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    corpus = np.zeros(_CELLS)
    corpus[of_corpus["cell"]] = of_corpus["n"]
    expected = corpus * (_CORPUS_TRIGRAMS / max(1.0, corpus.sum()))
    totals, cells, gains = np.zeros(len(languages)), [], []
    for start in range(0, len(languages), _LANGUAGE_BLOCK):
        end = min(start + _LANGUAGE_BLOCK, len(languages))
        part = counts.filter(F.col("k").between(start, end - 1)).toPandas().sort_values(["k", "cell"])
        bounds = np.searchsorted(part["k"], np.arange(start, end + 1))
        cell, n = part["cell"].to_numpy(np.uint16), part["n"].to_numpy(float)
        for k, first, last in zip(range(start, end), bounds, bounds[1:]):
            totals[k] = n[first:last].sum()
            cells.append(cell[first:last])
            gains.append(np.log1p(n[first:last] / expected[cell[first:last]]).astype(np.float32))
    per_trigram = np.log(_CORPUS_TRIGRAMS / (totals + _CORPUS_TRIGRAMS))
    return LanguageModel(languages, documents / max(1.0, documents.sum()), per_trigram, cells, gains)


def suffix_of(host: Column) -> Column:
    """The last part of a host name when it is made of letters (``fr`` of ``www.example.fr``), else null."""
    suffix = F.regexp_extract(F.lower(host), r"\.([a-z]{2,})\.?$", 1)
    return F.when(suffix != "", suffix)


def _counts(column: pa.Array, languages: int) -> np.ndarray:
    """Lists of (``k``, ``n``) as one row of ``languages`` numbers each; null lists are zeros."""
    out = np.zeros((len(column), languages))
    k, n = column.flatten().flatten()
    rows = np.repeat(np.arange(len(column)), pc.fill_null(pc.list_value_length(column), 0).to_numpy())
    out[rows, k.to_numpy()] = n.to_numpy()
    return out


def _smoothed(own: np.ndarray, above: np.ndarray) -> np.ndarray:
    return (own + above * _PRIOR_DOCUMENTS) / (own.sum(axis=-1, keepdims=True) + _PRIOR_DOCUMENTS)


def identify_language(
    docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source"
) -> DataFrame:
    """All rows and columns of ``docs`` (earlier results of this operator replaced) plus ``language``, ``language_probability`` and ``language_kept``."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.drop("language", "language_probability", "language_kept")
    model = language_model(docs, text, declared)
    n = len(model.languages)
    if not n:
        return docs.withColumns(
            {
                "language": F.lit(None).cast("string"),
                "language_probability": F.lit(0.0),
                "language_kept": F.lit(False),
            }
        )
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("int")
    def guess(texts: pa.Array) -> pa.Array:
        out = []
        for raw, offsets in byte_blocks(texts):
            scores, has_letters = shared.value.evidence(raw, offsets)
            out.append(pa.array(scores.argmax(axis=1), pa.int32(), mask=~has_letters))
        return pa.concat_arrays(out)

    # Both are taken as not deterministic, so that a filter on a result does not repeat the work.
    guess = guess.asNondeterministic()
    guesses = (
        docs.select(F.col(host).alias("_host"), guess(F.col(text)).alias("_guess"))
        .groupBy("_host", "_guess")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter("_guess is not null")
        .withColumn("_suffix", suffix_of(F.col("_host")))
        .checkpoint(eager=True)
    )

    def counts(key: str, out: str) -> DataFrame:
        """Per key: the number of documents of each language it has, as a list."""
        cells = guesses.filter(F.col(key).isNotNull()).groupBy(key, "_guess").agg(F.sum("_n").alias("n"))
        return cells.groupBy(key).agg(F.collect_list(F.struct(F.col("_guess").alias("k"), "n")).alias(out))

    overall = guesses.groupBy("_guess").agg(F.sum("_n").alias("n")).toPandas()
    corpus = np.zeros(n)
    corpus[overall["_guess"]] = overall["n"]
    corpus = _smoothed(corpus, np.full(n, 1 / n))
    priors = (
        counts("_host", "_of_host")
        .withColumn("_suffix", suffix_of(F.col("_host")))
        .join(counts("_suffix", "_of_suffix"), "_suffix", "left")
        .select("_host", "_of_host", "_of_suffix")
        .checkpoint(eager=True)
    )

    @F.arrow_udf("struct<language: string, probability: double>")
    def judge(texts: pa.Array, declared: pa.Array, of_host: pa.Array, of_suffix: pa.Array) -> pa.Array:
        model, at, out = shared.value, 0, []
        names = pa.array(model.languages, pa.string())
        declared = pc.fill_null(pc.index_in(declared.cast(pa.string()), names), -1).to_numpy()
        for raw, offsets in byte_blocks(texts):
            size = len(offsets) - 1
            belief, has_letters = model.evidence(raw, offsets)
            above = _smoothed(_counts(of_suffix.slice(at, size), n), corpus)
            belief += np.log(_smoothed(_counts(of_host.slice(at, size), n), above))
            given = np.flatnonzero(declared[at : at + size] >= 0)
            own = declared[at : at + size][given]
            by_chance = (1 - _DECLARED_RIGHT) * model.shares[own]
            belief[given, own] += np.log1p(_DECLARED_RIGHT / by_chance)
            best = belief.argmax(axis=1)
            mass = np.exp(belief - belief.max(axis=1, keepdims=True)).sum(axis=1)
            language = names.take(pa.array(best, mask=~has_letters))
            probability = pa.array(np.where(has_letters, 1 / mass, 0.0))
            out.append(pa.StructArray.from_arrays([language, probability], ["language", "probability"]))
            at += size
        return pa.concat_arrays(out)

    judge = judge.asNondeterministic()
    joined = lookup_join(docs.withColumn("_host", F.col(host)), priors, ["_host"])
    return (
        joined.withColumn("_found", judge(F.col(text), F.col(declared), "_of_host", "_of_suffix"))
        .withColumn("language", F.col("_found.language"))
        .withColumn("language_probability", F.col("_found.probability"))
        .withColumn("language_kept", F.col("language_probability") > 0.5)
        .select(*docs.columns, "language", "language_probability", "language_kept")
    )


def keep_identified(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source") -> DataFrame:
    """The documents whose language is clear, with that language in place of the declared one."""
    found = identify_language(docs, text, declared, host).filter("language_kept")
    return found.withColumn(declared, F.col("language")).select(*docs.columns)
