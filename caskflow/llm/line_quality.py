"""Line-first cleaning: judge every line, remove those that fail, reject texts that lose too much.

A line fails by one of three kinds of rules, none of which knows a language:

* punctuation: it is short and does not end as sentences do, or marks make up too much of it;
* navigation: separators stand between every few words;
* boilerplate: it recurs in many documents of its source that differ otherwise. Copies of one
  text share all their lines, so a line that mostly stands in copies is no boilerplate.

A text is rejected when the failed lines hold more than ``MAX_LOST_PERCENT`` of its
characters, or when it fails the base rules: fewer than ``MIN_WORDS`` words, or too
many words that lie in repeated runs of five words. Lines are separated by line
feeds; a line without words is neither judged nor counted and stays in the text.
Null and empty texts have no words and are rejected. Documents without a source count
as one source. Repeated rows and ids are all kept, each judged by itself.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.text import Words, hashed_words, mix, window_hashes
from caskflow.operators.joins import lookup_join
from caskflow.session import checkpoint_dir

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 50
# A longer line without an end mark is taken for prose that was cut.
_SHORT_LINE_WORDS = 12
# More marks than this share of a line's characters mean that it is no prose.
_MAX_MARKS_PERCENT = 12
# A separator for every so many words makes a navigation bar.
_WORDS_PER_SEPARATOR = 4
# A notice has at most so many words, and stands in this share of its source's documents, at least in so many.
_NOTICE_WORDS = 40
_NOTICE_PERCENT = 0.5
_NOTICE_DOCUMENTS = 5

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.array([33 <= b <= 126 and not chr(b).isalnum() for b in range(256)])
_SEPARATOR = np.isin(np.arange(256), list(b"|>"))


@functools.cache
def _closing() -> np.ndarray:
    """For each code point: whether a sentence may end with it. Thai and Lao sentences end without a mark."""
    points = "".join(map(chr, range(0x20000)))
    found = regex.finditer(r"[\p{Sentence_Terminal}\p{Terminal_Punctuation}\p{Pe}\p{Pf}\p{Thai}\p{Lao}\"'\u2026]", points)
    return np.isin(np.arange(0x20000), [match.start() for match in found])


def _ends_sentence(raw: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the character whose last byte is at ``last`` may end a sentence."""
    at, point = last.copy(), np.zeros(len(last), np.int64)
    for place in range(3):
        inner = (raw[at] & 0xC0) == 0x80
        point[inner] |= (raw[at[inner]] & 0x3F).astype(np.int64) << (6 * place)
        at[inner] -= 1
    behind = last - at
    point |= (raw[at] & np.array([0x7F, 0x1F, 0x0F, 0x07])[behind]) << (6 * behind)
    return _closing()[np.minimum(point, 0x1FFFF)]


def _running(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, again


def _repeated_words(words: Words) -> np.ndarray:
    """Per text: the words inside 5-word windows that the text holds at least twice."""
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    windows = window_hashes(words.hashes)
    inside = np.flatnonzero(text[: len(windows)] == text[len(text) - len(windows) :])
    often, _ = _repeated(mix(windows[inside] + text[inside].astype(np.uint64)))
    change = np.zeros(len(text) + 6, np.int64)
    np.add.at(change, inside[often], 1)
    np.add.at(change, inside[often] + 5, -1)
    return np.diff(_running(np.cumsum(change)[: len(text)] > 0)[words.bounds])


@dataclass
class Lines:
    """The lines with words: their text, byte range, characters, words, a hash, and whether they failed."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    size: np.ndarray
    n_words: np.ndarray
    hashes: np.ndarray
    failed: np.ndarray


def _judge(words: Words) -> tuple[dict[str, np.ndarray], Lines]:
    """Measures per text, and its lines, judged by their own rules."""
    raw, offsets, n = words.raw, words.offsets, len(words)
    breaks = np.flatnonzero(raw == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1]), starts))
    text = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1])[order]
    starts = starts[order]
    ends = np.where(np.append(text[1:], n) == text, np.append(starts[1:], 0) - 1, offsets[text + 1])

    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    n_words = last - first
    filled = n_words > 0
    text, starts, ends, first, last, n_words = (x[filled] for x in (text, starts, ends, first, last, n_words))

    points = _running((raw & 0xC0) != 0x80)
    marks, separators, symbols = _running(_MARK[raw]), _running(_SEPARATOR[raw]), _running(_SYMBOL[raw])
    size = points[ends] - points[starts]
    close = words.ends[last - 1] - 1
    failed = ~_ends_sentence(raw, close)
    failed &= n_words < _SHORT_LINE_WORDS
    failed |= 100 * (marks[ends] - marks[starts]) > _MAX_MARKS_PERCENT * size
    failed |= (separators[ends] - separators[starts]) * _WORDS_PER_SEPARATOR >= n_words

    line_hash = words.between(starts, ends)
    _, again = _repeated(mix(line_hash + text.astype(np.uint64)))
    in_words = np.zeros(len(raw) + 1, np.int64)
    np.add.at(in_words, words.starts, 1)
    np.add.at(in_words, words.ends, -1)
    word_points = _running((np.cumsum(in_words)[:-1] > 0) & ((raw & 0xC0) != 0x80))
    measures = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(word_points[offsets]),
        "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": np.bincount(text[again], minlength=n),
        "n_repeat_words": _repeated_words(words),
        "line_chars": np.bincount(text, size, minlength=n).astype(np.int64),
        "lost_chars": np.bincount(text[failed], size[failed], minlength=n).astype(np.int64),
    }
    return measures, Lines(text, starts, ends, size, n_words, line_hash, failed)


def _bodies(words: Words, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Per text, a hash of each of its two longest lines that copies nearly always share: their lowest 5-word window.

    There are two because one may be a passage that many documents quote.
    """
    order = np.lexsort((-lines.size, lines.text))
    bounds = np.searchsorted(lines.text[order], np.arange(len(words) + 1))
    windows = window_hashes(words.hashes)
    first = np.searchsorted(words.starts, lines.starts)
    out = np.zeros((2, len(words)), np.uint64)
    for text in np.flatnonzero(np.diff(bounds)):
        for k in range(2):
            line = order[min(bounds[text] + k, bounds[text + 1] - 1)]
            inside = windows[first[line] : first[line] + max(0, lines.n_words[line] - 4)]
            out[k, text] = inside.min() if len(inside) else lines.hashes[line]
    return out[0], out[1]


def _notice_candidates(n: int, lines: Lines) -> pa.Array:
    """Per text, the distinct short lines that did not fail, each with all its characters in the text."""
    text, hashes, size = (x[~lines.failed & (lines.n_words <= _NOTICE_WORDS)] for x in (lines.text, lines.hashes, lines.size))
    _, first, same = np.unique(mix(hashes + text.astype(np.uint64)), return_index=True, return_inverse=True)
    order = np.argsort(text[first], kind="stable")
    chars = np.bincount(same, size, minlength=len(first)).astype(np.int64)[order]
    first = first[order]
    cells = pa.StructArray.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(chars)], ["line", "chars"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(n + 1)), pa.int32()), cells)


def _without_failed(texts: pa.Array, notices: list[list[int] | None]) -> list[str]:
    """The texts without their failed lines and without the given notices."""
    out = []
    for words in hashed_words(texts):
        _, lines = _judge(words)
        raw, bounds = words.raw.tobytes(), np.searchsorted(lines.text, np.arange(len(words) + 1))
        for k in range(len(words)):
            own = slice(bounds[k], bounds[k + 1])
            unwanted = np.array(notices[len(out)] or [], np.int64).view(np.uint64)
            gone = lines.failed[own] | np.isin(lines.hashes[own], unwanted)
            at, parts = int(words.offsets[k]), []
            for start, end in zip(lines.starts[own][gone], lines.ends[own][gone]):
                parts.append(raw[at:start])
                at = int(end) + 1
            parts.append(raw[at : words.offsets[k + 1]])
            out.append(b"".join(parts).decode("utf-8", "replace"))
    return out


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", "lost_chars")


def _measured(docs: DataFrame, keep_text: bool) -> DataFrame:
    """A row per document with its measures, and what it takes to tell notices; stored, so that rows keep their number."""
    names = ["doc_id", "site", *_COUNTS, "longest", "second", "lines", *(["text"] if keep_text else [])]

    def scan(batches):
        for batch in batches:
            at = 0
            for words in hashed_words(batch.column(2)):
                measures, lines = _judge(words)
                rows = batch.slice(at, len(words))
                at += len(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        rows.column(1),
                        *[pa.array(measures[name].astype(np.int64)) for name in _COUNTS],
                        *[pa.array(body.view(np.int64)) for body in _bodies(words, lines)],
                        _notice_candidates(len(words), lines),
                        *([rows.column(2)] if keep_text else []),
                    ],
                    names,
                )

    kinds = ["long", "string", *["long"] * (len(_COUNTS) + 2), "array<struct<line long, chars long>>", "string"]
    return (
        docs.selectExpr("cast(doc_id as long) doc_id", "coalesce('=' || source, '') site", "cast(text as string) text")
        .mapInArrow(scan, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds)))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def source_notices(measured: DataFrame) -> DataFrame:
    """The lines (site, line) that recur in documents of a source with different bodies."""
    sites = measured.groupBy("site").agg(F.count(F.lit(1)).alias("site_documents"))
    # This error keeps the sketch of a line at a few bytes.
    bodies = F.greatest(*[F.approx_count_distinct(body, 0.2) for body in ("longest", "second")])
    recurring = (
        measured.select("site", "longest", "second", F.explode("lines.line").alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("documents"), bodies.alias("bodies"))
        .filter((F.col("bodies") >= _NOTICE_DOCUMENTS) & (2 * F.col("bodies") >= F.col("documents")))
    )
    often = 100 * F.col("documents") >= _NOTICE_PERCENT * F.col("site_documents")
    return lookup_join(recurring, sites, ["site"]).filter(often).select("site", "line")


def line_quality(docs: DataFrame, clean_text: bool = True) -> DataFrame:
    """Per document: ``doc_id``, its measures, ``base_failed``, ``kept``, and ``clean_text`` if asked for."""
    checkpoint_dir(docs.sparkSession)
    measured = _measured(docs, clean_text)
    lines = measured.select("row", "site", F.inline("lines"))
    found = lookup_join(lines, source_notices(measured), ["site", "line"], "inner")
    lost = [F.sum("chars").alias("notice_chars"), *([F.collect_list("line").alias("notices")] if clean_text else [])]
    judged = (
        measured.drop("site", "longest", "second", "lines")
        .join(found.groupBy("row").agg(*lost), "row", "left")
        .withColumn("lost_chars", F.col("lost_chars") + F.coalesce("notice_chars", F.lit(0)))
        .withColumn(
            "base_failed",
            F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"),
        )
        .withColumn("kept", F.expr(f"not base_failed and 100 * lost_chars <= {MAX_LOST_PERCENT} * line_chars"))
    )
    columns = ["doc_id", *_COUNTS, "base_failed", "kept"]
    if not clean_text:
        return judged.select(columns)

    def clean(batches):
        for batch in batches:
            texts = _without_failed(batch.column("text"), batch.column("notices").to_pylist())
            kept = [batch.column(name) for name in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], [*columns, "clean_text"])

    schema = ", ".join(f"{name} {kind}" for name, kind in judged.select(columns).dtypes)
    return judged.select(*columns, "text", "notices").mapInArrow(clean, f"{schema}, clean_text string")
