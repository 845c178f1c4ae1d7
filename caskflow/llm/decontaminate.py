"""Benchmark decontamination: find passages of documents that are close to a benchmark item.

A passage matches an item when at most ``MAX_EDIT_PERCENT`` of the item's words have to
be inserted, deleted or replaced to turn one into the other. Words are compared
without case (A-Z) and without the punctuation that ends them.

Every window of a document that is as long as an item is considered. A window that
matches must share many of its word pairs and triples with the items (each edit
breaks at most two or three), which leaves few windows, and no match is lost. These
windows and the items are embedded by random walks that map edit distance to Hamming
distance: a walk reads the current word, writes it out, and moves on or not by a
random bit of word and step, so two texts fall back into step after an edit. Keys of
a few sampled positions bring windows and items together, and walks are added until
edited copies of the items are found with ``TARGET_RECALL``. Edit distance then
decides each candidate exactly.

The benchmark is taken in blocks of bounded size, each searched in all documents.
Items without words match nothing. Null texts have no words. Repeated documents and
items are each reported.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.text import hashed_words, mix, window_hashes

MAX_EDIT_PERCENT = 20
TARGET_RECALL = 0.99
# Bounds of what one search sends to the tasks.
BLOCK_ITEMS = 50_000
BLOCK_CHARS = 50_000_000
# Lengths of the runs of words that windows must share with items; the longer first.
_RUNS = (3, 2)
# Keys per walk, and sampled positions per key; fewer for items of over 2^6 words, whose copies are rarely in step.
_KEYS = 8
_POSITIONS, _LONG_POSITIONS, _LONG_CLASS = 3, 2, 7
# Edited copies that serve to set the number of walks: one of each of so many items, and of fewer items several.
_TRIAL_ITEMS = 1_000
_LEAST_TRIALS = 200
_EDITS = ("deleted", "inserted", "replaced")


def _walk(rows: np.ndarray, lengths: np.ndarray, seed: int, size: int) -> np.ndarray:
    """``_KEYS`` keys per row of word hashes (zeros fill up short rows), from one random walk.

    ``size`` is the class of their lengths.
    """
    positions = _LONG_POSITIONS if size >= _LONG_CLASS else _POSITIONS
    rng = np.random.default_rng(seed)
    steps = 2 * int(lengths.max())
    salt = rng.integers(1, 2**63, steps, dtype=np.uint64)
    places = (rng.random((_KEYS, positions))[None] * (2 * lengths)[:, None, None]).astype(np.int64)
    factors = rng.integers(1, 2**63, (_KEYS, positions), dtype=np.uint64) | np.uint64(1)
    padded = np.pad(rows, ((0, 0), (0, 1)))
    every, at, written = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.empty((steps, len(rows)), np.uint64)
    for step in range(steps):
        word = written[step] = padded[every, at]
        at = np.minimum(at + (mix(word + salt[step]) >> np.uint64(63)).astype(np.int64), rows.shape[1])
    sampled = written[places, every[:, None, None]]
    return mix((sampled * factors).sum(axis=2) + lengths.astype(np.uint64)[:, None])


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest edits from ``item`` to any stretch of ``text``, and where that stretch starts and ends."""
    text = text.tolist()
    cost, start = [0] * (len(text) + 1), list(range(len(text) + 1))
    for k, word in enumerate(item.tolist(), 1):
        above, from_above = cost, start
        cost, start = [k], [0]
        for j, other in enumerate(text):
            best, origin = above[j] + (word != other), from_above[j]
            if above[j + 1] + 1 < best:
                best, origin = above[j + 1] + 1, from_above[j + 1]
            if cost[j] + 1 < best:
                best, origin = cost[j] + 1, start[j]
            cost.append(best)
            start.append(origin)
    end = min(range(len(cost)), key=cost.__getitem__)
    return cost[end], start[end], end


@dataclass
class ItemIndex:
    """Benchmark items with their word pairs and triples and, by size class, the keys of their walks."""

    ids: list
    items: list[np.ndarray]
    percent: int = MAX_EDIT_PERCENT
    walks: dict[int, list[tuple[np.ndarray, np.ndarray]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.lengths = np.array([len(x) for x in self.items], np.int64)
        self.runs = {n: self._runs_of_items(n) for n in _RUNS}
        for size in np.unique(self._class(self.lengths)).tolist():
            self._add_walks(size)

    @staticmethod
    def _class(lengths: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)

    @staticmethod
    def _rows(texts: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(texts), max(map(len, texts))), np.uint64)
        for row, text in zip(rows, texts):
            row[: len(text)] = text
        return rows

    def _add_walks(self, size: int) -> None:
        """Add walks until copies with the most edits allowed share a key with their item often enough.

        Words that are only deleted, only inserted or only replaced are tried apart, as walks
        take longest to fall back into step after the first.
        """
        members = np.flatnonzero(self._class(self.lengths) == size)
        texts = [self.items[k] for k in members]
        rng = np.random.default_rng(size)
        tried = np.resize(np.arange(len(members)), max(_LEAST_TRIALS, min(len(members), _TRIAL_ITEMS)))
        rows, lengths = self._rows(texts), self.lengths[members]
        trials = [self._rows([self._edited(texts[k], kind, rng) for k in tried]) for kind in _EDITS]
        found, self.walks[size] = np.zeros((len(_EDITS), len(tried)), bool), []
        while found.mean(axis=1).min() < TARGET_RECALL:
            seed = len(self.walks[size])
            keys = _walk(rows, lengths, seed, size)
            for copies, hit in zip(trials, found):
                hit |= (_walk(copies, lengths[tried], seed, size) == keys[tried]).any(axis=1)
            order = np.argsort(keys, axis=None)
            self.walks[size].append((keys.ravel()[order], members[order // _KEYS]))

    def _edited(self, item: np.ndarray, kind: str, rng: np.random.Generator) -> np.ndarray:
        """The item-sized window at a copy with the most edits of one kind; other text follows the copy."""
        edits = len(item) * self.percent // 100
        places = np.sort(rng.choice(len(item), edits, replace=False))
        new = rng.integers(1, 2**63, edits + len(item), dtype=np.uint64)
        if kind == "deleted":
            copy = np.delete(item, places)
        elif kind == "inserted":
            copy = np.insert(item, places, new[:edits])
        else:
            copy = item.copy()
            copy[places] = new[:edits]
        return np.concatenate([copy, new[edits:]])[: len(item)]

    def _runs_of_items(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``n`` words in the items, sorted, each with a bit set for the lengths of its items (mod 64)."""
        own = [window_hashes(x, n) for x in self.items]
        runs, place = np.unique(np.concatenate([*own, np.empty(0, np.uint64)]), return_inverse=True)
        lengths = np.zeros(runs.size, np.uint64)
        bits = np.repeat(np.uint64(1) << (self.lengths % 64).astype(np.uint64), [x.size for x in own])
        np.bitwise_or.at(lengths, place, bits)
        return runs, lengths

    def _known_runs(self, hashes: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a run of ``n`` words starts that some item has too, and the lengths of those items as bits."""
        (runs, lengths), own = self.runs[n], window_hashes(hashes, n)
        if not runs.size or not own.size:
            return np.empty(0, np.int64), lengths[:0]
        place = np.minimum(np.searchsorted(runs, own), runs.size - 1)
        at = np.flatnonzero((runs[place] == own) & (np.arange(n - 1, len(hashes)) < ends[: own.size]))
        return at, lengths[place[at]]

    def windows(self, hashes: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
        """(start, length) of every item-sized window that shares enough runs of words with items of that length.

        ``ends`` gives for each word the end of its text.
        """
        known, out = {n: self._known_runs(hashes, ends, n) for n in _RUNS}, []
        for length in np.unique(self.lengths).tolist():
            edits, bit = length * self.percent // 100, np.uint64(1) << np.uint64(length % 64)
            starts = None
            for n, (at, lengths) in known.items():
                least = length - n + 1 - n * edits
                if least <= 0:
                    continue
                at = at[(lengths & bit) != 0]
                if starts is None:
                    # A window with enough runs starts at most that many words before the first of them.
                    near = (at[:, None] - np.arange(length)).ravel() if at.size >= least else at[:0]
                    starts = np.unique(near[near >= 0])
                last = np.minimum(starts + length, ends[starts]) - n + 1
                starts = starts[np.searchsorted(at, last) - np.searchsorted(at, starts) >= least]
            if starts is None:
                starts = np.arange(len(hashes))
            out += [(at, length) for at in starts[ends[starts] - starts >= length - edits].tolist()]
        return out

    def candidates(self, texts: list[np.ndarray], lengths: np.ndarray) -> set[tuple[int, int]]:
        """(window, item) of the same length that share a key."""
        found = set()
        classes = self._class(lengths)
        for size, walks in self.walks.items():
            members = np.flatnonzero(classes == size)
            if not members.size:
                continue
            rows = self._rows([texts[k] for k in members])
            for seed, (keys, owners) in enumerate(walks):
                asked = _walk(rows, lengths[members], seed, size)
                low, high = np.searchsorted(keys, asked, "left"), np.searchsorted(keys, asked, "right")
                for row, column in zip(*np.nonzero(high > low)):
                    for item in owners[low[row, column] : high[row, column]].tolist():
                        found.add((int(members[row]), item))
        return found


def _matches(index: ItemIndex, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """(text, item, first word, number of words, edits) of each match in a column of texts."""
    windows, texts, places, done = [], [], [], 0
    for words in hashed_words(column, lower=True, bare=True):
        owner = np.repeat(np.arange(len(words)), np.diff(words.bounds))
        ends = words.bounds[1:][owner]
        for at, length in index.windows(words.hashes, ends):
            text, slack = int(owner[at]), length * index.percent // 100
            first, end = int(words.bounds[text]), int(ends[at])
            windows.append(words.hashes[at : min(at + length, end)].copy())
            # A window can share enough runs though the match starts up to twice the slack beside it.
            low = max(first, at - 2 * slack)
            texts.append(words.hashes[low : min(end, at + length + 3 * slack)].copy())
            places.append((done + text, at - first, low - first, length))
        done += len(words)
    if not windows:
        return []
    found, last = [], {}
    pairs = index.candidates(windows, np.array([p[3] for p in places]))
    for window, item in sorted(pairs, key=lambda x: (places[x[0]][0], x[1], places[x[0]][1])):
        text, at, low, length = places[window]
        # A match or a failed comparison covers the windows that start within the slack.
        if at <= last.get((text, item), -1):
            continue
        edits, start, end = edit_distance(index.items[item], texts[window])
        matched = 100 * edits <= index.percent * length
        last[text, item] = low + end - 1 if matched else at + length * index.percent // 100
        if matched:
            found.append((text, item, low + start, end - start, edits))
    return found


def _shared_index(block: DataFrame, percent: int) -> Broadcast:
    """The index of one block of items, sent to the tasks once."""
    rows = block.toArrow()
    items = [w.of(k) for w in hashed_words(rows.column(1).combine_chunks(), lower=True, bare=True) for k in range(len(w))]
    filled = [k for k, x in enumerate(items) if len(x)]
    ids = rows.column(0).to_pylist()
    index = ItemIndex([ids[k] for k in filled], [items[k] for k in filled], percent)
    return block.sparkSession.sparkContext.broadcast(index)


def _search(docs: DataFrame, block: DataFrame, percent: int) -> DataFrame:
    shared = _shared_index(block, percent)

    def scan(batches):
        for batch in batches:
            found = _matches(shared.value, batch.column(1))
            text, item, start, words, edits = zip(*found) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text, pa.int64())),
                    pa.array([shared.value.ids[k] for k in item], pa.int64()),
                    *[pa.array(x, pa.int64()) for x in (start, words, edits)],
                ],
                ["doc_id", "item_id", "start_word", "n_words", "edits"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scan, "doc_id long, item_id long, start_word long, n_words long, edits long"
    )


def _item_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark items in blocks of bounded size."""
    items = benchmark.selectExpr("cast(item_id as long) item_id", "cast(text as string) text")
    size = items.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars")).first()
    blocks = max(1, -(-size["n"] // BLOCK_ITEMS), -(-(size["chars"] or 0) // BLOCK_CHARS))
    return [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) for k in range(blocks)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, percent: int = MAX_EDIT_PERCENT) -> DataFrame:
    """Per match: ``doc_id``, ``item_id``, ``start_word`` (from 0), ``n_words`` and ``edits``."""
    found = [_search(docs, block, percent) for block in _item_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = MAX_EDIT_PERCENT) -> DataFrame:
    """The documents without any match, all columns kept.

    Each row is judged where it is read, so nothing is shuffled and rows need no id.
    """
    for block in _item_blocks(benchmark):
        shared = _shared_index(block, percent)

        def clean(batches, shared=shared):
            for batch in batches:
                text = batch.column("text").cast(pa.string())
                kept = np.ones(batch.num_rows, bool)
                kept[[match[0] for match in _matches(shared.value, text)]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
