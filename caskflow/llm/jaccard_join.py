"""Near-duplicate classes: an exact Jaccard self-join on word shingles over a token-group matrix.

Two texts are linked when their sets of 5-word shingles overlap by at least the
threshold (80 % by default). The join returns, per document, the smallest id
reachable by links. It works in these steps:

1. Texts with equal sets are folded into one representative.
2. Representatives that agree in several minimum hashes are similar and form a group.
   The texts of a group are compared with each other in one task, or, for a large
   group, in blocks of bounded size that each pair up in a task.
3. The token-group matrix stores each group's token union: a row for each token and
   group, however many members have the token. Only each text's first tokens in one
   global order are needed, as linked texts share some of them. Tokens found in a
   single group are dropped, which leaves a small matrix.
4. The tokens that a text has in common with a group's union bound what it can share
   with any member. Only groups that reach the bound are opened: their members are
   matched with the text by token, and compared in full where a link is possible.

The global order puts tokens that are frequent anywhere in the corpus last, so a
passage that very many documents share does not bring them together. The order
only steers the work: the result is exact for any order. Documents with a null
id are ignored; repeated ids are taken as one document with the first text in
text order. Null and empty texts have an empty set and no links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.llm.text import mix, shingle_sets
from caskflow.operators.graph import connected_components
from caskflow.session import checkpoint_dir

THRESHOLD_PERCENT = 80
# The first tokens are as many as ensure that linked texts share this many of them.
_SHARED = 3
# Minimum hashes of a text, and how many of them similar texts agree in.
_MINIMA = 8
_AGREEING = 3
# Texts and bytes of a block of a group at most, on average.
_BLOCK_TEXTS = 400
_BLOCK_BYTES = 2_000_000
# A token in more than this share of so many neighbouring texts counts as frequent.
_FREQUENT_SHARE = 0.001
_PART_TEXTS = 2_500
# The frequent tokens sent to every task: at most 8 bytes each.
_FREQUENT_TOKENS = 500_000
# Size of the bitmap of wanted ids, in words of 64 bits.
_BITMAP_WORDS = 1 << 18


def frequent_tokens(docs: DataFrame) -> np.ndarray:
    """Sorted shingles that are frequent in some part of the corpus, the most frequent ``_FREQUENT_TOKENS`` of them."""

    def scan(batches):
        for texts in (b.column(0).slice(at, _PART_TEXTS) for b in batches for at in range(0, b.num_rows, _PART_TEXTS)):
            token, count = np.unique(np.concatenate(list(shingle_sets(texts))), return_counts=True)
            often = count >= max(3, _FREQUENT_SHARE * len(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(token[often].view(np.int64)), pa.array(count[often].astype(np.int64))], ["token", "n"]
            )

    top = (
        docs.select("text")
        .mapInArrow(scan, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token")
        .limit(_FREQUENT_TOKENS)
        .select("token")
        .toPandas()
    )
    return np.sort(top["token"].to_numpy(np.int64).view(np.uint64))


def _signatures(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: set size, digest of the set, minimum hashes, and first tokens in the global order."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_tokens(docs))

    def scan(batches):
        late = frequent.value
        salts = [np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) & 0xFFFFFFFFFFFFFFFF) for k in range(_MINIMA)]
        for batch in batches:
            sizes, low, high, minima, firsts = [], [], [], [], []
            for tokens in shingle_sets(batch.column(1)):
                n = len(tokens)
                sizes.append(n)
                low.append(int(np.sum(tokens, dtype=np.uint64).view(np.int64)))
                high.append(int(np.sum(mix(tokens ^ salts[1]), dtype=np.uint64).view(np.int64)))
                minima.append([int(mix(tokens ^ s).min().view(np.int64)) for s in salts] if n else None)
                if late.size and n:
                    at = np.minimum(np.searchsorted(late, tokens), late.size - 1)
                    known = late[at] == tokens
                    tokens = np.concatenate([tokens[~known], tokens[known]])
                firsts.append(tokens[: n - -(-percent * n // 100) + _SHARED].view(np.int64).copy())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(minima, pa.list_(pa.int64())),
                    pa.array(firsts, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "low", "high", "minima", "tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_shingles long, low long, high long, minima array<long>, tokens array<long>"
    )


def _maybe_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``wanted``, and a few more, without moving any row.

    The wanted keys are marked in a bitmap of fixed size, which is broadcast: at most
    ``_BITMAP_WORDS`` rows of 16 bytes. A full bitmap lets more rows through.
    """
    place = F.pmod(F.xxhash64(key), F.lit(64 * _BITMAP_WORDS))
    word, bit = (place / 64).cast("int"), F.expr("shiftleft(1L, cast(_place % 64 as int))")
    marks = wanted.withColumn("_place", place).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (
        rows.withColumn("_place", place)
        .withColumn("_word", word)
        .join(F.broadcast(marks), "_word")
        .filter(F.col("_bits").bitwiseAND(bit) != 0)
        .select(rows.columns)
    )


def linked_pairs(docs: DataFrame, pairs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose full shingle sets reach the threshold."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = _maybe_among(docs.select("doc_id", "text"), involved, "doc_id")

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
                both = np.intersect1d(x, y, assume_unique=True).size
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(keep, pa.bool_())
            )

    return (
        pairs.select("a", "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(compare, "a long, b long")
    )


def _similar_sizes(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of a text b and the first text a with which it agrees in enough minimum hashes."""
    keyed = texts.select("doc_id", F.posexplode("minima").alias("k", "key"))
    firsts = keyed.groupBy("k", "key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n"))
    return (
        keyed.join(firsts.filter("n > 1"), ["k", "key"])
        .filter("doc_id <> a")
        .groupBy("a", F.col("doc_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("met"))
        .filter(F.col("met") >= _AGREEING)
        .select("a", "b")
    )


def _link_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of the sets that it can reach by links."""
    size = np.array([len(x) for x in sets], float)
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size.astype(int))
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    both, width = np.diag(size), 8_000
    for first in range(0, int(column.max(initial=-1)) + 1, width):
        here = slice(*np.searchsorted(column, [first, first + width]))
        cells = np.zeros((len(sets), width), np.float32)
        cells[owner[here], column[here] - first] = 1
        both += np.where(np.eye(len(sets), dtype=bool), 0, cells @ cells.T)
    linked = 100 * both >= percent * (size[:, None] + size - both)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(linked, labels, len(sets)).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def _links_in_groups(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the texts of each group; ``groups`` has doc_id and group."""
    members = _maybe_among(docs.select("doc_id", "text"), groups.select("doc_id"), "doc_id").join(groups, "doc_id")
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("n") / _BLOCK_TEXTS, F.col("bytes") / _BLOCK_BYTES)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.join(sizes.select("group", blocks.alias("blocks")), "group")
        .select("group", "doc_id", "text", own.alias("own"), other.alias("other"))
        .select("group", "doc_id", "text", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        labels = _link_labels(list(shingle_sets(table.column("text").combine_chunks())), percent)
        linked = labels != np.arange(len(ids))
        return pa.table({"a": ids[labels[linked]], "b": ids[linked]})

    return dealt.groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")


def _regroup(rows: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """Add ``group``: the component of ``column`` under ``links``, or the value itself."""
    groups = connected_components(links).select(F.col("node").alias(column), F.col("component").alias("_component"))
    return rows.join(groups, column, "left").withColumn("group", F.coalesce("_component", column)).drop("_component")


def _groups_to_open(matrix: DataFrame, percent: int) -> DataFrame:
    """For each text (doc_id) the other groups (``opened``) whose token union has enough in common with it.

    Texts of the smaller group ask the larger one, so a large family is one row per token.
    A linked set has at least ``percent`` of the text's size, which gives the least overlap.
    """
    # How far behind its place a token may stand and still count; see _pairs_between_groups.
    room = F.col("n_shingles") * 100 / (100 + percent) - F.col("place")
    unions = matrix.groupBy("token", F.col("group").alias("opened"), F.col("members").alias("opened_members")).agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"), F.max(room).alias("room")
    )
    asks = (F.col("members") < F.col("opened_members")) | (
        (F.col("members") == F.col("opened_members")) & (F.col("group") < F.col("opened"))
    )
    sizes = (F.col("n_shingles") * percent <= F.col("largest") * 100) & (F.col("smallest") * percent <= F.col("n_shingles") * 100)
    # Half a token more on either side makes up for rounding.
    early = (F.col("room") > F.col("n_shingles") * percent / (100 + percent) - _SHARED - 0.5) & (
        room > F.col("smallest") * percent / (100 + percent) - _SHARED - 0.5
    )
    return (
        matrix.join(unions, "token")
        .filter(asks & sizes & early)
        .groupBy("doc_id", "opened")
        .agg(F.count(F.lit(1)).alias("common"), F.min("n_shingles").alias("n_shingles"))
        .filter(F.col("common") >= F.least(F.lit(_SHARED), F.ceil(F.col("n_shingles") * percent / 100)))
        .select("doc_id", "opened")
    )


def _pairs_between_groups(matrix: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts in different groups whose first tokens allow a link, from the groups worth opening.

    Linked sets of x and y tokens share at least p (x + y) / (100 + p) of them. So they
    share ``_SHARED`` of the tokens that remain when that many, less ``_SHARED``, are
    left off the end of either.
    """
    asking = matrix.join(_groups_to_open(matrix, percent), "doc_id").select(
        "token", F.col("opened").alias("group"), *[F.col(c).alias(f"{c}_1") for c in ("doc_id", "n_shingles", "place")]
    )
    asked = matrix.select("token", "group", *[F.col(c).alias(f"{c}_2") for c in ("doc_id", "n_shingles", "place")])
    overlap = F.ceil(F.lit(percent) * (F.col("n_shingles_1") + F.col("n_shingles_2")) / (100 + percent))
    early = [F.col(f"place_{k}") < F.col(f"n_shingles_{k}") - overlap + _SHARED for k in (1, 2)]
    return (
        asking.join(asked, ["token", "group"])
        .filter(_similar_sizes("n_shingles_1", "n_shingles_2", percent) & early[0] & early[1])
        .groupBy(F.col("doc_id_1").alias("a"), F.col("doc_id_2").alias("b"))
        .agg(F.count(F.lit(1)).alias("common"), F.min(F.least(F.lit(_SHARED), overlap)).alias("needed"))
        .filter("common >= needed")
        .select("a", "b")
    )


def near_duplicate_classes(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    signed = _signatures(docs, percent).checkpoint(eager=True)
    members = signed.select("doc_id", "n_shingles", "low", "high")
    folded = (
        members.filter("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first_id"))
    )
    firsts = folded.select(F.col("first_id").alias("doc_id")).checkpoint(eager=True)
    similar = _similar_texts(signed.select("doc_id", "minima").join(firsts, "doc_id")).checkpoint(eager=True)
    grouped = _regroup(firsts, similar, "doc_id").checkpoint(eager=True)
    several = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    several = several.checkpoint(eager=True)
    links = _links_in_groups(docs, grouped.join(several.select("group"), "group"), percent).checkpoint(eager=True)

    matrix = (
        signed.select("doc_id", "n_shingles", "tokens")
        .join(grouped, "doc_id")
        .select("doc_id", "n_shingles", "group", F.posexplode("tokens").alias("place", "token"))
    )
    spans = matrix.groupBy("token").agg(F.min("group").alias("lowest"), F.max("group").alias("highest"))
    spread = spans.filter("lowest < highest").select("token").checkpoint(eager=True)
    shared = _maybe_among(matrix, spread, "token").join(spread, "token").join(several, "group", "left")
    shared = shared.fillna(1, "members").checkpoint(eager=True)
    opened = _pairs_between_groups(shared, percent).checkpoint(eager=True)
    links = links.unionByName(linked_pairs(docs, opened, percent).checkpoint(eager=True))

    classes = _regroup(folded, links, "first_id").select("n_shingles", "low", "high", F.col("group").alias("component_id"))
    return members.join(classes, ["n_shingles", "low", "high"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The documents that are the smallest id of their near-duplicate class, all columns kept.

    Documents with a null id stay. Of rows that repeat an id, one with the first text stays.
    """
    classes = near_duplicate_classes(docs, percent)
    others = classes.filter("doc_id != component_id").select("doc_id").checkpoint(eager=True)
    ids = docs.filter("doc_id is not null").groupBy("doc_id").count()
    repeated = ids.filter("count > 1").select("doc_id").checkpoint(eager=True)
    kept = docs.join(others, "doc_id", "left_anti")
    order = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    firsts = kept.join(repeated, "doc_id", "left_semi").withColumn("_row", F.row_number().over(order))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(firsts.filter("_row = 1").drop("_row"))
