"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates that meet the
targets, entropy balancing takes those closest to one copy each (in relative
entropy). They are exponential in the document's size, ``exp(lambda * size)``, cut at
``MAX_COPIES``, with one lambda per source. The lambdas solve a convex dual, found by
Newton steps that are one grouped aggregation over all sources, with a bracket that
falls back to halving. Rates are then rounded into whole copies: a fixed hash of the
document decides, one threshold per source takes as many as fit under the target, and
the document that best fills what is missing comes on top.

A null source is a source of its own; a null text has no words. A document without
words is never taken. Repeated rows are treated alike, so reruns agree. An empty table
gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.operators.joins import lookup_join
from caskflow.session import checkpoint_dir

MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
# Relative error of a source's expected words at which Newton steps end.
_TOLERANCE = 1e-6
# Cells per copy in which a source's rounding threshold is sought.
_CELLS = 1 << 14


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never null and tells a null source from every other."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def share_words(sources: DataFrame) -> DataFrame:
    """Add ``target``: all words shared by ``weight``, at most ``MAX_COPIES`` times each source's own.

    What a source cannot take is shared again among the others by weight.
    """
    limit = F.col("source_size") * float(MAX_COPIES)
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    share = 0.0
    while True:
        full = F.col("weight") * share > limit
        row = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        ).first()
        following = (total - row["taken"]) / row["weight"] if row["weight"] else share
        if following <= share:
            break
        share = following
    return sources.withColumn("target", F.least(F.col("weight") * share, limit))


def _rate(size: Column) -> Column:
    """Copies expected of a document; at a full target every document is taken ``MAX_COPIES`` times."""
    tilted = F.exp(F.least(F.col("tilt") * size / F.col("mean_size"), F.lit(math.log(MAX_COPIES))))
    return F.when(F.col("target") >= MAX_COPIES * F.col("source_size"), F.lit(float(MAX_COPIES))).otherwise(tilted)


def _solve_tilts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``tilt``, the dual solution of each source, by bracketed Newton steps over all sources at once."""
    sizes = sized.filter("size > 0").groupBy("key", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    spread = sizes.groupBy("key").agg(
        F.min("size").alias("least"), (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size")
    )
    # At these ends all documents are cut at the most copies, or even the smallest falls below the target.
    steepest = F.col("mean_size") / F.col("least")
    state = (
        sources.join(spread, "key")
        .withColumn("low", F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) * steepest))
        .withColumn("high", F.when(F.col("low") < 0, 0.0).otherwise(steepest * math.log(MAX_COPIES)))
        .withColumn("tilt", F.lit(0.0))
        .checkpoint(eager=True)
    )
    words = F.col("n") * F.col("size") * _rate(F.col("size"))
    rising = F.when(
        F.col("tilt") * F.col("size") / F.col("mean_size") < math.log(MAX_COPIES),
        words * F.col("size") / F.col("mean_size"),
    ).otherwise(0.0)
    while True:
        sums = (
            sizes.join(state, "key")
            .groupBy("key")
            .agg((F.sum(words) - F.first("target")).alias("error"), F.sum(rising).alias("slope"))
        )
        state = state.join(sums, "key").checkpoint(eager=True)
        open_ones = state.filter(
            (F.abs("error") > _TOLERANCE * F.col("target"))
            & (F.col("target") < MAX_COPIES * F.col("source_size"))
            & (F.col("high") - F.col("low") > 1e-12 * F.greatest(F.lit(1.0), F.abs("tilt")))
        )
        if open_ones.isEmpty():
            return state.drop("error", "slope", "low", "high", "least")
        newton = F.col("tilt") - F.col("error") / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        state = (
            state.withColumn("low", F.when(F.col("error") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("error") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("tilt", F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
            .drop("error", "slope")
        )


def _steps() -> Column:
    """For each further copy of a document, the cell of the threshold from which on it is taken."""
    chance = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 32)) / float(1 << 32)
    return F.array(
        *[F.floor((F.lit(k) - _rate(F.col("size")) - chance) * _CELLS).cast("long") for k in range(1, MAX_COPIES + 1)]
    )


def plan_mix(sized: DataFrame, weights: DataFrame) -> DataFrame:
    """Per source ``key``: its size, target, tilt, rounding threshold, and the document taken on top.

    ``sized`` has doc_id, key and size; ``weights`` has key and weight.
    """
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size")).join(weights, "key").checkpoint(eager=True)
    tilted = _solve_tilts(sized, share_words(sources))
    cells = (
        lookup_join(sized.filter("size > 0"), tilted, ["key"])
        .select("key", "target", "size", F.explode(_steps()).alias("cell"))
        .groupBy("key", "target", "cell")
        .agg(F.sum("size").alias("words"))
    )
    upto = Window.partitionBy("key").orderBy("cell")
    cuts = (
        cells.withColumn("taken", F.sum("words").over(upto))
        .groupBy("key", "target")
        .agg(
            F.max(F.when(F.col("taken") <= F.col("target"), F.struct("cell", "taken"))).alias("last"),
            F.min("cell").alias("first"),
        )
        .select(
            "key",
            F.coalesce("last.cell", F.col("first") - 1).alias("cut"),
            (F.col("target") - F.coalesce("last.taken", F.lit(0))).alias("missing"),
        )
    )
    plan = sources.select("key", "source_size").join(tilted.drop("source_size"), "key", "left").join(cuts, "key", "left")
    plan = plan.withColumn("target", F.coalesce("target", F.lit(0.0))).checkpoint(eager=True)
    fitting = (
        lookup_join(sized.filter("size > 0"), plan, ["key"])
        .filter((_copies() < MAX_COPIES) & (F.abs(F.col("size") - F.col("missing")) < F.col("missing")))
        .groupBy("key")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("missing")).alias("miss"), "doc_id")).alias("best"))
        .select("key", F.col("best.doc_id").alias("one_more"))
    )
    return plan.join(fitting, "key", "left").drop("missing").checkpoint(eager=True)


def _copies() -> Column:
    return F.size(F.filter(_steps(), lambda cell: cell <= F.col("cut")))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies`` to rows that have doc_id, key and size."""
    copies = _copies() + F.coalesce((F.col("doc_id") == F.col("one_more")).cast("int"), F.lit(0))
    return lookup_join(docs, plan, ["key"]).withColumn(
        "copies", F.when((F.col("size") > 0) & F.col("cut").isNotNull(), copies).otherwise(0)
    )


def _sized(docs: DataFrame, source: str) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", source_key(F.col(source)).alias("key"), word_count(F.col("text")).alias("size"))


def mix_report(docs: DataFrame, weights: DataFrame, source: str = "source") -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` of its source, ``copies`` and ``taken`` words."""
    sized = _sized(docs, source).checkpoint(eager=True)
    mixed = with_copies(sized, plan_mix(sized, weights))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_documents(docs: DataFrame, weights: DataFrame, source: str = "source") -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, all columns kept."""
    plan = plan_mix(_sized(docs, source).checkpoint(eager=True), weights)
    columns = [F.col(f"_row.{c}").alias(c) for c in docs.columns]
    rows = docs.select(
        F.struct(*docs.columns).alias("_row"),
        "doc_id",
        source_key(F.col(source)).alias("key"),
        word_count(F.col("text")).alias("size"),
    )
    copied = with_copies(rows, plan).filter("copies > 0")
    return copied.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)
