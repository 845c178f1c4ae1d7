"""One ``(spark, source_dir)`` job per corpus operator, over the tables stored in ``source_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm import (
    decontaminate,
    jaccard_join,
    language,
    lexical_search,
    line_quality,
    main_text,
    mixing,
    pii,
    resampling,
    token_shards,
    toxicity,
    warc,
)
from caskflow.llm.text import read_table
from caskflow.operators.ordering import global_rank


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ids; the others are held out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.toxicity_scores(docs, labels.filter(~held_out).select("doc_id", "toxic"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, how sure it is, and whether the document is kept."""
    found = language.identify_language(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "language", "language_probability", F.col("language_kept").alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it stays after cleaning its lines."""
    found = line_quality.line_quality(read_table(spark, source_dir, "documents"), clean_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "line_chars",
        "lost_chars",
    )


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of the documents that is close to a benchmark item."""
    return decontaminate.benchmark_matches(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document: texts linked by 80 % shared 5-word shingles."""
    return jaccard_join.near_duplicate_classes(read_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page as a WARC record, read the archives back, and list the records."""
    folder = warc.archive_folder(spark)
    warc.write_archives(read_table(spark, source_dir, "pages"), folder)
    return warc.read_archives(spark, folder)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources in code point order, a null source last."""
    sources = docs.select("source").distinct().select("source", mixing.source_key(F.col("source")).alias("key"))
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(F.lit(1.0), F.lit(5.0), F.lit(2.0)), F.col("rank") % 3 + 1)
    return ranked.select("key", weight.alias("weight"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    docs = read_table(spark, source_dir, "documents")
    return mixing.mix_report(docs, source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def training_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token ids in training order; returns the index of sequences."""
    docs = read_table(spark, source_dir, "documents")
    return token_shards.write_shards(docs, token_shards.shard_folder(spark), token_shards.read_ranks())


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = pii.find_personal_data(read_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        *[pii.count_kind("base", kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(pii.written_spans(F.col("base")), 256).alias("base_sha256"),
        pii.written_spans(F.concat("base", "more")).alias("spans"),
    )


def target_resample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a tenth drawn to look like the benchmark texts."""
    return resampling.importance_resample(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, adverts and comments."""
    return main_text.extract_main_text(read_table(spark, source_dir, "pages"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.rank_documents(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )
