"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per input row."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import (class_model, decontaminate, exact_dedup, jaccard_join, language, manifest, mixing, personal_data,
                        quality, sharding, turn_trie, url_filter)
from fxlake.tables import source_path

N_SHARDS = 16
URL_RULES = [
    url_filter.Rule("com/", "allow"),
    url_filter.Rule("example.com/en/", "block"),
    url_filter.Rule("www.example.com/en/", "allow"),
    url_filter.Rule("net/es/", "block"),
    url_filter.Rule("net/fr/", "block"),
]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def _fold(folds: int) -> Column:
    """The cross-validation fold of a document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block each page's url, by given rules or else by mined ones."""
    return url_filter.judge_urls(table(spark, source_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stands for each document's text, whitespace aside, in a new index."""
    index = exact_dedup.DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    try:
        judged = exact_dedup.deduplicate(table(spark, source_dir, "documents"), index).checkpoint()
    finally:
        index.drop()
    return judged.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    documents = table(spark, source_dir, "documents")
    held_out = _fold(5) == 0
    net = quality.fit(documents, table(spark, source_dir, "labels").where(~held_out))
    return (quality.score_quality(documents, net).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most, equal texts together."""
    row = F.struct("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                   F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    rows = table(spark, source_dir, "documents").select(row.alias("id"), sharding.text_link().alias("link"))
    return (sharding.balanced_shards(rows, N_SHARDS)
            .select("id.doc_id", "id.size", "id.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words stand in ten-word windows of the benchmark, and which items occur."""
    found = decontaminate.contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 90 % of their three-word shingles."""
    groups = jaccard_join.similar_groups(table(spark, source_dir, "documents"), n=3, percent=90)
    return groups.withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    return (mixing.mix_sources(table(spark, source_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = table(spark, source_dir, "documents")
    held_out = _fold(4) == 2
    model = language.fit(documents.where(~held_out))
    return (language.identify(documents, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def _written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.PATTERN_KINDS]
    return (personal_data.find_personal_data(table(spark, source_dir, "documents"))
            .select(F.col("id").alias("doc_id"), *counts, F.sha2(_written("base"), 256).alias("base_sha256"),
                    _written("spans").alias("spans")))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A digest and proof for every document, and whether it still verifies once some texts have lost their capitals."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(_fold(3) == 0, manifest.row_digest(*[F.col(c) for c in fields[:-1]], lowered))
    rows = (table(spark, source_dir, "documents")
            .select("doc_id", "lang", manifest.row_digest(*map(F.col, fields)).alias("leaf"), changed.alias("changed")))
    proven = (manifest.with_proofs(rows, "lang", ["doc_id"], "leaf")
              .withColumn("now", F.coalesce("changed", "leaf")).withColumn("folded_root", manifest.folded("now")))
    return proven.select(
        "doc_id", *[F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.lower(F.hex(manifest.proof_digest())).alias("proof_sha256"), F.lower(F.hex("folded_root")).alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"))


def shared_beginnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prefix trie of conversations that take up to three opening turns from the first of their twenty."""
    own = turn_trie.turn_sequences(table(spark, source_dir, "conversations")).checkpoint()
    first = F.col("conv_id") - F.col("conv_id") % 20
    openings = own.where(F.col("conv_id") == first).select(F.col("conv_id").alias("base"), F.slice("turns", 1, 3).alias("opening"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    opening = F.coalesce(F.slice("opening", F.lit(1), taken), F.slice("turns", 1, 0))
    rebuilt = own.join(openings, first == F.col("base"), "left").select(
        "conv_id", F.concat(opening, F.slice("turns", taken + 1, F.size("turns"))).alias("turns"))
    return turn_trie.prefix_trie(rebuilt)


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable a class-based language model finds every document, learned from six sevenths of them."""
    scored = class_model.score_texts(table(spark, source_dir, "documents"), _fold(7) == 2)
    return (scored.withColumnRenamed("id", "doc_id")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
