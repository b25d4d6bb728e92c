"""Corpus jobs: each applies one operator, with its usual parameters, to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import (fingerprints, language, mixing, near_duplicates, packing, quality, repeats, sharding, token_files,
                             toxicity, vectors, whitening)
from cohortforge.llm.common import Scratch, sampled_labels

SAMPLE_ROWS = 8000
CRAWLED = ("src0",)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """The fold, 0 to ``parts`` - 1, that keeps a document's label for learning or for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _held_out(scores: DataFrame, test: Column) -> DataFrame:
    return scores.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _finite(vector: str) -> Column:
    """The array isn't null and holds numbers only, none of them infinite."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; documents of fold 1 of 3 are held out from learning.

    At most about 8,000 labelled texts are learned from.
    """
    docs = _table(spark, folder, "documents")
    labelled = sampled_labels(_table(spark, folder, "labels"), "quality", fold(3) != 1, SAMPLE_ROWS)
    return _held_out(quality.score_quality(docs, quality.fit_quality(docs, labelled, ("n_chars",))), fold(3) == 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; documents of fold 0 of 5 are held out from learning.

    Learns from at most about 4,000 confirmed toxic texts and 8,000 others. The share of
    toxic texts comes from all labels that may be learned from.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    known = labels.where((fold(5) != 0) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = sampled_labels(known, "toxic", F.col("toxic") == 1, SAMPLE_ROWS // 2)
    others = sampled_labels(docs.select("doc_id", F.lit(0).alias("any")), "any", fold(5) != 0, SAMPLE_ROWS)
    return _held_out(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, toxic, others, prior)), fold(5) == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; documents of fold 0 of 5 are held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs.drop("lang"), language.fit_languages(docs, fold(5) != 0))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_accepted").alias("accepted"))


def source_mix(docs: DataFrame) -> DataFrame:
    """Mix documents by domain (crawled or curated), language and source, by tempered shares of tokens."""
    domain = F.when(F.col("source").isin(*CRAWLED), "crawled").otherwise("curated")
    return mixing.mix_sources(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")},
                              F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the mix selects, once for each epoch that uses them."""
    return source_mix(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "epoch")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, 0 to 39, of near-equal bytes, and its slot there."""
    found = sharding.shard_by_bytes(_table(spark, folder, "documents"), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's fingerprint and its likeness to an edit of the text and to the next text."""
    return fingerprints.edit_resistance(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), with_ids=False)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, in steps of 1/256."""
    rows = _table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return vectors.top_k(rows.where(_finite("embedding")).select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of documents whose two-word shingles are alike by 0.8 or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document remains without the 200-byte strings that occur elsewhere."""
    found = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept_bytes", 256).alias("kept_sha256"))


def tokens_on_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files, then find every document there by its key."""
    path = f"{Scratch(spark, 'token-files').root}/ids"
    token_files.write_tokens(_table(spark, folder, "documents"), path)
    return token_files.read_tokens(spark, path, with_ids=False)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector, whose entries are taken in steps of 1/64."""
    rows = _table(spark, folder, "embeddings").where(_finite("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    found = whitening.whiten(rows.select("vec_id", steps.alias("vector")), 32)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
