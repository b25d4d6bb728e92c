"""Prepare a training corpus: identify languages, drop copies and repeats, mix sources, pack sequences.

Each stage takes the documents that the stage before it has kept and written, and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import jobs, language, near_duplicates, packing, repeats
from cohortforge.llm.common import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts far from every language; set ``lang`` to the language found."""
    model = language.fit_languages(docs, F.lit(True))
    found = language.identify_languages(docs, model).where("lang_accepted")
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: that of the smallest id, once if the row is repeated.

    Rows are told apart by id and text, so rows that share an id are compared like any others.
    """
    keyed = docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    special = (found.groupBy(F.col("doc_id").alias("row_key")).agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
               .where("NOT kept OR n > 1"))
    single = keyed.join(special, "row_key", "left_anti")
    repeated = keyed.join(special.where("kept"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere; texts without a remaining word go.

    A character that a cut divides goes with the passage.
    """
    text = F.when(F.size("removed") > 0, F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit("")))
    left = repeats.remove_repeats(docs).withColumn("text", F.coalesce(text, F.col("text")))
    left = left.where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every source its share of the tokens; a document of a scarce source can come several times."""
    return jobs.source_mix(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into training sequences of 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``, writing the rows that each one keeps."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
