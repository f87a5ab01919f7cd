"""From crawled documents to packed training sequences, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch.llm.jobs import ACCEPTED, new_folder, read
from leakwatch.llm.linededup import drop_repeated_lines
from leakwatch.llm.mixing import mix_sources
from leakwatch.llm.packing import pack_documents
from leakwatch.llm.quality import score_quality, train_quality_model
from leakwatch.llm.simhash import near_duplicates


def _recounted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``like`` and n_chars, if there, of the text as it is now."""
    out = docs.select(*like.columns)
    return out.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType)) \
        if "n_chars" in like.columns else out


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality_model(docs, read(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= ACCEPTED).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without any word go."""
    cut = drop_repeated_lines(docs)
    return _recounted(cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group; rows without a doc_id stay."""
    later = near_duplicates(docs, shingle_words=3, max_bits=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the mix of all sources, as often as it takes them."""
    return _recounted(mix_sources(docs), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", one_of_each_group),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before it wrote."""
    docs, folder = read(spark, sf_dir, "documents"), new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
