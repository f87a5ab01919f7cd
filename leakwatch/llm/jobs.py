"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwatch.llm.ann import nearest_neighbours
from leakwatch.llm.caps import near_duplicate_vectors
from leakwatch.llm.chat import format_preferences
from leakwatch.llm.linededup import drop_repeated_lines
from leakwatch.llm.mixing import schedule
from leakwatch.llm.packing import pack_documents
from leakwatch.llm.periodic import collapse_periodic_runs
from leakwatch.llm.preferences import preference_pairs as clean_pairs
from leakwatch.llm.prefix_trie import conversation_paths, ending_digests, prefix_tree
from leakwatch.llm.quality import held_out, score_quality, train_quality_model
from leakwatch.llm.sharding import SlotMap, shard_documents
from leakwatch.llm.simhash import near_duplicates
from leakwatch.llm.token_store import read_token_ids, write_token_ids
from leakwatch.llm.topk import top_k_inner_product
from leakwatch.session import work_path

SHARDS = 8
ACCEPTED = 0.7


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, f"{table}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder in the shared checkpoint folder that no other run uses."""
    return work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors with the largest quantised inner product, for every 50th vector."""
    vectors = read(spark, root, "embeddings")
    return top_k_inner_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 8 shards of near-equal bytes, with a checksum of each text."""
    text = F.coalesce("row.text", F.lit(""))
    return shard_documents(read(spark, root, "documents").select("doc_id", "text"), SHARDS,
                           SlotMap(spark, new_folder(spark, "slots"))) \
        .select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 ids, with a checksum of its ids."""
    return pack_documents(read(spark, root, "documents")) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that an earlier line nearly equals."""
    return drop_repeated_lines(read(spark, root, "documents")).select("doc_id", "removed_lines", "text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"), shingle_words=3, max_bits=2) \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the 20 vectors with the largest inner product, for every 20th vector."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return schedule(read(spark, root, "documents").select("doc_id", "source", "text")) \
        .select("row.doc_id", "size", "source_size", "target", "taken")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from the files that hold them."""
    path = new_folder(spark, "token-ids")
    write_token_ids(read(spark, root, "documents"), path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out labels."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read(spark, root, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def formatted_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Every rated pair of conversations as one prompt and two masked completions."""
    turns = lambda side: F.transform(side, lambda one: F.struct(one.role.alias("role"), one.content.alias("text"))).alias(side)
    return format_preferences(read(spark, root, "preference_pairs").select("pair_id", turns("chosen"), turns("rejected")))


def preference_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Rated pairs without copies and contradictions."""
    return clean_pairs(read(spark, root, "preference_pairs"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates of every vector among those with its label."""
    return near_duplicate_vectors(read(spark, root, "embeddings"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each of ``docs``, and checksums of all runs and of the text without repeats."""
    longest = F.array_min(F.transform("runs", lambda run: F.struct(-run.length, run.start, run.period)))
    line = lambda run: F.concat_ws(",", run.start, run.length, run.period)
    return collapse_periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.col1")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.col1 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """All beginnings that ``conversations`` (conv_id, turns) share, with a checksum of those that end at each."""
    paths = conversation_paths(conversations).checkpoint()
    return prefix_tree(paths).join(ending_digests(paths), "ends", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
