"""Vectors in blocks, and the search of a stated query set against all blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16384
QUERY_ROWS = 1024


def _usable(vectors: DataFrame, allow_zero: bool) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    zero = F.lit(False) if allow_zero else F.forall("vector", lambda x: x == 0)
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")) \
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).where(finite & ~zero) \
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Blocks of about ``rows`` vectors of one length: width, part, ids and matrix; and their count."""
    parts = max(1, -(-vectors.count() // rows))

    def packed(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id").combine_chunks()
        values = pa.chunked_array(group.column("vector")).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({"width": group.column("width")[:1], "part": group.column("part")[:1],
                         "ids": [group.column("vec_id").to_numpy().tobytes()], "matrix": [values.tobytes()]})

    return vectors.select(F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
                          .alias("part"), "vec_id", "vector").groupBy("width", "part") \
        .applyInArrow(packed, "width int, part int, ids binary, matrix binary"), parts


def search_blocks(vectors: DataFrame, queries: DataFrame, k: int, score_type: str,
                  index: Callable[[np.ndarray], Callable], allow_zero: bool = False) -> DataFrame:
    """The ``k`` best of ``vectors`` for each row of ``queries`` (both vec_id, embedding).

    The vectors lie in blocks, and every block of queries visits each of
    them. ``index(rows)`` prepares a block's matrix and returns a function
    ``(query, itself, k)`` that finds rows for a query and their scores;
    ``itself`` is the query's own row, or -1. A visit returns at most ``k``
    rows a query, so what meets in the last ranking is ``k`` rows a block.

    Returns query_id, rank (from 1), vec_id and score, the highest score
    first and ties to the smaller vec_id. Vectors that are null, have no
    components or hold null or non-finite ones take no part, nor do zero
    vectors unless they are allowed. Vectors meet only those of their own length. Rows that share
    a vec_id count as one vector, the smallest in array order.
    """
    blocks, parts = _blocks(_usable(vectors, allow_zero), BLOCK_ROWS)
    asked, _ = _blocks(_usable(queries, allow_zero), QUERY_ROWS)
    visits = asked.select("width", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    # A fixed number of partitions keeps small blocks from being merged into few tasks.
    work = visits.repartition(parts, "width", "part").join(blocks.repartition(parts, "width", "part"), ["width", "part"])
    kind = np.int64 if score_type == "long" else np.float64

    def searched(batches):
        last, find = None, None
        for batch in batches:
            for width, ids, matrix, query_ids, query_matrix in zip(*(batch.column(c) for c in (
                    "width", "ids", "matrix", "query_ids", "query_matrix"))):
                width, ids = width.as_py(), np.frombuffer(ids.as_py(), np.int64)
                if last != (width, ids[0], len(ids)):
                    find = index(np.frombuffer(matrix.as_py()).reshape(-1, width))
                    last = (width, ids[0], len(ids))
                found = []
                for query_id, query in zip(np.frombuffer(query_ids.as_py(), np.int64),
                                           np.frombuffer(query_matrix.as_py()).reshape(-1, width)):
                    own = np.searchsorted(ids, query_id)
                    own = int(own) if own < len(ids) and ids[own] == query_id else -1
                    rows, scores = find(query, own, k)
                    best = np.lexsort((ids[rows], -scores))[:k]
                    found.append((np.full(len(best), query_id), ids[rows[best]], scores[best].astype(kind)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return work.select("width", "ids", "matrix", "query_ids", "query_matrix") \
        .mapInArrow(searched, f"query_id long, vec_id long, score {score_type}") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
