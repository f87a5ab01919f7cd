"""Near-duplicate vectors, met on the spherical caps that they share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwatch.llm.components import connected_components
from leakwatch.llm.scratch import shuffle_files_removed

# A vector lies in so many caps.
CAPS = 32
# Half of a cap's direction is one of so many random codewords: more for more vectors.
_LEAST_CODES, _MOST_CODES = 256, 4096
# Shorter vectors are given zeros up to this length before they are turned.
_WIDTH = 32
# Larger caps are compared in parts of about so many vectors.
CAP_ROWS = 1024
_DECODED = 256


class CapCode:
    """A random product code: each cap's direction joins one codeword from either half.

    A random rotation comes first, so that neither half stands out.
    """

    def __init__(self, width: int, codes: int, seed: int = 17):
        rng, wide = np.random.default_rng([seed, width, codes]), max(width, _WIDTH)
        self.turn = np.linalg.qr(rng.standard_normal((wide, wide)))[0][:width]
        words = [rng.standard_normal((part, codes)) for part in (wide // 2, wide - wide // 2)]
        self.words = [x / np.sqrt((x * x).sum(0)) for x in words]

    def decode(self, rows: np.ndarray, caps: int = CAPS) -> np.ndarray:
        """The caps of each of ``rows`` (unit vectors), one row each.

        Each vector sets the height itself, such that exactly ``caps`` of all
        directions exceed it: one height for all would leave some vectors
        without any cap. The n-th best sum of two halves never takes the i-th
        best codeword of one and the j-th of the other with i * j over n, so
        few of all directions are looked at.
        """
        place = np.arange(1, caps + 1)
        i, j = np.nonzero(place[:, None] * place <= caps)
        found = [np.empty((0, caps), np.int64)]
        for at in range(0, len(rows), _DECODED):
            turned = rows[at:at + _DECODED] @ self.turn
            scores = np.split(turned, [len(self.words[0])], axis=1)
            best = []
            for part, words in zip(scores, self.words):
                score = part @ words
                code = np.argpartition(-score, caps - 1, axis=1)[:, :caps]
                score = np.take_along_axis(score, code, 1)
                order = np.argsort(-score, axis=1)
                best.append((np.take_along_axis(score, order, 1), np.take_along_axis(code, order, 1)))
            (first, code), (second, other) = best
            top = np.argpartition(-(first[:, i] + second[:, j]), caps - 1, axis=1)[:, :caps]
            found.append(np.take_along_axis(code[:, i] * self.words[0].shape[1] + other[:, j], top, 1))
        return np.concatenate(found)


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    rows = vectors.flatten().to_numpy().reshape(-1, width)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _caps(distinct: DataFrame, codes: int) -> DataFrame:
    """node, label, width and caps of each vector."""
    def decoded(batches):
        known: dict[int, CapCode] = {}
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                own = batch.filter(pa.array(widths == width))
                if width not in known:
                    known[width] = CapCode(width, codes)
                caps = known[width].decode(_matrix(own.column("vector"), width))
                offsets = (caps.shape[1] * np.arange(own.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [own.column("node"), own.column("label"), own.column("width"),
                     pa.ListArray.from_arrays(offsets, pa.array(caps.ravel()))], ["node", "label", "width", "caps"])

    return distinct.select("node", "label", "width", "vector") \
        .mapInArrow(decoded, f"node long, label {distinct.schema['label'].dataType.simpleString()}, width int, caps array<long>")


def _postings(distinct: DataFrame, caps: DataFrame) -> DataFrame:
    """The vectors of each cap that holds several, large caps in pairs of parts."""
    cap = ["label", "width", "cap"]
    entries = caps.select("node", "label", "width", F.explode("caps").alias("cap"))
    shared = entries.join(entries.groupBy(cap).count().where("count > 1"), cap)
    several = shared.groupBy("node").agg(F.collect_list(F.struct("cap", "count")).alias("held"))
    # Each vector takes its caps along, to tell where a pair met first.
    parts = F.ceil(F.col("at.count") / CAP_ROWS).cast("int")
    rows = distinct.join(several, "node").withColumn("caps", F.col("held.cap")) \
        .withColumn("at", F.explode("held")).withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return rows.groupBy("label", "width", F.col("at.cap").alias("cap"), F.least("part", "other").alias("low"),
                        F.greatest("part", "other").alias("high")) \
        .agg(F.collect_list(F.struct("node", "copies", "part", "caps", "vector")).alias("rows")) \
        .where(F.size("rows") > 1).select("width", "cap", (F.col("low") < F.col("high")).alias("across"), "rows")


def _met_before(caps: pa.ListArray, cap: int) -> np.ndarray:
    """Which pairs of rows share a cap of a smaller number."""
    lengths = np.diff(np.asarray(caps.offsets))
    flat, owner = caps.flatten().to_numpy(), np.repeat(np.arange(len(lengths)), lengths)
    early = flat < cap
    _, number, times = np.unique(flat[early], return_inverse=True, return_counts=True)
    among = times[number] > 1
    column = np.cumsum(times > 1) - 1
    held = np.zeros((len(lengths), int((times > 1).sum())), np.float32)
    held[owner[early][among], column[number[among]]] = 1
    return held @ held.T > 0


def _links(postings: DataFrame, similarity: float) -> DataFrame:
    """What each posting adds to a vector: n_links, and root, which joins all that its links connect."""
    def compared(batches):
        for batch in batches:
            out = [(np.empty(0, np.int64),) * 3]
            column = batch.column("rows")
            for i, (width, cap, across) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("width", "cap", "across")))):
                rows = column[i].values
                unit = _matrix(rows.field("vector"), width)
                near = unit @ unit.T >= similarity
                np.fill_diagonal(near, False)
                if across:
                    part = rows.field("part").to_numpy()
                    near &= part[:, None] != part
                some = np.flatnonzero(near.any(1))
                if not len(some):
                    continue
                near, rows = near[np.ix_(some, some)], rows.take(pa.array(some))
                near &= ~_met_before(rows.field("caps"), cap)
                node, root = rows.field("node").to_numpy(), np.full(len(some), -1)
                for first in range(len(some)):
                    frontier = [first] if root[first] < 0 else []
                    root[frontier] = first
                    while frontier:
                        joined = np.flatnonzero(near[frontier.pop()] & (root < 0))
                        root[joined] = first
                        frontier += joined.tolist()
                out.append((node, near @ rows.field("copies").to_numpy(), node[root]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["node", "n_links", "root"])

    return postings.mapInArrow(compared, "node long, n_links long, root long").where("n_links > 0")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding, label) of one label and a cosine of at least ``similarity``.

    Equal vectors are merged and counted first. Every other one is decoded to
    all random caps whose height it exceeds; near vectors share some of their
    caps almost surely, others hardly ever. Only caps with several vectors are
    joined, and each pair there is verified by its cosine in double precision
    and counted in the first cap that it shares. No pair leaves its task.

    One row per row of ``vectors``: vec_id, n_links (rows linked directly),
    component_id (the smallest vec_id that links reach) and kept, whether that
    is its own. Vectors that are null, empty or zero or hold null or
    non-finite components, and rows without a label or vec_id, link with
    nothing; so do vectors of different lengths. Rows that share a vec_id
    count one by one but share their links. Other columns are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(F.col("label").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0)
                        & F.col("vec_id").isNotNull(), F.lit(False))
    keyed = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector")) \
        .withColumn("key", F.when(usable, F.struct("label", F.xxhash64("vector").alias("a"),
                                                   F.xxhash64(F.reverse("vector")).alias("b"))))
    with shuffle_files_removed(vectors.sparkSession):
        distinct = keyed.where("key is not null").groupBy("key") \
            .agg(F.min("vec_id").alias("node"), F.min_by("vector", "vec_id").alias("vector"), F.count("*").alias("copies")) \
            .select("key", "node", "key.label", F.size("vector").alias("width"), "vector", "copies").checkpoint()
        codes = int(np.clip(2 ** np.ceil(np.log2(16 * max(1, distinct.count())) / 2), _LEAST_CODES, _MOST_CODES))
        links = _links(_postings(distinct, _caps(distinct, codes).checkpoint()), similarity).checkpoint()
        groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct.select("key", "node", "copies").join(found, "node", "left").join(groups, "node", "left") \
        .select("key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "node").alias("component_id"))
    return keyed.select("vec_id", "key").join(nodes, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
