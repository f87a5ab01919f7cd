"""A text quality classifier learnt from trusted good texts and unlabelled web text."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwatch.llm.tokens import runs_of

# Kinds of bytes; what belongs to none of them is a letter or a control character.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r\v\f",
          b".", b",", b"'\"`", b";:", b"!?", b"()[]{}", b"|/\\_", b"#$%&*+<=>@^~", b"-")
_KIND = np.full(256, len(_KINDS), np.uint8)
for _number, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _number
_KIND[128:] = 0
_PAIRS = 16 * 16
_STATS = 8


def text_features(text: str | None) -> np.ndarray:
    """Shares of pairs of byte kinds, and how repetitive, loud and dense a whole text is."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    out = np.zeros(_PAIRS + _STATS, np.float32)
    if len(data) > 1:
        kinds = _KIND[data]
        pairs = kinds[:-1] * np.uint8(16) + kinds[1:]
        out[:_PAIRS] = np.sqrt(np.bincount(pairs, minlength=_PAIRS) / len(pairs))
    words, lines = raw.split(), raw.split(b"\n")
    if words:
        letters = np.bincount(data, minlength=256)
        upper, lower = letters[65:91].sum(), letters[97:123].sum()
        marks = letters[33:48].sum() + letters[58:65].sum() + letters[91:97].sum() + letters[123:127].sum()
        out[_PAIRS:] = (
            len(set(words)) / len(words), len(set(lines)) / len(lines),
            sum(a == b for a, b in zip(words, words[1:])) / len(words),
            upper / max(1, upper + lower), marks / len(data), letters[48:58].sum() / len(data),
            np.log1p(len(data) / len(words)) / 5, np.log1p(len(words)) / 10)
    return out


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features; ``score`` is the chance of a good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                            rate: float = 0.02, decay: float = 1e-2) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model with logistic loss.

    The risk of bad texts is that of the unlabelled ones less the share
    ``prior`` of it that good ones cause. Where the estimate falls below
    zero the model has begun to fit the sample, and the step goes back up.
    """
    both = np.concatenate([good, unlabelled]).astype(np.float64)
    mean, scale = both.mean(0), both.std(0) + 0.02
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights = np.zeros(both.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    gradient = lambda rows, slope: np.append(slope @ rows, slope.sum()) / len(rows)
    for step in range(1, steps + 1):
        on_good, on_all = good @ weights[:-1] + weights[-1], unlabelled @ weights[:-1] + weights[-1]
        bad_risk = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_good).mean()
        bad = gradient(unlabelled, sigmoid(on_all)) - prior * gradient(good, sigmoid(on_good))
        slope = prior * gradient(good, -sigmoid(-on_good)) + bad if bad_risk >= 0 else -bad
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, weights[:-1], float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: a fixed quarter, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) which of ``docs`` (doc_id, text) are good.

    At most ``sample_rows`` good texts and as many texts without regard to
    their label are learnt from, both chosen by a hash of the doc_id and none
    from the held-out quarter. The class prior is the share of good texts
    among all labelled ones outside that quarter. A document labelled more
    than once is good if all its labels say so. Without any good text to
    learn from, every text scores the prior.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()) \
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    share = known.agg(F.count("*").alias("n"), F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good")).first()
    prior = min(0.99, max(0.01, share.good / share.n)) if share.n else 0.5
    pick = lambda rows, good: rows.select("doc_id", F.lit(good).alias("good")) \
        .orderBy(F.xxhash64("doc_id", "good"), "doc_id").limit(sample_rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    sample = pick(known.where("quality = 1"), True) \
        .union(pick(texts.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()), False))

    def measured(batches):
        for batch in chain.from_iterable(map(runs_of, batches)):
            rows = [text_features(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), pa.array(rows, pa.binary())],
                                             ["doc_id", "good", "features"])

    # Twice sample_rows ids at most, so the broadcast has a fixed bound.
    table = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "good", "text") \
        .mapInArrow(measured, "doc_id long, good boolean, features binary").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("features", "ascending")])
    features = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(-1, _PAIRS + _STATS)
    good = table.column("good").to_numpy().astype(bool)
    if not good.any() or good.all():
        width = _PAIRS + _STATS
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))))
    return fit_positive_unlabelled(features[good], features[~good], prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``, from its whole text alone.

    Null and empty texts are scored like any text without words.
    """
    def scored(batches):
        for batch in chain.from_iterable(map(runs_of, batches)):
            features = np.array([text_features(text) for text in batch.column("text").to_pylist()]) \
                .reshape(-1, _PAIRS + _STATS)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(features))], ["row", "score"])

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "score")).alias("row"),
                       F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(scored, f"row {kind}, score double").select("row.*", "score")
