"""Document quality by pairwise ranking (Bradley-Terry).

A good and a poor document form a preference pair.  The model gives each text a
score, linear in some counts of its characters, words and lines, such that the
difference of two scores is the log-odds that the first is the better one: a
logistic loss on feature differences, without an intercept.  Only differences
are learned, so a cut-off follows from the scores themselves: the quantile below
which as many labelled documents lie as are labelled poor.

The loss takes in every pair of a good and a poor document.  It needs no list of
them: documents of nearly equal strength are summed up together, and the sums of
one label are compared with those of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import bound_batches
from tessera.llm.samples import held_out
from tessera.sources.tables import load_table

CUT_OFF = 0.7  # the probability that stands for the score quantile
LIMIT = 8.0  # standard deviations that a feature may lie from its mean
RANGES, WIDEST = 512, 32.0  # strengths from -WIDEST to WIDEST are told apart by this many ranges

_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]


def text_features(text: str) -> np.ndarray:
    """What the score is linear in.  An empty text has all features at 0."""
    data = text.encode()
    words = text.split()
    if not words:
        return np.zeros(len(_PUNCTUATION) + 9, np.float32)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, letters = len(words), count[65:91].sum() + count[97:123].sum() + count[128:].sum()
    lines = [x for x in text.split("\n") if x and not x.isspace()]
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    return np.array([
        *np.log1p(10 * count[_PUNCTUATION] / n),
        np.log(n), len(data) / n / 10, count[65:91].sum() / (letters + 1), count[48:58].sum() / len(data),
        letters / len(data), (n / distinct - 1) / n ** 0.5, 1 - (pairs + 1) / n, 1 - len(set(lines)) / len(lines),
        np.log1p(max(map(len, words))),
    ], np.float32)


@dataclass(frozen=True)
class RankingModel:
    """A linear score, and where in it the cut-off lies."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -LIMIT, LIMIT)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.standard(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; CUT_OFF at the cut-off quantile."""
        odds = CUT_OFF / (1 - CUT_OFF)
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.cut, -30, 30)) / odds)


# Applies a function to the features and labels of every block of rows, and adds up its results.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _ranges(strength: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The range of strengths that each row is in, those of good rows after those of poor ones."""
    at = np.floor((strength + WIDEST) * (RANGES / (2 * WIDEST)))
    return np.clip(at, 0, RANGES - 1).astype(int) + RANGES * good


def _all_pairs(total: Total, model: RankingModel, penalty: float):
    """The mean loss over all pairs of a good and a poor row, its gradient, and a function
    for its second derivatives.  Rows of one range count with their mean strength."""
    def sums(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        x = model.standard(features)
        out = np.zeros((2 * RANGES, x.shape[1] + 1))
        at = _ranges(x @ model.weights, good)
        order = np.argsort(at, kind="stable")
        found, first = np.unique(at[order], return_index=True)
        out[found] = np.add.reduceat(np.column_stack([np.ones(len(x)), x])[order], first)
        return out

    by_range, w = total(sums), model.weights
    n, x = by_range[:, 0], by_range[:, 1:]
    level = x @ w / np.maximum(n, 1)
    gap = level[:RANGES, None] - level[None, RANGES:]  # poor minus good
    pairs = n[:RANGES, None] * n[None, RANGES:] / (n[:RANGES].sum() * n[RANGES:].sum())
    wrong = 1 / (1 + np.exp(-np.clip(gap, -500, 500)))
    loss = (pairs * np.logaddexp(0, gap)).sum() + penalty / 2 * w @ w
    means = x / np.maximum(n, 1)[:, None]
    pull = pairs * wrong
    gradient = pull.sum(1) @ means[:RANGES] - pull.sum(0) @ means[RANGES:] + penalty * w

    def curvature() -> np.ndarray:
        bend = pull * (1 - wrong)
        each = np.concatenate([bend.sum(1), bend.sum(0)]) / np.maximum(n, 1)

        def squares(features: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = model.standard(features)
            return (x * each[_ranges(x @ w, good)][:, None]).T @ x

        across = means[:RANGES].T @ bend @ means[RANGES:]
        return total(squares) - across - across.T + penalty * np.eye(len(w))

    return loss, gradient, curvature


def _strength_at(total: Total, model: RankingModel, rank: int) -> float:
    """The strength that ``rank`` rows lie below, found by counting ever narrower ranges."""
    most = LIMIT * np.abs(model.weights).sum()
    edges = np.linspace(-most, most, 1025)
    for _ in range(4):
        counts = total(lambda features, good: np.histogram(model.strength(features), edges)[0])
        at = min(int(np.searchsorted(np.cumsum(counts), rank, "right")), len(counts) - 1)
        rank -= int(counts[:at].sum())
        low, edges = float(edges[at]), np.linspace(edges[at], edges[at + 1], 1025)
    return low


def fit_totals(total: Total, width: int, steps: int = 25, penalty: float = 1e-4) -> RankingModel:
    """Learn from all pairs of a good and a poor row, by Newton's method.

    With rows of one kind only there is nothing to compare: all weights stay 0,
    and every text scores just at the cut-off (good only) or just below it.
    """
    sums = total(lambda features, good: np.concatenate(
        [[len(good), good.sum()], features.sum(0), np.square(features).sum(0)])) + np.zeros(2 + 2 * width)
    n, n_good = int(sums[0]), int(sums[1])
    if n_good in (0, n):
        return RankingModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0 if n_good == n else 1e-6)
    mean, square = sums[2:].reshape(2, width) / n
    model = RankingModel(mean, np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-3, np.zeros(width), 0.0)
    loss, gradient, curvature = _all_pairs(total, model, penalty)
    move = -np.linalg.solve(curvature(), gradient)
    for _ in range(steps):
        tried = replace(model, weights=model.weights + move)
        new_loss, gradient, curvature = _all_pairs(total, tried, penalty)
        if new_loss > loss:
            move = move / 2  # too far
            continue
        gain, loss, model = loss - new_loss, new_loss, tried
        if gain < 1e-3 * loss:
            break
        move = -np.linalg.solve(curvature(), gradient)
    return replace(model, cut=_strength_at(total, model, n - n_good))


def fit_ranking(features: np.ndarray, good: np.ndarray) -> RankingModel:
    """Learn from rows that are at hand."""
    return fit_totals(lambda of: of(features, good), features.shape[1])


def _features_column(text: str) -> Column:
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py() or "") for t in texts], pa.list_(pa.float32()))

    return F.arrow_udf(features, "array<float>")(text)


def _labelled_blocks(docs: DataFrame, labels: DataFrame) -> RDD:
    """(features, good) of all labelled documents, many in a block."""
    labels = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .select("doc_id", "quality").distinct())
    # texts are turned into features where they are read; only these are joined
    rows = (docs.select("doc_id", _features_column("text").alias("features"))
            .join(labels, "doc_id").select("features", (F.col("quality") == 1).alias("good")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = batch.column(0).flatten().to_numpy()
                good = batch.column(1).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (features, good)],
                                                 names=["features", "good"])

    def unpack(block: Row) -> tuple[np.ndarray, np.ndarray]:
        good = np.frombuffer(block["good"], bool)
        return np.frombuffer(block["features"], np.float32).reshape(len(good), -1), good

    return rows.mapInArrow(pack, "features binary, good binary").rdd.map(unpack)


def fit_quality(docs: DataFrame, labels: DataFrame, hold_out: bool = True) -> RankingModel:
    """Fit on all labelled documents (1: good, 0: poor).  With ``hold_out``, a quarter
    is left out, on which the model can be judged."""
    bound_batches(docs.sparkSession)
    if hold_out:
        docs, labels = (table.where(~held_out("doc_id")) for table in (docs, labels))
    blocks = _labelled_blocks(docs, labels).persist(StorageLevel.MEMORY_AND_DISK)

    def total(of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        return blocks.map(lambda block: of(block[0].astype(float), block[1])).treeAggregate(0, add, add)

    try:
        return fit_totals(total, len(text_features("")))
    finally:
        blocks.unpersist()


def quality_score(text: str, model: RankingModel) -> Column:
    """``double`` column: a text's score; null and empty texts have one too."""
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.array([text_features(t.as_py() or "") for t in texts], float)))

    return F.arrow_udf(score, "double")(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that
    are not held out; predicted is 1 at the cut-off score or above."""
    docs = load_table(spark, data_dir, "documents")
    model = fit_quality(docs, load_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT_OFF).cast("int")))
