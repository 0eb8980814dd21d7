"""Labelled documents, and a small logistic model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.stored import store


def _labels(labels: DataFrame, label: str, id_col: str) -> DataFrame:
    return (labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
            .groupBy(F.col(id_col).alias("_labelled")).agg(F.max(F.col(label).cast("int")).alias("label")))


def _with_labels(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    return store(texts.join(chosen, F.col("id") == F.col("_labelled"))
                 .select("id", "text", "label", F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2)).cast("int").alias("half")), "labelled")


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str) -> DataFrame:
    """All labelled documents: ``id``, ``text`` (bytes), ``label`` (0 or 1), ``half`` (0 or 1).

    Null ids and labels are left out; of an id labelled twice the greater counts.
    """
    return _with_labels(docs, _labels(labels, label, id_col), id_col, text_col)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str, text_col: str) -> DataFrame:
    """At most ``max_rows`` of the :func:`labelled_documents`, chosen by a hash of their id, so that reruns agree."""
    chosen = _labels(labels, label, id_col).orderBy(F.xxhash64("_labelled"), "_labelled").limit(max_rows)
    return _with_labels(docs, F.broadcast(chosen), id_col, text_col)  # max_rows bounds the broadcast side


def fit_logistic(rows: DataFrame, columns: Sequence[str], label: str = "label", ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model, intercept first, by Newton's method; Spark sums each step over all rows."""
    x = [F.lit(1.0), *map(F.col, columns)]
    size = len(x)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    w = np.zeros(size)
    for _ in range(steps):
        z = sum((F.lit(float(v)) * c for v, c in zip(w[1:], x[1:])), F.lit(float(w[0])))
        p = F.col("_p")
        sums = (rows.withColumn("_p", 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), z)))))
                .agg(*(F.sum(c * (p - F.col(label))) for c in x), *(F.sum(x[i] * x[j] * p * (1 - p)) for i, j in pairs)).first())
        sums = np.array([v or 0.0 for v in sums])
        curve = np.zeros((size, size))
        for (i, j), v in zip(pairs, sums[size:]):
            curve[i, j] = curve[j, i] = v
        step = np.linalg.solve(curve + ridge * np.eye(size), sums[:size] + ridge * w)
        w -= step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights[1:] + weights[0], -50, 50)))
