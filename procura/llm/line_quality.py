"""Document quality from lines labelled by a conditional random field.

Every line is good or bad.  Features of the line and of its neighbours give
the odds of each, a linear chain ties neighbouring lines together, and the
forward-backward marginals, weighted by length, add up to a document's
quality.  Lines learn from the labels of their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from procura.llm.labelled import labelled_sample
from procura.llm.repetition import SYMBOLS, covered, repeated
from procura.llm.textscan import RangeHash, Texts, byte_hash, find_words, mix, scan_texts, text_slices

N_FEATURES = 10  # of a line by itself


@dataclass
class Lines:
    """The lines of some texts that hold a word."""

    features: np.ndarray  # own features, then the mean of both neighbours'
    size: np.ndarray      # characters in words
    offsets: np.ndarray   # text i has the lines offsets[i] to offsets[i + 1] - 1


def find_lines(texts: Texts) -> Lines:
    data, words = texts.data, find_words(texts)
    starts = np.unique(np.concatenate((texts.offsets[:-1], np.flatnonzero(data == 10) + 1)))
    starts = starts[starts < len(data)]
    line = np.searchsorted(starts, words.start, side="right") - 1
    used, line = np.unique(line, return_inverse=True)
    starts, n = starts[used], len(used)
    end = np.zeros(n, np.int64)
    np.maximum.at(end, line, words.end)

    def per_line(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (sums[end] - sums[starts]).astype(float)

    def words_where(flags: np.ndarray) -> np.ndarray:
        return np.bincount(line, weights=flags, minlength=n)

    codes = byte_hash(texts)(words.start, words.end)
    triples, at = RangeHash(codes), np.arange(len(codes))
    first = at[at + 3 <= words.offsets[words.text + 1]]
    again = repeated(triples(first, first + 3) ^ mix(words.text[first].astype(np.uint64) + np.uint64(1)))
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (words.text[1:] == words.text[:-1])

    count = np.maximum(words_where(np.ones(len(codes))), 1)
    chars = per_line(((data & 0xC0) != 0x80) & ~texts.spaces())
    wide = np.concatenate(([0], data[:-1])) == 0xC3  # second byte of a Latin-1 letter
    upper = per_line(((data >= 65) & (data <= 90)) | (wide & (data <= 0x9E)))
    letters = upper + per_line(((data >= 97) & (data <= 122)) | (wide & (data > 0x9E)))
    own = np.column_stack((
        np.log1p(count), chars / count / 10, np.minimum(per_line(SYMBOLS[data]) / count, 3), upper / np.maximum(letters, 1),
        per_line((data >= 48) & (data <= 57)) / np.maximum(chars, 1), np.minimum(per_line(data == 33) / count, 3),
        words_where(covered(first[again], 3, len(codes))) / count, words_where(same) / count,
        np.isin(data[end - 1], np.frombuffer(b".!?", np.uint8)), letters / np.maximum(chars, 1))) if n else np.zeros((0, N_FEATURES))

    offsets = np.searchsorted(starts, texts.offsets)
    before, after = np.arange(n) - 1, np.arange(n) + 1
    begins, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    before[begins], after[ends] = begins, ends  # a text's edge is its own neighbour
    return Lines(np.hstack((own, (own[before] + own[after]) / 2)), chars, offsets)


@dataclass
class Chain:
    """A linear-chain field of two labels: weights of the features and of label pairs."""

    weights: np.ndarray  # for label 1, the intercept first
    pairs: np.ndarray    # [label before, label]
    mean: np.ndarray
    scale: np.ndarray

    def odds(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights[1:] + self.weights[0]

    def messages(self, odds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of label 1 from each line and those before it, and from the lines after it.

        All texts move on together, line by line, longest first.
        """
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        start, size = offsets[:-1][order], size[order]
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        t, forward, backward = self.pairs, odds.copy(), np.zeros(len(odds))
        for k in range(1, len(active)):
            at = start[: active[k]] + k
            r = forward[at - 1]
            forward[at] += np.logaddexp(r + t[1, 1], t[0, 1]) - np.logaddexp(r + t[1, 0], t[0, 0])
        for k in range(len(active) - 1, 0, -1):
            at = start[: active[k]] + k
            s = odds[at] + backward[at]
            backward[at - 1] = np.logaddexp(s + t[1, 1], t[1, 0]) - np.logaddexp(s + t[0, 1], t[0, 0])
        return forward, backward

    def good(self, lines: Lines) -> np.ndarray:
        """The marginal probability that each line is good."""
        forward, backward = self.messages(self.odds(lines.features), lines.offsets)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))

    def quality(self, texts: Texts) -> np.ndarray:
        """Mean goodness of each text's lines by length; 0 without words."""
        lines = find_lines(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(lines.offsets))
        size = np.bincount(owner, weights=lines.size, minlength=len(texts))
        return np.bincount(owner, weights=self.good(lines) * lines.size, minlength=len(texts)) / np.maximum(size, 1)


def fit_chain(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.1,
              ridge: float = 1e-3) -> Chain:
    """Maximum likelihood by gradient steps of adapted size (Adam)."""
    scale = features.std(axis=0) if len(features) else np.ones(features.shape[1])
    chain = Chain(np.zeros(features.shape[1] + 1), np.zeros((2, 2)), features.mean(axis=0) if len(features) else np.zeros(features.shape[1]),
                  np.where(scale > 1e-9, scale, 1.0))
    if not len(features):
        return chain
    x = np.column_stack((np.ones(len(features)), (features - chain.mean) / chain.scale))
    inner = np.ones(len(features), bool)
    inner[offsets[:-1][np.diff(offsets) > 0]] = False
    later = np.flatnonzero(inner)
    truth = np.array([[np.sum((labels[later - 1] == i) & (labels[later] == j)) for j in (0, 1)] for i in (0, 1)], float)
    value, speed, spread = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        chain.weights, chain.pairs = value[:-4], value[-4:].reshape(2, 2)
        odds = x @ chain.weights
        forward, backward = chain.messages(odds, offsets)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        before, after = forward[later - 1], odds[later] + backward[later]
        joint = np.stack([chain.pairs[i, j] + i * before + j * after for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        slope = np.concatenate((x.T @ (labels - good), truth.ravel() - expected)) / len(x) - ridge * value
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        value = value + rate * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    chain.weights, chain.pairs = value[:-4], value[-4:].reshape(2, 2)
    return chain


def fit_line_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 4_000, label: str = "quality",
                     id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Learn from the lines of at most ``max_labelled`` labelled documents."""
    sample = labelled_sample(docs, labels, label, max_labelled, id_col, text_col).select("text", "label")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                lines = find_lines(texts)
                ends = pa.array(lines.offsets * lines.features.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(texts.first, len(texts)),
                     pa.ListArray.from_arrays(ends, pa.array(lines.features.astype(np.float32).ravel()))], names=["label", "lines"])

    table = sample.mapInArrow(run, "label int, lines array<float>").toArrow()
    found = table.column("lines").combine_chunks()
    found = found if isinstance(found, pa.ListArray) else pa.concat_arrays(found.chunks)
    features = found.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, 2 * N_FEATURES)
    size = np.array(found.value_lengths().to_pylist(), np.int64) // (2 * N_FEATURES)
    offsets = np.concatenate(([0], np.cumsum(size)))
    return fit_chain(features, offsets, np.repeat(np.array(table.column("label").to_pylist(), float), size))


def line_quality(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and quality ``score`` (0 to 1, higher is better) of every row; texts without words score 0."""
    return scan_texts(docs, [id_col], text_col, {"score": "double"}, lambda texts: {"score": chain.quality(texts)})
