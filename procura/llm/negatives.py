"""Hard negatives for contrastive training, by vertical scans of vectors.

Vectors are stored in blocks by dimension.  An anchor reads the dimensions in
the order of its own largest magnitudes.  What the unread ones can still add,
from their least and greatest values in the block, bounds every candidate's
score; candidates that no bound allows into a result drop out of the bitmap, so
that few are read to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.stored import store

ROWS = 8192   # vectors in a block
TILE = 1024   # anchors searched together, about
STEP = 8      # dimensions read between two looks at the bounds
LARGEST = 1 << 20  # components below this keep all sums exact

BLOCK = "ids binary, labels binary, parts binary"


def usable(vectors: DataFrame, is_anchor: Column, scale: float, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """Id, label, whole-number components and ``is_anchor`` of the rows that take part."""
    part = F.col(vector_col)
    finite = F.forall(part, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & part.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.struct(
            F.col(label_col).cast("long").alias("label"),
            F.transform(part, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("parts"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    return rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def packed(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of up to ``ROWS`` vectors, one dimension after the other; missing dimensions are 0."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                part = batch.slice(lo, ROWS)
                lists = part.column(2)
                sizes = np.diff(lists.offsets.to_numpy())
                values = lists.flatten().to_numpy()
                if len(values) and np.abs(values).max() >= LARGEST:
                    raise ValueError(f"scaled components must stay below {LARGEST}")
                grid = np.zeros((len(part), width), np.int32)
                grid[np.arange(width) < sizes[:, None]] = values
                ids, labels = (part.column(i).to_numpy().tobytes() for i in (0, 1))
                yield pa.RecordBatch.from_pydict({"ids": [ids], "labels": [labels], "parts": [grid.T.tobytes()]})

    return rows.select("id", "label", "parts").mapInArrow(pack, BLOCK)


class Block:
    """Vectors by dimension, with the range of each."""

    def __init__(self, ids: bytes, labels: bytes, parts: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.columns = np.frombuffer(parts, np.int32).reshape(-1, len(self.ids)).astype(float)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray,
             possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the candidates (a bitmap) that stay possible.

        ``possible`` tells from lower and upper bounds of the scores which rows
        may still belong to the result.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor[order] * self.least[order], anchor[order] * self.greatest[order]
        low, high = (np.append(np.cumsum(f(*ends)[::-1])[::-1], 0.0) for f in (np.minimum, np.maximum))
        alive = np.flatnonzero(candidates)
        score = np.zeros(len(alive))
        for lo in range(0, len(order), STEP):
            if not len(alive):
                break
            now = order[lo : lo + STEP]
            score += anchor[now] @ self.columns[now[:, None], alive]
            rest = min(lo + STEP, len(order))
            stay = possible(score + low[rest], score + high[rest])
            alive, score = alive[stay], score[stay]
        return self.ids[alive], score


class Best:
    """The ``size`` highest scores seen so far, ties by smaller id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores = size, np.zeros(0, np.int64), np.zeros(0)

    def least(self) -> float:
        """The score that a newcomer must reach."""
        return self.scores[-1] if len(self.scores) == self.size else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        keep = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[keep], scores[keep]


def reached(scores: np.ndarray, size: int) -> float:
    """The score that ``size`` of the rows reach at least."""
    return np.partition(scores, -size)[-size] if len(scores) >= size else -np.inf


def search(blocks: DataFrame, anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
    """What ``find(anchor, block, results)`` collects for every anchor from every block.

    ``anchors`` are rows of id, label, parts and wanted (lists of longs); all
    of them meet all blocks, a tile of anchors and a block at a time.  Each
    task hands on only its best rows.
    """
    # Tiles are few beside the vectors: one for every TILE anchors.
    tiles = store(anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(anchors.count() // TILE + 1)).alias("tile"))
                  .agg(F.collect_list(F.struct("id", "label", "parts", "wanted")).alias("anchors")), "anchor_tiles")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results: dict = {}
        queries: dict[int, list] = {}
        last = None, None
        for batch in batches:
            for i in range(len(batch)):
                *stored, tile = (batch.column(c)[i].as_py() for c in range(4))
                if stored[0] != last[0]:
                    last = stored[0], Block(*stored)
                if tile not in queries:
                    queries[tile] = [(a["id"], a["label"], np.array(a["parts"], float), a["wanted"])
                                     for a in batch.column(4)[i].as_py()]
                for anchor in queries[tile]:
                    find(anchor, last[1], results)
        rows = [(*key, int(i), int(s)) for key, best in results.items() for i, s in zip(best.ids, best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(names),
                                         names=names)

    return blocks.crossJoin(tiles).select("ids", "labels", "parts", "tile", "anchors").mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: float = 256.0, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that are not too close.

    Positives are the ``positives`` rows of the anchor's label with the highest
    inner product; negatives the ``negatives`` rows of other labels with the
    highest one between ``low`` and ``high`` percent of the positive's.  Ties
    go to the smaller id.  Components are multiplied by ``scale`` and rounded
    down, so that scores are exact.  ``is_anchor`` is a condition on the
    columns of ``vectors``.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows that share an id one counts: that of the
    greatest label, then vector.  Shorter vectors count as followed by zeros.
    """
    rows = store(usable(vectors, is_anchor, scale, id_col, label_col, vector_col), "vectors")
    chosen = rows.where("is_anchor").drop("is_anchor")
    width, n = rows.agg(F.coalesce(F.max(F.size("parts")), F.lit(1)), F.count("*")).first()
    blocks = store(packed(rows.repartition(n // ROWS + 1), width), "vector_blocks")

    def parts(anchor: np.ndarray) -> np.ndarray:
        return np.pad(anchor, (0, width - len(anchor)))

    def nearest(anchor: tuple, block: Block, results: dict) -> None:
        own, label, vector, _ = anchor
        best = results.setdefault((own,), Best(positives))
        best.add(*block.scan(parts(vector), (block.labels == label) & (block.ids != own),
                             lambda least, most: most >= max(best.least(), reached(least, positives))))

    top = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = store(
        search(blocks, chosen.withColumn("wanted", F.array().cast("array<struct<id:bigint,score:bigint>>")), nearest,
               "anchor_id bigint, positive_id bigint, positive_score bigint")
        .withColumn("place", F.row_number().over(top)).where(F.col("place") <= positives).drop("place"), "positives")

    def between(anchor: tuple, block: Block, results: dict) -> None:
        own, label, vector, wanted = anchor
        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100, results.setdefault((own, p["id"], p["score"]), Best(negatives)))
                   for p in wanted]

        def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(least), bool)
            for floor, ceiling, best in windows:
                inside = least[(least >= floor) & (most <= ceiling)]
                stay |= (most >= max(floor, best.least(), reached(inside, negatives))) & (least <= ceiling)
            return stay

        ids, scores = block.scan(parts(vector), (block.labels != label) & (block.ids != own), possible)
        for floor, ceiling, best in windows:
            fits = (scores >= floor) & (scores <= ceiling)
            best.add(ids[fits], scores[fits])

    wanted = near.groupBy("anchor_id").agg(F.collect_list(
        F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("wanted"))
    with_positives = chosen.join(wanted, chosen.id == wanted.anchor_id).drop("anchor_id")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (search(blocks, with_positives, between, "anchor_id bigint, positive_id bigint, positive_score bigint, "
                                                    "negative_id bigint, negative_score bigint")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
