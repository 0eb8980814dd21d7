"""SimHash near-duplicates by tiled exact comparison.

Every text gets a 64-bit fingerprint from the hashes of its word shingles.
Distinct fingerprints are packed into tiles of equal population counts (one
count per 16-bit part).  Two fingerprints whose counts differ by more than the
radius in total can't be within it, so only tiles of near counts meet; those
are compared in full with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.components import connected_components
from procura.llm.stored import store
from procura.llm.textscan import Texts, row_key, scan_texts

PARTS = 4
PART_BITS = 64 // PARTS
TILE = 2048  # fingerprints in a tile, about
ROWS = 128   # of a tile, compared at once
LANE = 16    # tiles of one code that meet the others in one place


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Majority vote per bit over the XXH64 hashes of a text's shingles, repeats included."""
    words = text.lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[:n].tolist(), ends.tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, 1 << 14):
        ones += np.unpackbits(hashes[lo : lo + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id and the fingerprint (as a signed long) of every row; null and empty texts have 0."""

    def scan(texts: Texts) -> dict[str, np.ndarray]:
        data, cut = texts.data.tobytes(), texts.offsets.tolist()
        found = [fingerprint(data[a:b], shingle_words, seed) for a, b in zip(cut, cut[1:])]
        return {"fingerprint": np.array(found, np.uint64).view(np.int64)}

    return scan_texts(docs, [id_col], text_col, {"fingerprint": "bigint"}, scan)


def near_offsets(radius: int) -> list[tuple[int, ...]]:
    """Differences of part counts within the radius, one of each opposite pair, and none at all."""
    steps = product(range(-radius, radius + 1), repeat=PARTS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles that join every pair within the radius into one component.

    Components are found within the pair of tiles, and their members linked
    to one member of the other side: no more links than fingerprints come
    back, however many pairs are near.
    """
    blocks = [np.nonzero(np.bitwise_count(left[lo : lo + ROWS, None] ^ right[None, :]) <= radius)
              for lo in range(0, len(left), ROWS)]
    rows = np.concatenate([found[0] + lo for lo, found in zip(range(0, len(left), ROWS), blocks)])
    cols = np.concatenate([found[1] for found in blocks])
    differ = left[rows] != right[cols]
    rows, cols = rows[differ], cols[differ]
    if not len(rows):
        return left[:0], right[:0]
    # Least row reached from each column and back, until nothing changes.
    label = np.arange(len(left))
    while True:
        lowest = np.full(len(right), len(left))
        np.minimum.at(lowest, cols, label[rows])
        new = label.copy()
        np.minimum.at(new, rows, lowest[cols])
        if (new == label).all():
            break
        label = new
    # Every row of a component hangs on one of its columns, every column on its least row.
    linked_rows, at = np.unique(rows, return_index=True)
    hub = np.full(len(left), -1)
    order = np.argsort(cols, kind="stable")
    hub[label[rows[order]][::-1]] = cols[order][::-1]
    linked_cols = np.unique(cols)
    a = np.concatenate((left[linked_rows], left[lowest[linked_cols]]))
    b = np.concatenate((right[hub[label[linked_rows]]], right[linked_cols]))
    return a, b


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all pairs within ``radius`` bits.

    ``distinct`` has one column, ``fingerprint``.  Tiles hold about ``TILE``
    fingerprints whatever their number, so a task's memory stays bounded.
    """
    parts = [F.bit_count(F.shiftrightunsigned("fingerprint", PART_BITS * i).bitwiseAND((1 << PART_BITS) - 1))
             for i in range(PARTS)]
    width = PART_BITS + 1
    code = sum((p * width ** i for i, p in enumerate(parts)), F.lit(0)).cast("int")
    coded = distinct.withColumn("code", code)
    sizes = coded.groupBy("code").agg(F.ceil(F.count("*") / TILE).alias("tiles"))  # at most 17**4 rows
    tiles = store(
        coded.join(sizes, "code")
        .groupBy("code", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members")), "fingerprint_tiles")

    shifts = F.array(*(F.struct(*(F.lit(s).alias(f"s{i}") for i, s in enumerate(step)),
                                F.lit(sum(s * width ** i for i, s in enumerate(step))).alias("by"))
                       for step in near_offsets(radius)))
    count = [F.floor(F.col("code") / width ** i) % width for i in range(PARTS)]
    valid = F.lit(True)
    for i in range(PARTS):
        valid = valid & (count[i] + F.col(f"shift.s{i}")).between(0, PART_BITS)
    # A common code has many tiles: they stand in lanes, each of which all near tiles visit.
    lane = F.floor(F.col("tile") / LANE).alias("lane")
    lanes = tiles.select("code", lane).distinct()
    visitors = (tiles.withColumn("shift", F.explode(shifts)).where(valid)
                .select((F.col("code") + F.col("shift.by")).alias("code"), F.col("shift.by").alias("by"),
                        F.col("tile").alias("other"), F.col("members").alias("others"))
                .join(lanes, "code"))
    meets = (tiles.select("code", lane, "tile", "members").join(visitors, ["code", "lane"])
             .where((F.col("by") != 0) | (F.col("other") <= F.col("tile"))).select("members", "others"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in batch.columns:
                ends = column.offsets.to_numpy()
                flat = column.values.to_numpy().view(np.uint64)
                sides.append([flat[a:b] for a, b in zip(ends, ends[1:])])
            found = [spanning_links(x, y, radius) for x, y in zip(*sides)]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return meets.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: id, ``fingerprint`` (long), ``component_id``.

    Fingerprints that differ in at most ``radius`` bits are linked, and a
    group is what links connect; its id is its smallest document id.  Texts
    without words share fingerprint 0, linked like any other.  Null ids get
    their group's id too, which is null only where the whole group has none.
    """
    found = store(fingerprints(docs, shingle_words, seed, id_col, text_col), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(near_links(distinct.select("fingerprint"), radius))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        F.col("fingerprint").alias("own"), "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = store(named.join(first, "component").select("own", "component_id"), "fingerprint_groups")
    return (found.join(by_fingerprint, found.fingerprint == by_fingerprint.own)
            .select(id_col, "fingerprint", "component_id"))


def first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one row of each near-duplicate group: that of the smallest id.

    Missing ids come last, and texts that share an id are told apart.
    """
    keyed = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    groups = near_duplicates(keyed, id_col="key", text_col="text", **options)
    heads = store(groups.where(F.col("key").eqNullSafe(F.col("component_id"))).select("key").distinct(), "group_heads")
    return keyed.drop("text").join(heads, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
