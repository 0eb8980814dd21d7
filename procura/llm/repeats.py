"""Removal of long passages that repeat across documents.

Every window of ``window`` consecutive words is an edge of a de Bruijn graph
over the corpus.  Consecutive windows that share their smallest k-mer hash
(the anchor) form a path.  Most paths never branch: all their windows occur
together wherever they occur, so one row stands for them all.  Only where one
anchor has several paths are the windows themselves compared, once per path.
Each repeated span carries the coordinates of its first source and a second,
independent hash of the source's words, which the span's own words must match
before anything is removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.stored import store
from procura.llm.textscan import RangeHash, Texts, Words, find_words, text_slices, word_codes

KMER = 10  # words of an anchor


def word_hashes(texts: Texts) -> tuple[Words, RangeHash, RangeHash]:
    """The words and two independent hashes of word ranges: one to find, one to verify."""
    words = find_words(texts)
    return words, RangeHash(word_codes(texts, words)), RangeHash(word_codes(texts, words, table=1))


def paths(words: Words, find: RangeHash, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of every path."""
    at = np.arange(len(words.start))
    start = at[at + window <= words.offsets[words.text + 1]]
    if not len(start):
        return start, start, start.astype(np.uint64)
    # The least k-mer hash of each window, by doubling the span of the minimum.
    span = window - KMER + 1
    kmers = at[: len(at) - KMER + 1]
    least, width = find(kmers, kmers + KMER), 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = np.minimum(least[start], least[start + span - width])
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1) | (
        words.text[start[1:]] != words.text[start[:-1]])
    first = np.flatnonzero(new)
    return start[first], np.diff(np.append(first, len(start))), anchor[first]


def find_paths(docs: DataFrame, window: int) -> DataFrame:
    """All paths of ``docs`` (id, text as bytes), with their place in the document."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words, find, verify = word_hashes(texts)
                start, n, anchor = paths(words, find, window)
                end, text = start + n + window - 1, words.text[start]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + texts.first)), pa.array(anchor.view(np.int64)),
                     pa.array(find(start, end).view(np.int64)), pa.array(verify(start, end).view(np.int64)),
                     pa.array((start - words.offsets[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["id", "anchor", "path", "words", "start", "n"])

    return docs.mapInArrow(run, f"id {kind}, anchor bigint, path bigint, words bigint, start int, n int")


def find_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every window of the paths listed in ``docs`` (id, text, paths of (start, n, anchor))."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words, find, verify = word_hashes(texts)
                text, (start, n, anchor) = listed(batch.column(2), texts, ("start", "n", "anchor"))
                fits = start + n + window - 1 <= np.diff(words.offsets)[text]
                text, start, n, anchor = text[fits], start[fits], n[fits], anchor[fits]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                place, text = np.repeat(start, n) + step, np.repeat(text, n)
                at = words.offsets[text] + place
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + texts.first)), pa.array(np.repeat(anchor, n)),
                     pa.array(find(at, at + window).view(np.int64)), pa.array(verify(at, at + window).view(np.int64)),
                     pa.array(place.astype(np.int32))], names=["id", "anchor", "path", "words", "start"])

    return docs.mapInArrow(run, f"id {kind}, anchor bigint, path bigint, words bigint, start int")


def listed(column: pa.ListArray, texts: Texts, fields: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The entries of a column of lists of structs for some texts: each one's text, and its fields."""
    offsets = column.offsets.to_numpy()[texts.first : texts.first + len(texts) + 1].astype(np.int64)
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    return (np.repeat(np.arange(len(texts)), np.diff(offsets)),
            [values.field(f).to_numpy(zero_copy_only=False) for f in fields])


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Spans of words (id, start, length, words) that also stand in a document of a smaller id.

    ``words`` is the verifying hash of the source's words.
    """
    everywhere = store(find_paths(docs.where("id is not null"), window), "paths")
    shared = (everywhere.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("anchor"))
    found = store(everywhere.join(shared, "anchor", "left_semi"), "shared_paths")

    sources = found.groupBy("anchor", "path").agg(F.min(F.struct("id", "start", "words")).alias("source"))
    branching = sources.groupBy("anchor").agg(F.count("*").alias("branches"))
    known = store(found.join(sources.join(branching, "anchor"), ["anchor", "path"])
                  .where("id > source.id or branches > 1"), "known_paths")
    whole = known.where("id > source.id").select(
        "id", "start", (F.col("n") + window - 1).alias("length"), F.col("source.words").alias("words"))

    wanted = (known.where("id = source.id").groupBy("id")
              .agg(F.collect_list(F.struct("start", "n", "anchor")).alias("paths")))
    windows = store(find_windows(docs.join(wanted, "id").select("id", "text", "paths"), window), "branching_windows")
    # Stored, so that the join below is one that Spark can split where one window is very common.
    firsts = store(windows.groupBy("anchor", "path")
                   .agg(F.min(F.struct("id", "words")).alias("source"), F.max("id").alias("high"))
                   .where("source.id < high").drop("high"), "first_windows")
    single = windows.drop("words").join(firsts, ["anchor", "path"]).where("id > source.id").select(
        "id", "start", F.lit(window).alias("length"), F.col("source.words").alias("words"))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that documents of smaller ids hold too.

    A word goes if a window of ``window`` words around it also starts in a
    document of a smaller id; windows are judged on the given texts, not on
    what is left of them.  Returns the id, ``n_words``, ``n_removed`` and
    ``kept_text``, the kept words joined by one space.  A null text has no
    words.  Rows without an id are kept whole and are nobody's source; rows
    that share an id never take words from each other.
    """
    bare = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(bare, window).groupBy("id").agg(
        F.collect_list(F.struct("start", "length", "words")).alias("spans"))
    joined = bare.join(spans, "id", "left").select("id", "text", F.coalesce("spans", F.array().cast(
        "array<struct<start:int,length:int,words:bigint>>")).alias("spans"))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words, _, verify = word_hashes(texts)
                text, (start, length, source) = listed(batch.column(2), texts, ("start", "length", "words"))
                fits = start + length <= np.diff(words.offsets)[text]
                at, length, source = (words.offsets[text] + start)[fits], length[fits], source[fits]
                same = verify(at, at + length).view(np.int64) == source
                depth = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(depth, at[same], 1)
                np.add.at(depth, (at + length)[same], -1)
                kept = np.cumsum(depth[:-1]) == 0
                left = np.concatenate(([0], np.cumsum(kept)))[words.offsets]
                n_words, n_kept = np.diff(words.offsets), np.diff(left)
                data, out = texts.data.tobytes(), []
                for i, (a, b) in enumerate(zip(texts.offsets.tolist(), texts.offsets[1:].tolist())):
                    own = data[a:b].split()
                    if n_kept[i] < n_words[i]:
                        own = compress(own, kept[words.offsets[i] : words.offsets[i + 1]].tolist())
                    out.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(n_words.astype(np.int64)),
                     pa.array((n_words - n_kept).astype(np.int64)), pa.array(out, pa.binary()).cast(pa.string())],
                    names=[id_col, "n_words", "n_removed", "kept_text"])

    return joined.mapInArrow(run, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, kept_text string")
