"""Restoring disguised words through a noisy channel.

Writers hide words behind look-alike characters, separators, spaces and
repeated letters.  Disguised text is a lattice of readings of its characters;
the Viterbi path is the restored text.  A word on the path is as likely as the
character language model of the corpus makes it or, if it is a usual word, as
its frequency does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.textscan import Texts, byte_hash, text_slices

# Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "&": "a", "*": "aeiou", "#": "h"}

# Costs of the channel, as negative logarithms.
# A look-alike is rarely mere punctuation, and a separator rarely a gap between words.
LOOKALIKE_COST, LITERAL_COST, GAP_COST, DROP_COST, REPEAT_COST = 1.0, 8.0, 3.0, 0.7, 4.0
SPACE_COST = 2.0  # of a space inside a word
BLOCK = 4096      # bytes decoded at once, so that memory stays bounded

# The model's alphabet: 0 a word's border, 1 to 26 the letters, 27 any byte of another letter.
SIZE = 28
CODES = np.zeros(256, np.int64)
CODES[ord("a") : ord("z") + 1] = CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
CODES[128:] = 27

LETTERS = [bytes((b,)) for b in range(256)]

# A token is disguised if a look-alike or separator precedes a letter or ends a word, or a letter stands three times in a row.
DISGUISED = re.compile(rb"[0-9@$!|+(&*#._~^=-][^a-z]*[a-z]|[a-z][013-9@$]{1,2}$|([a-z])\1\1")


def plain(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which words of a lower-case text hold only letters, none of them three times in a row: they are read as they stand."""
    signs = np.concatenate(([0], np.cumsum(CODES[data] == 0)))
    rows = np.concatenate(([0], np.cumsum((data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])), [0, 0]))
    return (signs[end] == signs[start]) & ((end - start < 3) | (rows[end - 2] == rows[start]))


@lru_cache(maxsize=1 << 16)
def disguised(word: bytes) -> bool:
    return DISGUISED.search(word) is not None


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """-log P(third | first two) over the model's alphabet, from all texts of ``docs``.

    Every task counts its trigrams in one array; at most 28 ** 3 sums come back.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SIZE**3, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                codes = CODES[texts.data]
                if len(codes) > 2:
                    counts += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:], minlength=SIZE**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["trigram", "n"])

    rows = (docs.select(F.col(text_col).cast("string").cast("binary").alias("text"))
            .mapInArrow(run, "trigram bigint, n bigint").groupBy("trigram").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(SIZE**3)
    for row in rows:
        counts[row.trigram] = row.n
    counts = counts.reshape(SIZE, SIZE, SIZE)
    pairs = counts.sum(axis=0)
    three = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    two = pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1)
    return -np.log(0.85 * three + 0.14 * two[None] + 0.01 / SIZE)


@lru_cache(maxsize=256)
def readings(byte: int) -> tuple[tuple[int, int, float], ...]:
    """What one observed byte may be: the byte written instead (0: none), its code, and the cost."""
    char = chr(byte)
    if CODES[byte]:
        return ((byte, int(CODES[byte]), 0.0),)
    if char == " ":
        return ((32, 0, 0.0), (0, -1, SPACE_COST))
    letters = tuple((ord(c), int(CODES[ord(c)]), LOOKALIKE_COST + float(np.log(len(LOOKALIKES[char])))) for c in LOOKALIKES.get(char, ""))
    return (*letters, (32, 0, LITERAL_COST if letters else GAP_COST), (0, -1, LITERAL_COST if letters else DROP_COST))


def lattice(text: bytes) -> Iterator[tuple[tuple[int, int, float], ...]]:
    """The readings of each byte in turn; of a row of equal letters, the third is more likely noise than meant."""
    previous, run = -1, 0
    for byte in text:
        run = run + 1 if byte == previous else 1
        previous = byte
        if run > 1 and CODES[byte]:
            noise = run > 2
            yield (byte, int(CODES[byte]), REPEAT_COST if noise else 0.0), (0, -1, 0.0 if noise else REPEAT_COST / 2)
        else:
            yield readings(byte)


@dataclass
class Restorer:
    """Restores lower-case text under a character model and the costs of usual words."""

    letters: np.ndarray
    usual: dict[bytes, float]
    beginnings: set[bytes] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.costs, self.codes = self.letters.tolist(), CODES.tolist()
        self.beginnings.update(word[:n] for word in self.usual for n in range(1, len(word) + 1))
        stems = Texts(0, np.frombuffer(b"".join(self.beginnings), np.uint8),
                      np.concatenate(([0], np.cumsum([len(stem) for stem in self.beginnings]))).astype(np.int64))
        self.stems = np.sort(byte_hash(stems)(stems.offsets[:-1], stems.offsets[1:]))

    def may_join(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether each word of lower-case texts may be joined with the next one.

        No pair that :meth:`joinable` joins is missed, so it need not look at runs without such a pair.
        """
        data, hashes = texts.data, byte_hash(texts)
        (a0, a1), (b0, b1) = (start[:-1], end[:-1]), (start[1:], end[1:])
        joined = np.zeros(len(a0), bool)
        if len(self.stems):
            joint = hashes.joint(a0, a1, b0, b1)
            joined = self.stems[np.minimum(np.searchsorted(self.stems, joint), len(self.stems) - 1)] == joint
        one, other = a1 - a0 == 1, b1 - b0 == 1
        a, b = np.where(one, 0, CODES[data[a1 - 2]]), CODES[data[a1 - 1]]
        c, d = CODES[data[b0]], np.where(other, 0, CODES[data[np.minimum(b0 + 1, len(data) - 1)]])
        costs, asis = self.letters, plain(data, start, end)
        return (joined | (one & other) | ~asis[:-1] | ~asis[1:]
                | (costs[a, b, c] + costs[b, c, d] + SPACE_COST < costs[a, b, 0] + costs[b, 0, c] + costs[0, c, d]))

    def joinable(self, words: list[bytes]) -> Iterator[list[bytes]]:
        """Runs of neighbours among the words of a text that can be likelier joined; decoding others can't pay."""
        costs, codes, usual, beginnings = self.costs, self.codes, self.usual, self.beginnings
        begin, reach = 0, 0  # where the run began, and the last word that it must hold
        for i, (left, right) in enumerate(zip(words, words[1:])):
            # Two or more pieces may be one usual word ...
            if left + right in beginnings:
                whole, apart = left, usual.get(left, np.inf)
                for end in range(i + 1, len(words)):
                    whole += words[end]
                    if whole not in beginnings:
                        break
                    apart += usual.get(words[end], np.inf) - SPACE_COST
                    if usual.get(whole, np.inf) < apart:
                        reach = max(reach, end)
            if reach <= i:
                # ... or a word spelled by letters, where only those beside the space matter.
                a, b = codes[left[-2]] if len(left) > 1 else 0, codes[left[-1]]
                c, d = codes[right[0]], codes[right[1]] if len(right) > 1 else 0
                if (len(left) == len(right) == 1
                        or costs[a][b][c] + costs[b][c][d] + SPACE_COST < costs[a][b][0] + costs[b][0][c] + costs[0][c][d]
                        or disguised(left) or disguised(right)):
                    reach = i + 1
            if reach <= i:
                if begin < i:
                    yield words[begin : i + 1]
                begin = i + 1
        if begin < len(words) - 1:
            yield words[begin:]

    def restore(self, text: bytes) -> bytes:
        """The most likely reading of a text; it may fall into other words than its spaces show.

        Texts beyond ``BLOCK`` bytes are read block by block.
        """
        return b" ".join(self._restore(text[lo : lo + BLOCK]) for lo in range(0, len(text), BLOCK))

    def _restore(self, text: bytes) -> bytes:
        # A state is the last two codes and, inside a word that is read as a usual one, its beginning;
        # a word that is spelled by letters has None.  Each keeps its cost and the path to it.
        costs, usual, beginnings = self.costs, self.usual, self.beginnings
        best: dict[tuple, tuple] = {(0, 0, b""): (0.0, None)}
        for options in (*lattice(text), ((32, 0, 0.0),)):  # the end closes the last word
            new: dict[tuple, tuple] = {}
            for state, (cost, path) in best.items():
                before, last, stem = state
                for written, code, extra in options:
                    total = cost + extra
                    if code < 0 or code == 0 == last:  # nothing is written
                        if state not in new or total < new[state][0]:
                            new[state] = total, path
                        continue
                    if not code:
                        if stem is None:
                            total += costs[before][last][0]
                        elif stem in usual:
                            total += usual[stem]
                        else:
                            continue
                        to = last, 0, b""
                    else:
                        if stem is not None:
                            longer = stem + LETTERS[written]
                            if longer in beginnings:
                                to = last, code, longer
                                if to not in new or total < new[to][0]:
                                    new[to] = total, (written, path)
                            if stem:
                                continue
                        total += costs[before][last][code]
                        to = last, code, None
                    if to not in new or total < new[to][0]:
                        new[to] = total, (written, path)
            best = new
        _, path = min(best.values(), key=lambda found: found[0])
        out = bytearray()
        while path:
            written, path = path
            out.append(written)
        return bytes(reversed(out)).rstrip()
