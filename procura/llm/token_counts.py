"""Token counts of a byte-level BPE vocabulary from finite-state transducers.

Two deterministic transducers do the tokenizer's work without building tokens.
The first splits text into pieces: its few states let every chunk of text be
summed up as a map from entry state to exit state, and a prefix scan composes
those maps, so all chunks are processed at once.  The second runs over the
bytes of each distinct piece; every transition carries by how much the number
of tokens changes.  Its states are built when a text first needs them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.textscan import Texts, byte_hash, text_slices

# Symbols of the splitter: character classes that know as much of what follows
# as the split pattern looks ahead.
LETTER, NUMBER, OTHER = 0, 1, 2
SHORT_SUFFIX, LONG_SUFFIX = 3, 4   # an apostrophe before s t m d, or before re ve ll
LAST_SPACE, LAST_BLANK = 5, 6      # white space just before a visible character
BLANK = 7                          # any other white space
SYMBOLS = 8

# States of the splitter, named for what was read last.
FRESH, LETTERS, NUMBERS, OTHERS, PREFIX, BLANKS, ONE_MORE, TWO_MORE = range(8)
CHUNK = 128


def splitter() -> np.ndarray:
    """The splitter's table: [symbol, state] -> next state, plus 8 where a piece starts.

    A second half of the symbols stands for first characters of a text, which
    are read from the state FRESH whatever came before.
    """
    table = np.zeros((2 * SYMBOLS, 8), np.uint8)
    for state in range(8):
        for symbol in range(SYMBOLS):
            starts = True
            if state == TWO_MORE:
                to, starts = ONE_MORE, False
            elif state == ONE_MORE:
                to, starts = FRESH, False
            elif symbol in (LETTER, NUMBER, OTHER):
                to = (LETTERS, NUMBERS, OTHERS)[symbol]
                starts = state not in (to, PREFIX)
            elif symbol in (SHORT_SUFFIX, LONG_SUFFIX):
                starts = state not in (OTHERS, PREFIX)
                to = (ONE_MORE if symbol == SHORT_SUFFIX else TWO_MORE) if starts else OTHERS
            elif symbol == BLANK:
                to, starts = BLANKS, state != BLANKS
            else:
                to = PREFIX if symbol == LAST_SPACE else FRESH
            table[symbol, state] = to + 8 * starts
    table[SYMBOLS:] = table[:SYMBOLS, FRESH : FRESH + 1]
    return table


def run_chunks(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Output flag of every symbol, with all chunks of the input processed side by side."""
    n = len(symbols)
    rows = -(-n // CHUNK)
    steps = np.full(rows * CHUNK, BLANK, np.uint8)
    steps[:n] = symbols
    steps = np.ascontiguousarray(steps.reshape(rows, CHUNK).T).astype(np.intp) * 8
    flat = table.ravel()
    # What each chunk does to each entry state ...
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for step in steps:
        maps = flat[step[:, None] + maps] & 7
    # ... composed over all chunks before it, in a logarithmic number of rounds ...
    width = 1
    while width < rows:
        maps[width:] = np.take_along_axis(maps[width:], maps[:-width].astype(np.intp), axis=1)
        width *= 2
    state = np.zeros(rows, np.uint8)
    state[1:] = maps[:-1, FRESH]
    # ... gives the state each chunk really starts in.
    flags = np.empty((CHUNK, rows), bool)
    for i, step in enumerate(steps):
        moved = flat[step + state]
        flags[i], state = moved >= 8, moved & 7
    return flags.T.ravel()[:n]


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    # The code points with the Unicode property White_Space.
    out[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    return out


def piece_starts(texts: Texts) -> np.ndarray:
    """First byte of every piece that the split pattern finds."""
    data = texts.data
    at = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.int32)
    lead = padded[at]
    points = lead.copy()
    for low, high, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        own = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[own] & (0x7F >> size)
        for k in range(1, size):
            value = value << 6 | padded[at[own] + k] & 0x3F
        points[own] = value
    kind = classes()[np.minimum(points, 0x10FFFF)]

    last = np.append(texts.edges()[at[1:]], True)  # whether a text ends after the character
    visible_next = np.append(kind[1:] != BLANK, False) & ~last
    symbol = kind.copy()
    symbol[(kind == BLANK) & visible_next] = LAST_BLANK
    symbol[(points == 0x20) & visible_next] = LAST_SPACE
    mark = np.flatnonzero((points == 0x27) & ~last)
    one, two = np.append(points, [0, 0])[mark + 1], np.append(points, [0, 0])[mark + 2]
    symbol[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    pairs = np.isin(one * 128 + two, [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 128)
    symbol[mark[pairs & ~last[np.minimum(mark + 1, len(last) - 1)]]] = LONG_SUFFIX
    symbol[texts.edges()[at]] += SYMBOLS
    return at[run_chunks(splitter(), symbol)]


def packed(node: int, before: int, fewer: int) -> int:
    """One entry of a state: a node of the token tree, the token before it (-1: none), a small count."""
    return (node << 40) + (before + 1 << 16) + fewer + 0x8000


class MergeCounter:
    """Transducer over the bytes of one piece that counts its BPE tokens.

    The last token of a piece's every prefix is fixed by the merges, so the
    count of a prefix is that of the shorter prefix before its last token plus
    one.  A state holds the prefixes that a longer token could still follow:
    for each, the node reached in the tree of all tokens, its last token and
    how many fewer tokens it has than the whole.
    """

    MAX_STATES = 300_000  # then states are dropped and built again as needed
    MAX_PIECES = 600_000  # the same for remembered counts of whole pieces

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        ids = {bytes([b]): b for b in range(256)}
        self.parts: list[tuple[int, int] | None] = [None] * 256
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            new = ids[left + right] = len(self.parts)
            self.merged[ids[left], ids[right]] = new
            self.parts.append((ids[left], ids[right]))
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        for text, token in ids.items():
            node = 0
            for b in text:
                if b not in self.children[node]:
                    self.children[node][b] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][b]
            self.token[node] = token
        self.adjacent: dict[tuple[int, int], bool] = {}
        self.pieces: dict[int, int] = {}
        self.forget()

    def forget(self) -> None:
        start = (packed(0, -1, 0),)
        self.states, self.number = [start], {start: 0}
        self.moves: dict[int, int] = {}  # (state, byte) -> next state and change of the count

    def stays(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay two tokens.

        Goes back through the merges that made them: at each moment, the pair
        at their border must not have a merge that comes first.  Token numbers
        rise with the order of merges.
        """
        known = self.adjacent.get((left, right))
        if known is None:
            a, b, a_until, b_until = left, right, 1 << 60, 1 << 60
            while True:
                new = self.merged.get((a, b))
                if new is not None and new < a_until and new <= b_until:
                    known = False
                    break
                if a < 256 and b < 256:
                    known = True
                    break
                if a > b:
                    a, a_until = self.parts[a][1], a
                else:
                    b, b_until = self.parts[b][0], b
            self.adjacent[left, right] = known
        return known

    def build(self, state: int, byte: int) -> int:
        """The next state, and by how much the count changes, plus 128."""
        chosen = behind = None
        kept = []
        for entry in self.states[state]:
            node = self.children[entry >> 40].get(byte)
            if node is None:
                continue
            before, fewer, token = (entry >> 16 & 0xFFFFFF) - 1, (entry & 0xFFFF) - 0x8000, self.token[node]
            if chosen is None and token >= 0 and (before < 0 or self.stays(before, token)):
                chosen, behind = token, fewer
            if self.children[node]:
                kept.append(packed(node, before, fewer))
        change = 1 - behind
        key = (*(entry + change for entry in kept), packed(0, chosen, 0))
        to = self.number.get(key)
        if to is None:
            to = self.number[key] = len(self.states)
            self.states.append(key)
        move = self.moves[state << 8 | byte] = to << 8 | change + 128
        return move

    def count(self, piece: bytes) -> int:
        if len(self.states) > self.MAX_STATES:
            self.forget()
        if len(self.adjacent) > 8 * self.MAX_STATES:
            self.adjacent.clear()
        state, total, moves = 0, -128 * len(piece), self.moves
        for byte in piece:
            move = moves.get(state << 8 | byte) or self.build(state, byte)
            state = move >> 8
            total += move & 0xFF
        return total

    def count_all(self, text: bytes, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Counts of distinct pieces of ``text``, known by their hashes."""
        if len(self.pieces) > self.MAX_PIECES:
            self.pieces.clear()
        pieces = self.pieces
        out = [pieces.get(key, -1) for key in keys.tolist()]
        for i in np.flatnonzero(np.array(out, np.int64) < 0).tolist():
            out[i] = pieces[int(keys[i])] = self.count(text[start[i] : end[i]])
        return np.array(out, np.int64)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for 256 and up in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def compiled(spec: str) -> tuple[MergeCounter, re.Pattern | None]:
    """The piece counter of a vocabulary file's text, and a pattern of its special strings."""
    found = json.loads(spec)
    split = found.get("pre_tokenizer") or {}
    if found["model"]["type"] != "BPE" or found.get("normalizer") or split.get("type") != "ByteLevel" \
            or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("only byte-level BPE vocabularies without normalizer and prefix space are supported")
    code = byte_alphabet()
    merges = []
    for pair in found["model"]["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.append((bytes(code[c] for c in left), bytes(code[c] for c in right)))
    special = [t["content"].encode() for t in found.get("added_tokens", [])]
    special.sort(key=len, reverse=True)
    return MergeCounter(merges), re.compile(b"|".join(map(re.escape, special))) if special else None


def count_tokens(texts: Texts, spec: str) -> np.ndarray:
    """Number of tokens of each text."""
    counter, special = compiled(spec)
    raw = texts.data.tobytes()
    spans = np.array([m.span() for m in special.finditer(raw)] if special else [], np.int64).reshape(-1, 2)
    spans = spans[texts.text_of(spans[:, 0]) == texts.text_of(spans[:, 1] - 1)]
    # A special string is one token and separates what stands around it.
    cut = Texts(0, texts.data, np.unique(np.concatenate((texts.offsets, spans.ravel()))))
    start = piece_starts(cut) if len(texts.data) else np.zeros(0, np.int64)
    end = np.append(start[1:], len(texts.data))
    outside = np.ones(len(start), bool)
    if len(spans):
        before = np.searchsorted(spans[:, 0], start, side="right") - 1
        outside = (before < 0) | (start >= spans[np.maximum(before, 0), 1])
        start, end = start[outside], end[outside]
    keys, first, same = np.unique(byte_hash(texts)(start, end), return_index=True, return_inverse=True)
    counts = counter.count_all(raw, start[first], end[first], keys)
    sums = np.bincount(texts.text_of(start), weights=counts[same], minlength=len(texts)) if len(start) else np.zeros(len(texts))
    return sums.astype(np.int64) + np.bincount(texts.text_of(spans[:, 0]), minlength=len(texts))


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every document: id, ``n_bytes``, ``n_tokens``.

    ``vocabulary`` is the path, on the calling machine, of a byte-level BPE
    file of the ``tokenizers`` library; its special strings count as one token
    where a text holds them, and none are added.  Null and empty texts have no
    tokens.  Every row is counted on its own.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, whatever the data's size
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(texts.offsets)),
                     pa.array(count_tokens(texts, spec.value))], names=[id_col, "n_bytes", "n_tokens"])

    return docs.select(id_col, F.col(text_col).cast("string").cast("binary").alias("_text")).mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")
