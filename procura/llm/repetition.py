"""Quality rules on repetition: how much of a text lies inside repeated passages.

For several n-gram lengths, rolling word hashes find the n-grams that a text
holds more than once; the rule compares the share of word characters they
cover with a limit per length.  Repeated lines have a limit of their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from procura.llm.textscan import RangeHash, Texts, byte_hash, find_words, mix, scan_texts

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the rules.

    ``ngram_shares``: for each n-gram length, the largest share of a text's
    word characters that repeated n-grams may cover.  ``line_share``: the same
    for repeated lines.  ``min_words`` and ``repeat_share`` are the base
    rules: fewest words, and the largest share of words in repeated windows of
    ``window`` words.
    """

    ngram_shares: dict[int, float] = field(
        default_factory=lambda: {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30})
    line_share: float = 0.30
    min_words: int = 50
    repeat_share: float = 0.50
    window: int = 3


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(marked: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``length`` that starts at a marked one."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, marked, 1)
    np.add.at(depth, marked + length, -1)
    return np.cumsum(depth[:-1]) > 0


def measure(texts: Texts, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """All measures and verdicts of some texts, one value per text."""
    spaces = texts.spaces()
    letters = ~spaces & ((texts.data & 0xC0) != 0x80)
    before = np.concatenate(([0], np.cumsum(letters, dtype=np.int64)))
    words = find_words(texts, spaces)
    hashes = byte_hash(texts)
    size = before[words.end] - before[words.start]
    n_words = np.diff(words.offsets)
    word_chars = texts.per_text(letters)
    salt = mix(words.text.astype(np.uint64) + np.uint64(1))
    ngrams = RangeHash(hashes(words.start, words.end))
    last = words.offsets[words.text + 1]
    at = np.arange(len(words.start))

    def in_repeats(n: int) -> np.ndarray:
        start = at[at + n <= last]
        again = repeated(ngrams(start, start + n) ^ salt[start])
        return covered(start[again], n, len(at))

    def by_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[words.offsets[1:]] - sums[words.offsets[:-1]]

    # Lines: what lies between line feeds and text ends, where it has a word.
    cut = np.flatnonzero(texts.data == 10)
    start = np.unique(np.concatenate((texts.offsets[:-1], cut + 1)))
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))[: len(start)]
    end = np.where(texts.data[end - 1] == 10, end - 1, end)
    chars = before[end] - before[start]
    start, end, chars = start[chars > 0], end[chars > 0], chars[chars > 0]
    owner = texts.text_of(start)
    keys = hashes(start, end) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    n = len(texts)

    out = {
        "n_words": n_words.astype(np.int64),
        "word_chars": word_chars,
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(owner[~first], minlength=n).astype(np.int64),
        "n_repeat_words": by_text(in_repeats(rules.window)),
    }
    out["base_failed"] = (n_words < rules.min_words) | (out["n_repeat_words"] > rules.repeat_share * n_words)
    whole = np.maximum(word_chars, 1)
    out["dup_line_share"] = np.bincount(owner[~first], weights=chars[~first], minlength=n) / whole
    failed = out["dup_line_share"] > rules.line_share
    worst = np.zeros(n)
    for length, limit in sorted(rules.ngram_shares.items()):
        share = by_text(size * in_repeats(length)) / whole
        worst = np.maximum(worst, share)
        failed |= share > limit
    out["dup_ngram_share"] = worst
    out["kept"] = ~(out["base_failed"] | failed)
    return out


COLUMNS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
           "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean",
           "dup_line_share": "double", "dup_ngram_share": "double"}


def repetition_quality(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Repetition measures and verdict of every document, one row per input row.

    A null or empty text has no words, so it fails the base rules.  Repeated
    rows are judged one by one; null ids and extra columns don't matter.
    """
    return scan_texts(docs, [id_col], text_col, COLUMNS, lambda texts: measure(texts, rules))
