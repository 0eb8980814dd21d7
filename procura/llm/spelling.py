"""Spelling variants of a corpus's words, by composing finite-state machines.

Two words are near if one edit (a letter inserted, deleted or replaced) turns
one into the other.  The pairs are what the vocabulary's minimised acceptor,
composed with a one-edit transducer and the acceptor again, accepts.  The
composition is split by initial state: near words share either their first or
their last half, so words that share a half form a partition of their own, in
which the machines start behind the shared letters.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.stored import store

NOT_LETTERS = "[^a-zÀ-ÿ]+"
PART_WORDS = 20_000  # words of one partition that a machine holds, about


def vocabulary(docs: DataFrame, min_letters: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """Words (runs of Latin letters, A-Z in lower case) of all texts and how often they occur."""
    text = F.translate(F.col(text_col).cast("string"), ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.split(text, NOT_LETTERS)).alias("word")).where(F.char_length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The minimised deterministic acceptor of some words.

    A state is a dictionary from letters to states; the empty letter marks an
    accepting one.  Equal states are one object.
    """

    def __init__(self, words: Iterable[str]):
        self.known: dict[tuple, dict] = {}
        words = sorted(words)
        self.start = self._state(words, 0) if words else {}

    def _same(self, arcs: dict) -> dict:
        return self.known.setdefault(tuple((letter, id(state)) for letter, state in arcs.items()), arcs)

    def _state(self, words: list[str], depth: int) -> dict:
        """The state in which the sorted words go on from their letter ``depth``."""
        first, fork = words[0], len(commonprefix((words[0], words[-1])))
        arcs: dict[str, object] = {}
        lo = 0
        while lo < len(words):
            letter = words[lo][fork : fork + 1]
            hi = bisect_right(words, letter, lo, key=lambda word: word[fork : fork + 1])
            arcs[letter] = self._state(words[lo:hi], fork + 1) if letter else True
            lo = hi
        state = self._same(arcs)
        for letter in reversed(first[depth:fork]):
            state = self._same({letter: state})
        return state


class OneEdit:
    """Composition of two acceptors with a transducer that makes exactly one edit."""

    def __init__(self) -> None:
        self.common: dict[tuple[int, int], list[str]] = {}

    def rest(self, a: dict, b: dict) -> list[str]:
        """What both states accept: behind the edit, both read the same letters."""
        key = id(a), id(b)
        found = self.common.get(key)
        if found is None:
            read = []
            both = [x for x in a if x in b]
            while len(both) == 1 and both[0]:
                read += both
                a, b = a[both[0]], b[both[0]]
                both = [x for x in a if x in b]
            head = "".join(read)
            found = self.common[key] = [head + x + more for x in both for more in (self.rest(a[x], b[x]) if x else ("",))]
        return found

    def replaced(self, a: dict, b: dict) -> Iterator[tuple[str, str]]:
        """Accepted pairs that differ in one letter; each once if both start in one state."""
        stack = [(a, b, "")]
        while stack:
            a, b, read = stack.pop()
            for x, left in a.items():
                for y, right in b.items():
                    if x == y:
                        if x:
                            stack.append((left, right, read + x))
                    elif x and y and (a is not b or x < y):
                        for more in self.rest(left, right):
                            yield read + x + more, read + y + more

    def inserted(self, a: dict, b: dict) -> Iterator[tuple[str, str]]:
        """Accepted pairs of a word and the same with one more letter."""
        stack = [(a, b, "")]
        while stack:
            a, b, read = stack.pop()
            for y, right in b.items():
                if y:
                    for more in self.rest(a, right):
                        if more[:1] != y:  # of equal letters side by side, the last is the new one
                            yield read + more, read + y + more
                    if y in a:
                        stack.append((a[y], right, read + y))


def near_words(words: DataFrame) -> DataFrame:
    """Per word that has near words: ``n_near``, their number, and ``best``, the most frequent of them.

    ``words`` has a row for each distinct ``word`` with its count ``n``.
    ``best`` holds the near word's negated count and the word itself, so that
    the least is the most frequent, ties by code point.
    """
    length = F.char_length("word")
    # The shorter word of a pair has `base` letters; one edit leaves the first or the last half of them alone.
    bases = F.explode(F.array(length, length - 1)).alias("base")
    half = F.ceil((F.col("base") - 1) / 2).cast("int")
    sides = (words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed"))
             .select("reversed", F.when(F.col("reversed"), F.reverse("word")).otherwise(F.col("word")).alias("word"), "n", bases)
             .select("reversed", "base", F.substring("word", F.lit(1), half).alias("shared"), "word", "n"))
    key = ["reversed", "base", "shared"]
    # Partitions too large for one machine are cut into tiles, and every two tiles meet.
    large = sides.groupBy(*key).agg(F.ceil(F.count("*") / PART_WORDS).cast("int").alias("tiles")).where("tiles > 1")
    tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    parts = (sides.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .groupBy(*key, F.least("tile", "other").alias("tile"), F.greatest("tile", "other").alias("other"))
             .agg(F.collect_list(F.struct("word", "n", F.col("tile").alias("own"))).alias("members"))
             .where(F.size("members") > 1))

    def compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, near, counts, forms = [], [], [], []
            for backward, base, shared, tile, other, members in zip(*(column.to_pylist() for column in batch.columns)):
                skip = len(shared)
                count = {m["word"]: m["n"] for m in members}
                machines = {}
                for own in {tile, other}:
                    for longer in (False, True):
                        machines[own, longer] = Acceptor(
                            m["word"][skip:] for m in members if m["own"] == own and len(m["word"]) == base + longer).start
                edit = OneEdit()
                pairs = [*edit.replaced(machines[tile, False], machines[other, False]),
                         *edit.inserted(machines[tile, False], machines[other, True])]
                if tile != other:
                    pairs += edit.inserted(machines[other, False], machines[tile, True])
                found: dict[str, list] = {}
                for a, b in pairs:
                    a, b = shared + a, shared + b
                    if backward:
                        # Pairs that share the first half too were found there.
                        if a[: -skip - 1 : -1] == b[: -skip - 1 : -1]:
                            continue
                        one, two = a[::-1], b[::-1]
                    else:
                        one, two = a, b
                    for word, form, n in ((one, two, count[b]), (two, one, count[a])):
                        seen = found.get(word)
                        if seen is None:
                            found[word] = [1, -n, form]
                        else:
                            seen[0] += 1
                            if (-n, form) < (seen[1], seen[2]):
                                seen[1:] = -n, form
                for word, (number, negated, form) in found.items():
                    names.append(word)
                    near.append(number)
                    counts.append(negated)
                    forms.append(form)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(near, pa.int64()), pa.array(counts, pa.int64()), pa.array(forms, pa.string())],
                names=["word", "n_near", "negated", "form"])

    found = parts.mapInArrow(compose, "word string, n_near bigint, negated bigint, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("negated", "form")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` of ``forms`` by following ``form``; forms never lead in a circle."""
    reached = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        # Every round doubles the steps taken.
        ahead = reached.select(F.col("word").alias("stop"), F.col("root").alias("next"))
        moved = store(reached.join(ahead, F.col("root") == F.col("stop"), "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        reached = moved.drop("moved")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2,
                      text_col: str = "text") -> DataFrame:
    """The words of all texts, each with the more usual word it is a variant of.

    Returns ``word``, its count ``n``, ``n_near`` (near words), ``form`` (the
    most frequent near word, ties by code point, if it occurs at least
    ``ratio`` times as often; else null), ``form_n`` (its count) and ``root``
    (the last word reached by following forms; without a form, the word itself).
    Null texts have no words.  ``ratio`` must exceed 1.
    """
    words = store(vocabulary(docs, min_letters, min_count, text_col), "words")
    near = near_words(words).withColumnRenamed("word", "near")
    usual = -F.col("best.negated") >= ratio * F.col("n")
    table = store(
        words.join(near, words.word == near.near, "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.negated")).alias("form_n")), "forms")
    ends = roots(table.where("form IS NOT NULL")).withColumnRenamed("word", "start")
    return table.join(ends, table.word == ends.start, "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
