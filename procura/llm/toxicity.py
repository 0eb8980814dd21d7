"""Toxicity scores of texts after their disguised words are restored.

Labelled documents show which words, and which beginnings of words, mark toxic
texts.  Each gets a weight: the lower bound of its log-odds.  A document's
strongest and summed weights and its length enter a small logistic model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.deobfuscation import DISGUISED, Restorer, letter_model, plain
from procura.llm.labelled import fit_logistic, labelled_documents, probability
from procura.llm.stored import store
from procura.llm.textscan import Texts, byte_hash, find_words, scan_texts, text_slices

PREFIXES = (3, 4, 5, 6, 7, 8)  # bytes of a word's beginning that are features; the whole word is one too
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
ENDING = PUNCTUATION.translate(None, b"@$")  # punctuation after a word; the others stand for its last letters
ENDS = np.isin(np.arange(256), list(ENDING))
PIECE = 4          # bytes of a token that may be a piece of a word, at most
RARE = 8.0         # negative logarithm of a word's frequency, above which a short token may be a piece
MAX_USUAL = 50_000
MAX_REMEMBERED = 200_000


def bare_ends(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where words end without the punctuation after them; words of punctuation alone keep it."""
    last = np.maximum.accumulate(np.where(ENDS[data], -1, np.arange(len(data))))[end - 1]
    return np.where(last >= start, last + 1, end)


class WordReader:
    """Turns the words of some texts into restored words, each with its text."""

    def __init__(self, letters: np.ndarray, usual: dict[bytes, float]) -> None:
        self.restorer, self.usual = Restorer(letters, usual), usual
        self.known: dict[bytes, bytes] = {}

    def restore(self, text: bytes) -> bytes:
        found = self.known.get(text)
        if found is None:
            if len(self.known) > MAX_REMEMBERED:
                self.known.clear()
            found = self.known[text] = self.restorer.restore(text)
        return found

    def read(self, token: bytes) -> bytes:
        """The restored words of a token, joined by spaces."""
        token = token.lower().rstrip(ENDING)
        return self.restore(token) if DISGUISED.search(token) else token.strip(PUNCTUATION)

    def join(self, tokens: list[bytes]) -> bytes:
        """The words that a run of tokens spells across its spaces, joined by spaces."""
        found = []
        for run in self.restorer.joinable([token.rstrip(ENDING) or token for token in tokens]):
            apart = {word for token in run for word in self.read(token).split()}
            found += [word for word in self.restore(b" ".join(run)).split() if word not in apart]
        return b" ".join(found)

    def words(self, texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
        """Distinct restored words (as texts), and pairs of such a word and the text it stands in."""
        words = find_words(texts)
        raw = texts.data.tobytes().lower()
        _, first, same = np.unique(byte_hash(texts)(words.start, words.end), return_index=True, return_inverse=True)
        start, end = words.start[first], words.end[first]
        read = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
        signed = np.flatnonzero(~plain(np.frombuffer(raw, np.uint8), start, end)).tolist()
        for i in signed:
            read[i] = self.read(read[i])
        owner = words.text
        # Short tokens with a rare one among them, and the token on each side, may be pieces of words.
        short = words.end - words.start <= PIECE
        rare = np.zeros(len(read), bool)
        for i in np.flatnonzero(end - start <= PIECE).tolist():
            rare[i] = self.usual.get(read[i], np.inf) > RARE and read[i] != b""
        rare = rare[same]
        edge = np.flatnonzero(np.diff(np.concatenate(([0], np.where(short, owner + 1, 0), [0]))))
        rares = np.concatenate(([0], np.cumsum(rare)))
        a, b = edge[:-1], edge[1:]
        pieces = short[a] & (rares[b] > rares[a])
        a, b = a[pieces], b[pieces]
        a, b = np.maximum(a - 1, words.offsets[owner[a]]), np.minimum(b + 1, words.offsets[owner[a] + 1])
        # Most runs hold no two words that could be one.
        lower = Texts(0, np.frombuffer(raw, np.uint8), texts.offsets)
        joins = np.concatenate(([0], np.cumsum(self.restorer.may_join(lower, words.start, bare_ends(lower.data, words.start, words.end)))))
        near = joins[b - 1] > joins[a]
        a, b = a[near], b[near]
        runs = []
        for at, lo, hi in zip(a.tolist(), words.start[a].tolist(), words.end[b - 1].tolist()):
            word = self.join(raw[lo:hi].split())
            if word:
                runs.append((at, word))
        same = np.concatenate((same, len(read) + np.arange(len(runs)))).astype(np.int64)
        owner = np.concatenate((owner, owner[[a for a, _ in runs]] if runs else owner[:0]))
        read += [word for _, word in runs]
        # A restored token of several words stands for each of them.
        count, flat, done = np.ones(len(read), np.int64), [], 0
        for i in (*signed, *range(len(read) - len(runs), len(read))):
            if b" " in read[i]:
                parts = read[i].split()
                flat += read[done:i] + parts
                count[i], done = len(parts), i + 1
        flat += read[done:]
        begin = np.cumsum(count) - count
        step = np.arange(count[same].sum()) - np.repeat(np.cumsum(count[same]) - count[same], count[same])
        which = np.repeat(begin[same], count[same]) + step
        offsets = np.concatenate(([0], np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat))))).astype(np.int64)
        return Texts(0, np.frombuffer(b"".join(flat), np.uint8), offsets), which, np.repeat(owner, count[same])


def usual_words(docs: DataFrame, text_col: str = "text") -> dict[bytes, float]:
    """-log of the share of each of the most frequent words of all texts."""
    words = (docs.select(F.explode(F.split(F.lower(F.col(text_col).cast("string")), r"[^\p{L}']+")).alias("word"))
             .where("word != ''").groupBy("word").agg(F.count("*").alias("n")))
    rows = words.where("n > 2").orderBy(F.desc("n"), "word").limit(MAX_USUAL).collect()
    total = sum(row.n for row in rows)
    return {row.word.encode(): float(np.log(total / row.n)) for row in rows}


def features(words: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each word's beginnings and of the whole word, with the words that have them."""
    hashes, start, size = byte_hash(words), words.offsets[:-1], np.diff(words.offsets)
    for length in PREFIXES:
        own = np.flatnonzero(size > length)
        yield hashes(start[own], start[own] + length), own
    own = np.flatnonzero(size > 0)
    yield hashes(start[own], start[own] + size[own]) ^ np.uint64(1), own


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray   # character model
    usual: dict[bytes, float]  # costs of usual words
    marks: np.ndarray     # sorted feature hashes
    weights: np.ndarray   # their log-odds
    logistic: np.ndarray
    informed: bool = False  # whether labels showed what sets toxic texts apart

    def evidence(self, texts: Texts, reader: WordReader) -> np.ndarray:
        """Strongest weight, summed weights and length of each text."""
        words, which, owner = reader.words(texts)
        weight = np.zeros(len(words))
        for keys, own in features(words) if len(self.marks) else ():
            at = np.minimum(np.searchsorted(self.marks, keys), len(self.marks) - 1)
            hit = self.marks[at] == keys
            np.maximum.at(weight, own[hit], self.weights[at[hit]])
        marked = np.flatnonzero(weight[which] > 0)
        top = np.zeros(len(texts))
        np.maximum.at(top, owner[marked], weight[which[marked]])
        total = np.bincount(owner[marked], weights=weight[which[marked]], minlength=len(texts))
        return np.column_stack((top, np.log1p(total), np.log1p(np.bincount(owner, minlength=len(texts)))))


def count_features(sample: DataFrame, letters: np.ndarray, usual: dict[bytes, float]) -> DataFrame:
    """In how many toxic and other texts each feature occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(letters, usual)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for texts in text_slices(batch.column(0)):
                words, which, owner = reader.words(texts)
                pairs = np.unique(which.astype(np.int64) * len(texts) + owner)
                which, owner = pairs // len(texts), pairs % len(texts)
                for keys, own in features(words):
                    # Features of word w of this length, spread over the texts that hold w, each text once.
                    key_of = np.zeros(len(words), np.int64)
                    seen, key_of[own] = np.unique(keys, return_inverse=True)
                    has = np.zeros(len(words), bool)
                    has[own] = True
                    use = has[which]
                    once = np.unique(key_of[which[use]] * len(texts) + owner[use])
                    key, text = once // len(texts), once % len(texts)
                    bad = np.bincount(key, weights=toxic[texts.first + text], minlength=len(seen)).astype(np.int64)
                    both = np.bincount(key, minlength=len(seen))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seen.view(np.int64)), pa.array(bad), pa.array(both - bad)], names=["mark", "toxic", "other"])

    return (sample.select("text", "label").mapInArrow(run, "mark bigint, toxic bigint, other bigint")
            .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from all labelled documents; the character model and the usual words come from all of ``docs``.

    One half of the labelled documents shows the marks, the other half how much
    to trust them.  Without labelled documents every text gets the score 0.5.
    """
    letters, usual = letter_model(docs, text_col), usual_words(docs, text_col)
    known = labelled_documents(docs, labels, label, id_col, text_col)
    learn = known.where("half = 0")
    sizes = {row.label: row.n for row in learn.groupBy("label").agg(F.count("*").alias("n")).collect()}
    odds = (F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("other") + 0.5) / (sizes.get(0, 0) + 1))
            - 1.5 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5)))
    # Marks grow with the vocabulary of toxic texts, not with their number.
    found = count_features(learn, letters, usual).where("toxic > 2").select("mark", odds.alias("weight")).where("weight > 0.5").collect()
    marks = np.array([row.mark for row in found], np.int64).view(np.uint64)
    order = np.argsort(marks)
    draft = ToxicityModel(letters, usual, marks[order], np.array([row.weight for row in found], float)[order], np.zeros(4))
    evidence = ("top", "total", "length")
    trust = store(scored(known.where("half = 1"), draft, "id", "text", evidence, keep=["label"]), "toxic_evidence")
    return ToxicityModel(letters, usual, draft.marks, draft.weights, fit_logistic(trust, evidence),
                         informed=len(draft.marks) > 0 and trust.select("label").distinct().count() == 2)


def scored(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str, columns: tuple[str, ...],
           keep: list[str] | None = None) -> DataFrame:
    readers: list[WordReader] = []

    def scan(texts: Texts) -> dict[str, np.ndarray]:
        if not readers:
            readers.append(WordReader(model.letters, model.usual))
        rows = model.evidence(texts, readers[0])
        return {"score": probability(rows, model.logistic)} if columns == ("score",) else dict(zip(columns, rows.T))

    return scan_texts(docs, keep or [id_col], text_col, {c: "double" for c in columns}, scan)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is more likely toxic) of every row; null texts count as empty."""
    return scored(docs, model, id_col, text_col, ("score",))


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose score is below ``limit``, with their own columns.

    All rows stay if the labels could not show what sets toxic texts apart.
    """
    if not model.informed:
        return docs
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return scored(rows, model, "row", "text", ("score",)).where(F.col("score") < limit).select("row.*")
