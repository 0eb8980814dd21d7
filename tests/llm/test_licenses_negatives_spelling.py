"""License scan, hard negatives and spelling variants against brute-force versions."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from procura.llm import licenses, negatives, spelling

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
       "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
       "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software")


def licenses_by_hand(text, threshold=0.8):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    at, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        phrase = phrase.split()
        here = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        at += here
        labels |= {label} if here else set()
    share, more = 0.0, set()
    for block in re.split(licenses.BLOCK_END, lower):
        own = set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", block))
        for label, notice in licenses.NOTICES.items():
            notice = set(notice.split())
            if len(notice & own) >= math.ceil(threshold * len(notice) - 1e-9):
                more.add(label)
                share = max(share, len(notice & own) / len(notice))
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | more)), 1.0 if at else share)


def test_licenses_equal_brute_force(docs):
    r = random.Random(4)
    texts = [
        None, "", "Under the MIT License", "under THE mit license under the MIT license.", "CC-BY-NC 4.0", "cc\nby\nnc",
        "Apache License, Version 2.0", "the mit", MIT, "x" * 120 + "\n" + MIT, MIT.replace("free of charge", ""), MIT.upper(),
        "This work is licensed under the GNU General Public License, version 3.", "Ünder the mit license é",
        "public general\n\nlicense gnu the under licensed", "word " * 30_000 + "\nReleased under the MIT License.",
    ]
    vocabulary = sorted({w for notice in licenses.NOTICES.values() for w in notice.split()}) + ["word", "Other", "\n", "\n\n"]
    for _ in range(150):  # pieces of notices among other words
        notice = r.choice(list(licenses.NOTICES.values())).split()
        words = [w for w in notice if r.random() < 0.85] + r.choices(vocabulary, k=r.randint(0, 20))
        if r.random() < 0.5:
            r.shuffle(words)
        texts.append(" ".join(words))
    got = {row.doc_id: tuple(row)[1:] for row in licenses.license_notices(docs(texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == licenses_by_hand(text), (i, text and text[:200])
    assert sum(bool(row[5]) for row in got.values()) > 60


def test_each_notice_has_one_label(docs):
    found = licenses.license_notices(docs(list(licenses.NOTICES.values()))).collect()
    assert {row.doc_id: row.labels for row in found} == dict(enumerate(licenses.NOTICES))


def test_licenses_of_odd_tables(docs):
    assert licenses.license_notices(docs([])).count() == 0
    rows = licenses.license_notices(docs(["under the mit license", "none", "none"], ids=[None, None, 3])).collect()
    assert sorted((row.doc_id is None, row.labels) for row in rows) == [(False, ""), (True, ""), (True, "mit")]


def negatives_by_hand(rows, positives=5, count=10):
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
              if i is not None and label is not None and vector is not None
              and all(x is not None and math.isfinite(x) for x in vector)]
    out = set()
    for own, label, vector in usable:
        if own % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, l) for i, l, other in usable if i != own)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, l in scored if l != label and 30 * -score <= 100 * -s <= 90 * -score][:count]
            out |= {(own, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [8192, 37])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROWS", block)
    monkeypatch.setattr(negatives, "TILE", 9)
    r = random.Random(6)
    centres = [[r.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, r.choice([0, 0, 0, 1, 2, 3]), [c + r.gauss(0, 0.2) for c in r.choice(centres)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[i][2]) for i in range(40)]  # ties
    rows += [(400, None, rows[0][2]), (410, 1, None), (420, 1, [None] * 20), (430, 1, [math.inf] * 20), (440, 2, [math.nan] * 20),
             (450, 1, []), (460, 1, [0.5]), (None, 1, rows[0][2]), (470, 9, rows[1][2])]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows],
                                  "vec_id bigint, label int, embedding array<double>, id string, parts int")
    table = table.unionByName(table.where("vec_id < 20"))  # repeated rows
    got = negatives.hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(row) for row in got} == negatives_by_hand(rows) and len(got) == len(set(got)) > 500


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def variants_by_hand(texts):
    lower = ("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts)
    count = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    form, out = {}, {}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    for word, n in count.items():
        best = min(near[word], key=lambda v: (-count[v], v), default=None)
        form[word] = best if best and count[best] >= 2 * n else None
    for word, n in count.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), count.get(form[word]))
    return out


@pytest.mark.parametrize("limit", [20_000, 15])
def test_spelling_variants_equal_brute_force(docs, monkeypatch, limit):
    monkeypatch.setattr(spelling, "PART_WORDS", limit)
    r = random.Random(7)
    words = ["".join(r.choices("abé", k=r.randint(4, 9))) for _ in range(250)] + ["a" * n for n in range(4, 15)]
    words += ["Garden", "gardens", "gardn", "ärden", "straße", "aaaab", "b" * 5000, "b" * 5001, "b" * 2500 + "c" + "b" * 2500]
    texts = [" ".join(r.choices(words, [1 / (1 + i % 17) ** 2 for i in range(len(words))], k=40)) for _ in range(200)] + [None, "", "1 2", "b" * 5000 + " " + "b" * 5001] * 3
    texts += ["garden-garden;GARDEN " * 9, " ".join(words[-3:])] * 3
    got = {row.word: tuple(row)[1:] for row in spelling.spelling_variants(docs(texts)).collect()}
    assert got == variants_by_hand(texts) and sum(row[0] is not None for row in got.values()) > 20


def test_spelling_variants_of_an_empty_table(docs):
    assert spelling.spelling_variants(docs([])).count() == 0
