"""Corpus operators against brute-force versions, on small texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from procura.llm import decontamination, mixture, repeats, repetition, sharding, simhash, token_counts, toxicity
from procura.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts(seed=3, n=60):
    """Invented texts: random words, copies, near copies, shared passages and odd rows."""
    r = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    passage = [r.choice(words) for _ in range(70)]
    texts = []
    for i in range(n):
        own = [r.choice(words) for _ in range(r.randint(0, 160))]
        if i % 4 == 0:
            own[10:10] = passage[i % 8 :]
        text = "".join(w + r.choice([" ", " ", "  ", "\n", "\t"]) for w in own)
        texts.append(text)
    return texts + [texts[0], texts[5] + "one more", texts[5], None, "", " \n ", "a", "a b", "x " * 300, "x " * 300,
                    "   ", "long" * 20_000]


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repetition_measures(docs):
    texts = made_up_texts() + ["same line\nsame line\n\nother\nsame line", "# $x | <y>"]
    got = rows_by_id(repetition.repetition_quality(docs(texts)))
    for i, text in enumerate(texts):
        words, windows = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k : k + 3])].append(k)
        repeat = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeat)), i
        assert row.base_failed == (len(words) < 50 or 2 * len(repeat) > len(words))


def test_repeated_passages(docs):
    texts = made_up_texts()
    got = rows_by_id(repeats.remove_repeats(docs(texts)))
    first, removed = {}, 0
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone[k : k + 50] = [True] * 50
        removed += sum(gone)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), sum(gone), kept), i
    assert removed > 500


def test_repeated_passages_with_shared_and_missing_ids(docs):
    text = " ".join(f"w{i}" for i in range(80))
    got = repeats.remove_repeats(docs([text, text, text, text], ids=[1, 1, None, 2])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in got) == [
        (False, 1, 0), (False, 1, 0), (False, 2, 80), (True, 0, 0)]


def simhash_by_hand(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    texts = made_up_texts()
    got = rows_by_id(simhash.near_duplicates(docs(texts)))
    prints = [simhash_by_hand(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert {i: (r.fingerprint % 2**64, r.component_id) for i, r in got.items()} == {
        i: (prints[i], group[i]) for i in range(len(texts))}
    kept = simhash.first_of_groups(docs(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs(texts).columns


def test_texts_with_shared_or_missing_ids_are_told_apart(spark, docs):
    r = random.Random(8)
    texts = [" ".join(f"w{r.randint(0, 999)}" for _ in range(60)) for _ in range(6)]
    table = docs([*texts, texts[0], texts[3]], ids=[None, None, None, 1, 1, 2, None, 7])
    assert sorted(row.text for row in simhash.first_of_groups(table).collect()) == sorted(texts)
    benchmark = spark.createDataFrame([(0, texts[1]), (1, texts[4])], "item_id bigint, text string")
    clean = decontamination.without_contaminated(table, benchmark)
    assert sorted(row.text for row in clean.collect()) == sorted([texts[i] for i in (0, 0, 2, 3, 3, 5)])


def test_near_fingerprints_are_all_linked(spark):
    r = random.Random(1)
    prints = [r.getrandbits(64) for _ in range(300)]
    for _ in range(600):  # chains of neighbours one to three bits apart
        value = r.choice(prints)
        for b in r.sample(range(64), r.randint(1, 3)):
            value ^= 1 << b
        prints.append(value)
    prints = np.array(sorted(set(prints)), np.uint64)
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    for _ in range(len(prints)):
        new = np.where(near, label[None, :], len(prints)).min(axis=1)
        if (new == label).all():
            break
        label = new
    distinct = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(simhash.near_links(distinct, 2)).collect()}
    groups, want = defaultdict(set), defaultdict(set)
    for p, own in zip(prints.view(np.int64).tolist(), label.tolist()):
        groups[found.get(p, p)].add(p)
        want[own].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_benchmark_items_are_found_inside_long_documents(spark, docs):
    r = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(r.choice(words) for _ in range(n)) for n in (5, 12, 30, 55)] + [None, "", "two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    filler = [" ".join(r.choice(words) for _ in range(n)) for n in (0, 40, 5000, 300)]
    texts = [filler[i] + " " + items[i].upper().replace(" ", ", ") + ". " + filler[i] for i in range(4)]
    changed = items[3].split()
    changed[30] = "other"  # 5 of 51 shingles
    half = " ".join(items[3].split()[:30])
    texts += [" ".join(changed), half, *filler, None, "two words"]
    got = decontamination.contaminated(docs(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.containment * r.n_shingles) for r in got} == {
        (0, 0): 1, (1, 1): 8, (2, 2): 26, (3, 3): 51, (4, 3): 46}
    clean = decontamination.without_contaminated(docs(texts), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == list(range(5, len(texts)))


def test_shards_are_balanced_and_gapless(docs):
    texts = made_up_texts(n=400)[:-1] + ["copy"] * 50
    got = sharding.shard_documents(docs(texts), n_shards=5).collect()
    assert len(got) == len(texts)
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in got:
        raw = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    largest = max(row.size for row in got)
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    home = {r.doc_id: r.shard for r in got}
    assert home == {r.doc_id: r.shard for r in sharding.with_shards(docs(texts), n_shards=5).collect()}


def test_copies_stay_together_in_small_tables(docs):
    r = random.Random(9)
    texts = ["x" * r.randint(50, 90) + str(i) for i in range(100)] * 2
    home = defaultdict(set)
    for row in sharding.shard_documents(docs(texts)).collect():
        home[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in home.values())


def test_columns_with_names_that_operators_use_are_kept(spark, docs, tmp_path):
    names = ["label", "half", "_key", "key", "row", "file", "at", "_file", "_row", "_before", "doc", "hash", "words"]
    table = docs(["a b c d e f", "a b c d e f", "one two three four five"]).selectExpr(
        "*", *(f"'{name}' AS {name}" for name in names))
    benchmark = spark.createDataFrame([(0, "one two three four five")], "item_id bigint, text string")
    table.write.parquet(str(tmp_path / "stored"))
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, toxic int")
    kept = {simhash.first_of_groups(table): [0, 2], decontamination.without_contaminated(table, benchmark): [0, 1],
            sharding.shards_in_stored_order(spark.read.parquet(str(tmp_path / "stored"))).drop("shard", "slot"): [0, 1, 2],
            toxicity.without_toxic(table, toxicity.fit_toxicity(table, labels)): [0, 1, 2]}
    for found, ids in kept.items():
        rows = found.select(*table.columns).collect()
        assert sorted(row.doc_id for row in rows) == ids and all(row[name] == name for row in rows for name in names)


def test_short_benchmark_items_are_found_as_a_whole(spark, docs):
    items = ["Who wrote Hamlet?", "four words stand here", "too short", "", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts = ["so who wrote hamlet then", "who wrote a hamlet", "here four words stand, here", "too short", None]
    found = decontamination.contaminated(docs(texts), benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.n_shingles) for row in found) == [(0, 0, 1), (2, 1, 1)]
    assert decontamination.contaminated(docs([]), benchmark).count() == 0
    assert decontamination.contaminated(docs(texts), benchmark.limit(0)).count() == 0


def test_shards_follow_the_stored_order(spark, docs, tmp_path):
    r = random.Random(6)
    texts = ["é" * r.randint(0, 90) for _ in range(500)] + [None]
    docs(texts).repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.option(
        "maxRecordsPerFile", 40).parquet(str(tmp_path / "stored"))
    rows = sharding.shards_in_stored_order(spark.read.parquet(str(tmp_path / "stored")), n_shards=5).collect()
    rows.sort(key=lambda row: (row.shard, row.slot))
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    sizes = defaultdict(list)
    for row in rows:
        assert row.slot == len(sizes[row.shard])
        sizes[row.shard].append(len((row.text or "").encode()) + 1)
    totals = [sum(s) for s in sizes.values()]
    assert len(totals) == 5 and max(totals) - min(totals) <= 2 * 181


def test_mixture_reaches_its_targets(docs):
    r = random.Random(2)
    sources = [r.choice(["b", "a", "c", "d", None]) for _ in range(600)]
    texts = ["w " * r.randint(0, 60) for _ in sources]
    got = rows_by_id(mixture.mix_sources(docs(texts, sources=sources)))
    size = defaultdict(int)
    for text, source in zip(texts, sources):
        size[source] += len(WORD.findall(text))
    order = ["a", "b", "c", "d", None]
    weight = dict(zip(order, (5, 2, 1, 5, 2)))
    target, left, open_sources = {}, 1.5 * sum(size.values()), set(order)
    while open_sources:  # full sources drop out, the rest shares what is left
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > 2 * size[s]}
        for s in full or open_sources:
            target[s] = 2 * size[s] if full else weight[s] * unit
            left -= target[s]
        open_sources -= full or open_sources
    for s in order:
        own = [got[i] for i, x in enumerate(sources) if x == s]
        assert all(abs(row.target - target[s]) < 1e-6 and row.source_size == size[s] for row in own)
        assert abs(sum(row.taken for row in own) - target[s]) <= 60
        assert all(row.taken in (0, row.size, 2 * row.size) for row in own)
        assert all(0 <= p <= 1 for row in own for p in row.positions)
    mixed = mixture.mixed_documents(docs(texts, sources=sources))
    assert mixed.columns == docs(texts).columns
    assert mixed.count() == sum(len(row.positions) for row in got.values())


def test_curriculum_positions_invert_the_demand(spark):
    part = spark.range(0, 101).select((F.col("id") / 100).alias("u"))
    for start, end in ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5), (0.0, 2.0)):
        t = mixture.position(F.col("u"), F.lit(1.0), F.lit(start), F.lit(end))
        for row in part.select("u", t.alias("t")).collect():
            assert abs((start * row.t + (end - start) * row.t**2 / 2) / ((start + end) / 2) - row.u) < 1e-9


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    r = random.Random(4)
    alphabet = "  \n\t'''srtvmdle aAbc12½².,!=-—é  字漢́😀"
    texts = made_up_texts() + ["".join(r.choice(alphabet) for _ in range(r.randint(0, 80))) for _ in range(500)]
    texts += ["a<|endoftext|> b", "<|endoftext|>", "<|endoftext", "it's 're'rex 'll", "=" * 150, " " * 90 + "x"]
    got = rows_by_id(token_counts.token_counts(docs(texts), path))
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [got[i].n_tokens for i in range(len(texts))] == want
    assert all(got[i].n_bytes == len((t or "").encode()) for i, t in enumerate(texts))


@pytest.mark.parametrize("operator", [
    repetition.repetition_quality, repeats.remove_repeats, simhash.near_duplicates, simhash.first_of_groups,
    sharding.shard_documents, sharding.with_shards, mixture.mix_sources, mixture.mixed_documents])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs([])).count() == 0


def test_repeated_rows_keep_their_number(docs):
    table = docs(["a b c", "a b c", None, None], ids=[1, 1, None, None])
    for operator in (repetition.repetition_quality, repeats.remove_repeats, simhash.near_duplicates,
                     sharding.shard_documents, sharding.with_shards, mixture.mix_sources):
        assert operator(table).count() == 4, operator
    assert hashlib.sha256(b"").hexdigest() == repeats.remove_repeats(table).where("doc_id is null").select(
        F.sha2("kept_text", 256)).first()[0]
