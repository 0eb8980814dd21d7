"""Learned corpus operators on held-out and made-up documents."""

import random
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from helpers import data_dir
from procura.llm import deobfuscation, jobs, line_quality, main_text, toxicity
from procura.llm.textscan import find_words, text_slices


def ranking(labels, scores):
    """Probability that a document of label 1 scores above one of label 0."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return (np.sum(good[:, None] > bad) + 0.5 * np.sum(good[:, None] == bad)) / (len(good) * len(bad))


@pytest.mark.parametrize("job, label, least", [
    (jobs.toxicity_scores, "toxic", 0.9), (jobs.line_quality_scores, "quality", 0.98)])
def test_held_out_documents_are_ranked(spark, job, label, least):
    folder = data_dir("sf0.1")
    found = job(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out")
    rows = found.select(F.col(label).alias("label"), "score", "predicted").toPandas()
    assert ranking(rows.label.to_numpy(), rows.score.to_numpy()) > least
    assert (rows.label == rows.predicted).mean() > 0.95


def test_disguised_words_are_restored_and_scored(spark, docs):
    # Made-up insults stand in for toxic words; plain words for the rest.
    r = random.Random(1)
    plain = ["garden", "window", "letter", "morning", "table", "river", "yellow", "little", "summer", "paper"]
    texts = [" ".join(r.choice(plain) for _ in range(30)) + (" you grobnik" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs(texts), labels)
    tests = ["a gr0bnik indeed", "you g r o b n i k", "GROBNIIIIK", "g.r.o.b.n.i.k", "little river", "", None, "9" * 5000]
    score = {row.doc_id: row.score for row in toxicity.toxicity_scores(docs(tests), model).collect()}
    assert all(score[i] > 0.5 for i in range(4)) and all(score[i] < 0.5 for i in range(4, 8))
    kept = toxicity.without_toxic(docs(tests), model)
    assert kept.columns == docs(tests).columns and sorted(row.doc_id for row in kept.collect()) == [4, 5, 6, 7]
    assert deobfuscation.Restorer(model.letters, {}).restore(b"w1nd0w") == b"window"


def test_words_with_spaces_inside_are_scored(spark, docs):
    # Made-up insults stand in for toxic words, in made-up sentences.
    r = random.Random(2)
    plain = "you are a i am an on of to it garden window letter morning table river yellow little summer paper".split()
    texts = [" ".join(r.choice(plain) for _ in range(30)) + (" grobnik zulp" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs(texts), labels)
    tests = ["you are a g r o b n i k", "I g r o b n i k", "you gro bnik", "a g robnik", "you z u l p.", "a gr0 bn1k", "a zu lp",
             "I am on it", "a little river of paper", "x " * 5000]
    score = {row.doc_id: row.score for row in toxicity.toxicity_scores(docs(tests), model).collect()}
    assert [score[i] > 0.5 for i in range(len(tests))] == [True] * 7 + [False] * 3


def test_every_labelled_document_teaches_toxicity(spark, docs):
    # A made-up insult stands only in the forty documents that an ordering by hash puts last.
    last = {row.id for row in spark.range(10_100).orderBy(F.xxhash64("id").desc()).limit(40).collect()}
    table = docs(["a little river" + " you grobnik" * (i in last) for i in range(10_100)])
    labels = spark.createDataFrame([(i, int(i in last)) for i in range(10_100)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    assert model.informed
    assert [row.score > 0.5 for row in toxicity.toxicity_scores(docs(["you grobnik", "a river"]), model).sort("doc_id").collect()] == [True, False]


def test_usual_words_come_from_all_texts(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs(["some words", "other words", *["a yellow garden"] * 5]), labels)
    assert set(model.usual) == {b"a", b"yellow", b"garden"}


def disguise_model():
    """A character model of a few words, and what two of them cost as usual words."""
    words = b"grob zulp asset the letter big robe " * 50
    codes, counts = deobfuscation.CODES[list(words)], np.full((deobfuscation.SIZE,) * 3, 0.01)
    np.add.at(counts, (codes[:-2], codes[1:-1], codes[2:]), 1)
    return deobfuscation.Restorer(-np.log(counts / counts.sum(axis=2, keepdims=True)), {b"grob": 3.0, b"the": 2.0})


@pytest.mark.parametrize("text, word", [
    ("gr08", "grob"), ("g r 0 8", "grob"), ("gro b", "grob"), ("zulp", "zulp"), ("the gr.o.b", "the grob"), ("z u 1 p", "zulp"),
    ("the big", "the big"), ("grrrrob", "grob")])
def test_disguises_of_every_kind_are_read_in_one_lattice(text, word):
    assert disguise_model().restore(text.encode()).decode() == word


def test_restored_text_is_the_cheapest_of_all_readings():
    restorer, r = disguise_model(), random.Random(3)

    def cost_of(path):
        """The least cost of one choice of readings: each word spelled by letters, or as a usual word."""
        total, text = sum(extra for _, _, extra in path), [(w, c) for w, c, _ in path if c >= 0]
        codes, word, spelled = [0, 0], b"", 0.0
        for written, code in [*text, (32, 0)]:
            if code:
                word, spelled = word + bytes([written]), spelled + restorer.costs[codes[-2]][codes[-1]][code]
            elif word:
                total += min(spelled + restorer.costs[codes[-2]][codes[-1]][0], restorer.usual.get(word, np.inf))
                word, spelled = b"", 0.0
            if code or codes[-1]:
                codes.append(code)
        return total, b" ".join(bytes(w for w, _ in text).split())

    for _ in range(60):
        text = "".join(r.choice("grobthe 018.*") for _ in range(r.randint(1, 6))).encode()
        least = min(cost_of(path) for path in product(*deobfuscation.lattice(text)))
        found = restorer.restore(text)
        assert np.isclose(least[0], min(c for c, words in map(cost_of, product(*deobfuscation.lattice(text)))
                                        if words == b" ".join(found.split())))


def test_models_without_labels_still_score(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    table = docs(["some words", None])
    assert [r.score for r in toxicity.toxicity_scores(table, toxicity.fit_toxicity(table, none)).collect()] == [0.5, 0.5]
    assert line_quality.line_quality(table, line_quality.fit_line_quality(table, none)).count() == 2


@pytest.mark.parametrize("labels", [[], [(0, None), (1, None)], [(77, 1), (78, 0)], [(i, 1) for i in range(20)]])
def test_documents_stay_where_labels_teach_nothing(spark, docs, labels):
    table = docs([f"some words {i}" for i in range(20)])
    model = toxicity.fit_toxicity(table, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert toxicity.without_toxic(table, model).count() == 20


def test_chain_marginals_equal_enumeration():
    r = np.random.default_rng(0)
    chain = line_quality.Chain(np.zeros(1), r.normal(size=(2, 2)), np.zeros(0), np.ones(0))
    odds, offsets = r.normal(size=9), np.array([0, 4, 4, 5, 9])
    forward, backward = chain.messages(odds, offsets)
    for a, b in zip(offsets, offsets[1:]):
        n, total, ones = b - a, 0.0, np.zeros(b - a)
        for code in range(2**n if n else 0):
            y = np.array([code >> k & 1 for k in range(n)])
            weight = np.exp(odds[a:b] @ y + sum(chain.pairs[i, j] for i, j in zip(y, y[1:])))
            total, ones = total + weight, ones + weight * y
        assert np.allclose(1 / (1 + np.exp(-(forward + backward)[a:b])), ones / (total or 1))


def test_main_text_of_made_up_pages():
    page = """<html><head><title>t</title></head><body class="has-sidebar"><header><a href=/>Home</a> Site</header>
      <div class="cookie-notice">We use cookies.</div><div id="content"><h1>Big &amp; news</h1><p>First <b>par</b>agraph with
      <a href="x>y">a link</a> and more words.<p>Short.<script>var p = "<p>no</p>"</script></div><form>Find <label>it</label></form>
      <div class="comments"><p>Great article, I read it with much pleasure.</p></div><aside>Side</aside>
      <ul><li><a>One</a><li><a>Two</a></ul><footer>2020</footer></body></html>"""
    assert main_text.main_text(page) == "Big & news First paragraph with a link and more words. Short."
    for odd in ("", "<", "<p", "<!--", "<script>x", "<nav>menu"):
        assert main_text.main_text(odd) in ("", "<")
    assert main_text.main_text("a < b") == "a < b"
    assert main_text.main_text('<"' * 50_000).startswith('<"')


@pytest.mark.parametrize("element", ["article", "div"])
@pytest.mark.parametrize("words", [12, 60, 300])
def test_links_beside_paragraphs_leave_them_in_the_article(element, words):
    text = " ".join(["word"] * words)
    menu = "<ul><li><a href=/1>Next article</a></li><li><a href=/2>Home</a></li></ul>"
    page = f"<body>{menu}<{element}><h1>Big news</h1><p>First {text}</p><h2><a href=#a>Linked heading</a></h2><p>Last {text}</p></{element}>{menu}</body>"
    found = main_text.main_text(page)
    assert found.startswith("Big news") and f"First {text}" in found and f"Last {text}" in found
    assert "Next article" not in found and "Home" not in found


STORY = "<h1>Title here</h1><p>" + "word " * 60 + "</p><p>The end.</p>"
TEXT = "Title here " + "word " * 60 + "The end."


@pytest.mark.parametrize("layout, before", [
    ('<div class="content-sidebar-wrap"><article>{}</article></div>', ""),
    ('<div class="page no-sidebar"><article>{}</article></div>', ""),
    ('<form id="aspnetForm"><article>{}</article></form>', ""),
    ('<form id="aspnetForm"><div>{}</div></form>', ""),
    ('<article class="post comments-open">{}</article>', ""),
    ('<section class="legal-news">{}</section>', ""),
    ('<article><header class="entry-header"><h2>Head</h2></header>{}</article>', "Head "),
    ("<article><p title='a > b'>Quoted</p>{}</article>", "Quoted "),
    ("<article><p><math><mi>y</mi></math></p>{}</article>", "y "),
    ('<div class="related"><article><p>A teaser.</p></article></div><article>{}</article>', ""),
    ('<main>{}<div class="comments"><article><p>So true!</p></article></div></main>', ""),
    ('<header class="top"><p>Our site</p></header><div class="entry">{}</div><div class="main-menu">All</div>', ""),
])
def test_articles_are_found_in_common_layouts(layout, before):
    # Made-up pages: the article between a menu and a footer.
    page = f'<body><nav><a href="/">Home</a></nav>{layout.format(STORY)}<footer>Imprint of the site</footer></body>'
    assert main_text.main_text(page) == before + TEXT


def test_link_density_decides_where_no_element_marks_the_article(monkeypatch):
    links = "".join(f"<p><a href={i}>More about topic {i}</a></p>" for i in range(5))
    page = f"<body><div>{STORY}</div><div>{links}</div></body>"
    assert main_text.main_text(page) == TEXT
    monkeypatch.setattr(main_text, "min", lambda *_: 0.0, raising=False)  # every density is 0
    assert "topic" in main_text.main_text(page)


@pytest.mark.parametrize("markup", ["<div>", "<div></b></i></x>", '<a href="x ', "<p title='>", "<head>"])
def test_broken_pages_take_linear_time(markup):
    start = time.process_time()
    main_text.main_text(markup * 100_000)
    assert time.process_time() - start < 20


def test_pages_of_an_empty_table(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert main_text.extract_main_text(none).count() == 0


def test_neighbours_never_drop_a_paragraph():
    beside = [(0, 0.0), (3, 1.0), (12, 1.0), (2, 0.0), (60, 0.0)]
    for place, least in ((main_text.INSIDE, 1), (main_text.UNKNOWN, 12)):
        for words in (1, 4, 12, 20, 60, 300):
            for before, after in product(beside, beside):
                assert words < least or main_text.decide(main_text.tree(), (words, 0.0, *before, *after, place))


def test_pages_keep_their_articles(spark):
    pages = jobs.table(spark, data_dir("odd"), "pages")
    rows = main_text.extract_main_text(pages).collect()
    assert len(rows) == pages.count() and all(r.text is not None for r in rows)


def test_pipeline_stages(spark):
    folder = data_dir("odd")
    docs = jobs.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns, name
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert {r.shard for r in result.select("shard").distinct().collect()} == set(range(8))


def test_every_word_is_read_as_it_is_alone():
    """Words of letters alone skip the reader; the result must be what it gives for each word."""
    usual = {word: 2.0 for word in (b"garden", b"river", b"stone", b"yes")}
    reader = toxicity.WordReader(np.full((28, 28, 28), 3.0), usual)
    texts = ["Garden riiiver st0ne. yes", "", "ÉTÉ (river) garden... yesss --", "aaa aa a"]  # made up for the test
    (found,) = text_slices(pa.array([text.encode() for text in texts]))
    words, which, owner = reader.words(found)
    data, at = words.data.tobytes(), words.offsets
    alone = sorted((i, word) for i, text in enumerate(texts) for token in text.encode().split()
                   for word in reader.read(token).split() or [b""])
    joined = sorted((int(t), data[at[w] : at[w + 1]]) for w, t in zip(which, owner))
    assert [pair for pair in alone if pair not in joined] == []
    assert {word for _, word in joined} >= {b"garden", b"river", b"stone", b"yes"}


def test_no_words_that_join_are_passed_over():
    r = random.Random(5)
    letters = np.random.default_rng(5).uniform(1, 6, (28, 28, 28))
    restorer = deobfuscation.Restorer(letters, {b"garden": 2.0, b"river": 3.0, b"a": 1.0, b"is": 1.5, b"stone": 9.0})
    pieces = ["gar", "den", "ri", "ver", "a", "is", "s", "to", "ne", "st0", "rr", "aaa", "on", "the", "ét", "(b", "...", "ab,", "x!"]
    seen = set()
    for _ in range(3000):
        text = " ".join(r.choices(pieces, k=r.randint(2, 4))).encode()
        texts = next(text_slices(pa.array([text])))
        words = find_words(texts)
        ends = toxicity.bare_ends(texts.data, words.start, words.end)
        bare = [token.rstrip(toxicity.ENDING) or token for token in text.split()]
        assert [text[a:b] for a, b in zip(words.start, ends)] == bare
        may = restorer.may_join(texts, words.start, ends).any()
        joins = any(True for _ in restorer.joinable(bare))
        assert may or not joins
        seen.add((bool(may), joins))
    assert {(True, True), (False, False)} <= seen
