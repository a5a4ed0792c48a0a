"""Operators that judge or rewrite single texts: pages, languages, quality, conversations."""

from __future__ import annotations

import corpus_pipeline
import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstat.llm import chat_examples, html_text, language_id, passage_quality, queries

ARTICLE = "<h1>Title</h1><p>A first paragraph that is long enough to count as text.<p>Ok.</p><p>Tom &amp; Ann\n  said &lt;hi&gt;<br>twice.</p>"
TEXT = "Title\nA first paragraph that is long enough to count as text.\nOk.\nTom & Ann said <hi> twice."


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>x</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><article>{ARTICLE}</article><footer>f</footer>",
        f"<body><div class='ad'>Buy</div><main>{ARTICLE}</main><aside>More</aside><div id='comments'><p>First comment, long enough to be text.</p></div>",
        f"<script>var t='</p>';</script><div class='cookie-notice'>We use</div><article>{ARTICLE}<form>Name <input></form></article>",
        f"<header>Site</header><article><header><h1>Title</h1></header>{ARTICLE.removeprefix('<h1>Title</h1>')}</article>",
    ],
)
def test_main_text_leaves_out_everything_around_the_article(html):
    assert html_text.main_text(html) == TEXT


def test_main_text_of_odd_pages():
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>only a menu</nav>") == ""
    assert html_text.main_text("no markup at all") == "no markup at all"
    assert html_text.main_text("<p>cut <b>off") == "cut off"
    long = "word " * 200_000
    assert html_text.main_text(f"<article><p>{long}</article>") == long.strip()


@pytest.mark.parametrize("name", ["site sidebar-right", "header-fixed", "nav-open", "ad-free", "comments-open"])
def test_a_layout_name_on_a_wrapper_keeps_the_article(name):
    around = "<div class='sidebar'><article>A teaser of some other article.</article></div><div id='comments'><article><p>%s</article></div>"
    around %= "A long comment. " * 40
    assert html_text.main_text(f"<body><div class='{name}'><article>{ARTICLE}</article>{around}</div>") == TEXT
    assert html_text.main_text(f"<body class='{name}'><main>{ARTICLE}</main>{around}") == TEXT
    if name != "comments-open":
        assert html_text.main_text(f"<body><div class='{name}'>{ARTICLE}</div>") == TEXT


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", "<div class='entry-content'>%s</div>", "<body>%s</body>"])
def test_short_blocks_of_an_article_stay(around):
    long = "A long paragraph. " * 35
    cells = [f"<tr><th>name{i}<td>val{i}a<td>val{i}b" for i in range(6)]
    page = f"<p>{long}</p>" * 5 + f"<table>{''.join(cells)}</table>"
    page += f"<div>{long}</div>" + "".join(f"<div>short{i}</div>" for i in range(6)) + f"<div>{long}</div>"
    words = html_text.main_text("<nav>Menu</nav>" + around % page).split()
    assert [w for w in words if w[-1] in "ab012345"] == [w for i in range(6) for w in (f"name{i}", f"val{i}a", f"val{i}b")] + [f"short{i}" for i in range(6)]
    table_last = html_text.main_text(around % (f"<p>{long}</p>" * 5 + f"<table>{''.join(cells)}</table>"))
    assert table_last.endswith("name5\nval5a\nval5b") and table_last.count("val") == 12


COMMENTS = "<div id='comments'><p>" + "A reader wrote this. " * 40 + "</div>"


@pytest.mark.parametrize(
    "page",
    [
        "<body><form action='/' id='aspnetForm'><nav>Menu</nav><h1>T</h1><p>%s</p></form></body>",
        "<body><form><div><article><h1>T</h1><p>%s</p></article></div></form></body>",
        "<body><nav><a href='/'>Home</a> <a href='/x'>News</a><h1>T</h1><p>%s</p></body>",
        "<nav><ul><li><a href='/'>Home</a></ul><article><h1>T</h1><p>%s</p></article>",
        "<body><main><div class='widget-container'><h1>T</h1><p>%s</p></div></main></body>",
        "<body><article><div class='social-wrap'><h1 class='header'>T</h1><p class='share-price'>%s</p></div></article></body>",
    ],
)
def test_articles_in_odd_layouts_stay(page):
    text = "A sentence of the article. " * 20
    for end in ("</form></body>", "</body>", "</article>"):
        if page.endswith(end):
            page = page.removesuffix(end) + COMMENTS + end
            break
    assert html_text.main_text(page % text) == "T\n" + text.strip()


def test_named_sections_and_headings_of_an_article_stay():
    text = "A sentence of the article. " * 20
    parts = ["<section id='discussion'><h2 class='header'>D</h2><p>%s</section>", "<section class='related-work'><p>%s</section>", "<p class='share-price'>%s</p>"]
    gone = "<section class='comments'><p>%s</section><div class='share-buttons'>%s</div><p class='ad'>%s</p>".replace("%s", "Not the article. " * 9)
    page = "<article><h1>T</h1>" + "".join(part % text for part in parts) + gone + "</article>" + COMMENTS
    assert html_text.main_text(page) == "\n".join(["T", "D", *[text.strip()] * 3])
    form = "<article><h1>T</h1><p>%s</p><form><label>Name</label></form></article>" % text
    assert html_text.main_text(form) == "T\n" + text.strip() and html_text.main_text("<form>Name <input> Password</form>") == ""


def test_unclosed_tags_take_time_in_proportion():
    def seconds(n):
        page = "<article><b>" + "<div>x" + "<i>word </b>" * n
        start = time.process_time()
        assert html_text.main_text(page).endswith("word")
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 20 * max(seconds(10_000), 0.02)


def test_extract_pages_keeps_every_row_and_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>é a</p>", "x"), (1, "<p>é a</p>", "x"), (2, None, None)], "page_id long, html string, n string")
    rows = html_text.extract_pages(pages).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in rows) == [(1, "é a", 3), (1, "é a", 3), (2, "", 0)]
    assert html_text.extract_pages(pages.limit(0)).count() == 0


@pytest.fixture(scope="module")
def languages(spark):
    rows = [("en", "the cat and the other thing with that"), ("de", "der Hund und die Katze nicht über schön"), ("en", None), (None, "le chat")]
    return language_id.learn_profiles(spark.createDataFrame(rows * 3, "lang string, text string"))


def test_language_of_odd_texts(spark, languages):
    texts = [None, "", "12 -- !", "the thing with the cat", "DIE KATZE ÜBER DEM HUND", "the " * 300_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in language_id.identify_language(docs, languages).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[0].lang == "clash"


def test_short_texts_of_a_known_language_stay_in_the_corpus(spark):
    english = "the cat and the other thing with that " * 50
    unlike = "zzkq wwxj qqvz " * 20  # made up, in no language
    rows = [(1, english, "en"), (2, "Avec.", "en"), (3, "Bijou!", "en"), (4, unlike, None), (5, "12 -- !", "en"), (6, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2, 3]


def test_language_stage_hands_over_long_texts_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 40_000).alias("text"), F.lit("en").alias("lang"))
    sizes = lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches)
    spark.conf.unset(key)
    try:
        corpus_pipeline.keep_known_languages(spark, docs, "")
        found = [r.n for r in docs.mapInArrow(sizes, "n bigint").collect()]
        assert sum(found) > 20_000_000 and max(found) < 3_000_000
        spark.conf.set(key, "5m")
        corpus_pipeline.keep_known_languages(spark, docs, "")
        assert spark.conf.get(key) == "5m"
    finally:
        spark.conf.unset(key)


def test_nothing_to_learn_from_gives_no_language(spark, languages):
    empty = language_id.learn_profiles(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([("some text",)], "text string")
    assert language_id.identify_language(docs, empty).first().lang_pred == "und"


def test_profiles_are_plain_sums(languages):
    """A prototype is the sum of the n-gram vectors of its texts, counted one by one."""
    vectors = language_id.GramVectors(1024, 3, 7)
    text = "  the cat and the other thing with that  "
    total = sum(vectors.of(np.array([ord(a) << 42 | ord(b) << 21 | ord(c)], np.uint64))[0].astype(int) for a, b, c in zip(text, text[1:], text[2:]))
    expected = total / np.linalg.norm(total)
    assert np.allclose(languages.prototypes[languages.languages.index("en")], expected, atol=1e-5)


def test_held_out_languages_and_quality(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = queries.document_languages(spark, tables).where("held_out AND lang_pred <> 'und'")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = queries.document_quality(spark, tables)
    assert scored.count() == docs.count()
    right = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert all(share > 0.9 for _, share in right.collect())


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(1)
    x, starts, y = rng.random((7, passage_quality.FEATURES)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    model = passage_quality.fit_bags(np.split(x.astype(np.float32), [2, 3]), y, hidden=4, epochs=1)
    w = {k: np.array(v, np.float64) for k, v in model.weights.items()}
    loss = lambda: -np.mean(np.log(np.where(y == 1, (s := passage_quality._attend(w, passage_quality._encode(w, x), starts)["score"]), 1 - s)))
    for name, grad in passage_quality._gradients(w, x, starts, y).items():
        at = np.unravel_index(np.argmax(np.abs(grad)), np.shape(grad))
        kept = w[name][at]
        w[name][at] = kept + 1e-5
        up = loss()
        w[name][at] = kept - 1e-5
        assert (up - loss()) / 2e-5 == pytest.approx(np.asarray(grad)[at], rel=1e-3, abs=1e-7)
        w[name][at] = kept


def test_quality_tells_words_from_nonsense_of_the_same_shape():
    rng = random.Random(4)
    words = "the river ran under old stone bridges while people walked home from market with bread and apples".split()
    swapped = str.maketrans("abcdefghijklmnopqrstuvwxyz", "qwertyuiopasdfghjklzxcvbnm")
    good = [" ".join(rng.choices(words, k=150)) for _ in range(120)]
    texts = [t.translate(swapped) if i % 2 else t for i, t in enumerate(good)]
    bags = [np.concatenate(list(passage_quality.encode_passages(t))) for t in texts[:80]]
    model = passage_quality.fit_bags(bags, np.array([1.0, 0.0] * 40))
    scores = model.scores(texts[80:])
    assert scores[::2].min() > 0.8 and scores[1::2].max() < 0.2


def test_passages_are_cut_alike_in_texts_of_any_length():
    text = "".join(random.Random(2).choices("abc de, F1\n", k=5_000))
    few = np.concatenate(list(passage_quality.encode_passages(text)))
    many = np.concatenate(list(passage_quality.encode_passages(text * 200)))
    assert len(few) == 5 and np.array_equal(np.tile(few, (200, 1)), many)


def test_quality_of_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 500_000), (4, "A fine text.")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (4, 1), (4, 1), (9, 0)], "doc_id long, quality int")
    model = passage_quality.learn_quality(docs, labels)
    assert all(0 <= r.score <= 1 for r in passage_quality.score_quality(docs, model).collect())
    assert passage_quality.score_quality(docs.limit(0), model).count() == 0


# The chat turns below are made up for the tests.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "a < b | c <| d <\\| e </s>"),
    (1, 2, "assistant", "[INST] ok [/INST] <|end|>"),
    (1, 3, "assistant", ""),
    (1, 4, "user", "bye\\"),
    (2, 0, "user", None),
    (3, None, None, "<|start|>user<|text|>"),
    (3, 5, "assistant", "é" * 1000 + "<"),
    (3, 5, "assistant", "é" * 1000 + "<"),
]


def test_examples_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    examples = chat_examples.format_examples(turns)
    texts = [r.t for r in examples.orderBy("conv_id", "example").select(chat_examples.trainable_text(examples).alias("t")).collect()]
    assert texts == ["[INST] ok [/INST] <|end|>", "", "", "", "é" * 1000 + "<", "é" * 1000 + "<"]
    found = {r.conv_id: r for r in chat_examples.summarize_examples(examples).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, 3):
        rows = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        replies = "".join(text for role, text in rows if role == "assistant")
        assert found[conv].n_turns == len(rows)
        assert found[conv].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in rows))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(replies), digest(replies))


def test_each_reply_has_all_turns_before_it_as_context(spark):
    turns = spark.createDataFrame([(7, i, "user" if i % 2 == 0 else "assistant", f"t{i}") for i in range(6)], "conv_id long, turn int, role string, text string")
    rows = chat_examples.format_examples(turns).orderBy("example").collect()
    assert [r.text.count("<|start|>") for r in rows] == [2, 4, 6]
    assert [r.text[r.loss_start : r.loss_end] for r in rows] == ["t1", "t3", "t5"]
    assert chat_examples.format_examples(turns.limit(0)).count() == 0
