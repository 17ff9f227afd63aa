"""Quality rules, language identification, toxicity, search and page text. All rows are made up for the tests."""

import random
import time
from itertools import combinations

import numpy as np
import pyarrow as pa

from tarekit.llm import ftrl
from tarekit.llm.arrays import text_slices
from tarekit.llm.exact_search import search, whole_vectors
from tarekit.llm.language_id import identify_languages, learn_languages
from tarekit.llm.page_text import Group, extract_group, extract_pages, extract_text
from tarekit.llm.quality_rules import estimate, measure, quality_report
from tarekit.llm.toxicity import learn_toxicity, score_toxicity


def test_features_by_hand():
    texts = ["a b c a b c\nx #\n\nx #\n", "", "é|é"]
    found = [row.tolist() for part in text_slices(pa.array(texts)) for row in measure(part)[:, :5]]
    assert found == [[10, 10, 2, 1, 6], [0, 0, 0, 0, 0], [1, 3, 1, 0, 0]]


def test_rules_outvote_one_another():
    posterior = estimate(["ggg", "bbg", "---"], [900, 60, 40])
    assert posterior[0] > 0.9 and posterior[1] < 0.1 and posterior[2] > 0.5


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(4)
    prose = [" ".join(rng.choices([f"word{k}" for k in range(300)], k=9)) + "." for _ in range(400)]
    rows = [(k, " ".join(rng.choices(prose, k=12))) for k in range(200)]
    rows += [(1000 + k, " ".join(w + "###" for w in rng.choice(rows)[1].split())) for k in range(20)] + [(2000, None), (2001, "short")]
    kept = {r["doc_id"]: r["kept"] for r in quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[k] for k in range(200)) and not any(v for k, v in kept.items() if k >= 1000)


def sentences(alphabet, n, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(alphabet, k=5)) for _ in range(30)) for _ in range(n)]


def test_languages_on_unseen_texts(spark):
    rows = [(k, t, lang, 0.5) for lang, letters in (("aa", "abcde"), ("bb", "cdefg"), ("cc", "éèfgh")) for k, t in enumerate(sentences(letters, 60, len(lang) + ord(letters[0])))]
    docs = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)] + [(900, None, "aa", 0.5), (901, "12 !", None, None)], "doc_id long, text string, lang string, score double")
    model = learn_languages(docs.filter("doc_id % 3 > 0"))
    found = identify_languages(docs, model).collect()
    assert len(found) == docs.count()
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.5 for r in found if r["doc_id"] % 3 == 0 and r["doc_id"] < 900)
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 900} == {"und"}
    nothing = learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_toxicity_on_unseen_texts(spark):
    rows = [(k, t + (" badword, worseword" if k % 4 == 0 else ""), int(k % 4 == 0)) for k, t in enumerate(sentences("abcdefgh", 400, 7))]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    found = score_toxicity(docs, learn_toxicity(docs.drop("toxic"), docs.filter("doc_id % 5 > 0"))).collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in found if r["doc_id"] < 900)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert score_toxicity(docs, learn_toxicity(docs, docs.limit(0))).count() == 402


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(700, 6)), 1)  # coarse, so that scores tie
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1100, [None] * 6), (1200, [float("nan")] * 6)]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = search(whole.filter("vec_id % 100 = 0"), whole, range_rows=200, tile_queries=3).collect()
    ints = np.floor(vectors * 1024).astype(int)
    expected = set()
    for q in range(0, 700, 100):
        scores = ints @ ints[q]
        best = [k for k in np.lexsort((np.arange(700), -scores)) if k != q][:10]
        expected |= {(q, rank, k, scores[k]) for rank, k in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == 70


PAGE = """<html><head><title>t</title><script>"</p>"</script></head><body><div class="top">Our site</div><nav>Home</nav>
<div><h1>Title {0} &amp; more</h1><p>First <b>bo</b>ld {0}<br>line<p>Second&nbsp; {0}</div><div id="comments">I agree {0}</div><p>All rights reserved</p><footer>&copy;</footer></body>"""


def test_template_is_learned_from_the_host(spark):
    rows = [(k, f"http://a.example/{k}", PAGE.format(k)) for k in range(8)] + [(90, None, None), (91, "http://b.example/", "<article>Only <i>o</i>ne</article>"), (92, "x", "")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k} & more First bold {k} line Second {k}" for k in range(8)} | {90: "", 91: "Only one", 92: ""}


def test_tree_matching_equals_trying_every_alignment():
    def tried(a, b):
        if a.tag != b.tag:
            return 0
        sizes = range(min(len(a.children), len(b.children)) + 1)
        return 1 + max(sum(map(tried, x, y)) for n in sizes for x in combinations(a.children, n) for y in combinations(b.children, n))

    rng = random.Random(5)

    def tree(depth):
        tag = rng.choice(["div", "ul", "section"])
        return f"<{tag}>{rng.choice('abc')}{''.join(tree(depth - 1) for _ in range(rng.randrange(5) if depth else 0))}</{tag}>"

    for _ in range(150):
        group = Group()
        (_, a), (_, b) = (group.read(tree(2)) for _ in range(2))
        assert group.weight(a.shape, b.shape) == tried(a, b)
        pairs = group.match(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs) <= tried(a, b)


def test_names_do_not_drop_an_article():
    page = """<form><div class="content no-sidebar"><article>All of <section id="related-work">the paper</section><span class="share-buttons">Share</span>
    <section class="comments"><article class="comment">First!</article></section></article></div><div class="cookie-notice">We use cookies</div></form>"""
    assert extract_group([page]) == ["All of the paper"]
    assert extract_group(["<head><title>t</title><p>No body tag &amp;lt; here"]) == ["No body tag &lt; here"]
    assert extract_group(["<b><article><p>One</b> two<p>three</article>"]) == ["One two three"]


def test_ill_formed_pages_take_little_time():
    pages = ["<div>" * 5000 + "<p>x", "<div>" * 5000 + "<ul>y", "<font>" * 150_000 + "z", "<a " * 330_000, '<a "b' * 200_001 + ">c", "<!" * 500_000 + ">d", "<svg>" * 200_000 + "e", "a < b"]
    start = time.monotonic()
    found = extract_group(pages)
    assert [found[k] for k in (0, 1, 2, 4, 5, 6, 7)] == ["x", "y", "z", "c", "d", "e", "a < b"] and len(found[3]) == 989_999
    assert time.monotonic() - start < 60


def test_pages_query_counts_characters_and_accepts_odd_tables(spark, tmp_path):
    rows = [(1, "http://a.example/", "<article>\u00e9\U0001f600 b</article>", "x"), (2, None, None, None), (2, None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, part string").withColumnRenamed("part", "host")
    pages.write.parquet(f"{tmp_path}/some/pages.parquet")
    assert sorted(map(tuple, extract_pages(spark, f"{tmp_path}/some").select("page_id", "text", "n_chars").collect())) == [(1, "\u00e9\U0001f600 b", 4), (2, "", 0), (2, "", 0)]
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert extract_pages(spark, f"{tmp_path}/none").collect() == []


def test_languages_whose_texts_come_last_are_learned(spark):
    texts = [("aa", t) for t in sentences("abcde", 90, 1)] + [("bb", t) for t in sentences("fghij", 20, 2)]
    docs = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string")
    assert all(r["lang_pred"] == r["lang"] for r in identify_languages(docs, learn_languages(docs)).collect())
    few = docs.filter("doc_id in (0, 1, 90, 91)")
    assert all(r["lang_pred"] == r["lang"] for r in identify_languages(few, learn_languages(few)).collect())


def test_versions_of_an_article_keep_what_they_share():
    same = [f"Paragraph {k} stays in every version." for k in range(5)]
    page = "<body><article><h1>{}</h1>{}<p>Read more on our site</p></article></body>".format
    body = lambda texts: "".join(f"<p>{t}</p>" for t in texts)
    versions = [page(f"Version {k}", body(same)) for k in range(20)]
    others = [page(f"Other {k}", body([f"Text {k} about something else, number {n}." for n in range(3)])) for k in range(4)]
    found = extract_group(versions + others)
    assert found[:20] == [" ".join([f"Version {k}", *same]) for k in range(20)]
    assert found[20] == "Other 0 " + " ".join(f"Text 0 about something else, number {n}." for n in range(3))


def test_toxicity_refers_to_the_balance_of_all_texts(spark):
    rows = [(k, t + (" badword, worseword" if k % 9 == 0 else ""), int(k % 9 == 0)) for k, t in enumerate(sentences("abcdefgh", 900, 8))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = ftrl.sample_classes(docs, "toxic", "doc_id", 100).drop("share")
    whole, part = learn_toxicity(docs, docs, per_class=100), learn_toxicity(docs, sample)
    assert whole.weights.tolist() == part.weights.tolist()
    assert np.isclose(whole.intercept, part.intercept + np.log(100 / 800))


def test_every_class_keeps_examples(spark):
    docs = spark.range(5000).selectExpr("id", "id % 250 as label")
    sizes = [r["count"] for r in ftrl.sample_classes(docs, "label", "id", 600, all_classes=2500).groupBy("label").count().collect()]
    assert len(sizes) == 250 and sum(sizes) < 3000
