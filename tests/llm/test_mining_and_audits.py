"""Hard negatives, benchmark passages and source differences against brute force. All rows are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarekit.llm import source_audit
from tarekit.llm.decontamination import find_benchmark_passages, find_passages, index_words, mark_contaminated, read_passages
from tarekit.llm.hard_negatives import mine_embeddings
from tarekit.llm.source_audit import audit_sources, compare_sources

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
EMBEDDINGS = "vec_id long, embedding array<float>, label int, values string, score int"


def write(frame, folder, name):
    frame.write.parquet(str(folder / f"{name}.parquet"))


def brute_negatives(rows):
    known = []
    for id, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known.append((id, (label + 1) % 10 if id % 7 == 0 else label, [math.floor(256 * x) for x in vector]))
    found = set()
    for id, label, vector in known:
        if id % 100 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in known if i != id)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fit = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
                found |= {(id, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fit)}
    return found


def test_hard_negatives_equal_brute_force(spark, tmp_path):
    rng = random.Random(4)
    vector = lambda: [rng.choice([-0.5, 0.25, 0.5, 1.0]) + rng.random() / 50 for _ in range(6)]
    rows = [(k, vector(), rng.randrange(4), "x", k) for k in range(900)] + [(1000 + k, [0.5] * 6, k % 3, None, None) for k in range(300)]
    rows += [(1300, [0.0] * 6, 1, "", 0), (1400, [-1.0] * 6, 9, "", 0), (1401, None, 1, "", 0), (1402, [1.0] * 5 + [None], 1, "", 0), (1403, [float("nan")] * 6, 1, "", 0), (1500, [1.0] * 6, None, "", 0)]
    write(spark.createDataFrame(rows, EMBEDDINGS), tmp_path, "embeddings")
    found = [tuple(r) for r in mine_embeddings(spark, str(tmp_path)).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_negatives(rows)


def brute_contamination(docs, items, size=10):
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(A_TO_Z))
    rows = []
    for id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            width = min(size, len(wanted))
            windows = {tuple(wanted[i : i + width]) for i in range(len(wanted) - width + 1)} if width else set()
            for i in range(len(own) - width + 1):
                if tuple(own[i : i + width]) in windows:
                    hit |= set(range(i, i + width))
                    found.add(str(item))
        rows.append((id, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return rows


def test_benchmark_passages_equal_brute_force(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "Émile", "émile", "x1", "Straße", "漢字", "rare", "Q"]
    text = lambda n: " ".join(rng.choices(vocabulary, [9, 2, 9, 1, 1, 1, 1, 1, 1, 1], k=n))
    items = [(k, text(rng.choice([1, 4, 9, 10, 11, 25]) if k > 3 else 12 + k)) for k in range(12)]
    items += [(2, items[2][1]), (77, items[3][1]), (2, "another text with the same id"), (78, None), (79, "?!"), (None, "no id at all")]
    items = [(k, t) for k, t in items if k is not None and (t is None or len(t.split()) != 1)]
    docs = [(k, text(rng.choice([0, 8, 40]))) for k in range(60)]
    docs += [(k, f"{text(5)} -- {rng.choice(items)[1]}, {text(3)}") for k in range(60, 120)]
    docs += [(200, None), (201, ""), (202, "..."), (61, docs[61][1]), (61, "the of"), (None, items[0][1]), (None, "the"), (203, text(30_000) + items[1][1])]
    write(spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, item_id string, position int"), tmp_path, "documents")
    write(spark.createDataFrame([(k, t, "y") for k, t in items], "item_id long, text string, doc_id string"), tmp_path, "benchmark")
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    found = [tuple(r) for r in find_benchmark_passages(spark, str(tmp_path)).collect()]
    assert sorted(found, key=key) == sorted(brute_contamination(docs, items), key=key)


def test_words_may_stand_near_their_place(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two new three four five"), (3, "one two a b c three four five"), (4, "two one three four")], "doc_id long, text string")
    passages = read_passages(benchmark)
    index = index_words(docs, passages.select(F.explode("words").alias("word"))).cache()
    found = lambda slack: {r[0] for r in find_passages(index, passages, slack=slack).select("document.doc_id").collect()}
    assert found(0) == {1} and found(1) == {1, 2} and found(2) == {1, 2, 3}


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    write(docs, tmp_path, "documents")
    write(spark.createDataFrame([], "item_id long, text string"), tmp_path, "benchmark")
    write(spark.createDataFrame([], EMBEDDINGS), tmp_path, "embeddings")
    assert not any(job(spark, str(tmp_path)).count() for job in (find_benchmark_passages, audit_sources, mine_embeddings))
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in mark_contaminated(one, spark.read.parquet(str(tmp_path / "benchmark.parquet"))).collect()] == [(1, 2, 0, 0)]


def brute_audit(rows, least, prior, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(A_TO_Z))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + prior) // (total + prior * len(kept)) for t in kept}

        share, overall = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((overall[t] - share[s][t], t.encode()) for t in kept if own[s][t] and share[s][t] > overall[t])[:top]
            found += [(lang, s, part, item.decode(), -value, n + 1) for part, rows in (("pair", pairs), ("term", terms)) for n, (value, item) in enumerate(rows)]
    return sorted(found)


@pytest.mark.parametrize("least", [1, 6, 1000])
def test_source_audit_equals_brute_force(spark, least):
    rng = random.Random(6)
    words = ["Ab", "ab", "É", "é", "c3d", "漢", "zz", "-", "the", "The"]
    rows = [(" ".join(rng.choices(words, k=rng.choice([0, 3, 30]))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None])) for _ in range(80)]
    rows += [("the same text", "en", rng.choice("ab")) for _ in range(200)] + [(None, "fr", "only"), ("x", "en", "fresh"), ("the", "en", "a")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, count int")
    found = compare_sources(docs, least_documents=least, top=3)
    assert sorted(tuple(r) for r in found.collect()) == brute_audit(rows, least, 5, 3)


def test_source_audit_moves_counts_and_no_texts(spark, monkeypatch):
    docs = spark.createDataFrame([("the same text", "en", "a"), ("the same text", "en", "a"), ("the", "en", "b")], "text string, lang string, source string")
    plans, store = [], source_audit.stored
    monkeypatch.setattr(source_audit, "stored", lambda df, *rest: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df, *rest))
    assert sorted(tuple(r) for r in compare_sources(docs, least_documents=1).collect()) == brute_audit([tuple(r) for r in docs.collect()], 1, 5, 50)
    assert plans and not any("first(text" in plan for plan in plans)
