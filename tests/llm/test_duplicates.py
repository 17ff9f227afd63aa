"""Near-duplicate groups and repeated passages against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tarekit.llm import jaccard_join, suffix_dedup
from tarekit.llm.arrays import text_slices
from tarekit.llm.components import label_components
from tarekit.llm.jaccard_join import compare_maps, compare_sets, compare_tile, group_near_duplicates, hash_shingles
from tarekit.llm.suffix_dedup import remove_repeats
from tarekit.llm.suffix_sort import sort_suffixes

SCHEMA = "doc_id long, text string, component_id string, kept int"  # the last two clash with result columns


def made_up_texts(n=120, seed=5):
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts = [None, "", "  \n", "one", "One", "one two", "ONE two", "a b c", "x" * 60, "x" * 75]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.4 and len(texts) > 12:
            old = (rng.choice(texts[10:]) or "").split()
            for _ in range(rng.randint(0, 4)):
                old[rng.randrange(len(old))] = rng.choice(words)
            texts.append(" ".join(old))
        else:
            own = " ".join(rng.choices(words, k=rng.randint(5, 150)))
            texts.append(own + " " + passage if kind > 0.8 else own)
    return [(k, t, "x", 1) for k, t in enumerate(texts)]


def shingles(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("part", [600, 1 << 21])
def test_components_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "PART", part)
    sets = {i: shingles(t) for i, t, *_ in made_up_texts()}
    rows = made_up_texts()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 85 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    found = group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), root(i)) for i, s in sets.items()}


def test_every_shingle_of_a_long_text_counts():
    (text,) = text_slices(pa.array([" ".join(map(str, range(3_000_000)))]))
    assert len(hash_shingles(text, 1)[1]) == 3_000_000


def test_second_turn_compares_all_pairs_still_apart():
    sizes, maps = np.array([100, 100, 100]), np.zeros((3, 8), np.uint64)
    few, _ = compare_tile(sizes, maps, 85)
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 10, 15)]  # only the last two are similar
    i, j = compare_sets(sizes, sets, 85)
    assert (len(few), i.tolist(), j.tolist()) == (2, [1], [2])


def test_links_grow_with_the_documents_not_their_pairs():
    halves = [np.arange(k, k + 1000, dtype=np.uint64) for k in (0, 90)]  # 0.83 of the shingles shared
    sets = [np.sort(np.append(halves[k % 2], np.uint64(5000 + k))) for k in range(200)]
    i, j = compare_sets(np.full(200, 1001), sets, 85)
    assert len(i) == 198 and not ((i + j) % 2).any()


def test_longer_bitmaps_fold_to_shorter_ones():
    rng = np.random.default_rng(4)
    whole = np.unique(rng.integers(0, 1 << 62, 1100).astype(np.uint64))
    sets = [np.sort(rng.permutation(whole)[:990]), whole, np.unique(rng.integers(0, 1 << 62, 1100).astype(np.uint64))]
    maps = [np.frombuffer(jaccard_join._parities(s), np.uint64) for s in sets]
    i, j = compare_maps(np.array([len(s) for s in sets]), maps, 85)
    assert (len(maps[0]), len(maps[1])) == (16, 32)
    assert (i.tolist(), j.tolist()) == ([0], [1])


def test_label_components_follows_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 50)], "a long, b long")
    found = {r["node"]: r["component"] for r in label_components(links).collect()}
    assert found == {k: 1 for k in range(1, 31)} | {40: 40, 50: 40}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert group_near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0


def cut_by_hand(rows, length=50):
    first = {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, raw in texts:
        for k in range(len(raw) - length + 1):
            piece = raw[k : k + length]
            first[piece] = min(i, first.get(piece, i))
    out = {}
    for i, raw in texts:
        gone = bytearray(len(raw))
        for k in range(len(raw) - length + 1):
            if first[raw[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        out[i] = (len(raw), sum(gone), sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1])), bytes(b for b, g in zip(raw, gone) if not g))
    return out


@pytest.mark.parametrize("block_bytes", [5_000, 1 << 22])
def test_repeats_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    rows = made_up_texts(seed=8)
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == cut_by_hand(rows)


def test_rows_with_one_id_lose_what_earlier_ids_have(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 20_000)
    texts = [t for _, t, *_ in made_up_texts(seed=9) if t]
    rows = [(None if k % 7 == 3 else k % 40 // 2, t + " " + texts[k // 2] + " " + t) for k, t in enumerate(texts)]
    first = {}
    for i, t in rows:
        for k in range(len(raw := t.encode()) - 49):
            first[raw[k : k + 50]] = min(1000 if i is None else i, first.get(raw[k : k + 50], 1000))
    expected = []
    for i, t in rows:
        raw, gone = t.encode(), set()
        for k in range(len(raw) - 49):
            if first[raw[k : k + 50]] < (1000 if i is None else i):
                gone |= set(range(k, k + 50))
        expected.append((t, bytes(b for k, b in enumerate(raw) if k not in gone)))
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), keep=("text",)).collect()
    assert sorted((r["text"], bytes(r["kept"])) for r in found) == sorted(expected)


def test_copies_leave_their_block_once():
    passage = " ".join(f"word{k}" for k in range(60))
    table = pa.table({"block": [0] * 30, "__id": list(range(30)), "__text": [f"{k} {passage}" for k in range(30)]})
    shared = suffix_dedup._find_shared(suffix_dedup._report_anchors(50, 1)(table))
    sent = suffix_dedup._send_stretches(50, 1)(table, shared)
    stretches = []
    for lengths, content in zip(sent.column("lengths").to_pylist(), sent.column("content").to_pylist()):
        ends = np.cumsum(np.frombuffer(lengths, "<i2"))
        stretches += [content[a:b] for a, b in zip([0, *ends[:-1]], ends)]
    assert stretches and len(stretches) == len(set(stretches))


def test_suffixes_sort_like_their_bytes():
    rng = random.Random(1)
    for length in (5, 16, 20, 50):
        data = np.frombuffer(b"ab" * 150 + bytes(rng.choices(b"abc", k=200)), np.uint8)
        at = np.array(rng.sample(range(len(data) - length), 300))
        group = np.array(rng.choices(range(4), k=len(at)))
        order, equal = sort_suffixes(data, at, group, length)
        keys = [(group[i], data[at[i] : at[i] + length].tobytes()) for i in order]
        assert keys == sorted(keys)
        assert all((a == b) == (x == y) for a, b, x, y in zip(keys, keys[1:], equal, equal[1:]))
