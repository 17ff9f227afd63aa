"""Encoding, packing and training order against the tokenizers library and exact round trips. All texts are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarekit.llm import token_shards
from tarekit.llm.arrays import text_slices
from tarekit.llm.byte_pairs import decode_ids, default_vocabulary, encode_texts, encoder, round_trip
from tarekit.llm.packing import best_fit, pack_texts
from tarekit.llm.token_shards import order_for_training, permute, read_from, token_sequences, training_order, write_shards

PARTS = ["'", " ", "  ", "\n", "\t", "'s", "'re", "'ll", "x", "hello", "é", "12", "²", "!", "<|endoftext|>", "漢", "😀", "\x1c", "́"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def test_ids_equal_the_library(library):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(3000)] + ["", "long " * 50_000]
    found = []
    for part in text_slices(pa.array(texts)):
        ids, offsets = encoder(default_vocabulary()).encode(part)
        found += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_patterned_words_are_told_apart(library):
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: 98, 98: 97})
    texts = [word, word.translate({97: 98, 98: 97}), word[:1024], word[1024:]]
    ids, offsets = encoder(default_vocabulary()).encode(next(text_slices(pa.array(texts))))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_digests_of_the_documents_table(spark, library, tmp_path):
    rows = [(1, "It's  é 12\n", 5), (1, "It's  é 12\n", 5), (2, None, 6), (3, "", 7), (4, "long " * 30_000, 8)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(r) for r in round_trip(spark, str(tmp_path)).collect())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    assert found == sorted((i, len(ids[i]), digest(np.array(ids[i], "<u4").tobytes()), digest((t or "").encode())) for i, t, _ in rows)


def test_round_trip_keeps_rows(spark):
    rows = [(1, "It's  é 12\n", "x"), (1, "It's  é 12\n", "x"), (None, "a", None), (3, None, "y"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    decoded = decode_ids(encode_texts(docs, default_vocabulary()), default_vocabulary())
    key = lambda row: (row[0] or 0, row[1])
    assert sorted([(r["doc_id"], r["decoded"]) for r in decoded.collect()], key=key) == sorted([(i, t or "") for i, t, _ in rows], key=key)


def test_best_fit_takes_the_tightest_bin():
    assert best_fit([6, 7, 3, 4], 10, 8) == ([0, 1, 1, 0], [0, 0, 7, 6])
    assert best_fit([6, 7, 4], 10, 1) == ([0, 1, 0], [0, 0, 6])  # the fuller of two closes when one may be open


def test_packed_pieces_cover_each_text_once(spark, library):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(PARTS, k=rng.choice([0, 5, 40, 400])))) for k in range(60)] + [(60, None)]
    packed = pack_texts(spark.createDataFrame(rows, "doc_id long, text string"), default_vocabulary(), length=128).toPandas()
    for doc, text in rows:
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for piece in packed[packed.doc_id == doc].sort_values("piece").itertuples():
            assert piece.start == at and piece.length <= 128 and (piece.length == 128 or piece.piece == 0)
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[at : at + piece.length], "<u4").tobytes())
            at += piece.length
        assert at == len(ids)
    for _, bin_ in packed.sort_values("offset").groupby("sequence_id"):
        assert bin_.offset.tolist() == [0, *bin_.length.cumsum()[:-1]] and bin_.length.sum() <= 128
    # No two pieces over half a sequence fit together, so this many are needed at least.
    least = max(-(-packed.length.sum() // 128), (packed.length > 64).sum())
    assert packed.sequence_id.nunique() <= least + 2


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 100, 4097):
        assert sorted(permute(np.arange(size), size, 9)) == list(range(size))
    assert permute(np.arange(100), 100, 1).tolist() != permute(np.arange(100), 100, 2).tolist()


def test_shards_resume_at_any_slot(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text number {k} " * 20) for k in range(50)], "doc_id long, text string")
    sequences = token_sequences(docs, default_vocabulary(), length=32).cache()
    write_shards(training_order(sequences, per_shard=8), str(tmp_path / "shards"))
    rest = read_from(spark, str(tmp_path / "shards"), 13, stride=64, per_shard=8).collect()
    assert [r["slot"] for r in rest] == list(range(13, sequences.count()))
    assert all(r["byte_offset"] == r["slot"] % 8 * 64 and len(r["tokens"]) == 64 for r in rest)


def test_training_order_is_written_at_a_fixed_stride(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text number {k} " * 400) for k in range(20)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = order_for_training(spark, str(tmp_path), shards=str(tmp_path / "shards")).collect()
    assert [p.name for p in (tmp_path / "shards").iterdir()] == ["00000000.bin"]
    raw = (tmp_path / "shards" / "00000000.bin").read_bytes()
    assert [r["slot"] for r in found] == list(range(len(raw) // 4096)) and len(raw) % 4096 == 0
    assert all(raw[r["byte_offset"] :][:4096] == r["tokens"] for r in found)
    assert sorted(r["tokens"] for r in found) == sorted(r["tokens"] for r in token_sequences(spark.read.parquet(str(tmp_path / "documents.parquet")), default_vocabulary()).collect())


def test_tokens_are_not_stored_beside_the_shards(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(k, f"text number {k} " * 400) for k in range(20)], "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    kept, store = [], token_shards.stored
    monkeypatch.setattr(token_shards, "stored", lambda df, *rest: kept.extend(df.columns) or store(df, *rest))
    found = order_for_training(spark, str(tmp_path)).collect()
    assert [r["slot"] for r in found] == list(range(len(found))) and "tokens" not in kept


def test_shards_with_gaps_are_refused(spark, tmp_path):
    for n, slots in enumerate(([0, 1, 3], [0, 1, 1], [1, 2, 3])):
        rows = spark.createDataFrame([(s, s // 8, b"ab") for s in slots], "slot long, shard long, tokens binary").coalesce(1)
        with pytest.raises(Exception, match="slot"):
            write_shards(rows, str(tmp_path / str(n)))
