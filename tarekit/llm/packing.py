"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full ones first. Every remaining
piece goes into the open sequence that it fills best. Only a fixed number of
sequences is open at a time; when there are too many, the fullest closes. The
open ones are found by their free space through the bits of one integer.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarekit.llm.arrays import text_slices, use_small_batches
from tarekit.llm.byte_pairs import Encoder, Vocabulary, default_vocabulary
from tarekit.session import stored

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


@cache
def fast_encoder(path: str) -> Encoder:
    """An encoder that leaves the merges within new words to a compiled tokenizer with the same ranks."""
    import tiktoken

    vocabulary = Vocabulary(path)
    ranks = {token: i for i, token in vocabulary.strings.items() if token not in vocabulary.special}
    merges = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode_word(word: bytes) -> list[int]:
        return merges.encode_ordinary(word.decode("utf-8"))

    return Encoder(vocabulary, encode_word)


def cut_pieces(docs: DataFrame, vocabulary: str, *, length: int = 2048, id: str = "doc_id", text: str = "text", end: int = 0) -> DataFrame:
    """Tokenise each text, add the id `end`, and cut what is longer than `length` into full pieces.

    The first piece of a cut document takes the remainder, so that only one
    piece is shorter. Null and empty texts are one piece with only the end id.
    """
    use_small_batches(docs.sparkSession)
    source = docs.select(F.col(id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def run(batches):
        tool = fast_encoder(vocabulary)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, offsets = tool.encode(texts)
                counts = np.diff(offsets) + 1
                pieces = -(-counts // length)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = counts[row] - (pieces[row] - 1 - piece) * length
                start = np.maximum(stop - length, 0)
                raw = memoryview(np.insert(ids, offsets[1:], end).astype("<u4").tobytes())
                base = (offsets[:-1] + np.arange(len(counts)))[row]
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((base + start).tolist(), (base + stop).tolist())]
                columns = [batch.column(0).slice(texts.first, len(counts)).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(run, PIECES.format(id=source.dtypes[0][1]))


def best_fit(lengths: list[int], capacity: int, open_bins: int) -> tuple[list[int], list[int]]:
    """Bin and offset for each length, taken in the order given."""
    free: dict[int, list[tuple[int, int]]] = {}
    bits = count = made = 0
    bins, offsets = [], []
    for length in lengths:
        if fitting := bits >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            number, used = free[space].pop()
            if not free[space]:
                bits ^= 1 << space
            count -= 1
        else:
            number, used, made = made, 0, made + 1
        bins.append(number)
        offsets.append(used)
        used += length
        if used < capacity:
            free.setdefault(capacity - used, []).append((number, used))
            bits |= 1 << capacity - used
            count += 1
            if count > open_bins:
                fullest = (bits & -bits).bit_length() - 1
                free[fullest].pop()
                if not free[fullest]:
                    bits ^= 1 << fullest
                count -= 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, *, length: int = 2048, open_bins: int = 4096, group: int = 16384) -> DataFrame:
    """Give each piece a sequence and its place there.

    Pieces are dealt by a hash into groups of about `group`, each packed by
    itself from the longest piece to the shortest. That costs at most a few
    part-filled sequences for each group. `pieces` is read twice, so pass a
    stored table.
    """
    groups = max(1, -(-pieces.count() // group))
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "piece"), F.lit(groups)))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = best_fit(rows["length"].tolist(), length, open_bins)
        return rows.drop(columns="__group").assign(sequence_id=np.array(bins, np.int64) * groups + key[0], offset=np.array(offsets, np.int64))

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return dealt.groupBy("__group").applyInPandas(pack, f"{kinds}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, vocabulary: str, *, length: int = 2048) -> DataFrame:
    """Pack all texts into sequences of at most `length` tokens; one row for each piece."""
    return pack_pieces(stored(cut_pieces(docs, vocabulary, length=length), "pieces"), length=length)


def pack_documents(spark, source: str, vocabulary: str | None = None) -> DataFrame:
    """Pack every row of the documents table under `source`."""
    return pack_texts(spark.read.parquet(f"{source}/documents.parquet"), vocabulary or default_vocabulary())
