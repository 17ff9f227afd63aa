"""Byte-pair encoding and decoding of whole text columns.

A text is cut into words by the vocabulary's split rule. A word's bytes form a
doubly linked list of symbols; a heap holds the rank of every adjacent pair
that can merge. The lowest rank merges first, and entries whose symbols have
changed since they were pushed are skipped. Decoding joins the byte strings of
the ids.

Words repeat, so each Python worker keeps a table from word hash to ids and
runs the merges once for each new word. The table is emptied when it is full,
which bounds its memory.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
import unicodedata
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarekit.llm.arrays import Texts, add_text_columns, text_slices, use_small_batches, word_hashes

TABLE_WORDS = 1 << 18
LETTER, NUMBER, BLANK, OTHER = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = BLANK
    return table


@cache
def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself if printable, else the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks and byte strings of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, alphabet = content["model"], _byte_alphabet()
        ids = model["vocab"]
        self.special = {token["content"].encode(): token["id"] for token in content.get("added_tokens") or []}
        self.strings = {i: bytes(alphabet[c] for c in token) for token, i in ids.items() if all(c in alphabet for c in token)}
        self.strings |= {i: token for token, i in self.special.items()}
        self.byte_ids = [ids[c] for c, _ in sorted(alphabet.items(), key=lambda pair: pair[1])]
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]

    def encode_word(self, word: bytes) -> list[int]:
        """Merge the word's symbols in order of rank; of equal ranks the leftmost goes first.

        A heap entry is rank * n + position. It is stale if the pair now at
        that position has another rank or none.
        """
        symbols = [self.byte_ids[b] for b in word]
        n, rank_of, merged = len(symbols), self.ranks.get, self.merged
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [rank * n + i for i in range(n - 1) if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j, left = following[i], symbols[i]
            if left < 0 or j >= n or rank_of(left << 32 | symbols[j]) != rank:
                continue
            new = merged[rank]
            symbols[i], symbols[j] = new, -1
            after = following[i] = following[j]
            if after < n:
                preceding[after] = i
                if (rank := rank_of(new << 32 | symbols[after])) is not None:
                    heapq.heappush(queue, rank * n + i)
            before = preceding[i]
            if before >= 0 and (rank := rank_of(symbols[before] << 32 | new)) is not None:
                heapq.heappush(queue, rank * n + before)
        return [s for s in symbols if s >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """Join the byte strings of the ids; bytes that are no valid UTF-8 become U+FFFD, unknown ids nothing."""
        return b"".join(map(self.strings.get, (i for i in ids.tolist() if i in self.strings))).decode("utf-8", "replace")


class Encoder:
    """Encodes batches of texts, remembering the ids of the words it has seen."""

    def __init__(self, vocabulary: Vocabulary, encode_word=None):
        self.vocabulary = vocabulary
        self.encode_word = encode_word or vocabulary.encode_word
        self.clear()

    def clear(self) -> None:
        self.slots = np.zeros(4 * TABLE_WORDS, np.uint64)
        self.entry = np.zeros(4 * TABLE_WORDS, np.int32)
        self.start, self.length, self.known = np.zeros(TABLE_WORDS, np.int64), np.zeros(TABLE_WORDS, np.int32), 0
        self.pool, self.used = np.zeros(4 * TABLE_WORDS, np.uint32), 0
        self.shift = np.uint64(64 - (len(self.slots).bit_length() - 1))
        if special := self.vocabulary.special:
            hashes = [word_hashes(np.frombuffer(token, np.uint8), np.array([0]), np.array([len(token)]))[0] for token in special]
            self._add(np.array(hashes, np.uint64), [[i] for i in special.values()])

    def _add(self, hashes: np.ndarray, ids: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(lengths.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(flat)), np.uint32)])
        self.pool[self.used : self.used + len(flat)] = flat
        entries = np.arange(self.known, self.known + len(ids))
        self.start[entries] = self.used + np.cumsum(lengths) - lengths
        self.length[entries] = lengths
        self.used, self.known = self.used + len(flat), self.known + len(ids)
        slot = (hashes >> self.shift).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            at = slot[left]
            free = self.slots[at] == 0
            self.slots[at[free]] = hashes[left[free]]
            placed = free & (self.slots[at] == hashes[left])
            self.entry[at[placed]] = entries[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) % len(self.slots)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry of each word, or -1."""
        slot = (hashes >> self.shift).astype(np.int64)
        keys = self.slots[slot]
        found = np.where(keys == hashes, self.entry[slot], -1)
        left = np.flatnonzero((keys != hashes) & (keys != 0))
        while len(left):
            slot[left] = (slot[left] + 1) % len(self.slots)
            keys = self.slots[slot[left]]
            hit = keys == hashes[left]
            found[left[hit]] = self.entry[slot[left[hit]]]
            left = left[~hit & (keys != 0)]
        return found

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's ids."""
        begin = self.split(texts)
        end = np.append(begin[1:], len(texts.data))
        hashes = np.maximum(word_hashes(texts.data, begin, end), np.uint64(1))
        entry = self._find(hashes)
        missing = np.flatnonzero(entry < 0)
        if len(missing):
            new, where = np.unique(hashes[missing], return_index=True)
            if self.known + len(new) > TABLE_WORDS:
                if len(new) > TABLE_WORDS // 2:
                    return self._encode_halves(texts)
                self.clear()
                return self.encode(texts)
            data, encode = texts.data.tobytes(), self.encode_word
            at = missing[where]
            self._add(new, [encode(data[b:e]) for b, e in zip(begin[at].tolist(), end[at].tolist())])
            entry[missing] = self._find(hashes[missing])
        length = self.length[entry]
        offsets = np.zeros(len(entry) + 1, np.int64)
        np.cumsum(length, out=offsets[1:])
        ids = self.pool[np.repeat(self.start[entry] - offsets[:-1], length) + np.arange(offsets[-1])]
        return ids, offsets[np.searchsorted(begin, texts.offsets)]

    def _encode_halves(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """A batch with more new words than the table takes: word by word, without the table."""
        begin = self.split(texts)
        data, special = texts.data.tobytes(), self.vocabulary.special
        pieces = [data[b:e] for b, e in zip(begin.tolist(), [*begin[1:].tolist(), len(data)])]
        ids = [[special[p]] if p in special else self.encode_word(p) for p in pieces]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
        return np.fromiter((i for word in ids for i in word), np.uint32, int(offsets[-1])), offsets[np.searchsorted(begin, texts.offsets)]

    def split(self, texts: Texts) -> np.ndarray:
        """Byte positions at which words start.

        The rule: the contractions 's 't 're 've 'm 'll 'd; letters, digits or
        other signs with one blank before them; white space, whose last
        character goes to the next word if that is a blank, else stands alone.
        """
        if not len(texts.data):
            return np.zeros(0, np.int64)
        raw = texts.data.tobytes()
        at = np.flatnonzero((texts.data & 0xC0) != 0x80)
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        n = len(codes)
        kind = _classes()[codes]
        fresh = np.zeros(n + 1, bool)
        fresh[np.searchsorted(at, texts.offsets)] = True
        special = []
        for token in self.vocabulary.special:
            p = raw.find(token)
            while p >= 0:
                first, last = np.searchsorted(at, [p, p + len(token)])
                if not fresh[first + 1 : last].any():
                    fresh[[first, last]] = True
                    special.append((first, last))
                    p = raw.find(token, p + len(token))
                else:
                    p = raw.find(token, p + 1)
        blank = kind == BLANK
        start = fresh[:-1].copy()
        start[1:] |= kind[1:] != kind[:-1]
        joined = (codes[:-1] == 32) & ~blank[1:] & ~fresh[1:-1]
        start[1:] &= ~joined
        start[:-1] |= blank[:-1] & ~blank[1:] & ~fresh[1:-1]
        quote = np.flatnonzero((codes[:-1] == 39) & start[:-1] & ~fresh[1:-1])
        if len(quote):
            padded = np.append(codes, [0, 0])
            a, b = padded[quote + 1], np.where(fresh[np.minimum(quote + 2, n)], 0, padded[quote + 2])
            short = np.isin(a, [ord(c) for c in "stmd"])
            long = ((a == ord("r")) & (b == ord("e"))) | ((a == ord("v")) & (b == ord("e"))) | ((a == ord("l")) & (b == ord("l")))
            for found, size in ((quote[short], 2), (quote[long], 3)):
                start[found + 1] = False
                after = found + size
                after = after[after < n]
                start[after[kind[after] == LETTER]] = True
        for first, last in special:
            start[first + 1 : last] = False
        return at[start]


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary and Python worker."""
    return Encoder(Vocabulary(path))


def encode_texts(docs: DataFrame, vocabulary: str, *, keep: tuple[str, ...] = ("doc_id",), text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The columns `keep` and each text's token ids as a binary column of little-endian unsigned 32-bit numbers.

    Null and empty texts give no ids. Special tokens of the file that stand in
    a text become their ids. Rows are neither merged nor dropped.
    """
    use_small_batches(docs.sparkSession)
    source = docs.select(*keep, F.col(text).cast("string").alias("__text"))
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in source.dtypes[:-1]), f"`{ids}` binary"])

    def run(batches):
        tool = encoder(vocabulary)
        for batch in batches:
            for texts in text_slices(batch.column(len(keep))):
                found, offsets = tool.encode(texts)
                raw = found.astype("<u4").tobytes()
                values = pa.array([raw[4 * a : 4 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.binary())
                rest = [batch.column(i).slice(texts.first, texts.last - texts.first) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*rest, values], [*keep, ids])

    return source.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, vocabulary: str, *, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's binary token ids; null ids give an empty text. A column already named `text` gives way."""
    source = encoded.drop(text)
    names = source.columns
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in source.dtypes), f"`{text}` string"])

    def run(batches):
        tool = encoder(vocabulary).vocabulary
        for batch in batches:
            column = batch.column(names.index(ids))
            for first in range(0, len(column), 256):
                part = batch.slice(first, 256)
                texts = [tool.decode(np.frombuffer(raw.as_buffer(), "<u4")) if raw.is_valid else "" for raw in column.slice(first, 256)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, text])

    return source.mapInArrow(run, schema)


def round_trip(spark, source: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every text of the documents table under `source` and decode the ids again; digests of both.

    Each text's ids are decoded where they were made, so that they needn't
    leave the task.
    """
    path = vocabulary or default_vocabulary()

    def make():
        tool = encoder(path)

        def work(texts):
            found, offsets = tool.encode(texts)
            own = [found[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            made = [sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in own]
            back = [sha256(tool.vocabulary.decode(ids).encode()).hexdigest() for ids in own]
            return [pa.array(np.diff(offsets)), pa.array(made, pa.string()), pa.array(back, pa.string())]

        return work

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return add_text_columns(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"), "text", fields, make).select("doc_id", *(f.name for f in fields))
