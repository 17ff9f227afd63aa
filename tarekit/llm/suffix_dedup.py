"""Removal of passages that an earlier document already has, found by sorting suffixes.

A byte is removed if it lies in a string of `length` bytes that also starts in
a document with a smaller id. Every such string has one anchor: the piece of
ANCHOR bytes in it whose hash is lowest. Equal strings have equal anchors, so
neighbouring strings with one anchor travel together, as one stretch of text.

1. Each block of documents reports the hashes of its anchors, and learns which
   of them other documents have too.
2. Only stretches with such anchors leave their block. They meet by anchor,
   where a deep-shallow sort of their suffixes finds the equal strings.
3. The removed spans go back to their blocks and are cut from the texts.

Blocks hold about BLOCK_BYTES of text each, and buckets of anchors are as many
as blocks, so no group grows with the corpus. A passage that very many
documents share leaves each block once, not for each copy: once as an anchor in
step 1, and once as a stretch of the smallest id in step 2. What that says of the
other copies in the block goes straight to step 3.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tarekit.llm.arrays import HASH_BYTES, Texts, pack_hashes, piece_hashes, prefix_hash, scramble, span_hash, text_slices, unpack_hashes, use_small_batches
from tarekit.llm.suffix_sort import sort_suffixes

ANCHOR = 20
BLOCK_BYTES = 4 << 20
STRETCHES_AT_ONCE = 4096
NO_ID = np.iinfo(np.int64).max
BYTES = T.BinaryType()


def anchored_stretches(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: start of the first and last string, anchor position and odd hash."""
    n = len(texts.data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, np.zeros(0, np.uint64)
    sums = prefix_hash(texts.data)
    at = np.arange(len(texts.data) - ANCHOR + 1)
    hashes = span_hash(sums, at, at + ANCHOR)
    lowest = (hashes & ~np.uint64((1 << 28) - 1)) | at.astype(np.uint64)
    width, target = 1, length - ANCHOR + 1
    while width < target:
        step = min(width, target - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchor = (lowest & np.uint64((1 << 28) - 1)).astype(np.int64)
    whole = np.ones(n + length - 1, bool)
    for end in texts.offsets[1:].tolist():
        whole[max(0, end - length + 1) : end] = False
    start = np.flatnonzero(whole[:n])
    if not len(start):
        return none, none, none, np.zeros(0, np.uint64)
    anchor = anchor[start]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return start[first], start[last], anchor[first], hashes[anchor[first]] >> np.uint64(64 - 8 * HASH_BYTES) | np.uint64(1)


def _block(table: pa.Table) -> tuple[pa.Table, np.ndarray, list[tuple[int, Texts]]]:
    """A block's rows in an order that doesn't depend on how they arrived, their ids, and their texts in slices."""
    keys = table.column("__id").fill_null(NO_ID).to_numpy()
    digests = np.concatenate([span_hash(prefix_hash(t.data), t.offsets[:-1], t.offsets[1:]) for t in text_slices(table.column("__text"))] or [np.zeros(0, np.uint64)])
    order = np.lexsort((digests, keys))
    table = table.take(pa.array(order))
    return table, keys[order], [(t.first, t) for t in text_slices(table.column("__text"))]


def _raw(values: np.ndarray, kind: str = "<i8") -> bytes:
    return values.astype(kind).tobytes()


def _rows(fields: dict[str, list], schema: T.StructType) -> pa.Table:
    kinds = {"LongType": pa.int64(), "BinaryType": pa.binary()}
    return pa.table({f.name: pa.array(fields[f.name], kinds[type(f.dataType).__name__]) for f in schema.fields})


def _struct(**kinds) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


ANCHORS = _struct(bucket=T.LongType(), block=T.LongType(), hashes=BYTES)
SHARED = _struct(block=T.LongType(), hashes=BYTES)
STRETCHES = _struct(bucket=T.LongType(), block=T.LongType(), rows=BYTES, ids=BYTES, starts=BYTES, anchors=BYTES, lengths=BYTES, content=BYTES, begins=BYTES, ends=BYTES, twins=BYTES)
SPANS = _struct(block=T.LongType(), rows=BYTES, begins=BYTES, ends=BYTES, twins=BYTES)


def _report_anchors(length: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        _, ids, slices = _block(table)
        hashes, owners = [], []
        for first, texts in slices:
            begin, _, _, own = anchored_stretches(texts, length)
            hashes.append(own)
            owners.append(ids[first + np.searchsorted(texts.offsets, begin, "right") - 1])
        hash_, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((owner, hash_))
        hash_, owner = hash_[order], owner[order]
        start = np.flatnonzero(np.append(True, hash_[1:] != hash_[:-1])[: len(hash_)])
        several = owner[np.append(start[1:], len(hash_)) - 1] != owner[start] if len(start) else np.zeros(0, bool)
        marked = hash_[start] ^ np.where(several, np.uint64(1), np.uint64(0))  # an even hash has several documents in this block alone
        bucket = (hash_[start] >> np.uint64(1)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        marked, bucket = marked[order], bucket[order]
        names, cut = np.unique(bucket, return_index=True)
        parts = [pack_hashes(marked[a:b]).tobytes() for a, b in zip(cut, [*cut[1:], len(marked)])]
        return _rows({"bucket": names.astype(np.int64), "block": [block] * len(names), "hashes": parts}, ANCHORS)

    return run


def _find_shared(table: pa.Table) -> pa.Table:
    """The anchors of a bucket that several documents have, for each block that has them."""
    blocks = table.column("block").to_numpy()
    parts = [unpack_hashes(x.as_buffer()) for x in table.column("hashes")]
    hashes = np.concatenate(parts)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    several, hashes = (hashes & np.uint64(1)) == 0, hashes | np.uint64(1)
    order = np.argsort(hashes, kind="stable")
    hashes, several, owner = hashes[order], several[order], owner[order]
    start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    count = np.diff(np.append(start, len(hashes)))
    shared = np.repeat((count > 1) | np.logical_or.reduceat(several, start), count)
    hashes, owner = hashes[shared], owner[shared]
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    names, cut = np.unique(owner, return_index=True)
    return _rows({"block": blocks[names], "hashes": [pack_hashes(hashes[a:b]).tobytes() for a, b in zip(cut, [*cut[1:], len(hashes)])]}, SHARED)


def _send_stretches(length: int, buckets: int):
    """Each distinct stretch of a block whose anchor several documents have, under the smallest id that has it.

    Its copies under larger ids are gone whatever other blocks hold. Copies
    under the same id are its twins, which lose what it loses. Both go into one
    row for the block, in a bucket of its own.
    """

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        fields = {f.name: [] for f in STRETCHES.fields}

        def add(**values) -> None:
            for name, rows in fields.items():
                rows.append(values.get(name, b""))

        if len(table) and len(shared):
            block = table.column("block")[0].as_py()
            _, ids, slices = _block(table)
            known = np.sort(np.concatenate([unpack_hashes(x.as_buffer()) for x in shared.column("hashes")]))
            parts = []
            for first, texts in slices:
                begin, end, anchor, hash_ = anchored_stretches(texts, length)
                found = known[np.minimum(np.searchsorted(known, hash_), len(known) - 1)] == hash_
                begin, end, anchor, hash_ = (x[found] for x in (begin, end, anchor, hash_))
                text = np.searchsorted(texts.offsets, begin, "right") - 1
                digest = scramble(span_hash(prefix_hash(texts.data), begin, end + length) + (anchor - begin).astype(np.uint64))
                parts.append((first + text, begin - texts.offsets[text], end - begin + length, anchor - begin, hash_, digest))
            row, start, size, anchor, hash_, digest = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(digest, kind="stable")  # rows come by id, so the first of equal stretches has the smallest
            new = np.append(True, digest[order][1:] != digest[order][:-1])[: len(order)]
            one = np.empty(len(order), np.int64)
            one[order] = order[new][np.cumsum(new) - 1]

            later = ids[row] > ids[row[one]]
            twin = np.flatnonzero(~later & (one != np.arange(len(one))))
            if later.any() or len(twin):
                rows, begins, ends = row[later], start[later], (start + size)[later]
                apart = (rows[1:] != rows[:-1]) | (begins[1:] > ends[:-1])
                opens, closes = (np.append(True, apart)[: len(rows)], np.append(apart, True)[: len(rows)])
                twins = np.stack([row[twin], start[twin], row[one[twin]], start[one[twin]], size[twin]], axis=1)
                add(bucket=buckets + block, block=block, rows=_raw(rows[opens]), begins=_raw(begins[opens]), ends=_raw(ends[closes]), twins=_raw(twins))

            chosen = np.flatnonzero(one == np.arange(len(one)))
            for first, texts in slices:
                own = chosen[slice(*np.searchsorted(row[chosen], [first, first + len(texts.offsets) - 1]))]
                bucket = ((hash_[own] >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                own, bucket = own[order], bucket[order]
                cut = np.concatenate([[0], np.cumsum(size[own])])
                content = texts.data[np.repeat(texts.offsets[row[own] - first] + start[own] - cut[:-1], size[own]) + np.arange(cut[-1])]
                names, edges = np.unique(bucket, return_index=True)
                for name, a, b in zip(names.tolist(), edges, [*edges[1:], len(bucket)]):
                    k = own[a:b]
                    add(bucket=name, block=block, rows=_raw(row[k], "<i4"), ids=_raw(ids[row[k]]), starts=_raw(start[k], "<i4"), anchors=_raw(anchor[k], "<i2"), lengths=_raw(size[k], "<i2"), content=content[cut[a] : cut[b]].tobytes())
        return _rows(fields, STRETCHES)

    return run


def _repeated_strings(data: np.ndarray, offset: np.ndarray, size: np.ndarray, anchor: np.ndarray, hashes: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and place in it of every string that also starts in a stretch with a smaller id.

    Stretches come in order of their anchor's hash. They are sorted a few
    thousand at a time, but those of one anchor always together.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    edges = np.append(np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])), len(hashes))
    first = 0
    while first < len(hashes):
        last = int(edges[np.searchsorted(edges, min(first + STRETCHES_AT_ONCE, len(hashes)))])
        own = slice(first, last)
        strings = size[own] - length + 1
        owner = np.repeat(np.arange(first, last), strings)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        _, group = np.unique(hashes[own], return_inverse=True)
        # Equal strings have their anchor in the same place, so only those can be equal.
        base = np.cumsum(size[own]) - size[own]
        content = data[np.repeat(offset[own] - base, size[own]) + np.arange(size[own].sum())]
        order, equal = sort_suffixes(content, base[owner - first] + step, group[owner - first] * (length + 1) + anchor[owner] - step, length)
        owner, step = owner[order], step[order]
        start = np.flatnonzero(np.append(True, equal[1:] != equal[:-1]))
        smallest = np.repeat(np.minimum.reduceat(ids[owner], start), np.diff(np.append(start, len(order))))
        gone = smallest < ids[owner]
        found.append((owner[gone], step[gone]))
        first = last
    owner, step = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((step, owner))
    return owner[order], step[order]


def _find_spans(length: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= buckets:
            return table.select(SPANS.fieldNames())

        def column(name: str, kind: str) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])

        rows, ids, starts = column("rows", "<i4"), column("ids", "<i8"), column("starts", "<i4").astype(np.int64)
        anchors, sizes, data = column("anchors", "<i2").astype(np.int64), column("lengths", "<i2").astype(np.int64), column("content", "u1")
        blocks = np.repeat(table.column("block").to_numpy(), [len(x.as_buffer()) // 8 for x in table.column("ids")])
        offset = np.cumsum(sizes) - sizes
        hashes = piece_hashes(data, offset + anchors, offset + anchors + ANCHOR)
        digest = scramble(piece_hashes(data, offset, offset + sizes) + anchors.astype(np.uint64))
        order = np.lexsort((ids, digest, hashes))
        new = np.append(True, (digest[order][1:] != digest[order][:-1]) | (hashes[order][1:] != hashes[order][:-1]))
        one = order[new]  # of equal stretches, the one with the smallest id
        same = np.empty(len(order), np.int64)
        same[order] = np.cumsum(new) - 1
        later = ids > ids[one][same]
        found = [(np.flatnonzero(later), starts[later], starts[later] + sizes[later])]

        lone = np.append(True, hashes[one][1:] != hashes[one][:-1])
        lone &= np.append(lone[1:], True)
        one = one[~lone]  # stretches whose anchor has other stretches too
        if len(one):
            owner, step = _repeated_strings(data, offset[one], sizes[one], anchors[one], hashes[one], ids[one], length)
            if len(owner):
                new = np.append(True, (owner[1:] != owner[:-1]) | (step[1:] != step[:-1] + 1))
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(owner)) - 1
                # Every stretch equal to the sorted one and in the same document loses the same strings.
                spans_of = np.bincount(owner[first], minlength=len(one))
                position = np.full(len(hashes), -1)
                position[one] = np.arange(len(one))
                representative = np.empty(int(same.max()) + 1, np.int64)
                representative[:] = -1
                representative[same[one]] = np.arange(len(one))
                mine = representative[same]
                mine = np.where(later | (mine < 0), -1, mine)
                holders = np.flatnonzero(mine >= 0)
                count = spans_of[mine[holders]]
                base = np.cumsum(spans_of) - spans_of
                holder = np.repeat(holders, count)
                span = np.repeat(base[mine[holders]], count) + np.arange(len(holder)) - np.repeat(np.cumsum(count) - count, count)
                found.append((holder, starts[holder] + step[first][span], starts[holder] + step[last][span] + length))
        holder, begin, end = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(blocks[holder], kind="stable")
        holder, begin, end = holder[order], begin[order], end[order]
        names, cut = np.unique(blocks[holder], return_index=True)
        parts = [slice(a, b) for a, b in zip(cut, [*cut[1:], len(holder)])]
        return _rows({"block": names, "rows": [_raw(rows[holder[p]]) for p in parts], "begins": [_raw(begin[p]) for p in parts], "ends": [_raw(end[p]) for p in parts], "twins": [b""] * len(parts)}, SPANS)

    return run


def _spans_of_twins(rows: np.ndarray, begins: np.ndarray, ends: np.ndarray, twins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans within each twin's sent stretch, moved to the twin. Spans come in order of row and begin."""
    row, start, sent_row, sent_start, size = twins.T
    place = rows << 32 | begins
    first, last = (np.searchsorted(place, sent_row << 32 | at) for at in (sent_start, sent_start + size))
    count = last - first
    twin = np.repeat(np.arange(len(twins)), count)
    span = np.arange(len(twin)) + np.repeat(first - np.cumsum(count) + count, count)
    whole = ends[span] <= (sent_start + size)[twin]
    twin, span = twin[whole], span[whole]
    shift = (start - sent_start)[twin]
    return row[twin], begins[span] + shift, ends[span] + shift


def _cut_spans(columns: list[str], schema: pa.Schema):
    def run(table: pa.Table, spans: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        table, _, slices = _block(table)

        def column(name: str) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_buffer(), "<i8") for x in spans.column(name)] or [np.zeros(0, np.int64)])

        rows, begins, ends = column("rows"), column("begins"), column("ends")
        order = np.lexsort((begins, rows))
        rows, begins, ends = rows[order], begins[order], ends[order]
        more = _spans_of_twins(rows, begins, ends, column("twins").reshape(-1, 5))
        rows, begins, ends = (np.concatenate(x) for x in zip((rows, begins, ends), more))
        order = np.argsort(rows, kind="stable")
        rows, begins, ends = rows[order], begins[order], ends[order]
        sizes, removed, runs, kept = [], [], [], []
        for first, texts in slices:
            a, b = np.searchsorted(rows, [first, first + len(texts.offsets) - 1])
            base = texts.offsets[rows[a:b] - first]
            change = np.zeros(len(texts.data) + 1, np.int32)
            np.add.at(change, base + begins[a:b], 1)
            np.add.at(change, base + ends[a:b], -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone & ~np.append(False, gone[:-1])
            starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            opens[starts] = gone[starts]
            raw = texts.data[~gone].tobytes()
            left = np.append(0, np.cumsum(~gone))[texts.offsets]
            sizes.append(np.diff(texts.offsets))
            removed.append(np.diff(np.append(0, np.cumsum(gone))[texts.offsets]))
            runs.append(np.diff(np.append(0, np.cumsum(opens))[texts.offsets]))
            kept += [raw[x:y] for x, y in zip(left[:-1].tolist(), left[1:].tolist())]
        made = [pa.array(np.concatenate(x), pa.int64()) for x in (sizes, removed, runs)]
        return pa.Table.from_arrays([*(table.column(c) for c in columns), *made, pa.array(kept, pa.binary())], schema=schema)

    return run


def remove_repeats(docs: DataFrame, *, length: int = 50, id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ("doc_id",), names: tuple[str, ...] = ("n_bytes", "n_removed", "n_spans", "kept")) -> DataFrame:
    """The columns `keep` with the text's bytes, removed bytes, removed runs and remaining bytes, under `names`.

    Texts count as UTF-8; null is empty. Strings are judged on the texts as
    they came, not on what is left. Ids must be whole numbers; rows with the
    same id don't count as earlier than one another, and rows without an id
    come last. A cut may part a character, so decode the rest leniently.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    total = docs.select(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    use_small_batches(docs.sparkSession)
    columns = [f"__{i}" for i in range(len(keep))]
    source = docs.select(
        F.pmod(F.xxhash64(F.col(id).cast("string")), F.lit(blocks)).alias("block"), F.col(id).cast("long").alias("__id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("__text"),
        *(F.col(name).alias(column) for name, column in zip(keep, columns)),
    )
    anchors = source.groupBy("block").applyInArrow(_report_anchors(length, blocks), ANCHORS)
    shared = anchors.groupBy("bucket").applyInArrow(_find_shared, SHARED)
    stretches = source.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_stretches(length, blocks), STRETCHES)
    spans = stretches.groupBy("bucket").applyInArrow(_find_spans(length, blocks), SPANS)
    made = [T.StructField(name, T.LongType()) for name in ("__bytes", "__removed", "__spans")]
    schema = T.StructType([*source.schema.fields[3:], *made, T.StructField("__kept", BYTES)])
    cut = source.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(_cut_spans(columns, to_arrow_schema(schema)), schema)
    return cut.toDF(*keep, *names)


def remove_repeated_passages(spark, source: str) -> DataFrame:
    """What is left of every text of the documents table under `source` once repeated passages are gone."""
    cut = remove_repeats(spark.read.parquet(f"{source}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
