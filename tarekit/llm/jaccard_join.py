"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Similar sets must share one of their first few shingles under any common
order, so only documents that meet at such a shingle are compared. Documents
that meet form a tile, sorted by set size; a document is compared only with
the band of sizes that can still be similar. Within a tile, a hashed bitmap
holds for each document the parity of its shingles by bucket. The bits in
which two bitmaps differ are at most as many as the shingles in which the sets
differ, which bounds the overlap from above.

Documents that may be similar form rough components. Each of these is then
compared within itself, first by bitmaps that grow with the sets and then by
the sorted sets themselves, and falls apart into the exact components. Every
step hands on only the links that hold its components together, so there are
never more links than documents compared. No link between components can be
missed.

Equal sets count as one node throughout, so thousands of copies cost no more
than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarekit.llm.arrays import BASE, Texts, lower_ascii, scramble, text_slices, use_small_batches, windows, word_hashes, words
from tarekit.llm.components import label_components
from tarekit.session import stored

WORDS = 64 // 8  # 64-bit words of a bitmap
COMMON = 1 << 19
SCREEN_BITS = 1 << 23
PART = 1 << 21  # shingles that a task compares with as many others


def hash_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct shingle, sorted by both. A text with fewer words than `size` has its whole sequence as one.

    Hashes keep all 64 bits, as texts with millions of shingles would have
    equal ones among shorter hashes.
    """
    texts = texts._replace(data=lower_ascii(texts.data))
    found = words(texts)
    hashes = word_hashes(texts.data, found.begin, found.end)
    shingles, at = windows(hashes, found.text, size)
    text = found.text[at]
    short = np.flatnonzero(np.isin(np.bincount(found.text, minlength=len(texts.offsets) - 1), np.arange(1, size)))
    first = np.searchsorted(found.text, short)
    for t, a, b in zip(short.tolist(), first.tolist(), np.searchsorted(found.text, short, "right").tolist()):
        mixed = np.zeros(1, np.uint64)
        for h in hashes[a:b]:
            mixed = mixed * np.uint64(BASE) + h
        shingles, text = np.append(shingles, scramble(mixed + np.uint64(b - a))), np.append(text, t)
    order = np.lexsort((shingles, text)) if len(short) else _by_text(shingles, text)
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return text[new], shingles[new]


def _by_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Sort the values within each text; the texts are in order already."""
    cut = np.flatnonzero(np.diff(text, prepend=-1))
    return np.concatenate([a + np.argsort(values[a:b]) for a, b in zip(cut, [*cut[1:], len(text)])] or [np.zeros(0, np.int64)])


def _parities(shingles: np.ndarray, room: int = 1) -> bytes:
    """Whether each bucket has an odd number of shingles, with at least `room` buckets for each shingle."""
    buckets = 1 << max(6, (room * len(shingles)).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1).tobytes()


def _hashed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For rows (id, text), a slice at a time: ids, set keys, cuts and shingles. Set i is shingles[cut[i]:cut[i + 1]], sorted; equal sets have equal keys."""
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            n = len(texts.offsets) - 1
            text, shingles = hash_shingles(texts, size)
            cut = np.searchsorted(text, np.arange(n + 1))
            sums = np.zeros(len(text) + 1, np.uint64)
            np.cumsum(scramble(shingles + np.uint64(BASE)), out=sums[1:])
            keys = scramble(sums[cut[1:]] - sums[cut[:-1]] + np.diff(cut).astype(np.uint64)).view(np.int64)
            yield batch.column(0).slice(texts.first, n), keys, cut, shingles


def common_shingles(source: DataFrame, size: int, *, chunk: int = 1 << 21, least: int = 3) -> np.ndarray:
    """The shingles that stand in many different sets, most common last; at most COMMON of them.

    Every task counts the shingles of its sets in chunks of about `chunk` and
    reports those in at least `least` sets of a chunk. Documents then meet at
    their rarer shingles, and those that only share a passage hardly ever do.
    The list only orders the search and has no part in which documents are
    similar.
    """

    def run(batches):
        held, count = {}, 0

        def report():
            hashes, number = np.unique(np.concatenate(list(held.values())), return_counts=True)
            often = number >= least
            return pa.RecordBatch.from_arrays([pa.array(hashes[often].astype(np.int64)), pa.array(number[often])], ["shingle", "documents"])

        for _, keys, cut, shingles in _hashed(batches, size):
            for key, a, b in zip(keys.tolist(), cut[:-1].tolist(), cut[1:].tolist()):
                if key not in held:
                    held[key] = shingles[a:b].copy()
                    count += b - a
                if count >= chunk:
                    yield report()
                    held, count = {}, 0
        if held:
            yield report()

    found = source.mapInArrow(run, "shingle long, documents long").groupBy("shingle").agg(F.sum("documents").alias("documents"))
    rows = found.orderBy(F.desc("documents"), "shingle").limit(COMMON).toPandas()
    return rows["shingle"].to_numpy(np.int64)[::-1].copy().view(np.uint64)


def shingle_signatures(source: DataFrame, size: int, percent: int) -> DataFrame:
    """What the search needs of each document's set of shingles: their number, a key equal for equal sets, a short bitmap, a wide one that grows with the set, and the shingles at which it can meet a similar set.

    With n shingles of which at least `percent` must be shared, one of the
    first n - ceil(n * percent / 100) + 1 is. Common shingles come last.
    """
    common = common_shingles(source, size)
    shared = source.sparkSession.sparkContext.broadcast((np.sort(common), np.argsort(common)))

    def first_ones(own: np.ndarray) -> bytes:  # not a memoryview, which Arrow never lets go of
        hashes, rank = shared.value
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            known = hashes[at] == own
            own = np.concatenate([own[~known], own[known][np.argsort(rank[at[known]])]])
        return own[: len(own) - -(-len(own) * percent // 100) + 1].astype("<i8").tobytes()

    def run(batches):
        for ids, keys, cut, shingles in _hashed(batches, size):
            n = len(keys)
            text = np.repeat(np.arange(n), np.diff(cut))
            filled = np.bincount(text * (WORDS * 64) + (shingles % np.uint64(WORDS * 64)).astype(np.int64), minlength=n * WORDS * 64)
            maps = np.packbits((filled & 1).astype(bool).reshape(n, -1), axis=1)
            sets = [shingles[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
            binary = [pa.array(x, pa.binary()) for x in ([m.tobytes() for m in maps], map(_parities, sets), map(first_ones, sets))]
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(cut)), pa.array(keys), *binary], ["doc_id", "n_shingles", "key", "bitmap", "wide", "first"])

    return source.mapInArrow(run, f"doc_id {source.dtypes[0][1]}, n_shingles long, key long, bitmap binary, wide binary, first binary")


def _whole_sets(source: DataFrame, size: int, sets: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows (`key`, `value`) with the sorted shingles for all `keys`, and a few others. The sets are made anew from the texts of one document for each key, as all of them together take more room than the texts."""

    def run(batches):
        for _, keys, cut, shingles in _hashed(batches, size):
            raw = shingles.astype("<u8").tobytes()
            whole = [raw[8 * a : 8 * b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(whole, pa.binary())], ["key", "value"])

    ids = sets.select("key", "doc_id").join(keys, "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    return _screen(source, ids.select("doc_id")).mapInArrow(run, "key long, value binary")


def _meetings(sets: DataFrame) -> DataFrame:
    """Rows (`shingle`, `key`) for the shingles at which a set can meet a similar one."""

    def run(batches):
        for batch in batches:
            first = batch.column(1).to_pylist()
            keys = np.repeat(batch.column(0).to_numpy(), [len(x) // 8 for x in first])
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(first), "<i8")), pa.array(keys)], ["shingle", "key"])

    return sets.select("key", "first").mapInArrow(run, "shingle long, key long")


def _whole_tiles(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Batches sorted by their first column as tables of about `rows` rows that split none of its values."""
    held, count = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        count += len(batch)
        shingle = batch.column(0).to_numpy()
        if count >= rows and held[0].column(0)[0].as_py() != shingle[-1]:
            cut = int(np.searchsorted(shingle, shingle[-1]))
            done = pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            if not cut:  # the last shingle began in an earlier batch
                first = int(np.searchsorted(done.column(0).to_numpy(), shingle[-1]))
                rest, done = done.slice(first).to_batches(), done.slice(0, first)
            else:
                rest = []
            yield done
            held = [*rest, batch.slice(cut)]
            count = sum(map(len, held))
    if held:
        yield pa.Table.from_batches(held)


def _met(rows: DataFrame) -> DataFrame:
    """The documents that meet at a shingle as distinct rows (`tile`, `key`).

    A tile is named by its keys. A passage or a near copy brings the same
    documents together at many shingles, and all of these become one tile.
    Should two tiles ever get the same name, they are compared as one, which
    loses no pair.
    """

    def run(batches):
        for rows in _whole_tiles(batches):
            shingle, key = (rows.column(c).to_numpy() for c in ("shingle", "key"))
            new = np.ones(len(key), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])
            shingle, key = shingle[new], key[new]
            start = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            count = np.diff(np.append(start, len(key)))
            names = scramble(np.add.reduceat(scramble(key.view(np.uint64) + np.uint64(BASE)), start) + count.astype(np.uint64)).view(np.int64)
            several = np.repeat(count > 1, count)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, count)[several]), pa.array(key[several])], ["tile", "key"])

    met = rows.repartition("shingle").sortWithinPartitions("shingle", "key").mapInArrow(run, "tile long, key long")
    return met.repartition("key").dropDuplicates(["tile", "key"])


def similar_enough(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def connect(size: np.ndarray, overlap: Callable[[int, np.ndarray], np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Just enough pairs of similar documents to connect all that are connected by similar pairs.

    Documents must be sorted by size; `overlap` tells how many shingles one of
    them shares with others.
    """
    last = np.searchsorted(size, size * 100 // percent, "right")
    found = []
    group = np.arange(len(size))
    for i in range(len(size) - 1):
        others = np.arange(i + 1, last[i])
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        others = others[similar_enough(overlap(i, others), size[others], size[i], percent)]
        if len(others):
            _, one = np.unique(group[others], return_index=True)
            joined = np.isin(group, group[others])
            others = others[one]
            group[joined] = group[i]
            found.append((np.full(len(others), i), others))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def compare_tile(size: np.ndarray, maps: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the documents of a tile that may be similar by their short bitmaps."""

    def most(i: int, others: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(maps[others] ^ maps[i]).sum(1, dtype=np.int64)
        return np.minimum((size[others] + size[i] - differ) // 2, size[i])

    return connect(size, most, percent)


def compare_maps(size: np.ndarray, maps: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the documents that may be similar by bitmaps that grow with the sets."""
    return connect(size, _most_shared(size, maps), percent)


def compare_sets(size: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the documents that are similar by their sorted sets."""
    most = _most_shared(size, [np.frombuffer(_parities(s, 4), np.uint64) for s in sets])

    def shared(i: int, others: np.ndarray) -> np.ndarray:
        own, count = sets[i], most(i, others)
        for k in np.flatnonzero(similar_enough(count, size[others], size[i], percent)).tolist():
            other = sets[others[k]]
            count[k] = np.count_nonzero(other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own)
        return count

    return connect(size, shared, percent)


def _most_shared(size: np.ndarray, maps: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """An upper bound of the overlap from bitmaps, of which a longer one folds to the length of a shorter one."""
    width = np.array([len(m) for m in maps])
    widths, first = np.unique(width, return_index=True)  # larger sets come later and have no shorter bitmaps
    tables = [np.stack(maps[a:b]) for a, b in zip(first, [*first[1:], len(maps)])]

    def most(i: int, others: np.ndarray) -> np.ndarray:
        differ = []
        cuts = np.searchsorted(others, [*first, len(maps)])
        for table, start, a, b in zip(tables, first, cuts, cuts[1:]):
            if a < b:
                folded = np.bitwise_xor.reduce(table[others[a:b] - start].reshape(b - a, -1, width[i]), axis=1)
                differ.append(np.bitwise_count(folded ^ maps[i]).sum(1, dtype=np.int64))
        return np.minimum((size[others] + size[i] - np.concatenate(differ)) // 2, size[i])

    return most


def _candidates(tiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (`a`, `b`) of keys that connect what may be similar in each tile."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        tile, key, size = (rows.column(c).to_numpy() for c in ("tile", "key", "n_shingles"))
        maps = np.frombuffer(b"".join(rows.column("bitmap").to_pylist()), np.uint64).reshape(-1, WORDS)
        order = np.lexsort((key, size, tile))
        tile, key, size, maps = tile[order], key[order], size[order], maps[order]
        start = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        count = np.diff(np.append(start, len(tile)))
        pairs = []
        for gap in range(1, 8):  # small tiles: all at once, by distance in the tile
            i = np.flatnonzero(np.repeat(count <= 8, count) & (np.arange(len(tile)) + gap < np.repeat(start + count, count)))
            j = i + gap
            differ = np.bitwise_count(maps[i] ^ maps[j]).sum(1, dtype=np.int64)
            fit = similar_enough(np.minimum((size[i] + size[j] - differ) // 2, size[i]), size[i], size[j], percent)
            pairs.append((key[i[fit]], key[j[fit]]))
        for s, c in zip(start[count > 8].tolist(), count[count > 8].tolist()):
            i, j = compare_tile(size[s : s + c], maps[s : s + c], percent)
            pairs.append((key[s + i], key[s + j]))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    sorted_tiles = tiles.select("tile", "key", "n_shingles", "bitmap").repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(lambda batches: map(compare, _whole_tiles(batches)), "a long, b long")


def _parts(members: DataFrame, room: int) -> DataFrame:
    """Deal the members (`component`, `key`, `n_shingles`) to tiles in which each meets every other one of its component.

    A component with more than `room` shingles is cut into parts, and every two
    parts form a tile, so that no task holds more than two of them.
    """
    weight = F.sum(F.col("n_shingles") + 256)  # a small set takes room of its own
    parts = members.groupBy("component").agg(F.ceil(weight / room).alias("parts"))
    own = members.join(parts, "component").withColumn("own", F.expr("pmod(key, parts)"))
    dealt = own.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).filter("own <> other or parts = 1")
    return dealt.select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "key", "n_shingles")


def _links_within(tiles: DataFrame, values: DataFrame, compare: Callable, percent: int) -> DataFrame:
    """Pairs (`a`, `b`) of keys that connect what `compare` finds similar in each tile by the values (`key`, `value`)."""

    def run(rows: pa.Table) -> pa.RecordBatch:
        tile, key, size = (rows.column(c).to_numpy() for c in ("tile", "key", "n_shingles"))
        found = [np.frombuffer(v.as_buffer(), np.uint64) for v in rows.column("value")]
        order = np.lexsort((key, size, tile))
        tile, key, size = tile[order], key[order], size[order]
        start = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])).tolist()
        pairs = [np.zeros((2, 0), np.int64)]
        for a, b in zip(start, [*start[1:], len(tile)]):
            i, j = compare(size[a:b], [found[k] for k in order[a:b].tolist()], percent)
            pairs.append(np.stack([key[a + i], key[a + j]]))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(pairs, axis=1)], ["a", "b"])

    rows = tiles.join(values, "key").select("tile", "key", "n_shingles", "value").repartition("tile").sortWithinPartitions("tile")
    return rows.mapInArrow(lambda batches: map(run, _whole_tiles(batches, 1000)), "a long, b long")


def _screen(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose first column has a value of the only column of `keys`, and a few others.

    All keys together set bits in a map of a fixed megabyte that every task
    gets. The more keys there are, the more other rows pass; none is lost.
    """
    bit = F.pmod(F.xxhash64(keys.columns[0]), F.lit(SCREEN_BITS))
    marks = keys.groupBy((bit / 32).cast("int").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits"))
    table = np.zeros(SCREEN_BITS // 32, np.int64)
    found = marks.toPandas()
    table[found["word"]] = found["bits"]
    shared = rows.sparkSession.sparkContext.broadcast(table.astype(np.uint32))

    def run(batches):
        for batch in batches:
            at = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([c.filter(pa.array((shared.value[at // 32] >> (at % 32).astype(np.uint32) & 1).astype(bool))) for c in batch.columns[1:]], batch.schema.names[1:])

    return rows.select(bit.alias("__bit"), *rows.columns).mapInArrow(run, rows.schema)


def group_near_duplicates(docs: DataFrame, *, size: int = 4, percent: int = 85, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of distinct shingles and its component: the smallest id that links of similar documents reach.

    Two documents are similar if they share at least `percent` of the shingles
    that either has. Null, empty and blank texts have no shingle and are alone.
    `docs` is read several times, so pass a stored table.
    """
    use_small_batches(docs.sparkSession)
    source = docs.select(F.col(id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = stored(shingle_signatures(source, size, percent), "signatures")
    bitmaps = sets.select("key", "n_shingles", "bitmap").dropDuplicates(["key"])
    tiles = stored(_met(_meetings(sets)).join(bitmaps, "key"), "tiles")
    sizes = bitmaps.select("key", "n_shingles")
    rough = label_components(_candidates(tiles, percent)).toDF("key", "component")
    wide = _screen(sets.select("key", F.col("wide").alias("value")), rough.select("key")).dropDuplicates(["key"])
    closer = label_components(_links_within(_parts(rough.join(sizes, "key"), 8 * PART), wide, compare_maps, percent)).toDF("key", "component")
    whole = _whole_sets(source, size, sets, closer.select("key")).dropDuplicates(["key"])
    links = _links_within(_parts(closer.join(sizes, "key"), PART), whole, compare_sets, percent)
    named = label_components(links).toDF("key", "component")
    nodes = sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key")).join(named, "key", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "key"))
    smallest = nodes.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return nodes.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def find_near_duplicates(spark, source: str) -> DataFrame:
    """Near-duplicate groups over every row of the documents table under `source`."""
    return group_near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
