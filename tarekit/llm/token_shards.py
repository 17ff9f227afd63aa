"""Training-order shards of fixed-length token sequences.

Texts are tokenised and joined into sequences of equal length. A keyed Feistel
permutation gives each sequence a global slot, so that reading slots in order
is a fixed shuffle of the corpus which needs no list of numbers. The network
permutes a power of four; a slot beyond the last sequence is permuted again
until it falls inside. Shards are plain files of ids that hold ranges of slots
at a fixed stride, so a reader that stopped after any slot finds the next one by
arithmetic.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarekit.llm.arrays import scramble, text_slices, use_small_batches
from tarekit.llm.byte_pairs import default_vocabulary
from tarekit.llm.packing import fast_encoder
from tarekit.session import scratch_dir, stored

ROUNDS = 6
ROWS_AT_ONCE = 1000


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 to size - 1 that depends on the key."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, keys = np.uint64((1 << half) - 1), scramble(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    out = numbers.astype(np.uint64)
    left = np.arange(len(out))
    while len(left):
        a, b = out[left] >> np.uint64(half), out[left] & mask
        for own in keys:
            a, b = b, a ^ (scramble(b + own) & mask)
        out[left] = a << np.uint64(half) | b
        left = left[out[left] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, *, length: int = 2048, text: str = "text", end: int = 0) -> DataFrame:
    """Rows (`part`, `place`, `tokens`): each task's texts as one stream of ids, each text closed by `end`, cut at every `length` ids.

    Ids are little-endian unsigned 16-bit numbers if the vocabulary fits, else
    32-bit ones. The last sequence of a task is filled up with `end`. Null and
    empty texts add only their end.
    """

    def run(batches):
        tool = fast_encoder(vocabulary)
        kind = "<u2" if max(tool.vocabulary.strings) < 1 << 16 else "<u4"
        part, place, rest = TaskContext.get().partitionId(), 0, np.zeros(0, kind)

        def rows(ids: np.ndarray):
            whole = ids.reshape(-1, length)
            places = np.arange(place, place + len(whole))
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(whole), part), pa.int64()), pa.array(places), pa.array([x.tobytes() for x in whole], pa.binary())], ["part", "place", "tokens"])

        for batch in batches:
            for texts in text_slices(batch.column(0)):
                ids, offsets = tool.encode(texts)
                stream = np.concatenate([rest, np.insert(ids, offsets[1:], end).astype(kind)])
                full = len(stream) // length
                rest = stream[full * length :]
                if full:
                    yield rows(stream[: full * length])
                    place += full
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), end, kind)))

    use_small_batches(docs.sparkSession)
    return docs.select(F.col(text).cast("string")).mapInArrow(run, "part long, place long, tokens binary")


def training_order(sequences: DataFrame, *, key: int = 2024, per_shard: int = 8192) -> DataFrame:
    """Give every sequence its slot, shard and byte offset there, sorted by slot. Each partition holds one whole shard.

    `sequences` is read twice and must have the same parts both times: a stored
    table, or texts tokenised anew under `keep_file_splits`. One row for each
    part, that is for each task that made it, is all that is gathered and
    broadcast to number the sequences, which are shuffled only into their order.
    """
    parts = stored(sequences.groupBy("part").count(), "parts")
    before = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    size = parts.agg(F.sum("count")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), size, key))

    numbered = sequences.join(F.broadcast(before), "part").select(slot(F.col("before") + F.col("place")).alias("slot"), "tokens")
    sharded = numbered.select("slot", F.expr(f"slot div {per_shard}").alias("shard"), (F.col("slot") % per_shard * F.length("tokens")).alias("byte_offset"), "tokens")
    # Shards are equal in size, so no pass over the sequences is needed to find even ranges.
    return sharded.repartitionById(max(1, -(-size // per_shard)), F.col("shard").cast("int")).sortWithinPartitions("slot")


def keep_file_splits(spark) -> None:
    """Cut files for tasks the same way however many cores the session has at the time, unless it says how."""
    name = "spark.sql.files.minPartitionNum"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, spark.sparkContext.defaultParallelism)


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard of `training_order` as one file of its sequences' ids, without header or separators, in a new folder that all executors share.

    A task writes under a name of its own and renames the finished file, so
    repeated or parallel attempts leave one whole file for each shard. Slots
    that are missing or taken twice raise an error.
    """
    files, folder = FileSystem.from_uri(path)
    if files.get_file_info(folder).type != FileType.NotFound:
        raise FileExistsError(path)
    files.create_dir(folder)

    def run(batches):
        files, folder = FileSystem.from_uri(path)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for shard, own in groupby(rows, itemgetter(0)):
            name, draft = _shard_file(folder, shard), f"{folder}/_{uuid4().hex}"
            first = last = None
            with files.open_output_stream(draft) as out:
                for _, slot, tokens in own:
                    if last is not None and slot != last + 1:
                        raise ValueError(f"slot {slot} follows {last}")
                    first, last = slot if first is None else first, slot
                    out.write(tokens)
            if files.get_file_info(name).type == FileType.NotFound:
                files.move(draft, name)
            else:  # another attempt was first, with the same bytes
                files.delete_file(draft)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (first, last)], ["first", "last"])

    use_small_batches(ordered.sparkSession, ROWS_AT_ONCE)
    written = ordered.select("shard", "slot", "tokens").mapInArrow(run, "first long, last long")
    end, count = written.agg(F.max("last") + 1, F.sum(F.col("last") - F.col("first") + 1)).first()
    if end != count:
        raise ValueError(f"{count} sequences for {end} slots")


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/{shard:08d}.bin"


def read_from(spark, path: str, slot: int = 0, *, stride: int = 4096, per_shard: int = 8192) -> DataFrame:
    """All sequences from `slot` on, in training order; earlier shards aren't opened. `stride` is the number of bytes of a sequence."""
    files, folder = FileSystem.from_uri(path)
    shards = sum(file.extension == "bin" for file in files.get_file_info(FileSelector(folder)))
    first = min(slot // per_shard, shards)

    def run(batches):
        files, folder = FileSystem.from_uri(path)
        for shard in (shard for batch in batches for shard in batch.column(0).to_pylist()):
            place = max(0, slot - shard * per_shard)
            with files.open_input_file(_shard_file(folder, shard)) as file:
                file.seek(min(place * stride, file.size()))
                while raw := file.read(ROWS_AT_ONCE * stride):
                    places = place + np.arange(len(raw) // stride)
                    tokens = pa.Array.from_buffers(pa.binary(stride), len(places), [None, pa.py_buffer(raw)]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(shard * per_shard + places), pa.array(np.full(len(places), shard)), pa.array(places * stride), tokens], ["slot", "shard", "byte_offset", "tokens"])
                    place += len(places)

    return spark.range(first, shards, 1, max(1, shards - first)).mapInArrow(run, "slot long, shard long, byte_offset long, tokens binary")


def order_for_training(spark, source: str, vocabulary: str | None = None, shards: str | None = None) -> DataFrame:
    """Write the documents table under `source` as shards of token sequences in training order, and read them back.

    The shards go to the new folder `shards`, or to one under the shared
    checkpoint folder. Texts are tokenised once to count sequences and once to
    write them, as storing all tokens in between takes as much room as the texts.
    """
    keep_file_splits(spark)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    path = shards or scratch_dir(spark, "shards")
    write_shards(training_order(token_sequences(docs, vocabulary or default_vocabulary())), path)
    return read_from(spark, path)
