"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Similar anchors share one list of candidates. It is sorted once, by the most
that any anchor of the cluster could score with a candidate, given the angles
of both to the cluster's centre. Every anchor walks its cluster's list and
stops at the first candidate whose bound is below what the anchor still needs,
which certifies that nothing better follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarekit.llm.exact_search import as_matrix, whole_vectors
from tarekit.session import stored

STEP = 1024
ANYTHING = (0, -(1 << 62), 1 << 62)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and unit vectors; a zero vector has no direction and stays zero."""
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, vectors / np.where(lengths > 0, lengths, 1)[:, None]


def cluster(directions: np.ndarray, size: int = 128, turns: int = 4) -> np.ndarray:
    """Deal unit vectors into clusters of about `size` by spherical k-means. Clusters steer the search and don't change its result."""
    centres = directions[:: max(size, 1)]
    for _ in range(turns):
        nearest = (directions @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = _directions(sums)[1]
    return nearest


def shared_list(members: np.ndarray, lengths: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates by falling bound, and the bounds: the most that an anchor of length 1 among `members` can score with each.

    If a candidate is at angle a to the centre and no member at more than b,
    no member is closer to the candidate than a - b.
    """
    centre = _directions(members.sum(0, keepdims=True))[1][0]
    angle = lambda x: np.arccos(np.clip(x @ centre, -1, 1))
    bounds = lengths * np.cos(np.maximum(angle(directions) - angle(members).max(), 0))
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order] * (1 + 1e-9) + 1e-6  # covers the rounding of angles


def walk(anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, wanted: list[list[tuple[int, int, int]]], rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int, same_label: bool) -> Iterator[tuple[int, int, int, int]]:
    """For each anchor and each of its `wanted` (name, lowest, highest): anchor number, name, row number and score of the k best rows from lowest to highest.

    Of equal scores, the smaller id wins. An anchor never meets its own id.
    """
    lengths, directions = _directions(rows.astype(float))
    anchor_lengths, anchor_directions = _directions(anchors.astype(float))
    groups = cluster(anchor_directions)
    if np.abs(anchors).max(initial=1) * np.abs(rows).max(initial=1) * max(1, rows.shape[1]) < 1 << 53:
        anchors, rows = anchors.astype(float), rows.astype(float)  # exact, and much faster to multiply
    for group in np.unique(groups):
        members = np.flatnonzero(groups == group)
        order, bounds = shared_list(anchor_directions[members], lengths, directions)
        best = {(m, w): np.zeros((0, 3), np.int64) for m in members for w in range(len(wanted[m]))}
        for first in range(0, len(order), STEP):
            at = order[first : first + STEP]
            need = {m: min((found[-1, 0] if len(found := best[m, w]) == k else low for w, (_, low, high) in enumerate(wanted[m]) if low <= high), default=None) for m in members}
            members = np.array([m for m in members if need[m] is not None and bounds[first] * anchor_lengths[m] >= need[m]], np.int64)
            if not len(members):
                break
            for m, scores in zip(members, (anchors[members] @ rows[at].T).astype(np.int64)):
                fit = np.flatnonzero(((labels[at] == anchor_labels[m]) == same_label) & (ids[at] != anchor_ids[m]) & (scores >= need[m]))
                found = np.stack([scores[fit], ids[at[fit]], at[fit]], axis=1)
                for w, (_, low, high) in enumerate(wanted[m]):
                    new = np.concatenate([best[m, w], found[(found[:, 0] >= low) & (found[:, 0] <= high)]])
                    best[m, w] = new[np.lexsort((new[:, 1], -new[:, 0]))[:k]]
        for (m, w), found in best.items():
            yield from ((m, wanted[m][w][0], row, score) for score, _, row in found.tolist())


def best_within(anchors: DataFrame, rows: DataFrame, *, k: int, same_label: bool, range_rows: int = 16384, tile_anchors: int = 8192) -> DataFrame:
    """Rows (`anchor_id`, `name`, `vec_id`, `score`, `rank`): for each anchor and each of its `wanted` score ranges, the k best rows in it.

    Rows are dealt into ranges and anchors into tiles of bounded size; each pair
    of them is a group of its own. Both tables are read twice, so pass stored ones.
    """
    ranges, tiles = max(1, -(-rows.count() // range_rows)), max(1, -(-anchors.count() // tile_anchors))

    def deal(frame: DataFrame, own: str, groups: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(groups))).withColumn(other, every)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            width = max(len(x) for side in (left, right) for x in side.column("values"))
            wanted = [[(w["name"], w["lowest"], w["highest"]) for w in row] for row in left.column("wanted").to_pylist()]
            anchor_ids, anchor_labels, ids, labels = (side.column(c).to_numpy() for side in (left, right) for c in ("vec_id", "label"))
            found = [(anchor_ids[a], name, ids[r], score) for a, name, r, score in walk(as_matrix(left.column("values"), width), anchor_ids, anchor_labels, wanted, as_matrix(right.column("values"), width), ids, labels, k, same_label)]
        columns = zip(*found) if found else [[]] * 4
        return pa.table({name: pa.array(list(c), pa.int64()) for name, c in zip(("anchor_id", "name", "vec_id", "score"), columns)})

    left, right = deal(anchors, "tile", tiles, "range", ranges), deal(rows, "range", ranges, "tile", tiles)
    found = left.groupBy("range", "tile").cogroup(right.groupBy("range", "tile")).applyInArrow(run, "anchor_id long, name long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score at most as high and at least `least_percent` of it.

    Both tables have `vec_id`, `label` and whole-number `values`; shorter
    vectors are filled up with zeros. Anchors with the same id count once. An
    anchor whose positives score below zero has no negatives for them, and one
    without positives or negatives no rows.
    """
    rows, anchors = stored(rows.select("vec_id", F.col("label").cast("long"), "values"), "rows"), anchors.dropDuplicates(["vec_id"]).select("vec_id", F.col("label").cast("long"), "values")
    span = lambda name, lowest, highest: F.struct(name.cast("long").alias("name"), lowest.cast("long").alias("lowest"), highest.cast("long").alias("highest"))
    anchors = stored(anchors.withColumn("wanted", F.array(span(*map(F.lit, ANYTHING)))), "anchors")
    closest = stored(best_within(anchors, rows, k=positives, same_label=True).select("anchor_id", "vec_id", "score", "rank"), "positives")
    lowest = F.call_function("div", F.col("score") * least_percent + 99, F.lit(100))  # rounded up; above a score below zero
    wanted = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(span(F.col("rank"), lowest, F.col("score"))).alias("wanted"))
    found = best_within(stored(anchors.drop("wanted").join(wanted, "vec_id"), "anchors"), rows, k=negatives, same_label=False)
    named = closest.select("anchor_id", F.col("rank").cast("long").alias("name"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "name"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(spark, source: str) -> DataFrame:
    """Hard negatives for every hundredth row of the embeddings table under `source`, whose labels are made noisy by moving every seventh."""
    table = spark.read.parquet(f"{source}/embeddings.parquet").filter("label is not null")
    rows = whole_vectors(table, scale=256, keep=("label",))
    rows = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return mine_hard_negatives(rows, rows.filter(F.col("vec_id") % 100 == 0))
