"""Toxicity scores from hashed words, word pairs and skip-grams.

A logistic regression is trained with follow-the-regularised-leader: each
weight has its own learning rate, and an L1 penalty leaves all but a few
weights at exactly zero. What remains is a small table that every task gets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarekit.llm import ftrl
from tarekit.llm.arrays import BASE, Texts, add_text_columns, lower_ascii, scramble, word_hashes, words
from tarekit.session import stored

BITS = 20


@cache
def _between() -> np.ndarray:
    """Every ASCII character but letters and digits parts words."""
    table = np.zeros(256, bool)
    table[:128] = [not chr(c).isalnum() for c in range(128)]
    return table


def count_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed number of every word, pair of neighbours and pair with one word between them, ignoring ASCII case."""
    texts = texts._replace(data=lower_ascii(texts.data))
    found = words(texts, _between())
    single = word_hashes(texts.data, found.begin, found.end)
    text, hashes = [found.text], [single]
    for gap in (1, 2):
        same = np.flatnonzero(found.text[gap:] == found.text[:-gap]) if len(single) > gap else np.zeros(0, np.int64)
        hashes.append(scramble(single[same] * np.uint64(BASE) + single[same + gap] + np.uint64(gap)))
        text.append(found.text[same])
    return np.concatenate(text), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        full = np.zeros(1 << BITS)
        full[self.features] = self.weights
        return full


def telling_features(examples: list[ftrl.Example], least: float = 2.5, rows: int = 3) -> np.ndarray:
    """Mark the features that occur in at least `rows` texts, and in one class more often than chance explains (`least` standard errors)."""
    seen = [np.bincount(np.concatenate([f for f, _, y in examples if y == c] or [np.zeros(0, np.int64)]), minlength=1 << BITS) for c in (0, 1)]
    size = [max(1, sum(y == c for *_, y in examples)) for c in (0, 1)]
    share = (seen[0] + seen[1]) / sum(size)
    error = np.sqrt(np.maximum(share * (1 - share) * (1 / size[0] + 1 / size[1]), 1e-12))
    return (seen[0] + seen[1] >= rows) & (np.abs(seen[1] / size[1] - seen[0] / size[0]) >= least * error)


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, text: str = "text", label: str = "toxic", id: str = "doc_id", per_class: int = 4000) -> ToxicityModel:
    """Fit a model on the texts of `docs` that `labels` marks 0 or 1; rows with a null text or label are left out.

    At most about `per_class` texts of each class are used; the intercept makes up
    for that, so scores refer to the balance of all labelled texts. They are
    chosen by id, so that texts are read where they lie and never shuffled. Features that say
    nothing about the class are left out first, as a long text has thousands
    of rare words by which the model could learn it by heart. With one class
    only, every text gets that class's share.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).filter("text is not null")
    marks = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    chosen = stored(ftrl.sample_classes(marks.join(texts.select("id"), "id", "left_semi"), "label", "id", per_class), "examples")
    examples = texts.join(F.broadcast(chosen), "id")

    def make():
        def work(texts):
            text, feature = count_features(texts)
            key = np.unique(text << BITS | feature)
            cut = np.searchsorted(key >> BITS, np.arange(len(texts.offsets)))
            feature = (key & ((1 << BITS) - 1)).astype("<i4")
            return [pa.array([feature[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())]

        return work

    chosen = add_text_columns(examples, "text", [T.StructField("features", T.BinaryType())], make)
    chosen = chosen.select("id", "label", "features", "share").toPandas().sort_values("id")
    examples = [(np.frombuffer(raw, "<i4"), int(y)) for raw, y in zip(chosen["features"], chosen["label"])]
    toxic = sum(y for _, y in examples)
    if not 0 < toxic < len(examples):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((toxic + 0.5) / (len(examples) - toxic + 0.5))))
    telling = telling_features([(f, None, y) for f, y in examples])
    examples = [(f := features[telling[features]], np.ones(len(f)), y) for features, y in examples]
    weights = ftrl.train(examples, 1 << BITS, 2, rate=0.3, l1=4.0, l2=0.0, epochs=5)
    weights = weights[:, 1] - weights[:, 0]
    features = np.flatnonzero(weights[:-1])
    share = dict(zip(chosen["label"], chosen["share"]))
    return ToxicityModel(features, weights[features], float(weights[-1] + np.log(share[0] / share[1])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with the probability that each whole text is toxic; a feature counts once for each text. Null and empty texts get the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        table, intercept = shared.value.table(), shared.value.intercept

        def work(texts):
            n = len(texts.offsets) - 1
            text, feature = count_features(texts)
            known = table[feature] != 0
            key = np.unique(text[known] << BITS | feature[known])
            total = np.bincount(key >> BITS, table[key & ((1 << BITS) - 1)], n) + intercept
            return [pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))), pa.float64())]

        return work

    return add_text_columns(docs, text, [T.StructField(score, T.DoubleType())], make)


def predict_toxicity(spark, source: str) -> DataFrame:
    """Toxicity of every row of the documents table under `source`; a fifth of the rows never teach the model."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").withColumn("held_out", ftrl.remainder("doc_id", 5) == 0)
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs.filter(~F.col("held_out")), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
