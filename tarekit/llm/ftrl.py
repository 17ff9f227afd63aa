"""Linear classifiers trained with follow-the-regularised-leader, and the bounded samples they learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Example = tuple[np.ndarray, np.ndarray, int]


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def train(examples: list[Example], size: int, classes: int, *, rate: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0, epochs: int = 3, seed: int = 7) -> np.ndarray:
    """Weights of a multinomial logistic regression, one row for each feature and a last row for the intercept.

    An example is its feature numbers, their values and its class. Each weight
    has its own learning rate, which falls with the squared gradients that it
    has seen. The elastic net acts through `l1`, which leaves a weight at zero
    until its gradients add up to more than that, and `l2`, which shrinks it.
    The intercept isn't regularised.
    """
    z, n, weights = np.zeros((size + 1, classes)), np.zeros((size + 1, classes)), np.zeros((size + 1, classes))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            features, values, label = examples[k]
            at, x = np.append(features, size), np.append(values, 1.0)[:, None]
            w = weights[at]
            error = softmax((w * x).sum(0))
            error[label] -= 1
            gradient = x * error
            old = n[at]
            new = old + gradient**2
            total = z[at] + gradient - (np.sqrt(new) - np.sqrt(old)) / rate * w
            threshold = np.full((len(at), 1), l1)
            threshold[-1] = 0
            weights[at] = -np.sign(total) * np.maximum(np.abs(total) - threshold, 0) / ((beta + np.sqrt(new)) / rate + l2 * (threshold > 0))
            z[at], n[at] = total, new
    return weights


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true classes of unseen examples are likeliest."""
    if not len(labels):
        return 1.0
    rows = np.arange(len(labels))
    return float(min(np.geomspace(0.05, 10, 60), key=lambda t: -np.log(softmax(scores / t)[rows, labels] + 1e-12).sum()))


def remainder(id: str | Column, divisor: int) -> Column:
    """crc32 of the id's text modulo `divisor`, which deals documents into fixed folds; 0 for a null id."""
    return F.coalesce(F.crc32((F.col(id) if isinstance(id, str) else id).cast("string").cast("binary")) % divisor, F.lit(0))


def sample_classes(rows: DataFrame, label: str, id: str, per_class: int, all_classes: int = 200_000) -> DataFrame:
    """About `per_class` rows of each class, all rows of a smaller one, with the `share` of its class that was taken.

    Rows are chosen by a hash of their id, so a rerun takes the same ones. With
    so many classes that this would be more than `all_classes` rows, each gets
    its part of that number instead, so the sample stays bounded and no class is
    left out.
    """
    sizes = rows.groupBy(label).count()
    per_class = max(1, min(per_class, all_classes // max(1, sizes.count())))
    shares = sizes.select(F.col(label).alias("__class"), (F.lit(float(per_class)) / F.col("count")).alias("__share"))
    place = F.pmod(F.xxhash64(F.col(id).cast("string")), F.lit(1 << 20)) / float(1 << 20)
    chosen = rows.join(F.broadcast(shares), F.col(label) == F.col("__class")).filter(place < F.col("__share"))
    return chosen.withColumn("share", F.least("__share", F.lit(1.0))).drop("__class", "__share")
