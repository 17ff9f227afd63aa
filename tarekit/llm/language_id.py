"""Language identification from character n-grams.

A text's runs of one to three characters are hashed into buckets and weighted
by TF-IDF. A multinomial logistic regression, kept sparse by an elastic net,
scores the languages; a temperature fitted on texts that it hasn't seen turns
the scores into honest probabilities.

The model learns from a bounded sample of labelled texts, but the document
frequencies come from every labelled text outside the held-out fold.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarekit.llm import ftrl
from tarekit.llm.arrays import Texts, add_text_columns, text_slices

BITS = 13
BUCKETS = 1 << BITS
LONGEST = 3
ROWS = 32
UNDETERMINED = "und"


@cache
def _lower() -> np.ndarray:
    """The lower-case form of every code point, if that is a single one."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for c in range(sys.maxunicode + 1):
        if len(low := chr(c).lower()) == 1:
            table[c] = ord(low)
    return table


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def count_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and count of every n-gram bucket that occurs, and whether each text has a letter."""
    n = len(texts.offsets) - 1
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    lead = np.zeros(len(texts.data) + 1, np.int32)
    np.cumsum((texts.data & 0xC0) != 0x80, out=lead[1:])
    cut = lead[texts.offsets]
    lettered = np.diff(np.concatenate([[0], np.cumsum(_letters()[codes])])[cut]) > 0
    codes = _lower()[codes]
    total = np.zeros((n, BUCKETS), np.int64)
    mixed = np.zeros(len(codes), np.uint32)
    for size in range(1, min(LONGEST, len(codes)) + 1):
        mixed = mixed[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :] + np.uint32(size)
        bucket = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.int64)
        for k, (a, b) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())):
            if b - a >= size:
                total[k] += np.bincount(bucket[a : b - size + 1], minlength=BUCKETS)
    at = np.flatnonzero(total)
    return at // BUCKETS, at % BUCKETS, total.ravel()[at], lettered


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def weigh(self, text: np.ndarray, bucket: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
        """TF-IDF values with unit length for each text."""
        values = (1 + np.log(count)) * self.rarity[bucket]
        return values / np.sqrt(np.maximum(np.bincount(text, values**2, n), 1e-12))[text]

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        n = len(texts.offsets) - 1
        text, bucket, count, lettered = count_ngrams(texts)
        if not self.languages:
            return [UNDETERMINED] * n, np.zeros(n)
        values = self.weigh(text, bucket, count, n)
        scores = np.stack([np.bincount(text, values * w[bucket], n) for w in self.weights[:-1].T], axis=1) + self.weights[-1]
        chances = ftrl.softmax(scores / self.temperature)
        best = chances.argmax(1)
        return [self.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)], np.where(lettered, chances.max(1), 0.0)


def _document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts. Every task sends one small row for each bucket."""

    def run(batches):
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for texts in text_slices(batch.column(0), rows=ROWS):
                total += np.bincount(count_ngrams(texts)[1], minlength=BUCKETS)
                n += texts.last - texts.first
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([*range(BUCKETS), -1], pa.int32()), pa.array([*total.tolist(), n], pa.int64())], ["bucket", "documents"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(run, "bucket int, documents long").groupBy("bucket").agg(F.sum("documents").alias("documents"))
    found = {r["bucket"]: r["documents"] for r in counted.collect()}
    return np.array([found.get(b, 0) for b in range(BUCKETS)]), found.get(-1, 0)


def learn_languages(labelled: DataFrame, *, text: str = "text", label: str = "lang", id: str = "doc_id", per_language: int = 600) -> LanguageModel:
    """Fit a model on labelled texts; rows with a null text or label are left out.

    The weights are fitted on about `per_language` texts of each language, of
    which a fifth, chosen by a hash of the id, serves to set the temperature; the
    texts of a language with fewer than five all train. Without any labelled text, the
    model calls everything undetermined.
    """
    rows = labelled.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("label")).dropna(subset=["text", "label"])
    frequencies, n = _document_frequencies(rows, "text")
    rarity = np.log((1 + n) / (1 + frequencies)) + 1

    def make():
        def work(texts):
            text, bucket, count, _ = count_ngrams(texts)
            cut = np.searchsorted(text, np.arange(len(texts.offsets)))
            return [pa.array([values[a:b].astype("<i4").tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()) for values in (bucket, count)]

        return work

    sample = ftrl.sample_classes(rows, "label", "id", per_language)
    fields = [T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())]
    place = F.xxhash64(F.col("id").cast("string"), F.lit("temperature")).alias("place")
    chosen = add_text_columns(sample, "text", fields, make, rows=ROWS).select("id", "label", "buckets", "counts", place).toPandas().sort_values("id")
    by_label = chosen.groupby("label")["place"]
    unseen = (by_label.rank(method="first") <= by_label.transform("size") // 5).tolist()
    languages = sorted(set(chosen["label"]))
    model = LanguageModel(languages, rarity, np.zeros((BUCKETS + 1, len(languages))))
    examples = []
    for name, buckets, counts in zip(chosen["label"], chosen["buckets"], chosen["counts"]):
        bucket, count = np.frombuffer(buckets, "<i4"), np.frombuffer(counts, "<i4")
        examples.append((bucket, model.weigh(np.zeros(len(bucket), np.int64), bucket, count, 1), languages.index(name)))
    if len(languages) < 2:
        return model
    weights = ftrl.train([e for e, out in zip(examples, unseen) if not out], BUCKETS, len(languages), rate=1.0, l1=0.1, l2=0.01)
    others = [e for e, out in zip(examples, unseen) if out]
    scores = np.array([(weights[f] * v[:, None]).sum(0) + weights[-1] for f, v, _ in others])
    return LanguageModel(languages, rarity, weights, ftrl.temperature(scores, np.array([y for _, _, y in others])))


def identify_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """`docs` with the likeliest language of each whole text and its probability.

    A text that is null or has no letter gets `und` and probability 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(texts):
            languages, chances = shared.value.predict(texts)
            return [pa.array(languages, pa.string()), pa.array(chances, pa.float64())]

        return work

    return add_text_columns(docs, text, [T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())], make, rows=ROWS)


def predict_languages(spark, source: str) -> DataFrame:
    """Predicted language for every row of the documents table under `source`; a quarter of the rows never teach the model."""
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("held_out", ftrl.remainder("doc_id", 4) == 2)
    model = learn_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
