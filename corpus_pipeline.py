"""From raw documents to packed training sequences.

Each stage takes the table that the one before it left and returns a table
with the same columns; the last returns packed pieces instead. `run` writes
and rereads every intermediate table, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarekit.llm import ftrl
from tarekit.llm.jaccard_join import group_near_duplicates
from tarekit.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from tarekit.llm.packing import default_vocabulary, pack_texts
from tarekit.llm.suffix_dedup import remove_repeats
from tarekit.llm.toxicity import learn_toxicity, score_toxicity
from tarekit.session import stored


def drop_toxic(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, judged by a model of the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs.select("doc_id", "text").filter(ftrl.remainder("doc_id", 5) != 0), labels)
    return score_toxicity(docs, model, score="__toxicity").filter("__toxicity < 0.5").select(docs.columns)


def drop_unknown_languages(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the corpus names, with a probability of at least one half."""
    model = learn_languages(docs.select("doc_id", "text", "lang").filter(ftrl.remainder("doc_id", 4) != 2))
    found = identify_languages(docs, model, language="__language", score="__chance")
    return found.filter((F.col("__language") != UNDETERMINED) & (F.col("__chance") >= 0.5)).select(docs.columns)


def drop_near_duplicates(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles. An id stands for one document; rows without an id all stay."""
    kept = group_near_duplicates(docs.filter("doc_id is not null"), size=5, percent=80).filter("doc_id = component_id").select("doc_id")
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(docs.filter("doc_id is null")).select(docs.columns)


def cut_repeated_passages(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 bytes or more that an earlier one has. Remains of cut characters go too."""

    @F.pandas_udf("string")
    def whole_characters(kept: pd.Series) -> pd.Series:
        return kept.map(lambda raw: bytes(raw).decode("utf-8", "ignore"))

    rest = tuple(c for c in docs.columns if c != "text")
    cut = remove_repeats(docs, keep=rest, names=("__bytes", "__removed", "__spans", "__kept"))
    text = F.when(F.col("__removed") > 0, whole_characters("__kept")).otherwise(F.col("__kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048."""
    return pack_texts(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark, sf_dir: str) -> DataFrame:
    """All stages, from the documents table under `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
