"""How the sources of each language differ in the words that they use.

Texts are cut into words where they are read, and only counts of words move
between tasks. A word's share in a source is smoothed: words that the source
lacks all have the same small share. Two sources are therefore compared by the
words that either has, and the rest of the vocabulary is added as one product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarekit.llm.native_words import lower_letters, word_array
from tarekit.session import stored

BETWEEN = r"\x00-\x40\x5B-\x60\x7B-\x7F"
SCALE = 1_000_000_000


def read_texts(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The columns `lang`, `source` and `text`. Nulls read as empty."""
    return docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for name, column in (("lang", lang), ("source", source), ("text", text))))


def count_terms(texts: DataFrame) -> DataFrame:
    """Rows (`lang`, `source`, `term`, `count`, `documents`)."""
    words = texts.select("lang", "source", word_array(lower_letters(F.col("text")), BETWEEN).alias("words"))
    # Each word stands once for every occurrence, then once more for the document.
    every = words.select("lang", "source", F.size("words").alias("size"), F.posexplode(F.concat("words", F.array_distinct("words"))).alias("place", "term"))
    occurs = F.col("place") < F.col("size")
    return every.groupBy("lang", "source", "term").agg(F.count_if(occurs).alias("count"), F.count_if(~occurs).alias("documents"))


def _share(count: Column, total: Column, terms: Column, prior: int) -> Column:
    """The smoothed share of a term in billionths, from 1, in exact whole numbers."""
    whole = lambda x, digits: x.cast(f"decimal({digits},0)")
    return F.call_function("div", whole(F.lit(SCALE), 10) * whole(count + prior, 20), whole(total + terms * prior, 20)) + 1


def compare_sources(docs: DataFrame, *, least_documents: int = 30, prior: int = 5, top: int = 50, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """For each language and source, its distance to the language's other sources and the terms it favours most.

    Rows (`lang`, `source`, `part`, `item`, `value`, `rank`). In part `pair`,
    the item is another source and the value the sum of the differences of all
    terms' shares. In part `term`, the item is a term that is commoner in the
    source than in the whole language, and the value the difference; the `top`
    best are kept. Only terms in at least `least_documents` documents of the
    language count. A source without any such term has the same share for all.
    A language with one source has no pairs, and an empty table no rows.
    """
    texts = read_texts(docs, text=text, lang=lang, source=source)
    counts = stored(count_terms(texts), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("sources")).filter(F.col("documents") >= least_documents)
    kept = stored(kept.select("lang", "term", "total", "sources"), "vocabulary")

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    totals = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("count").alias("own_total"))
    known = texts.select("lang", "source").distinct()
    known = known.join(languages, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "own_total"])
    groups = stored(known.withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("own_total"), F.col("terms"), prior)).otherwise(0)), "groups")

    present = kept.select("lang", "term", "total", F.inline("sources")).join(groups, ["lang", "source"])
    present = present.withColumn("share", _share(F.col("count"), F.col("own_total"), F.col("terms"), prior))
    shares = stored(present.select("lang", "source", "term", "share", "absent", _share(F.col("total"), F.col("lang_total"), F.col("terms"), prior).alias("overall")), "shares")

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    favoured = shares.filter("share > overall").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("overall")).alias("value"))
    distances = source_distances(groups, shares).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    return distances.withColumn("rank", ranked).unionByName(favoured.withColumn("rank", ranked).filter(F.col("rank") <= top))


def source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The sum of absolute share differences between each source and every other of its language.

    All terms first count as absent from both sources. Terms that one source
    has replace that value, taken together where their shares are equal. Terms
    that both have are then set right one by one.
    """
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    apart = F.abs(F.col("absent") - F.col("other_absent"))
    base = groups.join(other, "lang").filter("source <> other").select("lang", "source", "other", (F.col("terms") * apart).alias("value"))
    levels = shares.groupBy("lang", "source", "absent", "share").agg(F.count("*").alias("terms"))
    single = levels.join(other, "lang").filter("source <> other").select("lang", "source", "other", (F.col("terms") * (F.abs(F.col("share") - F.col("other_absent")) - apart)).alias("value"))
    right = shares.select("lang", "term", F.col("source").alias("other"), F.col("share").alias("other_share"), F.col("absent").alias("other_absent"))
    both = shares.join(right, ["lang", "term"]).filter("source < other")
    mended = F.abs(F.col("share") - F.col("other_share")) - F.abs(F.col("share") - F.col("other_absent")) - F.abs(F.col("absent") - F.col("other_share")) + apart
    both = both.groupBy("lang", "source", "other").agg(F.sum(mended).alias("value"))
    mirrored = lambda rows: rows.unionByName(rows.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    return base.unionByName(mirrored(single.groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))).unionByName(mirrored(both)).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(spark, source: str) -> DataFrame:
    """Compare the sources of the documents table under `source`."""
    return compare_sources(spark.read.parquet(f"{source}/documents.parquet"))
