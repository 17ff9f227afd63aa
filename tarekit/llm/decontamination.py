"""Find benchmark passages in a training corpus through a positional inverted index.

The index holds a posting (term, document, position) for every word of the
corpus that a benchmark uses. Each task writes the postings of its own
documents, so building it moves nothing. A passage is looked up from its rarest
words: subtracting a word's place in the passage from its positions gives the
places at which the passage may begin, and only beginnings that the lists of
the rarest words share are kept. These are then compared with the lists of all
other words, which are long for common words and are read only for documents
that still count.

Everything here is SQL: no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarekit.llm.native_words import lower_letters, word_array
from tarekit.session import stored

BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def _words(text: str):
    return word_array(lower_letters(F.col(text).cast("string")), BETWEEN)


def read_passages(benchmark: DataFrame, *, id: str = "item_id", text: str = "text") -> DataFrame:
    """Rows (`item_id`, `passage`, `words`) of the items that have words. Items with equal words share their `passage` number."""
    items = benchmark.select(F.col(id).alias("item_id"), _words(text).alias("words")).filter(F.size("words") > 0)
    return items.select("item_id", F.xxhash64("words").alias("passage"), "words").distinct()


def index_words(docs: DataFrame, words: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (`document`, `term`, `position`) of those words of `docs` that are in `words` (`word`).

    `document` holds the id and a hash of the text, which tells texts apart
    that share an id. Each row of `docs` also has one posting without a term,
    at the position after its last word.
    """
    document = F.struct(F.col(id).alias("doc_id"), F.xxhash64(F.col(text).cast("string")).alias("version"))
    postings = docs.select(document.alias("document"), F.posexplode(F.array_append(_words(text), F.lit(""))).alias("position", "word"))
    terms = words.select("word", F.xxhash64("word").alias("term"))
    end = words.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(None).cast("long").alias("term"))
    return postings.join(terms.union(end), "word").select("document", "term", "position")


def rarest_words(places: DataFrame, index: DataFrame, *, window: int, depth: int) -> DataFrame:
    """The `depth` rarest words of each window of a passage: `passage`, `start` of the window, `place` and `term` of the word.

    A window with a word that the corpus lacks can't occur and is left out.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("postings"))
    width = F.least("length", F.lit(window))
    first, last = F.greatest(F.col("place") - width + 1, F.lit(0)), F.least("place", F.col("length") - width)
    words = places.join(frequency, "term").select("*", width.alias("width"), F.explode(F.sequence(first, last)).alias("start"))
    own = Window.partitionBy("passage", "start")
    whole = words.withColumn("known", F.count("*").over(own)).filter("known = width")
    ranked = whole.withColumn("rarity", F.row_number().over(own.orderBy("postings", "place")))
    return ranked.filter(F.col("rarity") <= depth).select("passage", "start", "place", "term", F.least("width", F.lit(depth)).alias("needed"))


def find_passages(index: DataFrame, passages: DataFrame, *, window: int = 10, slack: int = 0, depth: int = 2) -> DataFrame:
    """Where runs of `window` words of a passage occur: distinct rows (`document`, `passage`, `position`).

    A shorter passage is one run. With `slack` 0, a run occurs as an exact
    phrase. Otherwise each of its words may stand up to `slack` places from
    where the phrase would have it. `depth` sets how many words of each run
    choose the candidates; it changes the speed, not the result. `index` is
    read several times, so pass a stored table.
    """
    around = lambda column: F.explode(F.sequence(F.col(column) - slack, F.col(column) + slack))
    places = passages.dropDuplicates(["passage"]).select("passage", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    places = stored(places.select("passage", "length", "place", F.xxhash64("word").alias("term")), "places")

    rarest = stored(rarest_words(places, index, window=window, depth=depth), "rarest")
    lists = index.join(rarest.select("passage", "place", "term", "needed").distinct(), "term").select("document", "passage", "place", "needed", (F.col("position") - F.col("place")).alias("begin"))
    lists = lists.withColumn("begin", around("begin")) if slack else lists
    shared = lists.groupBy("document", "passage", "begin", "needed").agg(F.collect_set("place").alias("found")).filter(F.size("found") >= F.col("needed"))
    wanted = rarest.groupBy("passage", "start").agg(F.collect_list("place").alias("rare"))
    likely = shared.join(wanted, "passage").filter(F.size(F.array_except("rare", "found")) == 0)
    likely = stored(likely.select("document", "passage", "begin", "start"), "beginnings")

    covered = likely.select("document", "passage", "begin", F.explode(F.sequence(F.col("start"), F.col("start") + F.lit(window - 1))).alias("place")).distinct()
    awaited = covered.join(places, ["passage", "place"]).withColumn("position", F.col("begin") + F.col("place"))
    awaited = awaited.withColumn("position", around("position")) if slack else awaited
    met = index.join(likely.select("document").distinct(), "document", "left_semi").join(awaited, ["document", "term", "position"])

    # Places without a gap between them share the difference between place and rank.
    beginning = Window.partitionBy("document", "passage", "begin")
    runs = met.withColumn("run", F.col("place") - F.dense_rank().over(beginning.orderBy("place")))
    run = Window.partitionBy("document", "passage", "begin", "run")
    runs = runs.withColumn("run_length", F.max("place").over(run) - F.min("place").over(run) + 1)
    return runs.filter(F.col("run_length") >= F.least("length", F.lit(window))).select("document", "passage", "position").distinct()


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slack: int = 0) -> DataFrame:
    """One row for each row of `docs`: its words, how many of them lie in benchmark passages, and to which items these belong.

    Null and empty texts have no words and are clean; an item without words
    occurs nowhere. An item id that is repeated counts once. Other columns of
    both tables are ignored.
    """
    passages = stored(read_passages(benchmark), "passages")
    index = stored(index_words(docs, passages.select(F.explode("words").alias("word")).distinct()), "postings")
    hits = stored(find_passages(index, passages, window=window, slack=slack), "hits")
    words = hits.groupBy("document").agg(F.count_distinct("position").alias("n_hit"))
    items = hits.select("document", "passage").distinct().join(passages.select("passage", F.col("item_id").cast("string")), "passage")
    found = words.join(items.groupBy("document").agg(F.sort_array(F.collect_set("item_id")).alias("items")), "document", "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return index.filter("term is null").join(found, "document", "left").select(
        "document.doc_id",
        F.col("position").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def find_benchmark_passages(spark, source: str) -> DataFrame:
    """Contamination of every row of the documents table under `source` by its benchmark table."""
    return mark_contaminated(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
