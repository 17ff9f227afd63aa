"""Document quality by weak supervision.

Each rule votes good, bad or abstains on the measured features of a text. No
rule is trusted outright: expectation-maximisation estimates from the votes of
all documents how often each rule is right about good and about bad texts, and
a document is kept if its posterior probability of being good is at least one
half. One odd feature therefore doesn't reject a text that the other rules
speak for.

The votes of all documents are counted by pattern first. There are at most
3 ** len(RULES) patterns, whatever the size of the corpus, so the estimation
itself is small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarekit.llm.arrays import Texts, prefix_hash, repeated, scramble, span_hash, text_slices, use_small_batches, windows, words
from tarekit.session import stored

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_stops", "n_distinct_words")
SYMBOLS = b"#*$%&|<>"


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: Name of each rule, the condition under which it votes good, and the one under which it votes bad.
RULES: dict[str, tuple[Column | None, Column | None]] = {}


def _rules() -> dict[str, tuple[Column, Column]]:
    """Built on first use, as column expressions need a running session."""
    if not RULES:
        mean_word = _share("word_chars", "n_words")
        RULES.update({
            "signs": (_share("n_symbols", "n_words") < 0.02, _share("n_symbols", "n_words") > 0.1),
            "sign_density": (_share("n_symbols", "word_chars") < 0.005, _share("n_symbols", "word_chars") > 0.02),
            "repeats": (_share("n_repeat_words", "n_words") < 0.1, _share("n_repeat_words", "n_words") > 0.3),
            "variety": (_share("n_distinct_words", "n_words") > 0.3, _share("n_distinct_words", "n_words") < 0.15),
            "capitals": (_share("n_capitals", "n_letters") < 0.2, _share("n_capitals", "n_letters") > 0.5),
            "lines": (_share("n_dup_lines", "n_lines") < 0.1, _share("n_dup_lines", "n_lines") > 0.3),
            "sentences": (_share("n_stops", "n_words").between(0.02, 0.4), (_share("n_stops", "n_words") < 0.005) | (_share("n_stops", "n_words") > 0.8)),
            "word_length": (mean_word.between(3, 10), (mean_word < 2.5) | (mean_word > 14)),
        })
    return RULES


def measure(texts: Texts) -> np.ndarray:
    """The FEATURES of each text, one column each.

    Words are runs without ASCII white space, and lines are cut at line feeds.
    A repeated line is one with a word that equals an earlier line; a repeated
    word lies in a three-word run that the text has at least twice.
    """
    data, offsets = texts.data, texts.offsets
    n = len(offsets) - 1
    found = words(texts)
    sums = prefix_hash(data)
    hashes = span_hash(sums, found.begin, found.end)

    def tally(marks: np.ndarray) -> np.ndarray:
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]]

    def by_text(text: np.ndarray) -> np.ndarray:
        return np.bincount(text, minlength=n)

    symbol = _table(SYMBOLS)[data]
    lead = (data & 0xC0) != 0x80
    blank = _table(b" \t\n\v\f\r")[data]

    feed = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([offsets[:-1], feed + 1]))
    begin = begin[begin < len(data)]
    text = np.searchsorted(offsets, begin, "right") - 1
    end = np.minimum(np.append(begin[1:], len(data)), offsets[text + 1])
    end -= (data[end - 1] == 10) & (end > begin)
    full = np.searchsorted(found.begin, end) > np.searchsorted(found.begin, begin)
    begin, end, text = begin[full], end[full], text[full]
    salt = scramble(np.arange(1, n + 1, dtype=np.uint64))
    _, first = np.unique(span_hash(sums, begin, end) ^ salt[text], return_index=True)
    lines = by_text(text)

    runs, at = windows(hashes, found.text, 3)
    again = at[repeated(runs ^ salt[found.text[at]])]
    inside = np.zeros(len(hashes), bool)
    for k in range(3):
        inside[again + k] = True

    stop = _table(b".!?")[data[found.end - 1]]
    _, distinct = np.unique(hashes ^ salt[found.text], return_index=True)
    small = (data >= 97) & (data <= 122)
    capital = (data >= 65) & (data <= 90)
    return np.stack([
        by_text(found.text), tally(lead & ~blank), tally(symbol), lines - by_text(text[first]), by_text(found.text[inside]), lines,
        tally(capital), tally(capital | small), by_text(found.text[stop]), by_text(found.text[distinct]),
    ], axis=1)


def measure_texts(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id and the FEATURES of its whole text. A null text has no words."""
    use_small_batches(docs.sparkSession)
    source = docs.select(F.col(id).alias(id), F.col(text).cast("string").alias("__text"))
    schema = ", ".join([f"`{id}` {source.dtypes[0][1]}", *(f"{name} long" for name in FEATURES)])

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                values = measure(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(values)), *(pa.array(v, pa.int64()) for v in values.T)], [id, *FEATURES])

    return source.mapInArrow(run, schema)


def votes() -> Column:
    """All rules' votes as one string with a letter for each rule: g for good, b for bad, - for none."""
    return F.concat(*(F.when(good, "g").when(bad, "b").otherwise("-") for good, bad in _rules().values()))


def estimate(patterns: list[str], weights: list[int], rounds: int = 200, prior: float = 0.8) -> np.ndarray:
    """Posterior probability of a good text for each vote pattern.

    Starts from rules that rarely fault a good text and see two in five of the
    bad ones, as each rule knows one kind of fault only. Then alternates
    between the posterior of each pattern and the accuracies and prior that fit
    it best. Imagined votes, a tenth of the real ones, hold the accuracies near
    the start, as rules are written so that they rarely fault a good text. An
    abstention says nothing.
    """
    if not patterns:
        return np.zeros(0)
    votes = np.array([[{"g": 1, "b": 0, "-": -1}[v] for v in p] for p in patterns])
    weight = np.array(weights, float)
    right = np.repeat([[0.3], [0.99]], votes.shape[1], axis=1)  # right[c]: share of votes for class c among votes on texts of class c
    start, extra = right[:, 0].copy(), 5 + weight.sum() / 10
    for _ in range(rounds):
        good = np.log(prior) + ((votes == 1) * np.log(right[1]) + (votes == 0) * np.log(1 - right[1])).sum(1)
        bad = np.log(1 - prior) + ((votes == 0) * np.log(right[0]) + (votes == 1) * np.log(1 - right[0])).sum(1)
        posterior = 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))
        for c, share in ((1, posterior), (0, 1 - posterior)):
            cast = ((votes >= 0) * (weight * share)[:, None]).sum(0)
            hits = ((votes == c) * (weight * share)[:, None]).sum(0)
            right[c] = np.clip((hits + extra * start[c]) / (cast + extra), 0.01, 0.999)
        prior = np.clip((weight @ posterior + 1) / (weight.sum() + 2), 0.01, 0.99)
    return posterior


def judge(measured: DataFrame) -> DataFrame:
    """Add `quality`, the posterior probability that the text is good, to measured texts.

    `measured` is read twice, so pass a stored table. An empty table gives an
    empty result.
    """
    measured = measured.withColumn("votes", votes())
    counted = measured.groupBy("votes").count().collect()
    posterior = estimate([r["votes"] for r in counted], [r["count"] for r in counted])
    table = measured.sparkSession.createDataFrame([(r["votes"], float(p)) for r, p in zip(counted, posterior)], "votes string, quality double")
    return measured.join(F.broadcast(table), "votes", "left")


def quality_report(docs: DataFrame, *, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Features, posterior and verdict for each document.

    `base_failed` marks texts that are too short or mostly repeat themselves;
    they are never kept. All other texts are kept if their posterior is at
    least one half.
    """
    judged = judge(stored(measure_texts(docs), "quality"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= 0.5))


def score_quality(spark, source: str) -> DataFrame:
    """Quality verdict for every row of the documents table under `source`."""
    report = quality_report(spark.read.parquet(f"{source}/documents.parquet"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", "votes")
