"""Quality rules per document, and verdicts on hosts whose documents fail them too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryspell.llm.common import SPACES, join_counted, let, words_of
from dryspell.sources.storage import reliable_checkpoint

SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when the text has it twice.
WINDOW = 5


def repeated_words(words: Column) -> Column:
    """Number of words in five-word windows that occur at least twice in the text, the first included.

    Windows are compared by 64-bit hashes. Sorting them with their positions
    puts equal ones side by side, so the work stays near-linear in long texts.
    """
    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= WINDOW, F.sequence(F.lit(0), F.size(w) - WINDOW)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            return F.transform(
                F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]).eqNullSafe(True)
                         | (F.get(s, j + 1)["h"] == x["h"]).eqNullSafe(True)), lambda x: x["i"])

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.sort_array(let(pairs, twice)), start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    return let(let(words, windows),
               lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Each document's id and source with the measures that the rules use, over its whole text.

    n_words; word_chars, code points in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words. Null text: all 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        "doc_id", "source",
        measures.alias("m"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "source", "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words")


def rule_failures() -> dict[str, Column]:
    """The rules, by name; each is true for a document that fails it."""
    n = F.col("n_words")
    return {
        "short": n < 10,
        "repetitive": 100 * F.col("n_repeat_words") > 20 * n,
        "symbols": 2 * F.col("n_symbols") > n,
        "duplicate_lines": 5 * F.col("n_dup_lines") > n,
    }


def host_verdicts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Per source, its failure rate for every rule, and whether all of them stay within ``max_rate``.

    Rates are shrunk towards those of all sources: a beta prior is fitted by
    moments to the sources' own rates, so a source with few documents isn't
    judged by them alone. Columns: source, n_docs, NAME_rate, host_kept.
    """
    rules = rule_failures()
    hosts = reliable_checkpoint(measured.groupBy("source").agg(
        F.count("*").alias("n_docs"), *[F.sum(c.cast("long")).alias(k) for k, c in rules.items()]))
    moments = hosts.agg(*[f(F.col(k) / F.col("n_docs")).alias(f"{k}_{n}")
                          for k in rules for n, f in (("mean", F.avg), ("var", F.var_pop))]).first()
    for k in rules:
        mean, var = moments[f"{k}_mean"] or 0.0, moments[f"{k}_var"] or 0.0
        strength = min(max(mean * (1 - mean) / var - 1, 1.0), 1000.0) if var > 0 else 1000.0
        hosts = hosts.withColumn(f"{k}_rate", (F.col(k) + mean * strength) / (F.col("n_docs") + strength))
    kept = F.greatest(*[F.col(f"{k}_rate") for k in rules]) <= max_rate
    return hosts.select("source", "n_docs", *[f"{k}_rate" for k in rules], kept.alias("host_kept"))


def judge_quality(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Apply the rules to every document and the host verdicts to what passes.

    A document fails outright if it has under ten words or if over a fifth of
    them lie in repeated windows (base_failed). Any other is kept if its
    source is. Returns one row per document: doc_id, source, the measures,
    base_failed, host_kept, kept. Null sources form one host; null and empty
    texts have no words and fail; other columns of ``docs`` are ignored.
    """
    measured = reliable_checkpoint(text_measures(docs))
    rules = rule_failures()
    hosts = reliable_checkpoint(host_verdicts(measured, max_rate).select("source", "host_kept"))
    judged = join_counted(measured.withColumn("base_failed", rules["short"] | rules["repetitive"]), hosts, "source")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
