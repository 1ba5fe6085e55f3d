"""Removal of passages that repeat anywhere in the corpus, by matching blocks and windows of words.

Every document is matched with an index of the whole corpus, which is cut
into reference blocks where its content says so: among the windows of words,
those that share their smallest short-phrase hash form one block. Equal
passages are thus cut in the same places, whatever stands around them, and a
block's phrase is the key under which the index holds it.

Where all blocks of a phrase have the same words, they repeat as a whole. Where
they agree only in part, their windows are checked one by one. This takes the
place of a greedy Lempel-Ziv parse, whose factors would be extended word by word:
a factor of at least a window's length is a run of repeated windows, so these
cover all its words. They can be counted by key, while a parse needs the text
of every other document at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.llm.hashing import chunks, mix, run_hash, running, word_hashes
from dryspell.sources.storage import reliable_checkpoint

#: Shortest passage that counts as repeated, in words.
WINDOW = 35
#: Words of the phrases that cut the corpus into blocks.
PHRASE = 8
_PLACE = np.uint64((1 << 24) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def cut_blocks(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """The blocks of every text: text number, first word, number of windows, phrase hash, hash of all words.

    A block holds the neighbouring windows whose first smallest phrase is the
    same one, so no window of a block equals another of it.
    """
    words, first = word_hashes(texts)
    width = window - PHRASE + 1
    none = tuple(np.empty(0, np.int64) for _ in range(5))
    if len(words) < window:
        return none
    sums, places = running(words), np.arange(len(words))
    phrases = run_hash(sums, places[:-PHRASE + 1], places[PHRASE - 1:] + 1)
    # The low bits of a phrase's hash give way to its place, so that the smallest value also tells where it is.
    at = places[:len(phrases)].astype(np.uint64) & _PLACE
    low = (_smallest((phrases & ~_PLACE) | at, width) & _PLACE).astype(np.int64)
    starts = places[:len(low)]
    chosen = starts + ((low - starts) & int(_PLACE))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = np.flatnonzero(text[:len(low)] == text[window - 1:])
    if not len(inside):
        return none
    new = np.flatnonzero(np.concatenate(([True], (np.diff(inside) != 1) | (np.diff(chosen[inside]) != 0))))
    start, count = inside[new], np.diff(np.concatenate((new, [len(inside)])))
    content = mix(run_hash(sums, start, start + count + window - 1) + count.astype(np.uint64))
    return text[start], start - first[text[start]], count, phrases[chosen[start]].view(np.int64), content.view(np.int64)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (x.as_py() or b"" for x in column.cast(pa.binary()))


def reference_blocks(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Index entries of all blocks: _row, span (64 * first word + windows), phrase, content."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, done = batch.column(0).to_numpy(), 0
            for texts in chunks(_texts(batch.column(1))):
                text, start, count, phrase, content = cut_blocks(texts, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[done + text]), pa.array(64 * start + count), pa.array(phrase), pa.array(content)],
                    names=["_row", "span", "phrase", "content"])
                done += len(texts)

    return docs.select("_row", "text").mapInArrow(cut, "_row long, span long, phrase long, content long")


def _boundary_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every window of the blocks in ``_partial``: _row, span, and two independent hashes of its words."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            rows = batch.column(names.index("_row")).to_numpy()
            spans, done = batch.column(names.index("_partial")), 0
            for texts in chunks(_texts(batch.column(names.index("text")))):
                words, first = word_hashes(texts)
                sums, others = running(words), running(mix(words + np.uint64(1)))
                held = spans.slice(done, len(texts))
                sizes, flat = held.value_lengths().fill_null(0).to_numpy(), held.flatten().to_numpy()
                text, count = np.repeat(np.arange(len(texts)), sizes), flat & 63
                text, start = np.repeat(text, count), np.repeat(flat >> 6, count)
                start = start + np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
                at = first[text] + start
                a, b = (run_hash(s, at, at + window).view(np.int64) for s in (sums, others))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[done + text]), pa.array(64 * start + 1), pa.array(a), pa.array(b)],
                    names=["_row", "span", "a", "b"])
                done += len(texts)

    return docs.mapInArrow(hashes, "_row long, span long, a long, b long")


def cut_text(text: str | None, spans: np.ndarray | None, window: int = WINDOW) -> tuple[int, int, str]:
    """Number of words, number of them removed, and the others joined by one space."""
    words = (text or "").encode().split()
    if spans is None or not len(spans):
        return len(words), 0, b" ".join(words).decode()
    spans = np.asarray(spans, dtype=np.int64)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, spans >> 6, 1)
    np.add.at(change, (spans >> 6) + (spans & 63) + window - 1, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window whose words also start anywhere else, in this or another document.

    Words are separated by ASCII white space and compared unchanged. Windows
    are judged on the input, so all occurrences of a passage go. Adds n_words,
    n_removed and kept_text (the words left, joined by one space) to the
    columns of ``docs``; columns of those names are replaced. Null texts have
    no words. Repeated rows are repeats of each other. ``window`` is from 12 to
    62 words.
    """
    if not 12 <= window <= 62:
        raise ValueError("window must be from 12 to 62 words")
    docs = docs.drop("n_words", "n_removed", "kept_text").withColumn("_row", F.xxhash64("doc_id", "text"))
    blocks = reference_blocks(docs, window)
    # A phrase met once only has no counterpart. If all its blocks are equal, they repeat as a whole.
    index = blocks.groupBy("phrase").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    index = index.where("n > 1").select("phrase", (F.col("low") == F.col("high")).alias("whole"))
    factors = reliable_checkpoint(
        blocks.select("_row", "span", "phrase").join(index, "phrase").select("_row", "span", "whole"))

    edges = factors.where("not whole").groupBy("_row").agg(F.collect_set("span").alias("_partial"))
    # Not written out: texts are dealt by _row once, for these windows and for the cut below.
    windows = _boundary_windows(docs.join(edges, "_row"), window)
    twice = windows.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    spans = factors.where("whole").select("_row", "span").unionByName(windows.join(twice, ["a", "b"]).select("_row", "span"))
    spans = spans.groupBy("_row").agg(F.collect_set("span").alias("_spans"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        # Handed on a few at a time, so that a task doesn't hold what is left of all texts of a batch.
        for text, spans in batches:
            for at in range(0, len(text), 500):
                yield pd.DataFrame([cut_text(t, s, window) for t, s in zip(text[at:at + 500], spans[at:at + 500], strict=True)],
                                   columns=["n_words", "n_removed", "kept_text"])

    columns = [c for c in docs.columns if c != "_row"]
    return docs.join(spans, "_row", "left").withColumn("_cut", cut("text", "_spans")).select(*columns, "_cut.*")
