"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dryspell.sources.storage import reliable_checkpoint

SEQUENCE = 2048

#: Marks that are tokens of their own when they follow a word.
_MARKS = ".,;:!?*&%$#|"
#: str.split() takes these for white space; the tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(rf"[^\S{_SEPARATORS}]+")
#: Words whose ids a Python worker remembers, at most; then it starts anew.
_REMEMBERED = 600_000


class WordTokenizer:
    """Ids of whole texts, from a tokenizer that treats every word by itself; words already seen are looked up.

    That holds for vocabularies with word ends (``</w>``), whose merges never
    cross white space or the border between letters and marks. So a text's ids
    are those of its words, joined. Plain words of Latin letters, with or
    without marks behind them, are encoded many at a time; anything else goes
    through the tokenizer word by word.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.letters: dict[str, bytes] = {}

    def _encode_plain(self, plain: list[str]) -> None:
        """Remember the ids of lower-case words that hold nothing but letters, or nothing but marks."""
        for at in range(0, len(plain), 2000):
            part = plain[at:at + 2000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, dtype="<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(part):
                raise ValueError("the tokenizer doesn't give each word its own end")
            data, start = ids.tobytes(), 0
            for word, end in zip(part, (4 * ends).tolist(), strict=True):
                self.letters[word] = data[start:end]
                start = end

    def learn(self, missing: set[str]) -> None:
        parts: dict[str, tuple[str, str]] = {}
        for word in missing:
            core = word.rstrip(_MARKS)
            if (core.isalpha() or not core) and (core.isascii() or max(core) < "Ā"):
                parts[word] = core.lower(), word[len(core):]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.words[word] = np.array(ids, dtype="<u4").tobytes()
        self._encode_plain(list({x for pair in parts.values() for x in pair if x and x not in self.letters}))
        for word, (core, marks) in parts.items():
            self.words[word] = self.letters.get(core, b"") + self.letters.get(marks, b"")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for text in texts:
            words = text.split()
            if any(c in text for c in _SEPARATORS):
                words = [w for w in _SPACE.split(text) if w]
            missing = {w for w in words if w not in self.words}
            if missing:
                if len(self.words) + len(missing) > _REMEMBERED:
                    self.words.clear()
                    self.letters.clear()
                    missing = set(words)
                self.learn(missing)
            yield b"".join([self.words[w] for w in words])


_LOADED: dict[str, WordTokenizer] = {}


def _tokenizer(name: str) -> WordTokenizer:
    path = SparkFiles.get(name)
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = SEQUENCE) -> DataFrame:
    """Cut every document's ids into pieces of at most ``length``.

    A document is the ids of its whole text and then ``end_id``; a null text
    counts as empty. Returns per piece: doc_id, start (ids of the document
    before it), length, doc_tokens, ids (little-endian unsigned 32-bit).
    ``tokenizer_file`` is a vocabulary of the tokenizers library with word
    ends; Spark hands it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, end = os.path.basename(tokenizer_file), np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                row, start, size, total, ids = [], [], [], [], []
                texts = (x.as_py() or "" for x in batch.column(1))
                for i, data in enumerate(tokenizer.encode(texts)):
                    data += end
                    n = len(data) // 4
                    for s in range(0, n, length):
                        row.append(i)
                        start.append(s)
                        size.append(min(length, n - s))
                        total.append(n)
                        ids.append(data[4 * s:4 * (s + length)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the first bin that still has room.

    A tournament tree holds the room left in every bin, and in each inner node
    the most room below it, so the first bin with enough is found on one way
    from the root to a leaf.
    """
    n = len(sizes)
    leaves = 1 << max(0, (n - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        need, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pack(pieces: DataFrame, length: int = SEQUENCE, group_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """Place pieces into sequences of at most ``length`` ids with little padding.

    Pieces are dealt at random into groups of about ``group_rows``, and each
    group is packed by itself by first-fit decreasing. Adds sequence_id and
    offset; the pieces of a sequence follow each other without gaps from 0.
    Other columns pass through; sequence_id and offset of ``pieces``, if any,
    are replaced. ``pieces`` are computed once, into a checkpoint. They are told apart by doc_id and start; of repeated rows
    each gets its own place. The result is the same whenever it runs again.
    """
    pieces = reliable_checkpoint(pieces.drop("sequence_id", "offset")).withColumn("_piece", F.monotonically_increasing_id())
    groups = max(1, round(pieces.count() / group_rows))
    # Only keys and lengths go through Python; the ids join their places afterwards.
    dealt = pieces.select("_piece", "length", F.xxhash64(F.lit(seed), "doc_id", "start", "length").alias("_deal"))
    dealt = dealt.withColumn("_group", F.pmod("_deal", F.lit(groups)))

    def place(group: pa.Table) -> pa.Table:
        piece = group.column("_piece").to_numpy()
        order = np.lexsort((piece, group.column("_deal").to_numpy()))
        bins, offsets = first_fit_decreasing(group.column("length").to_numpy()[order], length)
        first = group.column("_group")[0].as_py() << 32
        return pa.table({"_piece": piece[order], "sequence_id": bins + first, "offset": offsets})

    places = dealt.groupBy("_group").applyInArrow(place, "_piece long, sequence_id long, offset long")
    return pieces.join(places, "_piece").drop("_piece")
