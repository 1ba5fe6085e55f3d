"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryspell.llm.common import BROADCAST_ROWS
from dryspell.llm.hashing import chunks, mix, run_hash, running, word_hashes
from dryspell.operators.components import both_ways, components
from dryspell.sources.storage import reliable_checkpoint

SHINGLE = 5
SIMILARITY = 0.8
#: Samples per text: a pair at the similarity threshold agrees in a band with 0.51, in one of ten with 0.999.
BANDS, ROWS = 10, 3

#: A shingle counts for less if it is in more than this part of all documents, as site-wide notices are. Copies
#: of one text may make up as much as that, and their words must not lose weight against the edits.
COMMON = 1 / 3

#: Each time the texts of a band get new leaders, they get so many times as many.
_MORE = 8

#: Members of bands that one task groups with ease, and pairs whose texts it compares.
_MEMBERS_A_TASK, _PAIRS_A_TASK = 100_000, 2_000

#: Weights are sums of rounded numbers; bounds that follow from them are eased by this part of a weight.
_ROUNDING = 1e-3

#: Document frequencies are counted by the shingles' hashes, modulo this.
_SLOTS, _PARTS = 1 << 18, 16

_RNG = np.random.default_rng(11)
_DRAWS = 1 << 16
_R = (-np.log(_RNG.random(_DRAWS) * _RNG.random(_DRAWS))).astype(np.float32)
_LOG_C = np.log(-np.log(_RNG.random(_DRAWS) * _RNG.random(_DRAWS))).astype(np.float32)
_BETA = _RNG.random(_DRAWS).astype(np.float32)
_TURNS = (_RNG.integers(1, 1 << 62, BANDS * ROWS).astype(np.uint64) << np.uint64(1)) | np.uint64(1)


def _shingles(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct shingles and how often it has them; a shorter text is one shingle, no words are none."""
    words, first = word_hashes(texts)
    sums = running(words)
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end == start:
            yield np.empty(0, np.uint64), np.empty(0, np.int64)
            continue
        at = np.arange(start, max(start + 1, end - SHINGLE + 1))
        yield np.unique(run_hash(sums, at, np.minimum(at + SHINGLE, end)), return_counts=True)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (x.as_py() or b"" for x in column.cast(pa.binary()))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot of shingle hashes, over all documents.

    The table has a fixed size (1 MB). Rare shingles share slots, but all
    frequencies up to ``COMMON`` have the same weight, so that doesn't show.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS + 1, np.int64)
        for batch in batches:
            for texts in chunks(_texts(batch.column(0))):
                found = [s for s, _ in _shingles(texts)]
                total[:-1] += np.bincount(_slots(np.concatenate(found)), minlength=_SLOTS)
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_PARTS)), pa.array([total[-1], *[0] * (_PARTS - 1)]),
             pa.array([x.tobytes() for x in total[:-1].reshape(_PARTS, -1)])], names=["part", "docs", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        docs = 0
        for batch in batches:
            docs += sum(batch.column(1).to_pylist())
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_py(), np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([docs, *[0] * (len(sums) - 1)]), pa.array([x.tobytes() for x in sums.values()])],
                names=["part", "docs", "counts"])

    schema = "part long, docs long, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition(_PARTS, "part").mapInArrow(add, schema).collect()
    frequency, n = np.zeros((_PARTS, _SLOTS // _PARTS)), sum(p.docs for p in parts)
    for p in parts:
        frequency[p.part] = np.frombuffer(p.counts, np.int64)
    return np.log1p(np.minimum((n + 1) / (frequency.ravel() + 1), 1 / COMMON)).astype(np.float32)


def _weigh(shingles: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32) * idf[_slots(shingles)]


def sample(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Band keys of a weighted set by improved consistent weighted sampling.

    Two sets draw the same sample with a probability equal to their weighted
    Jaccard similarity. A shingle's random numbers are looked up by its hash.
    """
    best = np.full(len(_TURNS), np.inf, np.float32)
    chosen = np.zeros(len(_TURNS), np.uint64)
    logs, lines = np.log(weights), np.arange(len(_TURNS))
    for at in range(0, len(shingles), 8192):
        part = shingles[at:at + 8192]
        draw = ((part[None, :] * _TURNS[:, None]) >> np.uint64(48)).astype(np.int32)
        r, beta = _R[draw], _BETA[draw]
        level = np.floor(logs[None, at:at + 8192] / r + beta)
        rank = _LOG_C[draw] - r * (level - beta + 1)
        first = rank.argmin(axis=1)
        low = rank[lines, first]
        won = low < best
        keys = part[first] * np.uint64(31) + level[lines, first].astype(np.int64).astype(np.uint64)
        best, chosen = np.where(won, low, best), np.where(won, keys, chosen)
    mixed = mix(chosen + np.arange(len(_TURNS), dtype=np.uint64)).reshape(BANDS, ROWS)
    return mix(mixed[:, 0] + np.uint64(3) * mixed[:, 1] + np.uint64(7) * mixed[:, 2])


def band_keys(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """text_id and band keys of every document's text; no keys for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(_texts(batch.column(1))):
                keys = [sample(s, _weigh(s, n, shared.value)).view(np.int64) if len(s) else None for s, n in _shingles(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(keys, pa.list_(pa.int64()))], names=["text_id", "bands"])
                done += len(texts)

    return docs.select("text_id", "text").mapInArrow(draw, "text_id string, bands array<long>")


def _differences(a: np.ndarray, weights_a: np.ndarray, b: np.ndarray, weights_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By which shingles the weighted set ``a`` differs from ``b``, and by how much; what it lacks has inverted hashes."""
    shingles, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    more = np.bincount(at, np.concatenate((weights_a, -weights_b)), len(shingles))
    apart = more != 0
    return np.where(more < 0, ~shingles, shingles)[apart].view(np.int64), np.abs(more[apart])


def compare(pairs: DataFrame, idf: np.ndarray, differences: bool = False) -> DataFrame:
    """Weighted Jaccard similarity of each pair (a, b, text_a, text_b): a, b, similarity.

    With ``differences``, also the total weight of a, and by which shingles and
    how much it differs from b: weight, shingles, amounts.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(idf)
    schema = "a string, b string, similarity double"
    if differences:
        schema += ", weight double, shingles array<long>, amounts array<float>"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                sets = []
                for name in ("text_a", "text_b"):
                    column = batch.column(batch.schema.names.index(name))
                    sets.append([(s, _weigh(s, n, shared.value)) for texts in chunks(_texts(column)) for s, n in _shingles(texts)])
                found = [_differences(*a, *b) for a, b in zip(*sets, strict=True)]
                apart = np.array([x.sum() for _, x in found])
                own, other = (np.array([w.sum(dtype=float) for _, w in side]) for side in sets)
                out = {c: batch.column(batch.schema.names.index(c)) for c in "ab"}
                out["similarity"] = pa.array((own + other - apart) / np.maximum(own + other + apart, 1e-9))
                if differences:
                    out |= {"weight": pa.array(own), "shingles": pa.array([x for x, _ in found], pa.list_(pa.int64())),
                            "amounts": pa.array([x.astype(np.float32) for _, x in found], pa.list_(pa.float32()))}
                yield pa.RecordBatch.from_pydict(out)

    return pairs.mapInArrow(judge, schema)


def _shared_differences(met: DataFrame, similarity: float) -> DataFrame:
    """Keys that two texts share if they are alike but not both like a leader that both have met.

    ``met`` is a comparison with leaders b, with differences. Two such texts
    differ from their leader in the same way, by a least amount that follows
    from how far they are from it. Taken from rare to common differences, the
    first that they share has at least that much left from there on. So only
    the start of each text's differences makes keys (key, text_id, rest, spare):
    for two alike texts, twice the smaller rest is at least minus the sum of
    their spares. Differences that the same texts have make one key.
    """
    # Alike texts differ by at most this part of both weights together, and so by at most `alone` of either's weight.
    together, alone = (1 - similarity) / (1 + similarity) + _ROUNDING, 1 / similarity - 1 + _ROUNDING
    apart = F.aggregate("amounts", F.lit(0.0), lambda total, x: total + x)
    pair = F.xxhash64("a", "b")
    texts = met.select(pair.alias("pair"), F.col("a").alias("text_id"), (together * F.col("weight") - apart).alias("spare"), F.greatest(
        apart - alone * F.col("weight"),
        F.when(F.col("similarity") >= similarity, apart * similarity / (1 + similarity) - _ROUNDING * F.col("weight"))).alias("least"))
    each = met.select(pair.alias("pair"), "b", F.explode(F.arrays_zip("shingles", "amounts")).alias("at")).select(
        "pair", F.xxhash64("b", "at.shingles").alias("difference"), F.col("at.amounts").alias("amount"))
    owners = each.groupBy("difference").agg(F.count("*").alias("n"), F.bit_xor("pair").alias("who")).where("n > 1")
    amounts = each.join(owners, "difference").groupBy("pair", "n", "who").agg(F.sum("amount").alias("amount"))
    rest = F.sum("amount").over(Window.partitionBy("pair").orderBy(F.desc("n"), "who"))
    return amounts.withColumn("rest", rest).join(texts, "pair").where("rest >= least").select(
        F.xxhash64("n", "who").alias("key"), "text_id", "rest", "spare")


def _compact(table: DataFrame) -> DataFrame:
    """A materialised table, read by as few tasks as its rows need: each would write files in every later shuffle.

    A short one is sent to all tasks wherever it is joined, so that the other table needs no shuffle either.
    """
    n = table.count()
    table = table.coalesce(1 + n // _MEMBERS_A_TASK)
    return F.broadcast(table) if n <= BROADCAST_ROWS else table


def _sized(groups: DataFrame) -> DataFrame:
    """``groups`` (node, component) with others, the number of texts in the component."""
    groups = _compact(reliable_checkpoint(groups))
    return _compact(reliable_checkpoint(groups.join(groups.groupBy("component").agg(F.count("*").alias("others")), "component")))


def _connect(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after further ``links`` (a, b); only the components that these connect are gone through."""
    for side in "ab":
        place = groups.select(F.col("node").alias(side), F.col("component").alias("place"))
        links = links.join(place, side, "left").withColumn(side, F.coalesce("place", side)).drop("place")
    joined = _compact(reliable_checkpoint(components(links)))
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return groups.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component")).union(
        joined.select("node", "component")).distinct()


def _open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` (key, text_id, rest, spare) of keys whose texts aren't all connected yet, with component and others."""
    placed = (members.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
              .withColumn("component", F.coalesce("component", "text_id")).na.fill(1, ["others"]))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(_compact(reliable_checkpoint(apart.select("key"))), "key")


def text_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of different texts that pairs with at least that similarity connect: node (a text_id), component.

    ``docs`` has text_id and text. No two texts with a band in common are
    missed, yet few are compared. All texts of a band first meet its leader,
    the one that shares most bands with others: among edited copies of one
    text, that is the original. Two texts that are alike, but not both like
    their leader, must differ from it in the same way. So only texts with a
    rare difference in common are left to compare, unless others connect them
    already. They meet leaders, too, ``_MORE`` times as many each time, from
    the smallest groups first, until no texts of different groups are left.
    """
    idf = shingle_weights(docs)
    drawn = reliable_checkpoint(band_keys(docs, idf).groupBy("text_id").agg(F.any_value("bands").alias("bands")))
    members = drawn.select("text_id", F.posexplode("bands").alias("band", "part")).select(
        "text_id", F.xxhash64("band", "part").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = reliable_checkpoint(members.join(sizes, "key"))
    ranks = members.groupBy("text_id").agg(F.sum("size").alias("rank"))
    texts = reliable_checkpoint(docs.select("text_id", "text").join(ranks, "text_id", "left_semi")
                                .groupBy("text_id").agg(F.any_value("text").alias("text")))

    def judge(pairs: DataFrame, differences: bool = False) -> DataFrame:
        """Compare pairs (text_id, leader); a leader may have many, so they are dealt out by the other text."""
        pairs = _compact(reliable_checkpoint(pairs))
        n = pairs.count()
        # Few pairs go to the texts, so that only the texts they need are shuffled.
        few = F.broadcast if n <= BROADCAST_ROWS else lambda table: table
        own = texts.join(few(pairs.select("text_id").distinct()), "text_id", "left_semi")
        with_texts = (texts.select(F.col("text_id").alias("leader"), F.col("text").alias("text_b")).join(few(pairs), "leader")
                      .repartition(1 + n // _PAIRS_A_TASK, "text_id")
                      .join(own.select("text_id", F.col("text").alias("text_a")), "text_id")
                      .select(F.col("text_id").alias("a"), F.col("leader").alias("b"), "text_a", "text_b"))
        return reliable_checkpoint(compare(with_texts, idf, differences))

    leaders = members.join(ranks, "text_id").groupBy("key").agg(F.max_by("text_id", F.struct("rank", "text_id")).alias("leader"))
    met = judge(members.join(leaders, "key").where("text_id <> leader").select("text_id", "leader").distinct(), True)
    judged = _compact(met.select("a", "b", "similarity"))
    groups = _sized(components(judged.where(F.col("similarity") >= similarity).select("a", "b")))
    members = _compact(reliable_checkpoint(_shared_differences(met, similarity)))
    leaders_a_key = 1
    while True:
        members = reliable_checkpoint(_open_members(members, groups))
        left = members.count()
        if not left:
            return groups.select("node", "component")
        # As many tasks as the members need; what fits one task is grouped and joined there, without a shuffle.
        members = members.coalesce(1 + left // _MEMBERS_A_TASK)
        part = F.pmod(F.xxhash64("text_id", "key"), F.lit(leaders_a_key))
        leaders = _compact(reliable_checkpoint(members.groupBy("key", part.alias("part")).agg(F.max_by(
            F.struct("text_id", "component", "rest", "spare"), F.struct(-F.col("others"), "text_id")).alias("leader")).drop("part")))
        alike = 2 * F.least("rest", "leader.rest") + F.col("spare") + F.col("leader.spare") >= 0
        pairs = (members.join(leaders, "key").where((F.col("component") != F.col("leader.component")) & alike)
                 .select("text_id", F.col("leader.text_id").alias("leader"))
                 .groupBy(F.least("text_id", "leader").alias("low"), F.greatest("text_id", "leader").alias("high"))
                 .agg(F.min(F.struct("text_id", "leader")).alias("pair")).select("pair.*"))
        more = _compact(judge(pairs.join(both_ways(judged.select("a", "b")).toDF("text_id", "leader"), ["text_id", "leader"], "left_anti")))
        judged = _compact(judged.unionByName(more))
        links = more.where(F.col("similarity") >= similarity).select("a", "b")
        if not links.isEmpty():
            groups = _sized(_connect(groups, links))
        gone = leaders.select("key", F.col("leader.text_id").alias("text_id"))
        members = members.join(gone, ["key", "text_id"], "left_anti").select("key", "text_id", "rest", "spare")
        leaders_a_key *= _MORE


def text_id(text: Column) -> Column:
    """A digest that equal texts share; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Which documents are copies or near copies of each other: doc_id, text_id, class_id, kept, one row per document.

    Texts are compared by their five-word shingles, weighted by TF-IDF. A class
    is all documents connected by equal texts or by pairs with a weighted
    Jaccard similarity of at least ``similarity``. Its id is its smallest
    doc_id, whose document is the one to keep. Texts under five words match
    only if their words are equal; null and empty texts form one class. Words
    are separated by ASCII white space.
    """
    docs = docs.select("doc_id", "text", text_id(F.col("text")).alias("text_id"))
    groups = text_groups(docs, similarity).withColumnRenamed("node", "text_id")
    ids = reliable_checkpoint(
        docs.groupBy("text_id").agg(F.min("doc_id").alias("least")).join(groups, "text_id", "left")
        .withColumn("component", F.coalesce("component", "text_id")))
    classes = ids.join(ids.groupBy("component").agg(F.min("least").alias("class_id")), "component").select("text_id", "class_id")
    return docs.select("doc_id", "text_id").join(classes, "text_id").select(
        "doc_id", "text_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The columns of ``docs`` for one document of each class; of rows with equal id and text, one stays."""
    kept = near_duplicate_classes(docs, similarity).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id")).distinct()
    marked = docs.withColumn("_text", text_id(F.col("text")))
    same = (F.col("_text") == F.col("_text_id")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return marked.join(kept, same).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
