"""Ranked lexical search of every document for every query item, over an index partitioned by term.

Each term belongs to one stage, rare terms to the first ones. Bundles of items
pass through the stages one after another. A bundle carries, for each item, the
documents found so far with their scores; each stage adds what its own terms
contribute, and the last one selects the best documents. Frequent terms, which
are in most documents, come last, so what a bundle carries stays small.

Documents are dealt at random into shards of bounded size, and a bundle visits
every shard by itself. So no task holds all postings of a term, however frequent.
Weights and scores are whole numbers: the order of additions doesn't matter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dryspell.llm.common import BROADCAST_ROWS
from dryspell.sources.storage import job_dir, reliable_checkpoint

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII. Only A to Z are lower-cased.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Takes the place of a missing document id in plain arrays: the smallest 64-bit number.
_NO_ID = -(1 << 63)
#: Documents that a bundle meets at a time, about; bounds what a task holds.
SHARD = 8192
#: Items that travel together, about.
BUNDLE = 256


def count_terms(rows: DataFrame) -> DataFrame:
    """Each row's key, number of terms, distinct terms and how often each occurs: key, n, terms, counts.

    ``rows`` has the key and the text. A null text has no terms.
    """
    schema = T.StructType([
        T.StructField("key", rows.schema[0].dataType), T.StructField("n", T.LongType()),
        T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                n, ends, terms, counts = [], [0], [], []
                for text in batch.column(1).cast(pa.binary()):
                    found = Counter(_TERM.findall((text.as_py() or b"").lower()))
                    n.append(found.total())
                    terms.extend(found)
                    counts.extend(found.values())
                    ends.append(len(terms))
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary()).cast(pa.string())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], names=schema.names)

    return rows.mapInArrow(count, schema)


def _sized(side: DataFrame) -> DataFrame:
    """A materialised side of a join, to be broadcast if it is short."""
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def write_postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Write the occurrences of ``wanted`` terms in all documents, and read them back: row, doc_id, n, term, tf.

    Every document with any term also has one row for the empty term, which counts all of its terms.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "postings")
    keyed = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id")).alias("key"), "text")
    counted = count_terms(keyed).where("n > 0").select(
        "key.*", "n", F.explode(F.arrays_zip(F.array_append("terms", F.lit("")).alias("term"),
                                             F.array_append("counts", F.col("n").cast("int")).alias("tf"))).alias("posting"))
    wanted = wanted.union(spark.createDataFrame([("",)], "term string"))
    counted.select("row", "doc_id", "n", "posting.*").join(_sized(wanted), "term", "left_semi").write.parquet(folder)
    return spark.read.parquet(folder)


def _add(found: pa.Table, postings: pa.Table, best: int | None) -> pa.Table:
    """Add what one stage's terms contribute to the documents of one shard, for all items of a bundle.

    With ``best``, only the highest scores are kept, equal ones by document id.
    """
    term = postings.column("term_id").to_numpy()
    order = np.argsort(term, kind="stable")
    term, gain = term[order], postings.column("gain").to_numpy()[order]
    carried = [found.column(c).combine_chunks() for c in ("rows", "ids", "scores")]
    sizes = carried[0].value_lengths().to_numpy()
    old_rows, old_ids, old_scores = (c.flatten().to_numpy() for c in carried)
    rows, first, place = np.unique(np.concatenate((postings.column("row").to_numpy()[order], old_rows)),
                                   return_index=True, return_inverse=True)
    ids = np.concatenate((postings.column("doc_id").fill_null(_NO_ID).to_numpy()[order], old_ids))[first]
    ends, out, start = np.cumsum(sizes), [], 0
    for i, own in enumerate(found.column("terms").combine_chunks()):
        own = own.values.to_numpy()
        low, high = np.searchsorted(term, own, "left"), np.searchsorted(term, own, "right")
        at = np.concatenate([*(np.arange(a, b) for a, b in zip(low, high, strict=True) if a < b), np.arange(start, ends[i]) + len(term)])
        at, start = at.astype(np.int64), ends[i]
        # Sums of whole numbers below 2 ** 53 are exact in doubles.
        score = np.bincount(place[at], np.concatenate((gain, old_scores))[at], len(rows)).astype(np.int64)
        kept = np.flatnonzero(score)
        if best is not None:
            kept = kept[np.lexsort((ids[kept], -score[kept]))[:best]]
        out.append((rows[kept], ids[kept], score[kept]))
    ends = pa.array(np.cumsum([0, *(len(r) for r, _, _ in out)]), pa.int32())
    columns = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in zip(*out, strict=True)]
    for name, column in zip(("rows", "ids", "scores"), columns, strict=True):
        found = found.set_column(found.schema.get_field_index(name), name, column)
    return found


def _adder(best: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda found, postings: _add(found, postings, best)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10, stages: int = 4) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank, doc_id (long), score.

    ``docs`` has a whole-number doc_id and a text, ``items`` an item_id and a
    text. An item's terms count once each; rows with the same item_id are one
    item. Every row of ``docs`` is a document of its own, also if others have
    its id. A score sums, over the item's terms, weight * (10^9 tf div
    (1000 tf + 8 m)), where the weight is 1000 ln((2N + 2) / (2df + 1)) rounded
    down, and m grows with the document's length from 10, by 90 for an average
    one. Documents that score 0 are left out; equal scores go by ascending
    doc_id, null first. Items without terms have no rows.
    """
    wanted = count_terms(items.select("item_id", "text")).select(F.col("key").alias("item_id"), F.explode("terms").alias("term")).distinct()
    wanted = reliable_checkpoint(wanted)
    postings = write_postings(docs, wanted.select("term").distinct())
    n_docs, n_terms = postings.where("term = ''").agg(F.count("*"), F.coalesce(F.sum("tf"), F.lit(0))).first()
    postings = postings.where("term <> ''")

    # The terms with their weight and stage. A bundle's items are dealt by hash, so each has some of every kind.
    bundles = 1 + wanted.select("item_id").distinct().count() // BUNDLE
    wanted = wanted.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    terms = postings.groupBy("term").agg(F.count("*").alias("df")).select("term", "df", weight.alias("weight"))
    terms = terms.join(wanted.groupBy("term").agg(F.collect_set("bundle").alias("bundles")), "term")
    terms = reliable_checkpoint(terms.withColumn("term_id", F.monotonically_increasing_id()))
    cuts = terms.agg(F.percentile_approx("df", [i / stages for i in range(1, stages)])).first()[0] or []
    stage_of = sum((F.when(F.col("df") > c, 1).otherwise(0) for c in cuts), F.lit(0))

    shards = 1 + n_docs // SHARD
    none = F.array().cast("array<long>")
    found = wanted.join(terms.select("term", "term_id"), "term").groupBy("bundle", "item_id").agg(F.collect_list("term_id").alias("terms"))
    found = found.select("bundle", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"), "item_id", "terms",
                         none.alias("rows"), none.alias("ids"), none.alias("scores"))
    # Length in hundredths of the average: 10 for the shortest, 100 for an average document.
    m = F.expr(f"10 + (90 * n * {n_docs}L) div {max(n_terms, 1)}L")
    for stage in range(stages):
        own = terms.where(stage_of == stage).select("term", "term_id", "weight", "bundles")
        gains = postings.join(_sized(own), "term").withColumn("m", m).select(
            F.explode("bundles").alias("bundle"), F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), "term_id", "row", "doc_id",
            F.expr("weight * ((1000000000L * tf) div (1000L * tf + 8 * m))").alias("gain"))
        add = _adder(best if stage == stages - 1 else None)
        found = found.groupBy("bundle", "shard").cogroup(gains.groupBy("bundle", "shard")).applyInArrow(add, found.schema)

    hits = found.select("item_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit")).select("item_id", "hit.*")
    order = Window.partitionBy("item_id").orderBy(F.desc("scores"), "ids")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", F.expr(f"nullif(ids, {_NO_ID + 1}L - 1L)").alias("doc_id"), F.col("scores").alias("score"))
