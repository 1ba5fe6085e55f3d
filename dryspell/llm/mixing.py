"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.llm.common import join_counted, uniform
from dryspell.sources.storage import reliable_checkpoint

#: One draw inverts a Poisson distribution of at most this mean; larger means are sums of several draws.
_DRAW_MEAN = 32
#: Counts up to here hold all but 1e-25 of such a distribution.
_DRAW_MAX = 120


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                 epochs: float = 1.0) -> DataFrame:
    """How often each source's documents repeat on average so that the mix has its target weights.

    ``weights`` gives each source's share of the mixed text (any scale; a
    source without an entry gets none). Without it, a source's share is its
    size to the power ``temperature``, which lifts small sources. The mixed
    text is ``epochs`` times as long as all texts. Columns: source, size
    (characters), target_share, repetition_rate. A source without text has
    nothing to weigh and repeats ``epochs`` times.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(float(temperature)))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(weight)
    sizes = reliable_checkpoint(sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)))
    total = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total[1] or 1.0)
    rate = F.when(F.col("size") > 0, share * F.lit((total[0] or 0.0) * epochs) / F.col("size")).otherwise(epochs)
    return sizes.select("source", "size", share.alias("target_share"), rate.alias("repetition_rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Add the number of draws and the cumulative distribution that each draw inverts."""
    log_factorials = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(_DRAW_MAX + 1)])
    draws = F.greatest(F.lit(1), F.ceil(F.col("repetition_rate") / _DRAW_MEAN).cast("int"))
    mean = F.col("repetition_rate") / draws
    pmf = F.when(mean > 0, F.transform(log_factorials, lambda lf, k: F.exp(k * F.log(mean) - mean - lf)))
    cdf = F.transform(F.sequence(F.lit(1), F.lit(_DRAW_MAX)),
                      lambda k: F.aggregate(F.slice("pmf", 1, k), F.lit(0.0), lambda a, p: a + p))
    return rates.withColumn("_draws", draws).withColumn("pmf", pmf).withColumn("_cdf", cdf).drop("pmf")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat every document a Poisson number of times around its source's rate, and shuffle all copies.

    See ``source_rates`` for the weights. The number is the inverse of the
    source's Poisson distribution at a uniform hash of seed, id and text, so
    a run repeats exactly, also after lost executors. Copies are spread over
    all partitions and ordered there by a second hash.

    Returns the columns of ``docs`` with copy (1, 2, ...), repetition_rate and
    target_share; columns of those names in ``docs`` are replaced. Null sources
    form one source, null and empty texts count as length 0, and identical rows
    get identical numbers of copies. No rows give no rows.
    """
    docs = docs.drop("copy", "repetition_rate", "target_share")
    rates = reliable_checkpoint(_with_distribution(source_rates(docs, weights, temperature, epochs)).drop("size", "weight"))
    drawn = join_counted(docs.withColumn("_id", F.xxhash64(F.lit(seed), "doc_id", "text")), rates, "source")
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_draws")), F.lit(0),
        lambda n, j: n + F.size(F.filter("_cdf", lambda c: c <= uniform(F.col("_id"), j))))
    copies = F.when(F.col("repetition_rate") > 0, copies).otherwise(0)
    repeated = (drawn.withColumn("_n", copies).where("_n > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
                .withColumn("_order", F.xxhash64("_id", "copy")))
    columns = [*docs.columns, "copy", "repetition_rate", "target_share"]
    return repeated.repartition("_order").sortWithinPartitions("_order").select(*columns)
