"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.sources.storage import reliable_checkpoint

#: Links that one task handles with ease.
_LINKS_A_TASK = 100_000

#: Up to so many links, the smallest neighbours are sent to all tasks: Spark would shuffle even tables of one partition to join them.
_FEW_LINKS = 50_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node of a task's links (a, b) to the smallest that these connect it with; a long list goes part by part."""
    up: dict = {}

    def top(node: object) -> object:
        while (above := up.setdefault(node, node)) != node:
            up[node] = node = up[above]
        return node

    def found(schema: pa.Schema) -> pa.RecordBatch:
        nodes = [x for x in up if top(x) != x]
        return pa.RecordBatch.from_arrays([pa.array(nodes, schema.types[0]), pa.array([top(x) for x in nodes], schema.types[1])], names=["a", "b"])

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            low, high = sorted((top(a), top(b)))
            up[high] = low
        if len(up) > _LINKS_A_TASK:
            yield found(schema)
            up.clear()
    if up:
        yield found(schema)


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links, and a sum that tells whether they are the same as before."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with: node, component.

    First every task connects the links that it has. Then two steps alternate
    until nothing changes: every node's larger neighbours, then its smaller
    ones, are linked to its smallest neighbour instead. The number of links
    never grows, and a node with a large share of them is only aggregated and
    joined, never gathered. Links that one task had at first take one round.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = reliable_checkpoint(links.mapInArrow(_stars, links.schema))
    before = _state(links)
    size = before[0]
    while True:
        # As many tasks as the links need. What fits one task is grouped and joined there, without a shuffle.
        links = links.coalesce(1 + size // _LINKS_A_TASK)
        few = F.broadcast if size <= _FEW_LINKS else lambda table: table
        both = both_ways(links)
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(few(low), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        links = reliable_checkpoint(_each(large.join(few(low), "a"), ("a", "low"), ("b", "low")).where("a <> b").distinct())
        state = _state(links)
        if state == before:
            break
        before, size = state, state[0]
    # The links are stars now: each larger node once, with its component, and the component's own node.
    return _each(links, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")


def _each(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Each of ``pairs`` of columns of every row, as a row (a, b) of its own; unlike a union, it keeps the partitions."""
    both = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs])
    return rows.select(F.explode(both).alias("link")).select("link.*")


def both_ways(links: DataFrame) -> DataFrame:
    """Every link (a, b) and its reverse."""
    return _each(links, ("a", "b"), ("b", "a"))
