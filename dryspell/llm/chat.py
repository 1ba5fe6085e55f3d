"""Chat formatting: logged snapshots of growing conversations collapse to the longest, which is rendered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and add a rolling hash of all turns up to each.

    The hash is the exclusive or of hashes of (place, role, text), in two
    independent halves, so a running window gives every prefix in one pass.
    Repeated rows count once. Order: turn, then role and text; nulls first.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.withColumn("place", F.row_number().over(order))

    def rolling(seed: int) -> Column:
        parts = [F.lit(seed), F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
        return F.bit_xor(F.xxhash64(*parts)).over(upto)

    return numbered.withColumn("prefix_a", rolling(1)).withColumn("prefix_b", rolling(2))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Ids and lengths of the conversations that no longer one starts with; of identical ones, the smallest id."""
    key = ["place", "prefix_a", "prefix_b"]
    whole = prefixes.groupBy("conv_id").agg(
        F.max("place").alias("place"), F.max_by("prefix_a", "place").alias("prefix_a"),
        F.max_by("prefix_b", "place").alias("prefix_b"))
    distinct = whole.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    last = Window.partitionBy("conv_id")
    continued = (prefixes.withColumn("n", F.max("place").over(last)).where("place < n").select(*key).distinct())
    return distinct.join(continued, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_copies")


def render_conversations(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """Render every maximal conversation in one training text.

    Chat logs save a conversation again after each turn. A snapshot that a
    longer conversation starts with is left out, and identical conversations
    become one (n_copies tells how many there were). Returns conv_id, n_turns,
    n_copies, text: per turn the opening mark, the role, a line feed, the
    text, the closing mark and a line feed. A null role or text is rendered
    as empty; null conv_ids form one conversation.
    """
    prefixes = turn_prefixes(turns)
    kept = maximal_conversations(prefixes).withColumnRenamed("conv_id", "kept_id")
    line = F.concat(F.lit(opening), F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")),
                    F.lit(closing + "\n"))
    rendered = prefixes.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", line.alias("line")))),
                                 lambda x: x["line"]), "").alias("text"))
    return rendered.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id"))).select(
        "conv_id", "n_turns", "n_copies", "text")
