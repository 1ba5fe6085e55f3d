"""SimHash fingerprints of documents, and the search for all fingerprints within a Hamming radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryspell.llm.common import let, words_of

#: A fingerprint is two longs, a and b.
BITS = 128
_LANES = 0x0000000100000001


def terms_of(text: Column) -> Column:
    """Hashes of a text's terms: every pair of neighbouring words, and the last word alone."""
    return let(words_of(text), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1))))


def fingerprints(df: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """SimHash of each row's text: ``keys``, a, b.

    Every occurrence of a term votes for or against each bit, so a term
    weighs as much as it is frequent. A bit is set where over half the votes
    are for it. Votes are summed two bits to a long: 64 sums make 128 counts.
    ``keys`` must tell rows apart. A text without words has no votes: a = b = 0.
    """
    def half(name: str, seed: int) -> list[Column]:
        bits = F.xxhash64(F.lit(seed), "t") if seed else F.col("t")
        return [F.sum(F.when(F.col("t").isNotNull(), F.shiftright(bits, j).bitwiseAND(F.lit(_LANES)))).alias(f"{name}{j}")
                for j in range(32)]

    def packed(name: str) -> Column:
        total = F.lit(0).cast("long")
        for j in range(32):
            low, high = F.col(f"{name}{j}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"{name}{j}", 32)
            for bit, votes in ((j, low), (j + 32, high)):
                one = 1 << bit if bit < 63 else -(1 << 63)
                total = total.bitwiseOR(F.when(2 * votes > F.col("votes"), F.lit(one)).otherwise(F.lit(0)).cast("long"))
        return total.alias(name)

    voted = df.select(*keys, F.explode_outer(terms_of(F.col(text))).alias("t"))
    counted = voted.groupBy(*keys).agg(F.count("t").alias("votes"), *half("a", 0), *half("b", 1))
    return counted.select(*keys, packed("a"), packed("b"))


def as_text(a: Column, b: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def distance(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Number of bits in which the fingerprints (a, b) and (c, d) differ."""
    return F.bit_count(a.bitwiseXOR(c)) + F.bit_count(b.bitwiseXOR(d))


def likeness(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Part of the bits in which two fingerprints agree, 0 to 1."""
    return 1 - distance(a, b, c, d) / F.lit(float(BITS))


def search(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """All distinct fingerprints of ``index`` within ``radius`` bits of each one of ``queries``.

    Both have columns a and b. The bits are cut into radius + 1 blocks; two
    fingerprints that differ in at most ``radius`` bits agree in one of them
    at least. So each block in turn becomes the key of a table, and only
    fingerprints that share it are compared. Equal fingerprints are looked up
    once. Returns a, b (the query), near_a, near_b, distance.
    """
    if not 0 <= radius <= 15:
        raise ValueError("radius must be from 0 to 15")
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]

    def block(start: int, end: int) -> Column:
        parts = []
        for name, first in (("a", 0), ("b", 64)):
            mask = sum(1 << i for i in range(64) if start <= first + i < end)
            parts.append(F.col(name).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
        return F.struct(F.lit(start).alias("no"), parts[0].alias("a"), parts[1].alias("b"))

    def tables(df: DataFrame) -> DataFrame:
        blocks = F.array(*[block(s, e) for s, e in zip(edges, edges[1:], strict=False)])
        return df.select("a", "b").distinct().withColumn("block", F.explode(blocks))

    found = tables(queries).join(tables(index).withColumnsRenamed({"a": "near_a", "b": "near_b"}), "block")
    apart = distance(F.col("a"), F.col("b"), F.col("near_a"), F.col("near_b"))
    return found.select("a", "b", "near_a", "near_b", apart.cast("int").alias("distance")).where(
        F.col("distance") <= radius).distinct()


def with_next(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document with the text of the next one in descending doc_id; after the last comes the first.

    Ids are cut at their quantiles into ranges, each of which a window can
    order by itself. The first document of a range is also put at the end of
    the range before it, so that no order over all rows is needed. Returns
    doc_id, ``text``, next_text with range, place and borrowed; (range, place)
    is unique. Borrowed rows are those extra ones, for lookups only. Equal ids
    are ordered by their texts' hashes; null ids come last.
    """
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    cuts = F.array(*[F.lit(int(c)).cast("long") for c in sorted(set(cuts))]).cast("array<bigint>")
    ranged = docs.select("doc_id", text, F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))).alias("range"))
    heads = sorted(ranged.select("doc_id", "range").groupBy("range").agg(F.max("doc_id")).collect())
    before = {low: high for (low, _), (high, _) in zip(heads, heads[1:] + heads[:1], strict=True)}
    first, to = dict(heads), range(max(before, default=0) + 1)
    first = F.array(*[F.lit(first.get(i)).cast("long") for i in to])
    before = F.array(*[F.lit(before.get(i)).cast("int") for i in to])
    place = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    also = F.struct(F.get(before, F.col("range")).alias("range"), F.lit(True).alias("borrowed"))
    is_first = F.get(first, F.col("range")).eqNullSafe(F.col("doc_id"))
    order = Window.partitionBy("range").orderBy("borrowed", F.desc_nulls_last("doc_id"), "_hash")
    return (ranged.withColumn("_hash", F.xxhash64(text))
            .withColumn("_at", F.explode(F.when(is_first, F.array(place, also)).otherwise(F.array(place))))
            .select("doc_id", text, "_hash", "_at.range", "_at.borrowed")
            .select("doc_id", text, "range", "borrowed", F.row_number().over(order).alias("place"),
                    F.lead(text).over(order).alias("next_text")))


def compare_edited(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited document from another one.

    The edited text is the document with its last floor(n / 2) characters
    replaced by as many (or all) from the start of the next document in
    descending doc_id. Returns per document: doc_id, n_chars, edited_text's
    SHA-256, both fingerprints, and the likeness of the document's own to the
    edited text's (near_edited) and to the next document's (near_next). Null
    texts count as empty.
    """
    texts = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    both = texts.withColumn("edited", edited).select(
        "range", "place", "borrowed", "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(0).alias("kind"), F.col("text").alias("text")),
                          F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text")))).alias("v"),
    ).select("*", "v.kind", "v.text")
    keys = ["range", "place", "borrowed", "doc_id", "n_chars", "edited_sha256", "kind"]
    hashed = fingerprints(both, keys)
    follow = Window.partitionBy("range").orderBy("place", "kind")
    ahead = {f"{n}{k}": F.lead(n, k).over(follow) for n in "ab" for k in (1, 2)}
    own = F.col("a"), F.col("b")
    return hashed.withColumns(ahead).where("kind = 0 and not borrowed").select(
        "doc_id", "n_chars", "edited_sha256", as_text(*own).alias("fingerprint"),
        as_text(F.col("a1"), F.col("b1")).alias("edited_fingerprint"),
        likeness(*own, F.col("a1"), F.col("b1")).alias("near_edited"),
        likeness(*own, F.col("a2"), F.col("b2")).alias("near_next"))
