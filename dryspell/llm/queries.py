"""The corpus operators applied to a lake folder's tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.llm import (
    chat,
    extraction,
    fingerprints,
    mixing,
    near_duplicates,
    packing,
    personal,
    quality,
    repeats,
    search,
    toxicity,
    urls,
    whitening,
)

#: Rules for page addresses: verdict, host with its subdomains, start of the path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{lake}/{name}.parquet")


def word_tokenizer() -> str:
    """The vocabulary that sequences are packed with, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_sources(spark: SparkSession, lake: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, lake, "documents"))


def repeated_passages(spark: SparkSession, lake: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once anywhere."""
    cut = repeats.remove_repeats(_table(spark, lake, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, lake: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_edited(_table(spark, lake, "documents"))


def packed_sequences(spark: SparkSession, lake: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.tokenize(_table(spark, lake, "documents"), word_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, lake: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to, and the one document kept of each."""
    return near_duplicates.near_duplicate_classes(_table(spark, lake, "documents"))


def chat_texts(spark: SparkSession, lake: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return chat.render_conversations(_table(spark, lake, "conversations"))


def quality_verdicts(spark: SparkSession, lake: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, lake, "documents"))


def page_texts(spark: SparkSession, lake: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_text(_table(spark, lake, "pages").select("page_id", "url", "html"))


def url_verdicts(spark: SparkSession, lake: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return urls.judge_urls(_table(spark, lake, "pages"), URL_RULES)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learnt from but only used to judge what was learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learnt_toxicity(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """``docs`` with the scores of a model fitted to the lake's labelled documents."""
    labels = _table(spark, lake, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(_table(spark, lake, "documents"), labels))


def toxicity_scores(spark: SparkSession, lake: str) -> DataFrame:
    """How likely each document is toxic, and whether that reaches 0.3."""
    scored = learnt_toxicity(spark, _table(spark, lake, "documents"), lake)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), F.col("toxic").alias("toxic_in_language"))


def whitened_embeddings(spark: SparkSession, lake: str) -> DataFrame:
    """Every complete embedding along the 32 directions of largest variance, one row for each direction."""
    white, model = whitening.whiten(_table(spark, lake, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    rows = white.select("vec_id", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def benchmark_matches(spark: SparkSession, lake: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, lake, "documents"), _table(spark, lake, "benchmark"))


def personal_data(spark: SparkSession, lake: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    docs = _table(spark, lake, "documents").select("doc_id", "text")
    return personal.find_personal(docs, personal.learn_field(docs)).drop("text")
