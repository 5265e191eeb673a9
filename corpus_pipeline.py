"""Prepare a training corpus from raw documents, one stage after another.

Each stage takes what the one before kept, and all but the last return the columns of ``documents``. :func:`run`
writes every stage's result before the next begins, so a stopped run loses no finished stage's work to lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import decontaminate, exact_dedup, piece_encoding, quality, set_join
from furrow.llm.frames import stored
from furrow.llm.id_filter import may_be_in
from furrow.llm.queries import GOOD, piece_model


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a quality model, fitted to the labelled ones among them, does not reject."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, model, to="quality_score").filter(F.col("quality_score") >= GOOD).drop("quality_score")


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` that differs for different texts of one ``doc_id``, and is never null.

    It is in the order of ``doc_id``, with those that have none last.
    """
    parts = [F.col("doc_id").isNull().alias("nameless"), F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    return docs.withColumn("row_id", F.struct(*parts))


def _one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that their group keeps, and one of those that repeat both id and text.

    ``groups`` has the ``row_id`` of every row, and the one that its group keeps as ``keep_id``.
    """
    rows = groups.groupBy("row_id").agg(F.first(F.col("row_id") == F.col("keep_id")).alias("kept"), F.count("*").alias("n"))
    rows = stored(rows.filter("n > 1 OR NOT kept"))
    named = _named(docs)
    # Most texts are kept as they are, and need no shuffle to find that out.
    listed = may_be_in(rows.select("row_id"))(F.col("row_id"))
    once = named.filter(~listed).unionByName(named.filter(listed).join(rows, "row_id", "left_anti")).select(docs.columns)
    repeated = rows.filter("kept")
    if repeated.isEmpty():
        return once
    return once.unionByName(named.join(repeated, "row_id", "left_semi").dropDuplicates(["row_id"]).select(docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return _one_of_each(docs, exact_dedup.exact_copies(_named(docs), id="row_id"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 % of its five-word sequences."""
    groups = set_join.similar_documents(_named(docs), id="row_id", words=5, percent=80)
    return _one_of_each(docs, groups.withColumnRenamed("component_id", "keep_id"))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passages of benchmark items cut from their texts."""
    cut = decontaminate.cut_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as 32-bit integers between a begin and an end token."""
    encoded = piece_encoding.encode_texts(docs.select("doc_id", "text"), piece_model())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_similar),
    ("benchmark decontamination", cut_benchmarks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
