"""Exact duplicates: group documents by a 128-bit content hash and compare the bytes inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.frames import stored
from furrow.llm.id_filter import may_be_in

#: White space that does not count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"


def exact_copies(
    documents: DataFrame, id: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """Which documents are copies of each other, and which one of each group to keep.

    Texts are equal when they are identical without white space; null counts as empty, and empty texts are copies of
    each other. Of a group, the longest original text stays, then the smallest id; a null id comes last. Returns one
    row per document: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space. Of rows that repeat the id and text to keep, one is kept.

    The bytes inside each hash group are compared by its smallest and largest text; texts whose hash occurs once stay
    where they are. Where those differ, the texts collide by chance, and a second digest tells them apart. Groups are reduced in every task before they are
    shuffled, so a group may hold any share of all rows.
    """
    original = F.coalesce(text, F.lit(""))
    texts = documents.select(F.col(id).alias("id"), F.char_length(original).alias("length"), F.regexp_replace(original, BLANKS, "").alias("bare"))
    texts = texts.withColumn("hash", content_hash("bare"))
    rows = stored(texts.select("id", "length", "hash", F.sha2("bare", 256).alias("text_sha256")))
    repeated = may_be_in(rows.groupBy("hash").count().filter("count > 1").select("hash"))
    mixed = texts.filter(repeated(F.col("hash"))).groupBy("hash").agg(F.min("bare").alias("low"), F.max("bare").alias("high")).filter("low != high")

    rows = rows.join(mixed.select("hash", F.lit(True).alias("mixed")), "hash", "left")
    rows = stored(rows.withColumn("content", F.when(F.col("mixed"), F.col("text_sha256")).otherwise(F.col("hash"))).drop("mixed"))
    best = F.min(F.struct((-F.col("length")).alias("shortness"), F.col("id").isNull().alias("nameless"), "id"))
    groups = rows.groupBy("hash", "content").agg(best.alias("best"), F.count("*").alias("group_size"))
    repeat = F.row_number().over(Window.partitionBy("hash", "content", "id", "length").orderBy("text_sha256"))
    chosen = F.col("id").eqNullSafe(F.col("best.id")) & (F.col("length") == -F.col("best.shortness")) & (F.col("repeat") == 1)
    out = rows.withColumn("repeat", repeat).join(groups, ["hash", "content"])
    return out.select(F.col("id").alias(id), F.col("best.id").alias("keep_id"), "group_size", chosen.alias("kept"), "text_sha256")
