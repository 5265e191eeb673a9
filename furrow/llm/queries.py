"""The corpus operators applied to the tables of a folder, with digests that make their results easy to compare."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import chat, decontaminate, exact_dedup, lm_scores, passages, personal_data, piece_encoding, prefix_trie, quality, set_join, sharding, turn_repair, url_filter
from furrow.llm.digests import NOTHING, ordered_digests
from furrow.llm.url_filter import Rule

#: Which sites the corpus takes pages from.
SITE_RULES = [
    Rule("com", "/", allow=True),
    Rule("example.com", "/en/", allow=False),
    Rule("www.example.com", "/en/", allow=True),
    Rule("net", "/es/", allow=False),
    Rule("net", "/fr/", allow=False),
]
#: Quality score from which a document is kept.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: str | Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and the one to keep of each."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is accepted."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the certain spans, their digest, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    written = "x -> concat(x.kind, ':', x.start, ':', x.end)"
    certain = "filter(spans, x -> x.certain)"
    counts = {f"n_{k}": F.expr(f"cast(size(filter(spans, x -> x.certain AND x.kind = '{k}')) AS long)") for k in personal_data.KINDS}
    base = _digest(F.expr(f"array_join(transform({certain}, {written}), ',')"))
    return found.withColumns({**counts, "base_sha256": base, "spans": F.expr(f"array_join(transform(spans, {written}), ',')")}).select(
        "doc_id", *counts, "base_sha256", "spans"
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of what can be read back from each formatted conversation: its turns, and the text under the loss mask."""
    read = chat.with_read_turns(chat.format_conversations(conversations))
    turns = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(turns).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        _digest("learned").alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a language model of all documents."""
    return lm_scores.score_corpus(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards of near equal bytes, under a new slot map."""
    home = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "-checkpoints"
    placed = sharding.shard_documents(_table(spark, folder, "documents"), f"{home}/slot-map-{uuid.uuid4()}")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that has not seen the labels of every fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(documents, _table(spark, folder, "labels").filter(~quality.held_out()))
    scored = quality.with_quality(documents, model)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    marked = decontaminate.mark_leaks(documents, _table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles, directly or through others."""
    return set_join.similar_documents(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = piece_encoding.encode_texts(documents, piece_model()).drop("text")
    return piece_encoding.decode_ids(encoded, piece_model()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document left without the passages of 50 words or more that an earlier document has."""
    kept = passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest("kept").alias("kept_sha256"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of a conversation: how many share it, what sharing it would save, and which end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    # Lists of neighbouring ids are joined first, so that few rows remain of a node where very many end.
    near = F.expr("conv_id div 4096").alias("near")
    listed = trie.ends.groupBy("node", near).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    nodes = trie.nodes.join(ordered_digests(listed, "node", ["near"], "ids", ","), "node", "left")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )


def repaired_chats(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest repair, and a digest of the repaired turns."""
    repair = turn_repair.repair_conversations(turns, conversations)
    left = repair.turns.filter("edit != 'D'").withColumn("written", F.concat("role", F.lit(":"), "text"))
    digests = ordered_digests(left, "conv_id", ["place", "step"], "written", "\n")
    found = repair.reports.join(digests, "conv_id", "left")
    return found.withColumn("repaired_sha256", F.coalesce("sha256", F.lit(NOTHING))).drop("sha256")
