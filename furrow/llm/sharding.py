"""Shards of near equal size by way of a fixed number of virtual slots.

Rows are hashed into slots once and for all. Only the small map from slots to shards changes: its versions are kept
in a folder, and a new version moves as few slots as the balance needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.frames import stored

#: Virtual slots; the slot-to-shard map has one row for each, whatever the size of the data.
SLOTS = 4096


def balanced(sizes: Mapping[int, int], current: Mapping[int, int], shards: int) -> dict[int, int]:
    """The map ``current`` edited until no single slot can be moved to even out the shards any further.

    ``sizes`` has the bytes of each slot. A slot without a valid shard in ``current`` goes to the smallest one.
    """
    shard_of = {s: k for s, k in current.items() if 0 <= k < shards}
    load = [0] * shards
    members: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, k in shard_of.items():
        members[k][slot] = sizes.get(slot, 0)
        load[k] += sizes.get(slot, 0)
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        if slot not in shard_of:
            k = min(range(shards), key=lambda i: (load[i], len(members[i]), i))
            members[k][slot] = sizes.get(slot, 0)
            load[k] += sizes.get(slot, 0)
            shard_of[slot] = k
    while True:
        high, low = max(range(shards), key=lambda i: (load[i], -i)), min(range(shards), key=lambda i: (load[i], i))
        gap = load[high] - load[low]
        # A move helps when the slot is smaller than the gap, and most when it is half of it.
        slot = min((s for s, b in members[high].items() if 0 < b < gap), key=lambda s: (abs(gap - 2 * members[high][s]), s), default=None)
        if slot is None:
            return shard_of
        size = members[high].pop(slot)
        members[low][slot] = size
        load[high] -= size
        load[low] += size
        shard_of[slot] = low


def latest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """Version and content of the newest slot map in ``folder``; version 0 and no slots if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0, {}
    maps = spark.read.schema("version int, virtual_slot int, shard int, bytes long").parquet(folder)
    rows = maps.join(maps.agg(F.max("version").alias("version")), "version").collect()
    return (rows[0].version, {r.virtual_slot: r.shard for r in rows}) if rows else (0, {})


def shard_documents(documents: DataFrame, map_folder: str, shards: int = 16, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's place in shards of near equal bytes.

    Returns one row per document: the id, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``slot``, the row's number within its shard from 0 without gaps. A null text has
    no bytes. Rows that repeat an id with another text may fall into different shards.

    The newest map in ``map_folder`` is edited to fit the measured sizes; if that changes it, it is stored as the
    next version. The map has 4096 rows, so the driver edits it at any size of the data.
    """
    spark = documents.sparkSession
    content = F.coalesce(F.encode(text, "UTF-8"), F.lit(b""))
    rows = documents.select(F.col(id).alias("id"), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    rows = stored(rows.withColumn("virtual_slot", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOTS)).cast("int")))
    measured = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    version, current = latest_map(spark, map_folder)
    sizes = {r.virtual_slot: r["size"] for r in measured}
    new = balanced(sizes, current, shards)
    if new != current:
        edited = [(version + 1, s, k, sizes.get(s, 0)) for s, k in sorted(new.items())]
        edited = spark.createDataFrame(edited, "version int, virtual_slot int, shard int, bytes long")
        edited.coalesce(1).write.mode("append").parquet(map_folder)

    places, filled = [], [0] * shards
    for r in sorted(measured):
        places.append((r.virtual_slot, new[r.virtual_slot], filled[new[r.virtual_slot]]))
        filled[new[r.virtual_slot]] += r.n
    places = F.broadcast(spark.createDataFrame(places, "virtual_slot int, shard int, first long"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size"))
    out = rows.withColumn("within", within).join(places, "virtual_slot")
    slot = (F.col("first") + F.col("within") - 1).alias("slot")
    return out.select(F.col("id").alias(id), "size", "text_crc32", "virtual_slot", "shard", slot)
