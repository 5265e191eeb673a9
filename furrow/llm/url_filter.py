"""Accept or reject URLs by rules and, where none fits, by how they are spelled.

Two smoothed character Markov models of variable order, one of accepted and one of rejected URLs, are counted from
the URLs that rules decide. Another URL is judged by the difference of its log-likelihoods per character, against a
threshold that is set on URLs kept from the counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.frames import add_columns
from furrow.llm.words import text_pieces

#: Longest run of bytes that is counted, and the bits of a run's hashed number.
ORDER = 5
BITS = 15
#: Weight of the next shorter run when a longer one is estimated.
PRIOR = 4.0


class Rule(NamedTuple):
    """A host, which stands for its subdomains too, and the beginning of the path."""

    host: str
    path: str
    allow: bool


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query; both empty for a null or a text without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def longest_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and whether it allows; both null if none does."""
    name, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, allow = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.allow).otherwise(allow)
    return name, allow


def _runs(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Hashed number of the run of each length that ends at each byte; -1 where it would leave its row."""
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    code, out = np.zeros(len(data), dtype=np.uint32), []
    for length in range(1, ORDER + 1):
        back = np.zeros(len(data), dtype=np.uint32)
        back[length - 1 :] = data[: len(data) - length + 1]
        code = code + (back + np.uint32(1)) * np.uint32(pow(0x01000193, length, 1 << 32))
        number = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)
        out.append(np.where(place >= length - 1, number, -1))
    return out


def _count_runs(urls: DataFrame) -> np.ndarray:
    """How often each run occurs, as an array by class, length and number. ``urls`` has ``url`` and ``allow``."""

    def count(batches):
        totals = np.zeros((2, ORDER, 1 << BITS), dtype=np.int64)
        for batch in batches:
            allow = np.array(batch.column("allow").to_pylist(), dtype=np.int64)
            for texts in text_pieces(batch.column("url")):
                side = np.repeat(allow[texts.first : texts.first + len(texts.bounds) - 1], np.diff(texts.bounds))
                for k, number in enumerate(_runs(texts.data, texts.bounds)):
                    for c in (0, 1):
                        totals[c, k] += np.bincount(number[(side == c) & (number >= 0)], minlength=1 << BITS)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], names=["at", "n"])

    counted = urls.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(2 * ORDER << BITS, dtype=np.float64)
    out[counted.column("at").to_numpy()] = counted.column("n").to_numpy()
    return out.reshape(2, ORDER, 1 << BITS)


def _preferences(column: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Mean difference per byte of the log-likelihoods as an accepted and as a rejected URL; 0 for an empty one."""
    out = []
    for texts in text_pieces(column):
        runs, rows = _runs(texts.data, texts.bounds), np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
        logs = []
        for c in (0, 1):
            chance, context = np.full(len(texts.data), 1 / 256), np.full(len(texts.data), counts[c, 0].sum())
            for k, number in enumerate(runs):
                longer = (counts[c, k][number] + PRIOR * chance) / (context + PRIOR)
                chance = np.where(number >= 0, longer, chance)
                context = np.concatenate([[0.0], counts[c, k][number][:-1]])
            logs.append(np.log(np.minimum(chance, 1.0)))
        sums = np.bincount(rows, logs[1] - logs[0], minlength=len(texts.bounds) - 1)
        out.append(sums / np.maximum(np.diff(texts.bounds), 1))
    return np.concatenate(out) if out else np.zeros(0)


def _with_preference(pages: DataFrame, url: str, counts: np.ndarray) -> DataFrame:
    shared = pages.sparkSession.sparkContext.broadcast(counts)
    field = T.StructField("preference", T.DoubleType())
    return add_columns(pages, [url], lambda column: [pa.array(_preferences(column, shared.value))], [field])


def judge_urls(pages: DataFrame, rules: list[Rule], id: str = "page_id", url: str = "url") -> DataFrame:
    """The verdict on every URL: that of the longest rule that fits, or else that of the character models.

    Returns one row per page: the id, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (``allow`` or
    ``block``) and ``preference``, the log-likelihood difference per character. A null URL counts as empty. Without
    decided URLs of both kinds to learn from, a URL that no rule fits is allowed.
    """
    host, path = url_parts("url")
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url")).withColumns({"host": host, "path": path})
    rule, allow = longest_rule(rules, F.col("host"), F.col("path"))
    rows = rows.withColumns({"rule": rule, "allow": allow})
    decided = rows.filter("allow IS NOT NULL").select("url", "allow")
    kept = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = _count_runs(decided.filter(~kept))
    level = F.floor(F.col("preference") * 100).cast("long")
    levels = _with_preference(decided.filter(kept), "url", counts).groupBy(F.greatest(F.lit(-1000), F.least(F.lit(1000), level)).alias("level"))
    levels = levels.agg(F.sum(F.col("allow").cast("long")).alias("good"), F.count("*").alias("n")).collect()
    threshold = _threshold([(r["level"], r.good, r.n - r.good) for r in levels])
    verdict = F.coalesce("allow", F.col("preference") >= threshold)
    out = _with_preference(rows, "url", counts)
    return out.select(F.col("id").alias(id), "host", "path", "rule", F.when(verdict, "allow").otherwise("block").alias("verdict"), "preference")


def _threshold(levels: list[tuple[int, int, int]]) -> float:
    """The preference from which URLs are accepted, so that both kinds are misjudged least in proportion."""
    good, bad = sum(g for _, g, _ in levels), sum(b for _, _, b in levels)
    if not good or not bad:
        return float("-inf")
    cuts = []
    for cut in sorted({x for level, _, _ in levels for x in (level, level + 1)}):
        missed = sum(g for level, g, _ in levels if level < cut) / good + sum(b for level, _, b in levels if level >= cut) / bad
        cuts.append((round(missed, 9), abs(cut), cut))
    return min(cuts)[2] / 100
