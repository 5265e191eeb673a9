"""Word-level operators against brute force, on small rows with nulls, blanks, repeats and clashing columns."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import set_join
from furrow.llm.decontaminate import cut_leaks, mark_leaks
from furrow.llm.exact_dedup import exact_copies
from furrow.llm.fm_index import FMIndex
from furrow.llm.lm_scores import count_ngrams, score_corpus, score_documents
from furrow.llm.set_join import similar_documents
from furrow.llm.sharding import balanced, latest_map, shard_documents


def table(spark, rows, extra="Key string"):
    """Documents with one more column, whose name an operator could use itself."""
    return spark.createDataFrame([(*r, "x") for r in rows], f"doc_id long, text string, {extra}")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of a few long ones, with odd rows."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(6):
        text = rng.choices(words, k=120)
        for _ in range(8):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(120)] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", "  \n", "one", "ONE", "one two", "é é é", rows[0], rows[0].upper(), "a " * 5000]
    return list(enumerate(rows))


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_equal_brute_force(spark, texts):
    got = similar_documents(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(texts)
    assert similar_documents(table(spark, texts).limit(0)).count() == 0


def test_only_combined_bits_of_candidates_are_gathered(spark, texts, monkeypatch):
    gathered, frame = [], type(spark.range(0))
    to_arrow = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda self: gathered.append(to_arrow(self)) or gathered[-1])
    monkeypatch.setattr(set_join, "FILTER_BITS", 8)
    got = similar_documents(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(texts)
    assert [t.num_rows <= 4 for t in gathered] == [True]


def test_copies_are_found_even_when_hashes_collide(spark, texts):
    want = {}
    for i, text in texts:
        want.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g)) for g in want.values() for _, i in g}
    for content_hash in (F.md5, lambda c: F.substring(F.md5(c), 1, 1)):
        got = exact_copies(table(spark, texts), content_hash=content_hash).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_copies(table(spark, [(None, "a"), (5, "a"), (5, "a")])).filter("kept").count() == 1


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(1)
    for _ in range(30):
        text, phrases = rng.integers(1, 5, rng.integers(1, 150)), np.unique(rng.integers(1, 6, (20, 3)), axis=0)
        position, phrase = FMIndex(text).locate(*FMIndex(text).search(phrases))
        want = [(i, k) for i, p in enumerate(phrases.tolist()) for k in range(len(text) - 2) if text[k : k + 3].tolist() == p]
        assert sorted(zip(phrase.tolist(), position.tolist(), strict=True)) == want


def test_benchmark_passages_are_marked_and_cut(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    rows = [(1, f"before, {item.upper()}! after"), (2, "alpha beta gamma"), (3, None), (4, "é short item é"), (5, "")]
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (7, item), (None, "é")], "item_id long, text string")
    want = {1: (13, 11, ["7"]), 2: (3, 0, []), 3: (0, 0, []), 4: (4, 4, ["8"]), 5: (0, 0, [])}
    for block in (1 << 20, 20):
        got = mark_leaks(table(spark, rows, "items string"), items, block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    cut = {r.doc_id: r.text for r in cut_leaks(table(spark, rows, "Spans string"), items).collect()}
    assert cut[1] == "before, ! after" and cut[2] == "alpha beta gamma" and cut[3] is None


def brute_scores(rows, corpus):
    words = {i: (t or "").lower().split() for i, t in rows}
    counted = [(t or "").lower().split() for _, t in corpus]
    one, two = Counter(w for x in counted for w in x), Counter(p for x in counted for p in zip(x, x[1:], strict=False))
    total = max(sum(one.values()), 1)

    def score(x):
        chances = [(one[x[0]] or 1) / total]
        chances += [two[a, b] / one[a] if two[a, b] else 0.4 * (one[b] or 1) / total for a, b in zip(x, x[1:], strict=False)]
        return np.log(chances).mean()

    return {i: (len(x), pytest.approx(score(x)) if x else None) for i, x in words.items()}


def scores(frame):
    return {r.doc_id: (r.n_words, r.score) for r in frame.collect()}


def test_a_corpus_is_scored_by_its_own_counts(spark, texts):
    want = brute_scores(texts, texts)
    for frequent in (1 << 18, 20, 0):
        assert scores(score_corpus(table(spark, texts, "gram string"), frequent=frequent)) == want
    assert scores(score_documents(table(spark, texts), count_ngrams(table(spark, texts)))) == want
    assert score_corpus(table(spark, texts).limit(0)).count() == 0


def test_unseen_pairs_back_off_to_single_words(spark, texts):
    counts = count_ngrams(table(spark, texts[:30]))
    new = [*texts[30:], (900, "never seen words"), (901, "w1 never w2 w3"), (902, texts[0][1])]
    assert scores(score_documents(table(spark, new, "word string"), counts)) == brute_scores(new, texts[:30])
    assert scores(score_documents(table(spark, new[-3:]), counts.limit(0))) == brute_scores(new[-3:], [])
    assert score_documents(table(spark, new).limit(0), counts).count() == 0


def test_rare_words_of_a_large_vocabulary_have_their_own_counts(spark):
    # Made up: 40,000 words, of which the later ones are rarer, in texts that repeat some of their pairs.
    rows = [(k, " ".join(f"w{i}" for i in range(k * 100, k * 100 + 100)) + f" w{k} w{k + 1}" * (k % 3)) for k in range(400)]
    assert scores(score_corpus(table(spark, rows), frequent=1000)) == brute_scores(rows, rows)


def test_documents_without_an_id_are_scored_as_one(spark):
    got = score_corpus(table(spark, [(None, "a b"), (None, "a b"), (1, "a b")])).collect()
    assert {r.doc_id: (r.n_words, round(r.score, 6)) for r in got} == {None: (4, -0.346574), 1: (2, -0.346574)}


def test_shards_are_even_and_map_versions_change_little(spark, texts, tmp_path):
    folder = str(tmp_path / "map")
    placed = shard_documents(table(spark, texts), folder, shards=3).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard").slot) and len(placed) == len(texts)
    shard_documents(table(spark, texts), folder, shards=3).count()
    assert latest_map(spark, folder)[0] == 1
    sizes = {s: 100 for s in range(4096)}
    old = balanced(sizes, {}, 4)
    new = balanced(sizes, old, 5)
    assert {new[s] for s in new if new[s] != old[s]} == {4}
