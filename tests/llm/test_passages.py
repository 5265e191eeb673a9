"""Removal of passages that repeat across documents, against brute force."""

import random

import pyarrow as pa

from furrow.llm.passages import drop_repeated_passages
from furrow.llm.words import NON_BLANK, text_pieces, words_of


def brute(rows, size):
    words = {k: (text or "").split() for k, (_, text) in enumerate(rows)}
    first = {}
    for k, w in words.items():
        own = rows[k][0] if rows[k][0] is not None else 2**63 - 1
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            first[window] = min(first.get(window, own), own)
    out = []
    for k, w in words.items():
        own = rows[k][0] if rows[k][0] is not None else 2**63 - 1
        gone = {j for i in range(len(w) - size + 1) if first[tuple(w[i : i + size])] < own for j in range(i, i + size)}
        out.append((rows[k][0], len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


def table(spark, rows):
    """Documents with a column whose name the operator could use itself."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string")


def test_removed_words_equal_brute_force(spark):
    # Made-up texts: pieces of a few sources in new surroundings, whole copies, and odd rows.
    rng = random.Random(11)
    sources = [[f"W{rng.randrange(50)}" for _ in range(90)] for _ in range(5)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(sources)
            a = rng.randrange(80)
            parts += source[a : a + rng.randint(1, 60)] + [f"own{rng.randrange(9)}"] * rng.randint(0, 3)
        texts.append(rng.choice([" ", "\n\t "]).join(parts))
    texts += [texts[0], texts[0].lower(), f"  {texts[1]} ", "a " * 400, "a " * 300 + "b", None, "", " \n", "é ü é ü é ü é ü é ü"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [*zip(ids, texts, strict=True), (None, texts[2]), (None, texts[3]), (ids[0], texts[4]), (ids[0], texts[0])]
    for size in (8, 5, 1):
        got = drop_repeated_passages(table(spark, rows), words=size).collect()
        assert sorted(map(tuple, got), key=str) == brute(rows, size)


def test_a_very_long_text_and_an_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(1, long), (2, f"before {long} after"), (3, "short")]
    got = {r.doc_id: (r.n_words, r.n_removed, len(r.kept)) for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert got == {1: (200_000, 0, len(long)), 2: (200_002, 200_000, 12), 3: (1, 0, 5)}
    assert drop_repeated_passages(table(spark, []).limit(0)).count() == 0


def test_long_words_that_a_polynomial_hash_confuses_differ():
    # Made up: two words whose letters follow the Thue-Morse sequence and its opposite.
    bits = [bin(i).count("1") % 2 for i in range(4096)]
    column = pa.array(["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)])
    hashes = [h for piece in text_pieces(column) for h in words_of(piece, NON_BLANK).hashes]
    assert len(set(hashes)) == 2
