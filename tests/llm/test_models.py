"""Tokenisation, templates, URL rules, quality and personal data, on small rows."""

import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import types as T

from furrow.llm import chat
from furrow.llm.frames import add_columns
from furrow.llm.personal_data import certain_spans, estimate, find_personal_data
from furrow.llm.piece_encoding import PieceEncoder, decode_ids, encode_texts
from furrow.llm.quality import train, with_quality
from furrow.llm.queries import SITE_RULES, piece_model
from furrow.llm.url_filter import judge_urls


def test_pieces_equal_the_library(spark):
    library, own = sentencepiece.SentencePieceProcessor(model_file=piece_model()), PieceEncoder(piece_model())
    rng = random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = ["", " ", "a" * 300, "<s> </s>", "\x00한😀", *("".join(rng.choices(pieces, k=rng.randint(0, 6))) for _ in range(3000))]
    texts += ["".join(rng.choices("aein  \n▁.,01ß字", k=rng.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, library.encode(texts), strict=True):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(np.array(ids)) == library.decode(ids)
    rows = spark.createDataFrame([(1, "the cat"), (2, None)], "doc_id int, text string")
    out = decode_ids(encode_texts(rows, piece_model()), piece_model()).collect()
    assert [r.decoded for r in out] == ["the cat", ""] and os.path.exists(piece_model())


def test_large_batches_are_computed_in_pieces(spark):
    rows = spark.range(1000).coalesce(1).selectExpr("id", "repeat('x', cast(id AS int)) AS text")
    field = T.StructField("n", T.LongType())
    out = add_columns(rows, ["text"], lambda c: [pa.array([c.nbytes] * len(c), pa.int64())], [field], piece_bytes=5000).collect()
    assert [(r.id, len(r.text)) for r in out] == [(i, i) for i in range(1000)]
    assert max(r.n for r in out) <= 5000


def test_conversations_can_be_read_back(spark):
    # Made-up turns from the template's own control strings.
    rng, parts = random.Random(5), ["\\", "#", "###", ": ", "</turn>", "</", "\n", "a", " ", "<"]
    turns = [(c, t, rng.choice(["user", "assistant", None]), "".join(rng.choices(parts, k=5))) for c in range(60) for t in range(4)]
    table = spark.createDataFrame([*turns, (None, None, "user", None)], "conv_id int, turn int, role string, text string")
    for r in chat.with_read_turns(chat.format_conversations(table)).filter("conv_id IS NOT NULL").collect():
        own = [(role or "", text) for c, _, role, text in turns if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")


def test_the_loss_mask_covers_the_text_and_not_equal_markup(spark):
    # Made-up answers that also occur in the template's markup.
    answers = ["n", "turn", ">", "\n", "<", ":", " ", "assistant"]
    rows = [(c, 0, "assistant", text) for c, text in enumerate(answers)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    head = len("### assistant: ")
    assert {r.conv_id: [tuple(s) for s in r.loss] for r in got} == {c: [(head, head + len(t))] for c, t in enumerate(answers)}


def test_templates_that_rewrite_history_are_detected():
    def last_only(messages):
        return "".join(text if m == len(messages) - 1 else "-" for m, (_, text) in enumerate(messages))

    assert chat.locate_turns([("user", "ab"), ("user", "cd")], last_only)[2] == 1
    assert chat.locate_turns([("user", "ab"), ("user", "cd")], chat.marked_turns)[2] is None


def test_the_longest_url_rule_decides(spark):
    urls = ["http://A.Example.com/en/1", "http://www.example.com/en/", "https://x.net/fr/?q", "no url", None, "http://com", "x://notcom/"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), SITE_RULES).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None]
    assert [r.verdict for r in got][:3] == ["block", "allow", "block"] and got[0].host == "a.example.com" and got[3].host == ""


def test_quality_of_unseen_texts(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choices(["the", "river", "runs", "by", "old", "stone"], k=40)) for _ in range(80)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! ")) for i, t in enumerate(good)]
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in with_quality(documents, train(documents, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(60, 80)) and 0 <= scores[900] == scores[901] <= 1
    nothing = with_quality(documents, train(documents, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in nothing] == [0.5]


def test_personal_data_keeps_certain_spans_and_adds_others(spark):
    # Made-up contact data.
    text = "mail a.b@c.example or 10.0.0.300, 10.2.3.4; +1 (234) 555-0199 170.106.4.9"
    assert [(k, text[s:e]) for k, s, e in certain_spans(text)] == [("email", "a.b@c.example"), ("ip", "10.2.3.4"), ("ip", "170.106.4.9")]
    table = spark.createDataFrame([(1, text), (2, None), (3, "a" * 200000)], "doc_id int, text string")
    got = {r.doc_id: [text[s.start : s.end] for s in r.spans if not s.certain] for r in find_personal_data(table).collect()}
    assert got == {1: ["+1 (234) 555-0199"], 2: [], 3: []}


def test_every_labeler_is_trusted_as_far_as_it_is_right():
    # Made-up votes: the first and second labeler agree with the truth 9 times in 10, the third one 7 times.
    rng, votes, truth = random.Random(2), {}, {}
    for _ in range(20000):
        real = rng.random() < 0.4
        vote = "".join("+" if real == (rng.random() < p) else "-" for p in (0.9, 0.9, 0.7))
        votes["phone", vote] = votes.get(("phone", vote), 0) + 1
        truth.setdefault(vote, []).append(real)
    got = estimate(votes)
    assert all(abs(got["phone", v] - np.mean(real)) < 0.12 for v, real in truth.items())
    assert estimate({}) == {}


def test_words_around_a_span_decide_where_the_labelers_cannot(spark):
    # Made-up numbers: lot numbers mostly start with 0 or 1, as no phone number does; some start like one.
    rng, rows = random.Random(4), []
    for i in range(1200):
        real = i % 2 == 0
        first = rng.choice("2345") if real or i % 10 == 1 else rng.choice("01")
        place = "my desk is" if real else "stored as lot"
        rows.append((i, f"{place} {first}{rng.randint(10, 99)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)} today", real))
    found = find_personal_data(spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")).collect()
    got = {r.doc_id: len(r.spans) > 0 for r in found}
    by_votes = {i: text.split("-")[0][-3] > "1" for i, text, _ in rows}
    right = {name: np.mean([kept[i] == real for i, _, real in rows]) for name, kept in (("text", got), ("votes", by_votes))}
    assert right["votes"] == 0.9 and right["text"] > 0.97


def test_many_spans_in_one_text(spark):
    # Made-up addresses; the spelled ones lie between the others.
    text = "a@b.example c (at) d.com " * 20000
    spans = find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().spans
    assert len(spans) >= 20000 and sum(s.certain for s in spans) == 20000
    assert find_personal_data(spark.createDataFrame([], "doc_id int, text string")).count() == 0
