"""Find personal data in texts by weak supervision.

Fixed patterns find what is certain. For everything else that looks alike, several labelers vote: the pattern's own
test, lists of known values, and the words before it. Expectation-maximisation estimates from all votes how far each
labeler can be trusted. The resulting probabilities train the classifier that decides on each further span. It never
sees the votes, only the form of the span and the words around it, so it also judges where the labelers know nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.frames import add_columns, stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]|\bat\b", re.IGNORECASE)

# Looser forms that the labelers vote on.
_SPELLED_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63})+", re.IGNORECASE
)
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_OTHER_CARD = re.compile(r"(?<![0-9])(?:(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{14,16})(?![0-9-])")

_WORDS = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write to|reach|address)\W*$", re.IGNORECASE),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit|amex)\W*(?:number|no|nr)?\W*$", re.IGNORECASE),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax)\W*(?:number|no|nr|at|us)?\W*$", re.IGNORECASE),
}
_OTHER_USE = re.compile(r"\b(?:order|invoice|isbn|version|serial|part|item|id|ref|reference)\W*(?:number|no|nr)?\W*$", re.IGNORECASE)
#: Top-level domains of most mail addresses, and the first digits of the large card networks.
_MAIL_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "uk", "it", "nl", "eu", "io"}
_CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")

_LETTERS = re.compile(r"[^\W\d_]+")

#: Numbers that traits of spans are hashed to.
TRAITS = 1 << 14
#: Spans that the classifier is fitted to, at most. The labelers' reliabilities come from all spans.
SAMPLE = 20_000

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def _emails(text: str) -> Iterator[Span]:
    """Addresses by their ``@``, so that a long text without one costs a single search."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def certain_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: leftmost and without overlap for each kind, in order of start and kind."""
    if not _HINT.search(text):
        return []
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _possible_spans(text: str, certain: list[Span]) -> list[Span]:
    """Spans of the looser forms that overlap no certain one."""
    found = [(kind, *m.span()) for kind, p in (("email", _SPELLED_EMAIL), ("phone", _LOCAL_PHONE), ("card", _OTHER_CARD)) for m in p.finditer(text)]
    starts = np.array([s for _, s, _ in certain])
    ends = np.maximum.accumulate(np.array([0, *(e for _, _, e in certain)]))
    return [f for f in found if ends[np.searchsorted(starts, f[2])] <= f[1]]


def _traits(text: str, span: Span) -> list[int]:
    """What the classifier sees of a span, as numbers: its form, and the words around it.

    What the lists of known values look at is left out, or the classifier would only repeat their votes.
    """
    kind, start, end = span
    own = text[start:end]
    form = _LETTERS.sub("a", re.sub("[0-9]", "9", own[:64]))
    if kind == "card":
        form = f"{len(_digits(own))} digits, {'right' if passes_luhn(_digits(own)) else 'wrong'} checksum"
    near = _LETTERS.findall(text[max(start - 48, 0) : start].lower())[-3:]
    after = _LETTERS.findall(text[end : end + 24].lower())[:1]
    names = [kind, f"{kind} form {form}", *(f"{kind} before {w}" for w in near), *(f"{kind} after {w}" for w in after)]
    return sorted({zlib.crc32(n.encode()) % TRAITS for n in names})


def _votes(text: str, span: Span, certain: bool) -> str:
    """One sign per labeler: ``+`` for personal data, ``-`` against it, ``0`` for no opinion."""
    kind, start, end = span
    own, before = text[start:end], text[max(start - 24, 0) : start]
    pattern = "+" if certain else "0" if kind != "card" else "+" if passes_luhn(_digits(own)) else "-"
    if kind == "email":
        known = "+" if re.split(r"[^A-Za-z0-9]+", own.rstrip(")] "))[-1].lower() in _MAIL_ENDINGS else "-"
    elif kind == "card":
        known = "+" if own.startswith(_CARD_STARTS) else "-"
    elif kind == "phone":
        area = _digits(own)[-10:-7]
        known = "+" if len(area) == 3 and area[0] > "1" else "-"
    else:
        known = "-" if own.startswith(("0.", "127.", "255.")) else "+"
    context = "+" if kind in _WORDS and _WORDS[kind].search(before) else "-" if _OTHER_USE.search(before) else "0"
    return pattern + known + context


def estimate(votes: dict[tuple[str, str], int], rounds: int = 50) -> dict[tuple[str, str], float]:
    """Probability of personal data for each kind and vote, by expectation-maximisation over how often each occurs.

    Each labeler has two unknown chances of a ``+`` among its opinions: for personal data and for other text. No
    opinion says nothing either way. Each kind has its own share of personal data. All start from the votes' majority.
    """
    if not votes:
        return {}
    keys = sorted(votes)
    n = np.array([votes[k] for k in keys], dtype=np.float64)
    kind = np.array([KINDS.index(k) for k, _ in keys], dtype=np.int64)
    signs = np.array([["-0+".index(v) - 1 for v in k[1]] for k in keys])
    share = np.clip(0.5 + 0.2 * signs.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log((np.bincount(kind, n * share, minlength=4) + 1) / (np.bincount(kind, n * (1 - share), minlength=4) + 1))[kind]
        for sign in signs.T:
            yes = [(n * s)[sign > 0].sum() + start for s, start in ((share, 2), (1 - share, 1))]
            no = [(n * s)[sign < 0].sum() + start for s, start in ((share, 1), (1 - share, 2))]
            right, wrong = yes[0] / (yes[0] + no[0]), yes[1] / (yes[1] + no[1])
            log_odds += np.select([sign > 0, sign < 0], [np.log(right / wrong), np.log((1 - right) / (1 - wrong))])
        share = 1 / (1 + np.exp(-np.clip(log_odds, -20, 20)))
    return dict(zip(keys, share.tolist(), strict=True))


def train_classifier(traits: list[list[int]], target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model that gives spans with these traits their estimated probabilities."""
    weights = np.zeros(TRAITS)
    if not traits:
        return weights
    sizes = [len(t) for t in traits]
    row, trait = np.repeat(np.arange(len(traits)), sizes), np.concatenate(traits)
    # No curve of the loss is steeper than this, so every step goes down.
    steepest = max(sizes) * np.bincount(trait, minlength=TRAITS) / 4 + 1
    for _ in range(steps):
        miss = target - _chance(np.bincount(row, weights[trait], minlength=len(traits)))
        weights += (np.bincount(trait, miss[row], minlength=TRAITS) - 0.1 * weights) / steepest
    return weights


def _chance(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(log_odds, -20, 20)))


_PARTS = [("kind", pa.string(), T.StringType()), ("start", pa.int32(), T.IntegerType()), ("end", pa.int32(), T.IntegerType())]
_PARTS += [("certain", pa.bool_(), T.BooleanType()), ("votes", pa.string(), T.StringType())]
_PARTS += [("traits", pa.list_(pa.int32()), T.ArrayType(T.IntegerType()))]
_CANDIDATES = T.ArrayType(T.StructType([T.StructField(n, t) for n, _, t in _PARTS]))


def _candidates(column: pa.Array) -> list[pa.Array]:
    out = []
    for value in column:
        text = value.as_py() or ""
        sure = certain_spans(text)
        maybe = _possible_spans(text, sure) if _HINT.search(text) else []
        rows = [(s, True) for s in sure] + [(s, False) for s in maybe]
        out.append([dict(zip([n for n, _, _ in _PARTS], (*s, c, _votes(text, s, c), _traits(text, s)), strict=True)) for s, c in rows])
    return [pa.array(out, pa.list_(pa.struct([(n, t) for n, t, _ in _PARTS])))]


def find_personal_data(documents: DataFrame, id: str = "doc_id", text: str = "text", least: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """Spans of personal data in every document.

    Returns one row per document: the id and ``spans``, an array of ``kind``, ``start``, ``end`` (code points, end left
    out), ``certain`` and ``probability``, in order of start and kind. Spans of the fixed patterns are certain; others
    are listed from a probability of ``least``. A null text counts as empty and has no spans. The classifier is fitted
    to at most ``sample`` spans, chosen by a hash.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = stored(add_columns(texts, ["text"], _candidates, [T.StructField("found", _CANDIDATES)]).drop("text"))
    spans = found.select("id", F.explode("found").alias("f")).select("id", "f.*")
    votes = spans.groupBy("kind", "votes").count().collect()
    target = estimate({(r.kind, r.votes): r["count"] for r in votes})
    chosen = spans.orderBy(F.xxhash64("id", "start", "kind"), "traits").select("kind", "votes", "traits").limit(sample).toArrow().to_pydict()
    wanted = np.array([target[key] for key in zip(chosen["kind"], chosen["votes"], strict=True)])
    weights = train_classifier(chosen["traits"], wanted)

    def decide(column: pa.Array) -> list[pa.Array]:
        out = []
        for spans in column.to_pylist():
            rated = [s | {"probability": 1.0 if s["certain"] else float(_chance(weights[s["traits"]].sum()))} for s in spans]
            kept = [s for s in rated if s["certain"] or s["probability"] >= least]
            out.append(sorted(kept, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
        return [pa.array(out, pa.list_(pa.struct([*((n, t) for n, t, _ in _PARTS[:4]), ("probability", pa.float64())])))]

    fields = [*(T.StructField(n, t) for n, _, t in _PARTS[:4]), T.StructField("probability", T.DoubleType())]
    spans = add_columns(found, ["found"], decide, [T.StructField("spans", T.ArrayType(T.StructType(fields)))])
    return spans.select(F.col("id").alias(id), "spans")
