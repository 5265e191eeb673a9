"""Encode texts with a merge-type (BPE) SentencePiece model in time linear in their length, and decode them again.

The encoding of a text ends, for each of its prefixes, in exactly one token. The encoder therefore keeps one token
per prefix: an automaton lists the pieces that end at a position, and the longest one that may follow the last token
of the shorter prefix is the right one. Whether one piece may follow another is decided by replaying the merges
inside both and watching for a merge across their border. The ids are then read from the end backwards.

Between two characters that stand side by side in no piece, a text falls apart into chunks that are encoded on their
own: mostly a word with the space marks before it, or a run of punctuation. A worker remembers the chunks that it has
encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from furrow.llm.frames import add_columns

MARK = "▁"
#: Piece pairs that a worker remembers; the memory starts anew when full.
REMEMBERED = 1 << 17
#: Chunks in a worker's memory. When it is full it is set aside, and what is still in use moves to a new one.
CHUNKS = 3 << 15
#: Texts or ids that a worker turns into the other at a time.
PIECE_BYTES = 1 << 20

_NEVER = float("-inf")
_UTF8_ESCAPES = [f"<0x{b:02X}>" for b in range(256)]


class PieceEncoder:
    """The pieces of one model, ready to encode and decode."""

    def __init__(self, model: str | os.PathLike):
        library = sentencepiece.SentencePieceProcessor(model_file=os.fspath(model))
        size = library.get_piece_size()
        self.begin, self.end, self.unknown = library.bos_id(), library.eos_id(), library.unk_id()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        if any(MARK in p.lstrip(MARK) for p, s in zip(pieces, special, strict=True) if not s):
            raise ValueError("the model has pieces that span several words")
        self.score = {p: library.get_score(i) for i, p in enumerate(pieces) if not special[i]}
        self.ids = {p: np.uint32(i).tobytes() for i, p in enumerate(pieces) if not special[i]}
        bytes_ = {p: np.uint32(i).tobytes() for i, p in enumerate(pieces) if library.is_byte(i)}
        self.byte_ids = [bytes_.get(p, np.uint32(self.unknown).tobytes()) for p in _UTF8_ESCAPES]
        self.surface = [
            b"" if library.is_control(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.surface[self.unknown] = library.decode([self.unknown]).encode()
        for b, p in enumerate(_UTF8_ESCAPES):
            if p in bytes_:
                self.surface[int(np.frombuffer(bytes_[p], np.uint32)[0])] = bytes([b])
        self.marked = {i for i, p in enumerate(pieces) if p[0] == MARK}
        # Single characters always stand as symbols, whether or not they are pieces of their own.
        self.letters = {c for p in self.score for c in p}
        self.pieces = sorted(self.letters | self.score.keys())
        histories = [self._merges(p) for p in self.pieces]
        self.histories = [merges for merges, _ in histories]
        self.automaton = ahocorasick.Automaton()
        for number, (piece, (_, whole)) in enumerate(zip(self.pieces, histories, strict=True)):
            if whole:
                self.automaton.add_word(piece, (len(piece), number))
        self.automaton.make_automaton()
        self.codes = [
            self.ids.get(p) or b"".join(self.byte_ids[b] for b in p.encode("utf-8", "surrogatepass")) for p in self.pieces
        ]
        self.chunk = _chunk_pattern(self.score)
        self.chunks: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def _merges(self, piece: str) -> tuple[list[tuple[float, str, str]], bool]:
        """The merges inside ``piece``, in order, and whether they build it whole.

        Each has its score and the outer symbols that it leaves.
        """
        symbols, merges = list(piece), []
        while len(symbols) > 1:
            scores = [self.score.get(a + b, _NEVER) for a, b in zip(symbols, symbols[1:], strict=False)]
            best = max(scores)
            if best == _NEVER:
                break
            at = scores.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            merges.append((best, symbols[0], symbols[-1]))
        return merges, len(symbols) == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces side by side stay as they are: no merge across the border comes before those inside."""
        before, after = self.histories[left], self.histories[right]
        i = j = 0
        last, first = self.pieces[left][-1], self.pieces[right][0]
        while True:
            across = self.score.get(last + first, _NEVER)
            inside_left = before[i][0] if i < len(before) else _NEVER
            inside_right = after[j][0] if j < len(after) else _NEVER
            # Of equal scores the leftmost pair merges first.
            if across > inside_left and across >= inside_right and across > _NEVER:
                return False
            if i < len(before) and inside_left >= inside_right:
                last, i = before[i][2], i + 1
            elif j < len(after):
                first, j = after[j][1], j + 1
            else:
                return True

    def _encode_known(self, text: str) -> bytes:
        """Ids of a text whose every character occurs in some piece."""
        last = [0] * len(text)
        length = [0] * len(text)
        pairs, done = self.pairs, -1
        for end, (size, piece) in self.automaton.iter(text):
            if end == done:
                continue
            start = end - size
            if start >= 0:
                pair = last[start] << 20 | piece
                apart = pairs.get(pair)
                if apart is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    apart = pairs[pair] = self._stay_apart(last[start], piece)
                if not apart:
                    continue
            last[end], length[end], done = piece, size, end
        out, at = [], len(text) - 1
        while at >= 0:
            out.append(self.codes[last[at]])
            at -= length[at]
        out.reverse()
        return b"".join(out)

    def _encode_chunk(self, chunk: str) -> bytes:
        if self.letters.issuperset(chunk):
            return self._encode_known(chunk)
        out, start = [], 0
        for at, letter in enumerate(chunk):
            if letter not in self.letters:
                out += [self._encode_known(chunk[start:at]), *(self.byte_ids[b] for b in letter.encode())]
                start = at + 1
        return b"".join([*out, self._encode_known(chunk[start:])])

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``, as consecutive little-endian 32-bit integers, without begin and end."""
        chunks = self.chunk.findall(MARK + text.replace(" ", MARK)) if text else []
        known = self.chunks
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            pass
        if len(known) >= CHUNKS:
            self.earlier, known = known, {}
            self.chunks = known
        earlier = self.earlier
        new = {c: earlier[c] if c in earlier else self._encode_chunk(c) for c in {c for c in chunks if c not in known}}
        ids = b"".join([new[c] if c in new else known[c] for c in chunks])
        known.update((c, i) for c, i in new.items() if len(c) <= 64)
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; control tokens have none, and the space mark put before the text is left out."""
        surface = self.surface
        raw = b"".join([surface[i] for i in ids.tolist()])
        if raw[:1] == b" " and next(i for i in ids.tolist() if surface[i]) in self.marked:
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return "".join(_lenient(raw))


def _chunk_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Splits a text between characters that are never joined, directly or through others, in a piece."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        for a, b in zip(letters := piece.lstrip(MARK), letters[1:], strict=False):
            small, large = sorted((group.get(a, {a}), group.get(b, {b})), key=len)
            large |= small
            group.update(dict.fromkeys(small | {a, b}, large))
    groups = {id(g): g for g in group.values()}.values()
    runs = [f"{MARK}*[{''.join(map(re.escape, sorted(g)))}]+" for g in sorted(groups, key=len, reverse=True)]
    return re.compile("|".join([*runs, f"{MARK}*[^{MARK}]", f"{MARK}+"]), re.DOTALL)


def _lenient(raw: bytes) -> list[str]:
    """UTF-8 in which every byte that belongs to no character becomes a replacement mark of its own."""
    out, rest = [], raw
    while rest:
        try:
            return [*out, rest.decode()]
        except UnicodeDecodeError as bad:
            out += [rest[: bad.start].decode(), "�"]
            rest = rest[bad.start + 1 :]
    return out


@lru_cache(maxsize=2)
def encoder(model: str) -> PieceEncoder:
    """The encoder of a model file, read once in each Python process."""
    return PieceEncoder(model)


def encode_texts(documents: DataFrame, model: str, text: str = "text", limits: bool = True) -> DataFrame:
    """``documents`` with ``ids``: the tokens of ``text`` as packed little-endian 32-bit integers.

    ``model`` is a SentencePiece BPE file that every node can read. With ``limits``, a begin and an end token
    surround each text. A null text counts as empty. Use :func:`unpacked` for an array column.
    """

    def encode(column: pa.Array) -> list[pa.Array]:
        own = encoder(model)
        first, last = (np.uint32(i).tobytes() if limits else b"" for i in (own.begin, own.end))
        return [pa.array([first + own.encode(x.as_py() or "") + last for x in column], pa.binary())]

    return add_columns(documents, [text], encode, [T.StructField("ids", T.BinaryType())], PIECE_BYTES)


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its packed ``ids`` in the column ``to``; null ids give a null text."""

    def decode(column: pa.Array) -> list[pa.Array]:
        own = encoder(model)
        texts = (None if x.as_py() is None else own.decode(np.frombuffer(x.as_py(), "<u4")) for x in column)
        return [pa.array(texts, pa.string())]

    return add_columns(encoded, [ids], decode, [T.StructField(to, T.StringType())], PIECE_BYTES)


def unpacked(encoded: DataFrame, ids: str = "ids", to: str = "tokens") -> DataFrame:
    """``encoded`` with its packed ``ids`` as an array of integers in the column ``to``."""

    def unpack(column: pa.Array) -> list[pa.Array]:
        return [pa.array([None if x.as_py() is None else np.frombuffer(x.as_py(), "<i4") for x in column], pa.list_(pa.int32()))]

    return add_columns(encoded, [ids], unpack, [T.StructField(to, T.ArrayType(T.IntegerType()))], PIECE_BYTES)
