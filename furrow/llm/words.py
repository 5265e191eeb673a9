"""Words of many texts at once, as arrays.

Operators that look at every word of a corpus run inside ``mapInArrow``. The
helpers here read the UTF-8 bytes of an Arrow column in pieces of bounded size
and return each word as a 64-bit hash, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text whose words are held as arrays at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 18

#: Words of more bytes are hashed by BLAKE2. The quicker hash of shorter ones has collisions that can be constructed
#: for words of a thousand letters.
LONG_WORD = 256

#: Word characters by UTF-8 byte. Every byte of a character beyond ASCII is 0x80 or more.
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)
NON_BLANK = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _byte_codes() -> np.ndarray:
    """A fixed random 64-bit code for each byte, the same for A-Z and a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = _byte_codes()
_CASED_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _powers_of(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 4 * PIECE_BYTES:
            _powers[name] = have
    return have[:n]


class Texts(NamedTuple):
    """Consecutive rows of a column: row ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word ``w`` is ``data[start[w]:end[w]]``; row ``i`` has the words ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of whole rows of about ``piece_bytes`` bytes; null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def words_of(texts: Texts, word_bytes: np.ndarray, cased: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each row, hashed without regard to the case of A-Z unless ``cased``."""
    data, bounds = texts.data, texts.bounds
    n = len(data)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_CASED_CODES if cased else _CODES)[data] * _powers_of("up", _STEP, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers_of("down", _INVERSE, n + 1)[start])
    for w in np.flatnonzero(end - start > LONG_WORD):
        word = data[start[w] : end[w]].tobytes()
        hashes[w] = int.from_bytes(hashlib.blake2b(word if cased else word.lower(), digest_size=8).digest(), "little")
    return Words(hashes, start, end, np.searchsorted(start, bounds))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and the row that each belongs to.

    A row with fewer words, but not none, has its whole word sequence as its only shingle.
    """
    counts = np.diff(words.rows)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(words.hashes))
    last = words.rows[1:][row]
    whole = at + size <= last
    short = (counts[row] < size) & (at == words.rows[:-1][row])
    first = np.flatnonzero(whole | short)
    code = np.full(len(first), np.uint64(size), dtype=np.uint64)
    for k in range(size):
        here = first + k
        within = here < last[first]
        value = np.zeros(len(first), dtype=np.uint64)
        value[within] = words.hashes[here[within]]
        code = mix(code * _STEP + value)
    return code, row[first]


def phrase_hashes(words: Words) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the runs of words from each ``start`` to before each ``end``, of any length."""
    n = len(words.hashes)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * _powers_of("up", _STEP, n), out=sums[1:])
    down = _powers_of("down", _INVERSE, n + 1)
    return lambda start, end: mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
