"""Hash the lines and words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once, to bound the memory of a task. Longer texts are cut between lines.
BLOCK_BYTES = 1 << 20


class Lines(NamedTuple):
    """Lines that have words, and the hashes of their lower-cased words one after the other."""

    row: np.ndarray  #: row of the text in its batch
    number: np.ndarray  #: number of the line in its text, from 0
    key: np.ndarray  #: hash of the line's words
    start: np.ndarray  #: where the line's words start in ``words``
    size: np.ndarray  #: number of words
    words: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sequence_hashes(items: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each sequence of ``size`` items from ``start`` on; sequences follow each other."""
    place = (np.arange(len(items)) - np.repeat(start, size)).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(items + place * np.uint64(0x9E3779B97F4A7C15)), start))


#: The low 0 to 8 bytes of a number.
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _word_hashes(text: bytes, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each word of ``text``, taken in steps of eight bytes."""
    eights = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    hashes = mixed(size.astype(np.uint64) ^ mixed(eights[start] & _LOW_BYTES[np.minimum(size, 8)]))
    more, done = np.flatnonzero(size > 8), 8
    while len(more):
        part = eights[start[more] + done] & _LOW_BYTES[np.minimum(size[more] - done, 8)]
        hashes[more] = mixed(hashes[more] * np.uint64(3) ^ part)
        done += 8
        more = more[size[more] > done]
    return hashes


def _hashed(pieces: list[tuple[int, int, bytes]]) -> Lines | None:
    joined = b"\n".join(piece for *_, piece in pieces).lower()
    text = np.frombuffer(joined, np.uint8)
    blank = (text == 32) | (text - np.uint8(9) < 5)
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    if not len(edges):
        return None
    words = _word_hashes(joined, edges[::2], edges[1::2] - edges[::2])

    line = np.cumsum(text == 10, dtype=np.int32)[edges[::2]]
    start = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(start, append=len(words))
    line = line[start]
    rows, numbers, _ = zip(*pieces, strict=True)
    first_line = np.cumsum([0] + [piece.count(b"\n") + 1 for *_, piece in pieces[:-1]])
    piece = np.searchsorted(first_line, line, "right") - 1
    number = line - first_line[piece] + np.array(numbers)[piece]
    return Lines(np.array(rows)[piece], number, _sequence_hashes(words, start, size), start, size, words)


def hashed_lines(texts: pa.Array) -> Iterator[Lines]:
    """The lines of a column of texts (binary; null is empty), in blocks of bounded size.

    Words are what white space (ASCII) separates; letters A-Z count as a-z.
    """
    pieces, held = [], 0
    for row, text in enumerate(texts):
        text = text.as_py() or b""
        start = number = 0
        while start <= len(text):
            end = text.find(b"\n", start + BLOCK_BYTES)
            piece = text[start : end if end >= 0 else len(text)]
            pieces.append((row, number, piece))
            number += piece.count(b"\n") + 1
            start += len(piece) + 1
            held += len(piece)
            if held >= BLOCK_BYTES:
                if lines := _hashed(pieces):
                    yield lines
                pieces, held = [], 0
    if pieces and (lines := _hashed(pieces)):
        yield lines
