"""Count the word pieces of texts in time linear to their length.

Greedy word pieces take the longest piece that the rest of a word starts with,
again and again. A trie of the vocabulary walks through the word byte by byte.
Where no piece goes on, a failure link leads to the node for what is left once
the finished pieces are taken off, and the number of these pieces is stored
with the link. So no byte is read twice, and no piece is ever built.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word with the space before it, or white space that no word follows directly.
WORDS = re.compile(rb" ?\S+|\s+(?!\S)|\s")
#: Words whose counts a task remembers.
KNOWN_WORDS = 500_000


#: Under these keys a node of the trie keeps its link, its number of popped pieces and whether
#: a piece ends there; bytes lead to its children.
LINK, POPPED, ENDS = -1, -2, -3


class PieceCounter(dict):
    """Maps words to their number of pieces; remembers the latest ones.

    A word that the vocabulary cannot spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        super().__init__()
        self.root: dict = {LINK: None, POPPED: 0}
        for piece in pieces:
            node = self.root
            for byte in piece:
                node = node.setdefault(byte, {})
            node[ENDS] = True
        waiting = deque([self.root])
        while waiting:
            parent = waiting.popleft()
            for byte, node in parent.items():
                if byte >= 0:
                    node[LINK], node[POPPED] = self._after(parent, byte, ENDS in node)
                    waiting.append(node)

    def _after(self, parent: dict, byte: int, ends: bool) -> tuple[dict | None, int]:
        """Where to go on from a node once its finished pieces are off, and their number."""
        if ends:
            return self.root, 1
        at, count = parent[LINK], parent[POPPED]
        while at is not None and byte not in at:
            at, count = at[LINK], count + at[POPPED]
        return (None, 0) if at is None else (at[byte], count)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = count = self.count(word)
        return count

    def count(self, word: bytes) -> int:
        node, count = self.root, 0
        for byte in word:
            while (after := node.get(byte)) is None:
                count += node[POPPED]
                node = node[LINK]
                if node is None:
                    return 1
            node = after
        while node is not self.root:
            count += node[POPPED]
            node = node[LINK]
            if node is None:
                return 1
        return count


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file: a piece in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@lru_cache(maxsize=2)
def _counter(pieces: tuple[bytes, ...]) -> PieceCounter:
    """One automaton for all tasks of a Python worker."""
    return PieceCounter(pieces)


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Pieces
    never span words; the space before a word belongs to it. Null and empty
    texts have no tokens.
    """
    pieces = tuple(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces)
        for batch in batches:
            found = (WORDS.findall(text.as_py() or b"") for text in batch.column(1))
            counts = pa.array([sum(map(counter.__getitem__, words)) for words in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["doc_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")


def run_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Word pieces of every text in ``documents``.

    ``vocabulary`` is the path of a rank file; by default the byte-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_pieces(path))
