"""Pack tokenised documents into as few training sequences as possible.

Documents become token ids; longer ones than a sequence are cut. Only the
number of pieces of each length matters for packing, and a sequence has few
lengths, so the whole plan is made from one small histogram. Each sequence
starts with the longest piece left. Subset sums, kept as the bits of one
integer, then show which of the other lengths leave the least slack. The same
combination serves as many sequences as there are pieces for it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwright.llm.common import staged

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END = 0
#: A task remembers the ids of this many words, each no longer than this.
KNOWN_WORDS, KNOWN_LENGTH = 1_000_000, 64
#: Marks at the end of a word that are tokens of their own.
MARKS = ".,;:!?#"
#: Pieces of one length that are numbered together.
STREAM_PIECES = 20_000


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordIds(dict):
    """Maps text without spaces to its token ids, as little-endian 32-bit integers.

    Most words that are new differ from known ones by case or by the marks at
    their end, so these are taken off first.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.pieces_of = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(MARKS)
        if bare != word and bare[-1:].isalpha():
            ids = self[bare] + self[word[len(bare) :]]
        elif not (word.isascii() and word.isalpha()):
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif word.islower():
            ids = _packed([piece.id for piece in self.pieces_of(word)])
        else:
            ids = self[word.lower()]
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text: tokens never span white space."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _word_ids(tokenizer: str) -> WordIds:
    """One memory of words for all tasks of a Python worker."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every row of ``docs``, cut into pieces of ``longest`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The
    tokenizer in the file must ignore case and white space and part letters
    from marks. Each document ends with the id 0, so null and empty texts have
    one token. Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a document's last piece may be shorter.
    """
    end = _packed([END])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        for batch in batches:
            rows, starts, ids = array("q"), array("q"), []
            for row, text in enumerate(batch.column(1)):
                whole = words.of_text(text.as_py() or "") + end
                for start in range(0, len(whole) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    ids.append(whole[4 * start : 4 * (start + longest)])
            start = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(start // longest, pa.int32()),
                    pa.array(start),
                    pa.array([len(piece) // 4 for piece in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class Filling(NamedTuple):
    """``sequences`` sequences that each hold ``pieces[length]`` pieces of a length."""

    sequences: int
    pieces: dict[int, int]


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The pieces that fill ``room`` best: how many of each length, long ones preferred.

    Bit ``n`` of ``reachable`` says that some pieces so far have ``n`` tokens together.
    """
    whole = (1 << (room + 1)) - 1
    reachable, steps = 1, []
    for length in sorted((n for n in available if 0 < n <= room), reverse=True):
        steps.append((length, reachable))
        left, by = min(available[length], room // length), 1
        while left:
            by = min(by, left)
            reachable |= (reachable << (length * by)) & whole
            left, by = left - by, by * 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        count = 0
        while not before >> total & 1:
            total, count = total - length, count + 1
        if count:
            chosen[length] = count
    return chosen


def plan_fillings(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fill sequences of ``capacity`` tokens until none of the ``counts`` pieces is left."""
    left = {length: count for length, count in sorted(counts.items()) if count}
    plan = []
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        pieces = fullest(others, capacity - longest)
        pieces[longest] = pieces.get(longest, 0) + 1
        times = min(left[length] // count for length, count in pieces.items())
        plan.append(Filling(times, pieces))
        for length, count in pieces.items():
            left[length] -= times * count
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[Filling], base: dict[int, int]) -> np.ndarray:
    """The plan as intervals of piece numbers, where pieces of a length count from its ``base``.

    Columns: first number, first sequence, pieces of this length in each sequence, their
    offset there and their length. Sorted by first number.
    """
    following, sequence, rows = dict(base), 0, []
    for filling in plan:
        offset = 0
        for length, count in filling.pieces.items():
            rows.append((following[length], sequence, count, offset, length))
            following[length] += filling.sequences * count
            offset += count * length
        sequence += filling.sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are kept.
    Adds or replaces ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other without gaps from offset 0. Repeated rows have places of their own.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "sequences")
    histogram = rows.groupBy("length").agg(F.count("*").alias("_count"))
    counts = {r["length"]: r["_count"] for r in histogram.collect()}
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    lengths = sorted(counts)
    below = np.cumsum([0, *(counts[n] for n in lengths)]).tolist()
    base = dict(zip(lengths, below, strict=False))
    places = _places(plan_fillings(counts, capacity), base)

    streams = F.ceil(F.col("_count") / STREAM_PIECES)
    dealt = rows.join(F.broadcast(histogram), "length").withColumn(
        "_stream", F.pmod(F.xxhash64("_row"), streams)
    )
    earlier = Window.partitionBy("length").orderBy("_stream")
    offsets = (
        dealt.groupBy("length", "_stream")
        .agg(F.count("*").alias("_pieces"))
        .withColumn("_earlier", F.sum("_pieces").over(earlier) - F.col("_pieces"))
        .drop("_pieces")
    )
    in_stream = Window.partitionBy("length", "_stream").orderBy("_row")
    numbered = (
        dealt.withColumn("_number", F.row_number().over(in_stream) - 1)
        .join(offsets, ["length", "_stream"])
        .withColumn("_number", F.col("_number") + F.col("_earlier"))
        .select(*pieces.columns, "_number")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(length_at).to_numpy(zero_copy_only=False).astype(np.int64)
            number = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            number = number + np.array(below)[np.searchsorted(lengths, length)]
            first, sequence, count, offset, _ = places[
                np.searchsorted(places[:, 0], number, side="right") - 1
            ].T
            turn, nth = np.divmod(number - first, count)
            columns = [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + nth * length)]
            yield pa.RecordBatch.from_arrays(columns, names)

    length_at = pieces.columns.index("length")
    names = [*pieces.columns, "sequence_id", "offset"]
    schema = pieces.limit(0).withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}
    ).schema
    return numbered.mapInArrow(place, schema)


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and ``ids``, stored as in ``token_pieces``.

    ``packed`` is what ``pack_pieces`` makes of ``token_pieces``.
    """
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def run_packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Places of all ``documents`` in sequences, with a checksum of each piece's ids.

    ``tokenizer`` is the path of a tokenizer file; by default the word
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )
