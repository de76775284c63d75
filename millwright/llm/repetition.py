"""Find stretches of text that repeat the same words over and over.

A run is a stretch of words that equals itself moved by its period, and that
no neighbouring word extends. Two places of a text that go on alike for ``n``
words and are at most ``n`` apart lie in a run. To find such pairs without
comparing all places, the suffixes of a text are sorted, and neighbours are
united from the longest common beginning to the shortest. The places of each
set stay in order, so only places that become neighbours in the text are
looked at. Places whose common beginning is too short for a run never meet.
"""

from __future__ import annotations

from array import array
from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_REPEATS = 6, 4
#: Words of short texts that are sorted together.
FRAME_WORDS = 500_000


def repeated_suffixes(words: np.ndarray, least: int) -> np.ndarray:
    """Places whose next ``least`` words recur elsewhere, and a few more, in order of their suffixes.

    Each text in ``words`` ends with a number of its own and shares no number
    with other texts. Prefixes double in length, and only places that still
    tie are sorted again.
    """
    counts = np.bincount(words)
    rank = (np.cumsum(counts) - counts)[words]
    tied = np.flatnonzero(counts[words] > 1)
    kept, length = tied, 1
    while len(tied):
        key = rank[tied] * len(words) + rank[tied + length]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        old, place = rank[tied], np.arange(len(tied))
        new_key = np.diff(key, prepend=-1) != 0
        key_start = np.maximum.accumulate(np.where(new_key, place, 0))
        old_start = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
        rank[tied] = old + key_start - old_start
        alone = new_key & np.append(new_key[1:], True)
        tied, length = tied[~alone], length * 2
        if length <= least:
            kept = tied
    return kept[np.argsort(rank[kept])]


def common_beginnings(words: list[int], suffixes: list[int], least: int) -> list[tuple[int, int, int]]:
    """Neighbours in ``suffixes`` that share at least ``least`` words: their number and both places."""
    before = dict(zip(suffixes[1:], suffixes, strict=False))
    found, alike, last = [], 0, -1
    for place in sorted(before):
        other = before[place]
        alike = alike - 1 if place == last + 1 and alike > least else 0
        while words[place + alike] == words[other + alike]:
            alike += 1
        if alike >= least:
            found.append((alike, other, place))
        last = place
    return found


def runs_of(words: np.ndarray, min_words: int, min_repeats: int) -> dict[tuple[int, int], int]:
    """The runs in numbered texts: start and end, and the smallest period.

    A run has at least ``min_words`` words and ``min_repeats`` (2 or more) times its period.
    """
    least = min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, min_words + 1))
    suffixes = repeated_suffixes(words, least).tolist()
    numbers = words.tolist() if suffixes else []
    places: dict[int, list[int]] = {}
    runs: dict[tuple[int, int], int] = {}
    for alike, a, b in sorted(common_beginnings(numbers, suffixes, least), reverse=True):
        large, small = places.setdefault(a, [a]), places.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            at = bisect(large, place)
            for neighbour in large[max(0, at - 1) : at + 1]:
                start, after = min(place, neighbour), max(place, neighbour)
                period = after - start
                length = alike + period
                extends = start > 0 and numbers[start - 1] == numbers[after - 1]
                if length >= max(min_words, min_repeats * period) and not extends:
                    ends = start, start + length
                    runs[ends] = min(period, runs.get(ends, period))
        for place in small:
            insort(large, place)
            places[place] = large
    return runs


def repeated_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    parted by ASCII white space. A run is a longest stretch with its smallest
    period, has at least ``min_words`` words and ``min_repeats`` (2 or more)
    times its period.
    Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words,
    by start and period) and ``collapsed``, the words that are left, joined by
    one space. Null and empty texts have no runs and collapse to an empty text.
    Repeated rows have rows of their own.
    """

    def frame(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
        """Runs and collapsed text of each text."""
        numbers, following, starts = array("q"), count(), []
        for words in texts:
            starts.append(len(numbers))
            known = defaultdict(following.__next__)
            numbers.extend(map(known.__getitem__, words))
            numbers.append(next(following))
        found = sorted(runs_of(np.frombuffer(numbers, np.int64), min_words, min_repeats).items())
        of_text = defaultdict(list)
        for text, ((start, end), period) in zip(
            np.searchsorted(starts, [start for (start, _), _ in found], side="right") - 1, found, strict=True
        ):
            of_text[text].append((start - starts[text], end - start, period))
        for text, words in enumerate(texts):
            runs = sorted(of_text.get(text, ()), key=lambda run: (run[0], run[2]))
            if runs:
                left = np.ones(len(words), bool)
                for start, length, period in runs:
                    left[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(left)]
            yield [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], b" ".join(words)

    def frames(column: pa.Array) -> Iterator[list[list[bytes]]]:
        texts, size = [], 0
        for text in column:
            words = (text.as_py() or b"").split()
            if texts and size + len(words) > FRAME_WORDS:
                yield texts
                texts, size = [], 0
            texts.append(words)
            size += len(words)
        if texts:
            yield texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in frames(batch.column(1)):
                runs, collapsed = zip(*frame(texts), strict=True)
                ids = batch.column(0).slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(runs, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(run, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """One narrow row per text: its longest run, and checksums of all runs and of what is left.

    The longest run is the first one where lengths tie. ``exponent_milli`` is
    how often it repeats its period, in thousandths. ``runs_sha256`` covers a
    line ``start,length,period`` for each run, ``collapsed_sha256`` the text
    without repetitions. Null where a text has no run.
    """
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return (
        repeated_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            length.alias("length"),
            period.alias("period"),
            F.call_function("div", 1000 * length, period).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
