"""Runs of repeated words against a search of all starts and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from millwright.llm import repetition

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def all_runs(words: list[str], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, found by extending each period from each start."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(seed: int) -> list[str]:
    """Made-up texts of few different words, with repeated stretches inside one another."""
    rng = random.Random(seed)
    made = []
    for _ in range(150):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = words[at : at + rng.randint(1, 6)] * rng.randint(1, 9)
        made.append(" ".join(words))
    return made


def test_runs_match_plain_search(spark, monkeypatch):
    monkeypatch.setattr(repetition, "FRAME_WORDS", 300)
    made = texts(1)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(made)], SCHEMA)
    for limits in ((6, 4), (2, 2), (9, 3)):
        rows = {r.doc_id: r for r in repetition.repeated_runs(docs, *limits).collect()}
        some = 0
        for i, text in enumerate(made):
            words, expected = text.split(), all_runs(text.split(), *limits)
            assert [tuple(run) for run in rows[i].runs] == expected
            dropped = {k for start, n, p in expected for k in range(start + p, start + n)}
            assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
            some += len(expected)
        assert some > 50


def test_long_uniform_and_odd_texts(spark):
    line = " ".join(f"w{i}" for i in range(7))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "spam " * 60_000),
        (5, f"start {' '.join([line] * 3_000)} w0 w1 end"),
        (6, "a b " * 5 + "a b\x0bc"),
        (None, "x x x x x x"),
        (None, "x x x x x x"),
    ]
    docs = spark.createDataFrame([(*row, "", 0) for row in rows], SCHEMA)
    found = sorted(repetition.repeated_runs(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [tuple(map(tuple, r.runs)) for r in found] == [
        ((0, 6, 1),), ((0, 6, 1),), (), (), (), ((0, 60_000, 1),), ((1, 21_002, 7),), ((0, 6, 1),)
    ]
    assert [r.collapsed for r in found] == ["x", "x", "", "", "", "spam", f"start {line} end", "a b c"]
    assert repetition.repeated_runs(docs.limit(0)).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_summary_names_the_first_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a - b c b c b c b c - d d d d d d d d", "", 0), (2, "a b", "", 0)], SCHEMA)
    one, two = sorted(repetition.run_summary(docs).collect(), key=lambda r: r.doc_id)
    lines = "0,6,1\n7,8,2\n16,8,1\n"
    assert tuple(one) == (1, 3, 7, 8, 2, 4000, sha(lines), sha("a - b c - d"))
    assert tuple(two) == (2, 0, None, None, None, None, sha(""), sha("a b"))


def test_suffix_order_groups_equal_beginnings():
    words = np.array([1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 0])
    assert repetition.repeated_suffixes(words, 4).tolist() == [5, 0, 6, 1]
