"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from millwright.llm import line_hashes, lines, near_lines

SCHEMA = "doc_id long, text string, n_chars int, lines string, key int"


def plain_distance_at_most_one(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    drop_a = [a[:i] + a[i + 1 :] for i in range(len(a))]
    drop_b = [b[:i] + b[i + 1 :] for i in range(len(b))]
    replaced = len(a) == len(b) and any(x == y for x, y in zip(drop_a, drop_b, strict=True))
    return replaced or b in drop_a or a in drop_b


def made_up_docs() -> dict[int, str]:
    """Texts of few different words, with copies of lines that lack, add or change some words."""
    rng = random.Random(4)
    pool, docs = [], {}
    for i in range(60):
        text = []
        for _ in range(rng.randint(1, 6)):
            line = rng.choices("abcdefgh", k=rng.randint(8, 16))
            if pool and rng.random() < 0.6:
                line = list(rng.choice(pool))
                for _ in range(rng.randint(0, 2)):
                    at = rng.randrange(len(line))
                    line[at : at + rng.randint(0, 1)] = rng.choice([[], ["z"], ["a"]])
            pool.append(line)
            text.append(rng.choice([" ", "\t", "  "]).join(line))
        docs[i] = "\n".join(text)
    return docs


def test_matches_plain_comparison(spark):
    docs = made_up_docs()
    seen: list[list[str]] = []
    expected = {}
    for i, text in docs.items():
        kept = []
        for line in text.split("\n"):
            words = line.split()
            near = min(len(words), 99) >= lines.EDIT_WORDS
            if not any(
                words == old
                or (near and len(old) >= lines.EDIT_WORDS and plain_distance_at_most_one(words, old))
                for old in seen
            ):
                kept.append(line)
            seen.append(words)
        if kept:
            expected[i] = ("\n".join(kept), len("\n".join(kept)))
    table = spark.createDataFrame([(i, t, len(t), "clash", 1) for i, t in docs.items()], SCHEMA)
    found = lines.drop_repeated_lines(table.repartition(5))
    assert found.columns == [*table.columns, "dropped_lines"]
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == expected
    assert len(expected) < 60


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t\n"), (4, "A b\n\n\na  B"), (5, "x\nA B\r\ny"), (6, "a b")]
    rows += [(7, "long " * 50_000), (8, "q\n" * 3_000), (None, "new"), (9, "same"), (9, "same")]
    table = spark.createDataFrame([(*r, 0, "", 0) for r in rows], SCHEMA)
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(table).collect()}
    assert found.pop(7) == "long " * 50_000
    assert found.pop(8).split() == ["q"]
    assert found == {1: None, 2: "", 3: " \n\t\n", 4: "A b\n\n", 5: "x\ny", None: "new", 9: "same"}
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0


def test_different_texts_with_the_same_id_or_none(spark):
    rows = [(None, "a\nb"), (None, "c\na"), (5, "d\na"), (5, "e\nf"), (6, "f\ng")]
    table = spark.createDataFrame([(*r, 0, "", 0) for r in rows], SCHEMA)
    kept = [r.text for r in lines.drop_repeated_lines(table).collect()]
    assert sorted("\n".join(kept).split("\n")) == list("abcdefg")
    assert "d" in kept and "e\nf" in kept and "g" in kept


def test_lines_within_the_edit_bound_share_a_variant():
    """Whatever the words' weights are, also where few different words repeat."""
    rng = random.Random(3)
    for trial in range(400):
        line = rng.choices("abcdefghijklmnop"[: rng.randint(1, 16)], k=rng.randint(10, 60))
        other = list(line)
        for _ in range(len(line) // 10):
            at = rng.randrange(len(other))
            other[at : at + rng.randint(0, 1)] = rng.choice([[], ["z"], ["a"]])
        if min(len(line), len(other)) // 10 < len(line) // 10:
            continue
        weights = np.random.default_rng(trial).integers(0, 9, near_lines.SLOTS).astype(np.uint64)
        texts = pa.array([" ".join(line).encode(), " ".join(other).encode()])
        (lines_,) = line_hashes.hashed_lines(texts)
        row, variants = near_lines.rarest_pairs(lines_, weights)
        assert set(variants[row == 0]) & set(variants[row == 1])


def test_hashed_lines_in_blocks(monkeypatch):
    """Texts cut into blocks give the same lines as whole ones."""
    texts = pa.array([b"A b\n\n c\td \r\n", None, b"", b"\n\na  B\n" + b"c d\n" * 9, b"ab\nc d"])
    (whole,) = line_hashes.hashed_lines(texts)
    monkeypatch.setattr(line_hashes, "BLOCK_BYTES", 5)
    parts = list(line_hashes.hashed_lines(texts))
    assert len(parts) > 3
    for name in ("row", "number", "key", "size", "words"):
        assert np.concatenate([getattr(part, name) for part in parts]).tolist() == getattr(whole, name).tolist()
    assert whole.row.tolist() == [0, 0, *[3] * 10, 4, 4]
    assert whole.number.tolist() == [0, 2, *range(2, 12), 0, 1]
    assert len(set(whole.key.tolist())) == 3


def plain_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_long_lines_match_plain_comparison(spark):
    """Copies with edits up to and beyond one word in ten, many of them around one shared passage."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)]
    passage = rng.choices(vocabulary, k=15)
    pool: list[list[str]] = []
    for _ in range(250):
        line = rng.choices(vocabulary, k=rng.randint(18, 55))
        if rng.random() < 0.3:
            line[5:5] = passage
        if pool and rng.random() < 0.6:
            line = list(rng.choice(pool))
            for _ in range(rng.randint(1, len(line) // 10 + 2)):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], rng.choices(vocabulary)])
        pool.append(line)
    expected = [
        i
        for i, line in enumerate(pool)
        if not any(plain_distance(line, old) <= min(len(line), len(old)) // 10 for old in pool[:i])
    ]
    table = spark.createDataFrame([(i, " ".join(x), 0, "", 0) for i, x in enumerate(pool)], SCHEMA)
    assert sorted(r.doc_id for r in lines.drop_repeated_lines(table.repartition(5)).collect()) == expected
    assert 100 < len(expected) < 200
