"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.llm.common import connected_components
from millwright.llm.simhash import keep_one_of_each, linked_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, component_id string, fingerprint int"


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], most: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= most and group[j] < group[i]:
                    group[i] = group[j]
                    changed = True
    return group


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    texts: dict[int, str | None] = {}
    for i in range(25):
        base = rng.choices(words, k=200)
        texts[4 * i] = " ".join(base)
        base[rng.randrange(200)] = "Changed"
        texts[4 * i + 1] = "\n".join(base)
        texts[4 * i + 2] = " ".join(base).upper()
    odd = [None, "", " \t\n", "One", "one", "Äpfel ÄPFEL", "a b c", "a  b\tc", "x " * 50_000, "a b"]
    return texts | {1000 + i: t for i, t in enumerate(odd)}


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints, 4)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    assert len(set(groups.values())) < len(groups)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, "a b", "", 0), (3, "a b", "", 0), (None, "a b", "", 0)], SCHEMA)
    rows = near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, rows), key=str) == [(3, 3), (3, 3), (None, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [2, 4])
def test_every_close_pair_is_linked(spark, monkeypatch, most):
    monkeypatch.setattr("millwright.llm.simhash.VARIANTS_AT_ONCE", 3_000)
    rng = random.Random(most)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        print_ = rng.getrandbits(64)
        prints.add(print_)
        for _ in range(3):
            print_ ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, most + 1)))
            prints.add(print_)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(linked_fingerprints(table, most)).collect()}
    expected = plain_groups({signed[p]: p for p in prints}, most)
    assert {s: roots.get(s, s) for s in expected} == expected


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError, match="even"):
        linked_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (7777, 7777)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).collect()}
    expected = {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1400)}
    assert {n: r for n, r in roots.items() if n != r} == expected
