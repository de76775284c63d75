"""Packed sequences: exact ids, gapless places and hardly any slack."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwright.llm import sequences

SCHEMA = "doc_id long, text string, sequence_id string, _row int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_match_the_tokenizer_and_survive_packing(spark):
    texts = {
        1: "Hello, WORLD!  It's the end.### Straße\tÉcole 12.5% of\nthese <|endoftext|>. don't.",
        2: "",
        3: None,
        4: "é é ΟΔΟΣ. «bien» x y\x1cz ... a.b ,",
        5: "a" * 30_000 + " " + "word " * 5_000,
        2**60 + 1: "odd id",
        None: "no id",
    }
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()] * 2, SCHEMA)
    packed = sequences.pack_pieces(sequences.token_pieces(docs, TOKENIZER)).cache()
    joined = {r.sequence_id: r.ids for r in sequences.joined_sequences(packed).collect()}
    found = defaultdict(Counter)
    for r in packed.collect():
        assert joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
        assert r.start == r.piece * sequences.SEQUENCE_TOKENS
        found[r.doc_id][r.piece, bytes(r.ids)] += 1
    encode = Tokenizer.from_file(TOKENIZER).encode
    for doc_id, text in texts.items():
        pieces = sorted(found[doc_id])
        ids = b"".join(piece for _, piece in pieces)
        expected = [*encode(text or "", add_special_tokens=False).ids, 0]
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == expected
        assert set(found[doc_id].values()) == {2}
    assert sum(len(ids) for ids in joined.values()) == 4 * packed.agg(F.sum("length")).first()[0]


def test_sequences_are_full_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(sequences, "STREAM_PIECES", 40)
    rng = random.Random(1)
    lengths = [min(2048, int(20 * rng.paretovariate(0.7))) for _ in range(5_000)] + [300] * 900
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length int")
    places = defaultdict(list)
    for r in sequences.pack_pieces(pieces).collect():
        assert r.length == lengths[r.doc_id]
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, places.values())) == len(lengths)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) == -(-sum(lengths) // 2048)


def test_fewest_sequences_for_few_pieces():
    @lru_cache(None)
    def fewest(left: tuple[int, ...], room: int) -> int:
        if not left:
            return 0
        options = [
            fewest(left[:i] + left[i + 1 :], room - n) for i, n in enumerate(left) if n <= room
        ]
        return min([*options, 1 + fewest(left, 12)] if room < 12 else options)

    rng = random.Random(2)
    extra = 0
    for _ in range(60):
        counts = Counter(rng.randint(1, 12) for _ in range(8))
        plan = sequences.plan_fillings(counts, 12)
        used = Counter()
        for filling in plan:
            assert sum(n * k for n, k in filling.pieces.items()) <= 12
            for length, k in filling.pieces.items():
                used[length] += k * filling.sequences
        assert used == counts
        extra += sum(f.sequences for f in plan) - fewest(tuple(sorted(counts.elements())), 0)
    assert extra <= 1


def test_empty_tables_and_impossible_lengths(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sequences.pack_pieces(sequences.token_pieces(none, TOKENIZER)).count() == 0
    for length in (0, None, 2049):
        with pytest.raises(ValueError, match="length"):
            sequences.pack_pieces(spark.createDataFrame([(1, length)], "doc_id long, length long"))
