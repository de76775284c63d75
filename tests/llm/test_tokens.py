"""Word-piece counts against a plain greedy search and a public tokenizer library."""

from __future__ import annotations

import base64
import random

from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from millwright.llm import tokens


def plain_count(word: bytes, pieces: set[bytes]) -> int:
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


@given(st.sets(st.text("abc", min_size=1, max_size=6).map(str.encode), max_size=25), st.lists(st.text("abcd", max_size=15)))
def test_matches_greedy_search(pieces, words):
    counter = tokens.PieceCounter(pieces)
    for word in words:
        assert counter[word.encode()] == plain_count(word.encode(), pieces)


def test_matches_tokenizer_library():
    rng = random.Random(1)
    pieces = {c for c in "abcdefg"} | {"".join(rng.choices("abcdefg", k=rng.randint(2, 5))) for _ in range(400)}
    vocabulary = {piece: i for i, piece in enumerate(sorted(pieces))} | {"?": 10_000}
    library = WordPiece(vocabulary, unk_token="?", max_input_chars_per_word=1_000, continuing_subword_prefix="")
    counter = tokens.PieceCounter(map(str.encode, pieces))
    for _ in range(500):
        word = "".join(rng.choices("abcdefg", k=rng.randint(1, 30)))
        assert counter[word.encode()] == len(library.tokenize(word))


def test_counts_and_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 3)
    ranks = tmp_path / "ranks"
    pieces = [bytes([b]) for b in range(256)] + [b" the", b"the", b"\n\n", "ä".encode()]
    ranks.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    texts = {1: None, 2: "", 3: "the the", 4: "the\n\nthe ", 5: "ä€", 6: " the" * 40_000, 7: "  x"}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(3, "the the", None), (None, "the", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = tokens.count_tokens(docs, tokens.read_pieces(str(ranks)))
    expected = [(1, 0), (2, 0), (3, 2), (4, 5), (5, 4), (6, 40_000), (7, 3), (3, 2), (None, 1)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert tokens.count_tokens(docs.limit(0), pieces).count() == 0
