"""The quality classifier: estimates on simulated votes, held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from millwright.llm import quality

SCHEMA = "doc_id long, text string, known int, votes string"


def test_votes_recover_the_truth():
    rng = np.random.default_rng(1)
    truth = rng.random(4_000) < 0.7
    votes = np.stack(
        [
            np.where(rng.random(4_000) < 0.3, quality.NO_OPINION, np.where(rng.random(4_000) < right, truth, ~truth))
            for right in (0.9, 0.85, 0.8, 0.9, 0.55)
        ],
        axis=1,
    )
    fit = quality.fit_probabilities(votes, np.ones(4_000), np.full(4_000, -1.0))
    assert ((fit > 0.5) == truth).mean() > 0.93
    known = np.where(rng.random(4_000) < 0.2, truth, -1.0)
    fit = quality.fit_probabilities(votes, np.ones(4_000), known)
    assert (fit[known >= 0] == truth[known >= 0]).all()


def made_up_texts(n: int) -> list[tuple[str, bool]]:
    """Plain sentences, and four kinds of junk; some of it is told only by its words."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 8))) for _ in range(800)]
    texts = []
    for _ in range(n):
        own = rng.choices(words, k=rng.randint(20, 150))
        kind = rng.choice(["plain"] * 6 + ["loud", "symbols", "table", "spam"])
        if kind == "loud":
            own = [w.upper() + "!!" for w in own]
        elif kind == "symbols":
            own = [w + "$$$" for w in own]
        elif kind == "table":
            own = [w + " |" for w in own]
        elif kind == "spam":
            own[::9] = [rng.choice(["winbonus", "winbonuses", "freecash"]) for _ in own[::9]]
        texts.append((" ".join(own).capitalize() if kind != "loud" else " ".join(own), kind == "plain"))
    return texts


def test_held_out_accuracy(spark):
    texts = made_up_texts(3_000)
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, (t, _) in enumerate(texts)], SCHEMA)
    judged = spark.createDataFrame([(i, fit) for i, (_, fit) in enumerate(texts[:1_000])], "doc_id long, fit boolean")
    model = quality.train_quality_model(docs, judged)
    scores = docs.where("doc_id >= 1000").select("doc_id", model.score("text").alias("score")).collect()
    right = [(r.score >= 0.5) == texts[r.doc_id][1] for r in scores]
    assert len(right) == 2_000 and np.mean(right) > 0.98


def test_without_judgements_and_odd_rows(spark):
    texts = [t for t, _ in made_up_texts(300)]
    rows = [(i, t, 0, "") for i, t in enumerate([*texts, None, "", "x " * 60_000, texts[0], texts[0]])]
    docs = spark.createDataFrame([*rows, (None, texts[0], None, None)], SCHEMA)
    kept = quality.keep_fit(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert (0 in ids) == (303 in ids) == (304 in ids) == (None in ids)
    assert 100 < len(ids) < 306
    assert quality.keep_fit(docs.limit(0)).count() == 0
