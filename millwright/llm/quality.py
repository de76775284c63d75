"""A quality classifier trained on weak labels.

Simple rules vote on every document: fit to train on, unfit, or no opinion.
Expectation-maximisation over all documents estimates how far each rule can
be trusted and how likely each document is fit, given its votes. Documents
that people have judged count as known, where there are any. These
probabilities label a bounded sample, and a linear scorer learns from it what
tells fit texts from unfit ones by their words and style. The scorer decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.common import staged

#: Documents to train the scorer on: so many judged ones and so many others, at most.
TRAINING_DOCUMENTS = 8_000
FEATURE_BITS = 20
#: Words count by how they start, so that their inflected forms count alike.
STEM_BYTES = 5
#: Hashes below this stand for the style of a text, the others for its words.
STYLE_FEATURES = 1_024
#: What a document counts that only the rules have judged, next to one that people have.
OTHERS_COUNT = 0.1
#: How much the weights are drawn to 0.
PENALTY = 3.0
#: Features of fewer training documents carry no weight.
LEAST_DOCUMENTS = 5
FIT, UNFIT, NO_OPINION = 1, 0, 2
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Lower-cases ASCII letters and turns ASCII punctuation into spaces.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Common insults in English.
INSULTS = frozenset(
    b"idiot idiots idiotic moron morons stupid dumb loser losers scum trash pathetic worthless "
    b"disgusting clown clowns imbecile jerk filthy vermin degenerate hateful ugly fool fools "
    b"garbage bastard bitch shit fuck fucking asshole crap".split()
)


@dataclass(frozen=True)
class Style:
    """Measures of a text that the rules and the scorer use, mostly per word."""

    words: int
    distinct: float
    capitals: float
    symbols: float
    separators: float
    repeated: float
    length: float
    insults: int

    @classmethod
    def of(cls, text: bytes, plain: set[bytes]) -> Style:
        words = text.split()
        n = max(1, len(words))
        return cls(
            words=len(words),
            distinct=len(plain) / n,
            capitals=(len(text) - len(text.translate(None, CAPITALS))) / max(1, len(text)),
            symbols=sum(map(text.count, (b"#", b"$", b"%", b"&", b"*", b"!!", b"~", b"^"))) / n,
            separators=sum(map(text.count, (b"|", b"\t", b"{", b"}", b";"))) / n,
            repeated=sum(map(eq, words, words[1:])) / n,
            length=len(text) / n,
            insults=len(plain & INSULTS),
        )

    def votes(self) -> tuple[int, ...]:
        """What each rule says; a rule that only knows one side abstains otherwise."""
        return (
            UNFIT if self.symbols > 0.1 else FIT if self.symbols < 0.02 else NO_OPINION,
            UNFIT if self.capitals > 0.3 else FIT if self.capitals < 0.1 else NO_OPINION,
            UNFIT if self.separators > 0.1 else FIT if self.separators < 0.02 else NO_OPINION,
            UNFIT if self.repeated > 0.1 else FIT if self.repeated < 0.03 else NO_OPINION,
            UNFIT if self.distinct < 0.2 and self.words < 2_000 else NO_OPINION,
            UNFIT if not 3 <= self.length <= 15 else NO_OPINION,
            UNFIT if self.insults > 1 or self.insults * 100 > self.words else NO_OPINION,
        )


def read(text: bytes | None) -> tuple[Style, set[bytes]]:
    """A text's style and its different words in lower case."""
    text = text or b""
    plain = set(text.translate(PLAIN).split())
    return Style.of(text, plain), plain


def features(style: Style, plain: set[bytes]) -> np.ndarray:
    """Hashes of the rules' votes, of ranges of the measures, and of how the words start."""
    votes = style.votes()
    known = [f"{rule}:{vote}" for rule, vote in enumerate(votes)]
    for name in ("distinct", "capitals", "symbols", "separators", "repeated"):
        known += [f"{name}<{x}" for x in (0.02, 0.05, 0.1, 0.2, 0.4) if getattr(style, name) < x]
    known += [f"insults>{x}" for x in range(4) if style.insults > x]
    stems = {word[:STEM_BYTES] for word in plain}
    hashed = np.fromiter(map(crc32, stems), np.uint32, len(stems)) >> np.uint32(32 - FEATURE_BITS)
    looks = [crc32(feature.encode()) % STYLE_FEATURES for feature in known]
    return np.concatenate([looks, np.maximum(hashed, STYLE_FEATURES)]).astype(np.int32)


def fit_probabilities(votes: np.ndarray, counts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """How likely each row of ``votes`` belongs to a fit document.

    ``counts`` says how many documents voted so, and ``known`` is 1 or 0
    where people judged them and -1 elsewhere. Starts from the majority.
    """
    said = np.stack([votes == choice for choice in (UNFIT, FIT, NO_OPINION)], axis=2)
    fit = np.where(said[:, :, UNFIT].any(axis=1), 0.1, 0.9)
    for _ in range(200):
        fit = np.where(known >= 0, known, fit)
        weights = np.stack([counts * (1 - fit), counts * fit])
        share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        accuracy = np.einsum("cr,rvs->cvs", weights, said) + 0.5
        accuracy /= accuracy.sum(axis=2, keepdims=True)
        each = np.log(share)[:, None] + np.einsum("cvs,rvs->cr", np.log(accuracy), said)
        before, fit = fit, 1 / (1 + np.exp(np.clip(each[0] - each[1], -50, 50)))
        if np.abs(np.where(known >= 0, 0, fit - before)).max(initial=0) < 1e-6:
            break
    return np.where(known >= 0, known, fit)


def train_scorer(
    rows: list[np.ndarray], fit: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Weights of all hashed features and the intercept, by regularised logistic regression.

    ``rows`` are the features of documents that are ``fit`` so likely and count so much.
    Each feature counts by the log ratio of its shares of fit and unfit
    documents, so words that are common in both hardly matter.
    """
    at = np.repeat(np.arange(len(rows), dtype=np.int32), [len(row) for row in rows])
    feature = np.concatenate([np.empty(0, np.int32), *rows])
    often = np.bincount(feature, minlength=1 << FEATURE_BITS) >= LEAST_DOCUMENTS
    names, column = np.flatnonzero(often), (np.cumsum(often) - 1).astype(np.int32)
    at, feature = at[often[feature]], column[feature[often[feature]]]
    good = (np.bincount(feature, (counts * fit)[at], len(names)) + 1) / ((counts * fit).sum() + 2)
    bad = (np.bincount(feature, (counts * (1 - fit))[at], len(names)) + 1) / ((counts * (1 - fit)).sum() + 2)
    ratio = np.log(good / bad)
    value = ratio[feature]
    weight, bias = np.zeros(len(names)), 0.0
    squares, bias_square = np.full(len(names), 1e-8), 1e-8
    for _ in range(150):
        score = np.bincount(at, value * weight[feature], len(rows)) + bias
        wrong = counts * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - fit)
        slope = np.bincount(feature, value * wrong[at], len(names)) + PENALTY * weight
        squares += slope**2
        weight -= 0.1 * slope / np.sqrt(squares)
        bias_square += wrong.sum() ** 2
        bias -= 0.1 * wrong.sum() / np.sqrt(bias_square)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[names] = ratio * weight
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> Column:
        """How likely the texts of a column are fit to train on, from 0 to 1."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            sums = np.array([weights[features(*read(text))].sum(dtype=float) for text in texts])
            return pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -50, 50))), dtype=float)

        return score(F.col(text).cast("binary"))


def train_quality_model(docs: DataFrame, judged: DataFrame | None = None) -> QualityModel:
    """Learn from the rules' votes on all ``docs``, and from judgements if there are any.

    ``docs`` has ``doc_id`` and ``text``. ``judged`` has ``doc_id`` and
    ``fit`` (boolean); of these, a sample of at most ``TRAINING_DOCUMENTS``
    is used and broadcast. Null texts count as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def share_of(rows: DataFrame) -> Column:
        share = TRAINING_DOCUMENTS / max(1, rows.count())
        return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 950_000 * share

    chosen = share_of(docs)
    if judged is None:
        docs = docs.withColumn("known", F.lit(-1))
    else:
        judged = judged.where("fit is not null").groupBy("doc_id").agg(F.min("fit").cast("int").alias("known"))
        sample = F.broadcast(judged.where(share_of(judged)))
        docs = docs.join(sample, "doc_id", "left").withColumn("known", F.coalesce("known", F.lit(-1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, hashed = [], []
            for text, wanted in zip(batch.column(0), batch.column(2).to_pylist(), strict=True):
                style, plain = read(text.as_py())
                votes.append("".join(map(str, style.votes())))
                hashed.append(features(style, plain) if wanted else None)
            arrays = [pa.array(votes, pa.string()), batch.column(1), pa.array(hashed, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["votes", "known", "features"])

    rows = docs.select("text", "known", (chosen | (F.col("known") >= 0)).alias("wanted"))
    voted = staged(rows.mapInArrow(run, "votes string, known int, features array<int>"), "quality")
    patterns = voted.groupBy("votes", "known").count().orderBy("votes", "known").toPandas()
    if patterns.empty:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    said = np.array([list(map(int, v)) for v in patterns["votes"]], int)
    fit = fit_probabilities(said, patterns["count"].to_numpy(float), patterns["known"].to_numpy(float))
    likely = dict(zip(zip(patterns["votes"], patterns["known"], strict=True), fit, strict=True))
    sample = voted.where("features is not null").toPandas()
    labels = [likely[key] for key in zip(sample["votes"], sample["known"], strict=True)]
    counts = np.where(sample["known"] >= 0, 1, OTHERS_COUNT)
    counts = counts / counts.max(initial=OTHERS_COUNT)
    return QualityModel(*train_scorer(list(sample["features"]), np.array(labels, float), counts))


def judgements(labels: DataFrame) -> DataFrame:
    """Documents are fit if people found them good and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("fit"))


def keep_fit(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents that are unfit to train on; columns stay as they are."""
    model = train_quality_model(docs, None if labels is None else judgements(labels))
    return docs.where(model.score("text") >= 0.5)


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and say which ones to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_quality_model(docs, judgements(spark.read.parquet(f"{data_dir}/labels.parquet")))
    scored = docs.select("doc_id", model.score("text").alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= 0.5)
