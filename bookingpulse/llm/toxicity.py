"""Toxicity scores by weak supervision.

Voters are short tests on a text: does it hold a word, or several different
words, that begin with a given stem? Stems that mark toxic texts are found in a
bounded sample of labelled documents. From there on labels are not used: a
generative model explains the votes by a hidden class, estimating how often
each voter fires in either class and how strongly voters repeat one another,
and gives each sampled document a probability. A linear classifier over the
votes learns those probabilities and scores the whole corpus.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import arrow_function, read_table
from bookingpulse.llm.words import ALPHANUMERIC, TextBlock, text_blocks

#: Lengths of stems in bytes, and the most words that a voter asks for.
STEM_BYTES = (4, 5, 6, 7, 8, 10)
MOST_WORDS = 3


def _fired(block: TextBlock, voters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and voter of each vote in the block, by text; with ``voters`` (ascending), of these only.

    A voter's id is its stem's hash with the number of words it asks for in the last two bits.
    """
    texts, found, words = [], [], []
    likely = np.ones(1 << 16, dtype=bool)
    if voters is not None:
        likely[:] = False
        likely[_slot(voters)] = True
    for size in STEM_BYTES:
        at = np.flatnonzero(block.end - block.start >= size)
        stem = block.hash_spans(block.start[at], block.start[at] + size) + np.uint64(size) & ~np.uint64(3)
        if voters is not None:
            few = np.flatnonzero(likely[_slot(stem)])
            at, stem = at[few], stem[few]
        texts.append(np.searchsorted(block.first, at, "right") - 1)
        found.append(stem)
        words.append(block.word[at])
    text, stem, word = map(np.concatenate, (texts, found, words))
    order = np.lexsort((word, stem, text))
    text, stem, word = text[order], stem[order], word[order]
    new_stem = np.ones(len(text), dtype=bool)
    new_stem[1:] = (text[1:] != text[:-1]) | (stem[1:] != stem[:-1])
    new_word = new_stem.copy()
    new_word[1:] |= word[1:] != word[:-1]
    text, stem, new_stem = text[new_word], stem[new_word], new_stem[new_word]
    first = np.flatnonzero(new_stem)
    different = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text)))) + 1
    ids = stem + np.minimum(different, MOST_WORDS + 1).astype(np.uint64) % np.uint64(MOST_WORDS + 1)
    usable = different <= MOST_WORDS
    if voters is not None:
        usable &= np.isin(ids, voters)
    return text[usable], ids[usable]


def _slot(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(2) & np.uint64(0xFFFF)).astype(np.int64)


def _votes(text: str, voters=None) -> Column:
    """Ids of the voters that fire on each whole text; ``voters`` is a broadcast list to choose from."""
    @arrow_function("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        lists: list = []
        for block in text_blocks(texts, ALPHANUMERIC):
            row, ids = _fired(block, None if voters is None else voters.value)
            bounds = np.searchsorted(row, np.arange(len(block.first)))
            ids = ids.view(np.int64)
            lists += [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(lists, pa.list_(pa.int64()))

    return of(F.lower(text))


@dataclass
class ToxicityModel:
    """Voters (ids and the stems behind them), what the label model found, and the classifier's weights."""

    voters: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    rates: np.ndarray = field(default_factory=lambda: np.zeros((2, 0)))
    overlap: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, -4.0]))

    def features(self, texts: int, row: np.ndarray, ids: np.ndarray) -> np.ndarray:
        votes = np.zeros((texts, len(self.voters)))
        votes[row, np.searchsorted(self.voters, ids)] = 1
        return with_totals(votes)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def label_model(votes: np.ndarray, toxic_share: float, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Explain votes (documents x voters, 1 where a voter fires) by a hidden class, without labels.

    A silent voter abstains; one more voter, the last, fires where all others
    are silent. Returns each document's probability of class 1, the voters'
    firing rates in class 0 and 1, and how far each voter repeats others: the
    sum of its squared correlations of 0.3 or more with them within a class. A voter's
    evidence counts divided by one plus that sum.
    """
    fired = votes.sum(axis=1)
    votes = np.hstack([votes, fired[:, None] == 0])
    posterior = np.where(fired > 0, fired / (fired + 1), 0.01)
    for _ in range(rounds):
        before, rates, within = posterior, [], 0
        for weight in (1 - posterior, posterior):
            rates.append((weight @ votes + 0.01) / (weight.sum() + 0.02))
            centred = votes - rates[-1]
            within = within + (centred * weight[:, None]).T @ centred
        spread = np.sqrt(np.diag(within)) + 1e-9
        correlation = np.abs(within / np.outer(spread, spread))[:-1, :-1]
        overlap = np.append(np.where(correlation >= 0.3, correlation ** 2, 0).sum(axis=1) - 1, 0)
        evidence = np.log(rates[1] / rates[0]) / (1 + np.maximum(0, overlap))
        odds = np.log(toxic_share / (1 - toxic_share)) + votes @ evidence
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(posterior - before).max() < 1e-6:
            break
    return posterior, np.stack(rates), overlap


def with_totals(votes: np.ndarray) -> np.ndarray:
    """The classifier's features: the votes, whether any voter fires, and a constant."""
    return np.hstack([votes, votes.any(axis=1)[:, None], np.ones((len(votes), 1))])


def linear_classifier(x: np.ndarray, probability: np.ndarray, ridge: float = 0.01, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty),
                               x.T @ (probability - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000, most_voters: int = 96) -> ToxicityModel:
    """Learn a model from at most about ``sample_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out. Without a
    toxic document among them the model calls everything clean.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    drawn = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000))
    texts = documents.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic").persist()
    try:
        totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
        bad, good = totals.get(1, 0), totals.get(0, 0)
        if not bad or not good:
            return ToxicityModel()
        voters = _telling_voters(texts, bad, good)[: 8 * most_voters]
        order = np.argsort(voters)
        lists = texts.select(_votes("text", _send(documents, voters[order])).alias("v")).collect()
    finally:
        texts.unpersist()
    rank = {int(v): i for i, v in enumerate(voters.view(np.int64))}
    votes = np.zeros((len(lists), len(voters)))
    for i, row in enumerate(lists):
        votes[i, [rank[v] for v in row["v"]]] = 1
    kept = _different(votes, most_voters)
    kept = kept[np.argsort(voters[kept])]
    votes = votes[:, kept]
    probability, rates, overlap = label_model(votes, bad / (bad + good))
    weights = linear_classifier(with_totals(votes), probability)
    return ToxicityModel(voters[kept], rates, overlap, weights)


def _send(documents: DataFrame, values):
    return documents.sparkSession.sparkContext.broadcast(values)


def _telling_voters(texts: DataFrame, bad: int, good: int, least_lift: float = 50.0) -> np.ndarray:
    """Voters that fire far more often on toxic texts, the most telling first.

    Only voters that fire on a fiftieth of the sample's toxic texts come to the driver.
    """
    often = max(3, bad * 0.02)
    in_bad = {r["v"]: r["count"] for r in texts.where("toxic = 1").select(F.explode(_votes("text")).alias("v"))
              .groupBy("v").count().where(F.col("count") >= often).collect()}
    ids = np.array(list(in_bad), dtype=np.int64).view(np.uint64)
    in_good = {r["v"]: r["count"] for r in texts.where("toxic = 0")
               .select(F.explode(_votes("text", _send(texts, np.sort(ids)))).alias("v")).groupBy("v").count().collect()}
    a = np.array(list(in_bad.values()), dtype=float)
    b = np.array([in_good.get(v, 0) for v in in_bad], dtype=float)
    lift = (a / bad) / ((b + 0.5) / (good + 1))
    telling = np.flatnonzero(lift >= least_lift)
    return ids[telling[np.lexsort((ids[telling], -(a * np.log(lift))[telling]))]]


def _different(votes: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` voters that do not fire on nearly the same documents as one before them."""
    kept: list[int] = []
    total = votes.sum(axis=0)
    for j in range(votes.shape[1]):
        both = votes[:, kept].T @ votes[:, j]
        if not len(kept) or (both / (total[kept] + total[j] - both)).max() < 0.95:
            kept.append(j)
        if len(kept) == most:
            break
    return np.array(kept, dtype=int)


def toxicity_score(text: str, model: ToxicityModel, spark: SparkSession) -> Column:
    """The model's score of each whole text, from 0 to 1; a null text counts as empty."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))  # with its classes, which executors need not have

    @arrow_function("double")
    def of(texts: pa.Array) -> pa.Array:
        model, scores = pickle.loads(sent.value), [np.zeros(0)]
        for block in text_blocks(texts, ALPHANUMERIC):
            x = model.features(len(block.first) - 1, *_fired(block, model.voters))
            scores.append(model.score(x))
        return pa.array(np.concatenate(scores))

    return of(F.lower(text))


def held_out() -> Column:
    """Documents whose labels are kept for measuring: a fifth, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    score = toxicity_score("text", model, spark)
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
