"""Language of a text by its words, and by ever shorter character n-grams for unknown words.

A word that the labelled texts use often speaks for each language by its logarithmic
frequency there. Of any other word, each character position speaks instead, by the longest
known n-gram that starts there; one unknown word weighs as much as one known word. N-grams
at a word's start or end are not those inside it.

All labelled texts are counted, by Spark. The model that travels to the executors holds the
most frequent words and n-grams, so its size is a parameter; the others back off.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import arrow_function, read_table, written
from bookingpulse.llm.toxicity import held_out
from bookingpulse.llm.words import TextBlock, mix, text_blocks

#: Words are runs of ASCII letters and all non-ASCII characters.
LETTERS = np.array([c >= 0x80 or chr(c).isalpha() for c in range(256)])
#: Lengths of the n-grams, tried in this order.
SIZES = (5, 4, 3, 2, 1)
UNDETERMINED = "und"
#: Added to each count, so that what a language lacks is unlikely and not impossible.
SMOOTHING = 0.5
#: Languages in a model, the most frequent ones.
MAX_LANGUAGES = 1000


@dataclass
class Positions:
    """Character positions of some words of a block: byte of each character, its place and its word's first and last place."""

    block: TextBlock
    chars: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    word: np.ndarray

    def grams(self, size: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the positions ``among`` at which an n-gram of that size starts, and its hash."""
        among = among[self.at[among] + size <= self.last[among]]
        at = self.at[among]
        hashes = self.block.hash_spans(self.chars[at], self.chars[at + size])
        edge = (at == self.first[among]) + 2 * (at + size == self.last[among])
        return among, mix(hashes + edge.astype(np.uint64))


def positions(block: TextBlock, words: np.ndarray) -> Positions:
    """All character positions of the chosen words."""
    chars = np.append(np.flatnonzero(block.data & 0xC0 != 0x80), len(block.data))
    first, last = np.searchsorted(chars, block.start[words]), np.searchsorted(chars, block.end[words])
    n = last - first
    at = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
    return Positions(block, chars, at, np.repeat(first, n), np.repeat(last, n), np.repeat(np.arange(len(words)), n))


def _sums(keys: np.ndarray, lang: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first of each different ``(key, lang)``, and its sum of ``n``."""
    order = np.lexsort((lang, keys))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(lang[order]) != 0)
    starts = np.flatnonzero(new)
    return order[starts], np.add.reduceat(n[order], starts) if len(starts) else n[:0]


def _word_counts(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """How often each word occurs in each language: ``(word, lang, n)``, ``lang`` being an index."""
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([number[v] for v in batch["lang"].to_pylist()], dtype=np.int32)
            for block in text_blocks(batch["text"], LETTERS):
                of_word = lang[block.rows][block.text_of_word]
                at, n = _sums(block.word, of_word, np.ones(len(block.word), dtype=np.int64))
                raw = block.data.tobytes()
                words = pa.array([raw[a:b] for a, b in zip(block.start[at].tolist(), block.end[at].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([words, pa.array(of_word[at]), pa.array(n)], names=["word", "lang", "n"])

    return labelled.mapInArrow(count, "word binary, lang int, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))


def _gram_counts(words: DataFrame) -> DataFrame:
    """The words (size 0) and n-grams by their hashes: ``(size, key, lang, n)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, n = (batch[c].to_numpy(zero_copy_only=False) for c in ("lang", "n"))
            for block in text_blocks(batch["word"].cast(pa.large_binary()).cast(pa.large_string()), LETTERS):
                row = np.arange(len(lang))[block.rows][block.text_of_word]
                found = positions(block, np.arange(len(block.word)))
                for size in (0, *SIZES):
                    among, keys = found.grams(size, np.arange(len(found.at))) if size else (None, block.word)
                    of = row[found.word[among]] if size else row
                    at, total = _sums(keys, lang[of], n[of])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), size, dtype=np.int32)), pa.array(keys[at].view(np.int64)), pa.array(lang[of][at]),
                         pa.array(total)], names=["size", "key", "lang", "n"])

    return words.mapInArrow(count, "size int, key long, lang int, n long").groupBy("size", "key", "lang").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """Evidence of words or of n-grams of one size: for each known ``key`` the languages that have it and how much more
    likely it is there than something the language lacks, whose logarithmic frequency is ``lacking``."""

    keys: np.ndarray
    first: np.ndarray
    lang: np.ndarray
    gain: np.ndarray
    lacking: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, -1 if unknown."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def add(self, scores: np.ndarray, row: np.ndarray, at: np.ndarray, weight: np.ndarray) -> None:
        """Add the evidence of the known keys ``at`` to the rows of ``scores``."""
        n = self.first[at + 1] - self.first[at]
        entry = np.arange(n.sum()) + np.repeat(self.first[at] - (np.cumsum(n) - n), n)
        cell = np.repeat(row, n) * scores.shape[1] + self.lang[entry]
        scores += np.bincount(cell, self.gain[entry] * np.repeat(weight, n), scores.size).reshape(scores.shape)
        scores += np.bincount(row, weight, len(scores))[:, None] * self.lacking


@dataclass
class LanguageModel:
    """Languages, the logarithm of each one's share of the labelled texts, and the levels: words first, then n-grams."""

    languages: list[str]
    share: np.ndarray
    levels: list[Level]

    def scores(self, block: TextBlock) -> np.ndarray:
        """Logarithmic likelihood of each language for each text of a block."""
        scores = np.tile(self.share, (len(block.counts), 1))
        text, words = block.text_of_word, self.levels[0].find(block.word)
        known = words >= 0
        self.levels[0].add(scores, text[known], words[known], np.ones(known.sum()))
        unknown = np.flatnonzero(~known)
        found = positions(block, unknown)
        weight = 1 / np.maximum(1, np.bincount(found.word, minlength=len(unknown)))[found.word]
        left = np.arange(len(found.at))
        for size, level in zip(SIZES, self.levels[1:]):
            among, keys = found.grams(size, left)
            at = level.find(keys)
            hit = among[at >= 0]
            level.add(scores, text[unknown[found.word[hit]]], at[at >= 0], weight[hit])
            left = np.setdiff1d(left, hit, assume_unique=True)
        return scores


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of the highest counts of each size, at most ``most`` of a size; equal counts stay or go together."""
    step = F.floor(F.log2("n") * 16)  # a few hundred steps whatever the counts
    steps: dict[int, list[tuple[int, int]]] = {}
    for r in counts.groupBy("size", step.alias("step")).count().collect():
        steps.setdefault(r["size"], []).append((r["step"], r["count"]))
    chosen = F.lit(False)
    for size, found in steps.items():
        least, total = None, 0
        for at, n in sorted(found, reverse=True):
            total += n
            if total > most:
                break
            least = at
        if least is not None:
            chosen = chosen | ((F.col("size") == size) & (step >= least))
    return counts.where(chosen)


def fit_languages(labelled: DataFrame, known: int = 200_000) -> LanguageModel:
    """Learn from ``(text, lang)``; rows with a null text or language teach nothing.

    All texts are counted. ``known`` bounds the model: the most frequent pairs of word and
    language, and as many of each n-gram size.
    """
    labelled = labelled.select(F.lower("text").alias("text"), "lang").dropna()
    shares = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    languages = [r["lang"] for r in shares]
    words = written(_word_counts(labelled.where(F.col("lang").isin(languages)), languages), "language-words")
    counts = written(_gram_counts(words), "language-grams")
    totals = np.zeros((1 + max(SIZES), len(languages)))
    for r in counts.groupBy("size", "lang").agg(F.sum("n").alias("n")).collect():
        totals[r["size"], r["lang"]] = r["n"]
    rows = _most_frequent(counts, known).toArrow()
    size, key, lang, n = (rows[c].to_numpy() for c in ("size", "key", "lang", "n"))
    levels = []
    for s in (0, *SIZES):
        mine = np.flatnonzero(size == s)
        mine = mine[np.lexsort((lang[mine], key[mine].view(np.uint64)))]
        keys, first = np.unique(key[mine].view(np.uint64), return_index=True)
        levels.append(Level(keys, np.append(first, len(mine)), lang[mine], np.log1p(n[mine] / SMOOTHING).astype(np.float32),
                            np.log(SMOOTHING) - np.log(totals[s] + SMOOTHING * (len(keys) + 1))))
    documents = np.array([r["count"] for r in shares], dtype=float)
    return LanguageModel(languages, np.log(documents / documents.sum()) if len(shares) else documents, levels)


def language(text: str, model: LanguageModel, spark: SparkSession) -> Column:
    """``struct<lang, score>`` of each text: the likeliest language and its probability.

    A null text, one without a letter, and every text when nothing was learned, get
    ``und`` and 0. Equally likely languages go to the one with more labelled texts.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))  # with its classes, which executors need not have

    @arrow_function("struct<lang:string,score:double>")
    def of(texts: pa.Array) -> pa.Array:
        model = pickle.loads(sent.value)
        names, best, score = np.array(model.languages, dtype=object), [], []
        for block in text_blocks(texts, LETTERS):
            scores = model.scores(block)
            best.append(scores.argmax(1))
            score.append(1 / np.exp(scores - scores.max(1)[:, None]).sum(1))
        best, score = (np.concatenate(v) if v else np.zeros(0, dtype=int) for v in (best, score))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), of(F.lower(text))).otherwise(nothing)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths of them that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.where(~held_out()).select("text", "lang"))
    return documents.select("doc_id", held_out().alias("held_out"), language("text", model, spark).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
