"""Quality rules whose cut-offs carry a guarantee on falsely rejected documents.

Every rule rejects documents whose measure lies above a cut-off. Documents that
people labelled good show how often a cut-off would be wrong. In each stratum (a
language) all rules move together: they share one sequence of cut-offs, and the
strictest is taken for which an exact binomial test shows that less than the
permitted share of good documents lies above it on any rule's measure. The sequence
is tested from the mildest cut-off on until one fails, which costs no more than one
test; the error rate is divided by the number of strata (Bonferroni). So with
probability ``1 - error`` no stratum loses more than ``max_rejected`` of its good
documents to the rules, and about 220 labels without a bad case prove it.
A stratum with too few labels to prove anything gets no cut-offs and keeps
whatever passes the fixed limits.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import arrow_function, read_table, stored
from bookingpulse.llm.words import ngrams, repeated, text_blocks

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_bars"]
SYMBOLS = b"#*$%&|<>"

#: What each rule measures, as a share between 0 and 1 of the document's words or characters.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_case": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "bars": ("n_bars", "n_words"),
}
#: Candidate cut-offs are the multiples of 1 / STEPS; they are fixed before any label is seen.
STEPS = 50


def _is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table[data]


@arrow_function("struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">")
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts over each whole text; a null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words inside three-word windows that occur twice or more.
    """
    parts: list[np.ndarray] = []
    for block in text_blocks(texts):
        data, n = block.data, len(block.offsets) - 1
        depth = np.zeros(len(data) + 1, dtype=np.int8)
        depth[block.start] += 1
        depth[block.end] -= 1
        in_word = np.cumsum(depth[:-1]) > 0
        window, at = ngrams(block, 3, whole_short=False)
        twice, _ = repeated(block.text_of_word[at], window)
        covered = np.zeros(len(block.word) + 3, dtype=bool)
        for j in range(3):
            covered[at[twice] + j] = True
        parts.append(np.stack([
            block.counts,
            block.per_text(in_word & ((data & 0xC0) != 0x80)),
            block.per_text(_is_one_of(data, SYMBOLS)),
            _repeated_lines(block),
            np.bincount(block.text_of_word, weights=covered[: len(block.word)], minlength=n).astype(np.int64),
            block.per_text((data >= 65) & (data <= 90)),
            block.per_text((data >= 48) & (data <= 57)),
            block.per_text(data == ord("|")),
        ]))
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), dtype=np.int64)
    return pa.StructArray.from_arrays([pa.array(row, pa.int64()) for row in table], names=COUNTS)


def _repeated_lines(block) -> np.ndarray:
    """For each text, the lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.union1d(block.offsets[:-1], breaks + 1)
    end = np.append(start[1:], len(block.data))
    end = np.where(np.isin(end - 1, breaks, assume_unique=True), end - 1, end)
    words = np.searchsorted(block.start, end) - np.searchsorted(block.start, start)
    start, end = start[words > 0], end[words > 0]
    text = np.searchsorted(block.offsets, start, "right") - 1
    _, later = repeated(text, block.hash_spans(start, end))
    return np.bincount(text[later], minlength=len(block.offsets) - 1)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed down from k until the terms vanish."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total, mode = term, (n + 1) * p
    while k > 0 and (k > mode or term > total * 1e-17):
        term *= k * (1 - p) / ((n - k + 1) * p)
        total, k = total + term, k - 1
    return min(1.0, total)


def share(rule: str) -> Column:
    """A rule's measure, 0 for a document without words."""
    over, under = RULES[rule]
    return F.coalesce(F.try_divide(F.col(over), F.col(under)), F.lit(0.0))


def base_failed() -> Column:
    """The fixed limits: fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def certified_cuts(good: DataFrame, stratum: str, max_rejected: float = 0.02, error: float = 0.05) -> dict[str, dict]:
    """The strictest proven cut-off of the rules in each stratum.

    ``good`` holds the counts of the documents labelled good. Spark counts them
    by stratum and the step of their highest measure; the driver sees that table
    only, whose size is the number of strata times steps. Returns stratum -> rule -> cut-off.
    """
    step = F.least(F.lit(STEPS), F.ceil(F.greatest(*[share(r) for r in RULES]) * STEPS)).alias("step")
    found: dict[str, dict[int, int]] = {}
    for row in good.select(F.col(stratum).alias("stratum"), step).groupBy("stratum", "step").count().collect():
        found.setdefault(row["stratum"], {})[row["step"]] = row["count"]
    cuts: dict[str, dict] = {s: {} for s in found}
    for s, steps in found.items():
        n, above = sum(steps.values()), 0
        for step in range(STEPS - 1, -1, -1):
            above += steps.get(step + 1, 0)
            if binomial_tail(above, n, max_rejected) > error / len(found):
                break
            cuts[s] = dict.fromkeys(RULES, step / STEPS)
    return cuts


def judge(counted: DataFrame, stratum: str, cuts: dict[str, dict]) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names) and ``kept``."""
    schema = "map<string,map<string,double>>"
    known = F.from_json(F.lit(json.dumps({s: c for s, c in cuts.items() if s is not None})), F.lit(schema))
    unknown = F.from_json(F.lit(json.dumps({"": cuts.get(None, {})})), F.lit(schema))
    own = F.when(F.col(stratum).isNull(), unknown[F.lit("")]).otherwise(known[F.col(stratum)])
    failed = F.array_compact(F.array(*[F.when(share(r) > own[F.lit(r)], F.lit(r)) for r in RULES]))
    return (counted.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with cut-offs certified on the labelled ones by language.

    A null text has no words and fails; a null language is a stratum of its own;
    repeated documents are judged one by one. Labels of unknown documents count nowhere.
    """
    documents = read_table(spark, data_dir, "documents")
    counted = stored(documents.select("doc_id", "lang", text_counts("text").alias("_")).select("doc_id", "lang", "_.*"))
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    cuts = certified_cuts(counted.where(~base_failed()).join(good, "doc_id", "left_semi"), "lang")
    return judge(counted, "lang", cuts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")
