"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges than training
does. So each document is encoded once; the tokens' byte spans are then joined to
the sections' spans. A token that crosses a boundary counts for the section that
holds its first byte, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import arrow_function, read_table

if TYPE_CHECKING:
    import tiktoken

#: How the vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of white space of this length skip the pattern, whose search would outgrow its stack on very long ones.
LONG_SPACE = 10_000


def token_ids(text: str, encoding: tiktoken.Encoding, piece: tiktoken.Encoding, long_space: int = LONG_SPACE) -> list[int]:
    """The tokens of a text that may hold very long runs of white space.

    The pattern takes such a run as one piece, less its last character if text follows,
    which goes with that text. So the text is cut there, and ``piece``, which splits
    nothing, encodes the run: the tokens are those of the whole text.
    """
    found, at = [], 0
    for run in re.finditer(r"[^\S\x1c-\x1f]{%d,}" % long_space, text):
        end = run.end() - (run.end() < len(text))
        found += encoding.encode_ordinary(text[at: run.start()]) + piece.encode_ordinary(text[run.start(): end])
        at = end
    return found + encoding.encode_ordinary(text[at:])


def encodings(ranks: dict[bytes, int]) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The vocabulary with its pattern, and for one piece at a time."""
    import tiktoken

    return (tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}),
            tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}))


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-level vocabulary: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def section_tokens(text: str, sections: str, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """Tokens of each section, as an array in the order of ``sections``.

    ``sections`` is a column of ascending byte offsets where sections start, the
    first of them 0; each ends where the next begins. A null text has no tokens.
    """
    sent = spark.sparkContext.broadcast(ranks)

    @arrow_function("array<long>")
    def of(texts: pa.Array, starts: pa.Array) -> pa.Array:
        encoding, piece = encodings(sent.value)
        length = np.zeros(max(sent.value.values(), default=0) + 1, dtype=np.int64)
        for token, rank in sent.value.items():
            length[rank] = len(token)
        out = []
        for value, begin in zip(texts, starts):
            size = length[np.asarray(token_ids(value.as_py() or "", encoding, piece), dtype=np.int64)]
            at = np.cumsum(size) - size
            begin = begin.values.to_numpy() if begin.is_valid else np.zeros(1, dtype=np.int64)
            out.append(np.bincount(np.searchsorted(begin, at, "right") - 1, minlength=len(begin)))
        return pa.array(out, pa.list_(pa.int64()))

    return of(text, sections)


@arrow_function("array<long>")
def line_starts(texts: pa.Array) -> pa.Array:
    """Byte offsets at which the text's lines start."""
    out = []
    for value in pc.fill_null(texts.cast(pa.large_binary()), b""):
        out.append(np.append(0, np.flatnonzero(np.frombuffer(value.as_buffer(), dtype=np.uint8) == 10) + 1))
    return pa.array(out, pa.list_(pa.int64()))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines, a line break counting for the line it ends.

    ``vocabulary`` is the file of a byte-level vocabulary, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. The driver
    reads it; executors need no copy.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", line_starts("text").alias("starts"))
    counted: DataFrame = documents.select("doc_id", section_tokens("text", "starts", ranks, spark).alias("line_tokens"))
    total = F.aggregate("line_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.select("doc_id", total.alias("n_tokens"), F.size("line_tokens").cast("long").alias("n_lines"), "line_tokens")
