"""Personal data in texts: patterns propose, checks confirm, nearby words weigh in.

A pattern proposes spans; a check drops those that cannot be real (a card number
must pass Luhn's check, an account number the remainder by 97). Patterns with a
check or an unmistakable form count on their own. Others are only digits until a
word nearby says what they are: each kind has a score to start from, a word like
"passport" or "call" in the text just before the span raises it, and spans below
the threshold are dropped.

Everything is a column expression. A text is split at its matches, so the lengths
of the pieces give each match's place in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingpulse.llm.frames import read_table

THRESHOLD = 0.5
#: How much of the text before a span may hold a telling word, and what the word adds.
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3


@dataclass(frozen=True)
class Kind:
    """``needs`` is a cheap pattern without which the text cannot hold the kind.

    Patterns start only where a run of their characters starts, or where the last
    match ended, and never give back what they took, so long runs cost linear time.
    """

    name: str
    pattern: str
    needs: str
    score: float = 1.0
    context: str = ""


_DIGITS = r"(?<![0-9])[0-9]++"
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", _DIGITS + r"\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", ""),
    Kind("local_phone", r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9.-])", "", 0.3,
         r"(?i)\b(?:phone|tel|call|mobile|fax|whatsapp|ring)\b"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.4,
         r"(?i)\b(?:ssn|social security|national id|tax id|passport)\b"),
]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _remainder_97(value: Column) -> Column:
    """The remainder by 97 of an account number: its first four characters go last and letters count from 10."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).when(
        c < "A", (r * 10 + c.cast("int")) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed value can be real."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _remainder_97(value) == 1
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """``array<struct<start, end, score>>`` of one kind, in code points, end exclusive."""
    pattern = F.lit(kind.pattern)
    pieces = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    proposed = F.zip_with(matches, F.slice(pieces, 1, F.size(matches)), lambda m, before: F.struct(
        F.length(before).alias("gap"), F.length(m).alias("size"), _confirmed(kind.name, m).alias("real"),
        (F.lit(kind.score) + (F.when(F.right(before, F.lit(CONTEXT_CHARACTERS)).rlike(kind.context), CONTEXT_BONUS)
                              .otherwise(0.0) if kind.context else F.lit(0.0))).alias("score")))
    start = F.expr("cast(struct(0, array()) as struct<at:int,spans:array<struct<start:int,end:int,score:double>>>)")
    # each span copies the list it is added to, so a text with many matches is worked through in stretches
    length = F.ceil(F.sqrt(F.size(matches))).cast("int")

    def place(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        end = begin + m["size"]
        span = F.struct(begin.alias("start"), end.alias("end"), m["score"].alias("score"))
        kept = F.when(m["real"] & (m["score"] >= THRESHOLD), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def stretches(matched: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(matched), length), lambda i: F.aggregate(F.slice(matched, i, length), start, place))

    def joined(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + part["at"])))
        return F.flatten(F.zip_with(parts, F.slice(ends, 1, F.size(parts)), lambda part, at: F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + at).alias("start"), (s["end"] + at).alias("end"), s["score"].alias("score")))))

    # one-element arrays name what is used more than once, so that it is worked out once
    found = F.transform(F.transform(F.array(proposed), stretches), joined)[0]
    return F.when(F.contains(text, F.lit(kind.needs)) & text.rlike(kind.pattern), found)


def personal_data(documents: DataFrame) -> DataFrame:
    """Add one column of spans for each kind; null where a text has none. A null text is empty."""
    return documents.withColumns({k.name: _spans(F.col("text"), k) for k in KINDS})


def _listed(kind: Kind) -> Column:
    none = F.expr("cast(array() as array<struct<start:int,end:int,score:double>>)")
    return F.transform(F.coalesce(kind.name, none), lambda s: F.concat_ws(":", F.lit(kind.name), s["start"], s["end"]))


def _joined(kinds: list[Kind]) -> Column:
    return F.array_join(F.concat(*map(_listed, kinds)), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All personal data of every document as ``kind:start:end`` lists, with counts of the four common kinds."""
    found = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    common = KINDS[:4]
    return found.select(
        "doc_id", *[F.greatest(F.size(k.name), F.lit(0)).cast("long").alias(f"n_{k.name}") for k in common],
        F.sha2(_joined(common), 256).alias("base_sha256"), _joined(KINDS).alias("spans"))
