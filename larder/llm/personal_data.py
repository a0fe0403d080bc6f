"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Each kind of data has a pattern. A match becomes a span only if its digits pass
the kind's own test (the Luhn sum of a card number, the remainder by 97 of an
IBAN, the range of an address part). Words near the span then raise or lower
its score. Everything is a Spark expression over one row at a time: no row
moves, and a text without matches costs one search per kind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import read_documents

#: Characters on each side of a match in which context words count.
CONTEXT = 40
#: Spans below this score are not reported.
MIN_SCORE = 0.5
#: Values added up one by one in a running sum before the next block starts.
BLOCK = 256


def _luhn(found: Column) -> Column:
    """True if the digits pass the Luhn test: every second one from the right counts double."""
    digits = F.split(F.reverse(F.regexp_replace(found, "[^0-9]", "")), "")
    doubled = F.array(*[F.lit(sum(divmod(2 * d, 10))) for d in range(10)])
    values = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int")))
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _remainder_97(found: Column) -> Column:
    """True if an IBAN, its first four characters moved to the end, leaves 1 when divided by 97."""
    plain = F.regexp_replace(found, " ", "")
    signs = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def add(rest: Column, sign: Column) -> Column:
        letter = sign >= "A"  # A counts as 10, B as 11 and so on
        value = F.when(letter, F.ascii(sign) - 55).otherwise(F.ascii(sign) - 48)
        return (rest * F.when(letter, 100).otherwise(10) + value) % 97

    return F.aggregate(signs, F.lit(0), add) == 1


def _digits_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(F.regexp_replace(found, "[^0-9]", "")).between(least, most)


def _address_parts(found: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return found.rlike(rf"^{part}(?:\.{part}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` never gives back what it has taken where that cannot change the
    match, so long runs of digits or letters take linear time. ``sign`` is a
    character that every match holds; texts without it are not searched.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    words: str
    sign: str | None = None


_MAILBOX = "[A-Za-z0-9._%+-]"
#: The order of this list is the order of spans that start at the same place.
KINDS = (
    Kind("email", rf"(?:(?<!{_MAILBOX})|\G){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), 0.8, "mail|contact|write to|reply", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, 0.6,
         "address|server|host|login|logged", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+",
         lambda found: _digits_between(12, 19)(found) & _luhn(found), 0.7, "card|credit|visa|payment|pay "),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digits_between(9, 15), 0.7, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [0-9]{1,3})?+)(?![A-Za-z0-9])",
         _remainder_97, 0.7, "iban|bank|account|transfer"),
    # Nine digits in this form are often something else: they count only near one of the words.
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda found: F.lit(True), 0.3, "ssn|social security", "-"),
)
#: Words that make a number less likely to be personal.
OTHER_NUMBERS = "version|release|order no|invoice|isbn|example"


def running_sums(values: Column) -> Column:
    """The running sums of an array of integers, block by block, so that long arrays stay fast."""
    none = F.array().cast("array<bigint>")

    def last(sums: Column) -> Column:
        return F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0).cast("bigint"))

    def within(block: Column) -> Column:
        return F.aggregate(block, none, lambda sums, v: F.concat(sums, F.array(last(sums) + v)))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(values, b * BLOCK + 1, BLOCK),
    )
    joined = F.aggregate(
        blocks, none, lambda sums, block: F.concat(sums, F.transform(within(block), lambda v: v + last(sums)))
    )
    return F.when(F.size(values) > 0, joined).otherwise(none)


def _spans(rank: int, kind: Kind, found: Column, gaps: Column) -> Column:
    """Confirmed spans of one kind, from its matches and the texts between them."""
    steps = F.transform(
        found, lambda m, i: (F.length(F.get(gaps, i)) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0)).cast("bigint")
    )

    def span(start: Column, i: Column) -> Column:
        match = F.get(found, i)
        near = F.lower(F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(CONTEXT))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.words), 0.2).when(near.rlike(OTHER_NUMBERS), -0.1).otherwise(0.0)
        return F.when(kind.confirmed(match), F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
            F.lit(kind.name).alias("kind"), F.round(score, 2).alias("score"),
        ))

    return F.filter(F.transform(running_sums(steps), span), lambda s: s.isNotNull())


def find_personal_data(
    documents: DataFrame, min_score: float = MIN_SCORE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start, end, score).

    Places count characters (code points) from 0; ``end`` is the first one after
    the span. Spans are ordered by start, then in the order of ``KINDS``; spans
    of different kinds may overlap. A null or empty text has no spans, repeated
    rows are each answered, and other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    none = F.array().cast("array<string>")
    matched = texts.select("doc_id", "text", *[
        (F.when(F.contains(text, F.lit(k.sign)), F.regexp_extract_all(text, F.lit(k.pattern), 0)).otherwise(none)
         if k.sign else F.regexp_extract_all(text, F.lit(k.pattern), 0)).alias(k.name)
        for k in KINDS
    ])
    cut = matched.select("doc_id", *[k.name for k in KINDS], *[
        F.when(F.size(k.name) > 0, F.split(text, k.pattern, -1)).alias(f"{k.name}_gaps") for k in KINDS
    ])
    spans = F.concat(*[
        F.when(F.size(k.name) > 0, _spans(rank, k, F.col(k.name), F.col(f"{k.name}_gaps"))).otherwise(F.array())
        for rank, k in enumerate(KINDS)
    ])
    return cut.select("doc_id", F.array_sort(F.filter(spans, lambda s: s["score"] >= min_score)).alias("spans")).select(
        "doc_id",
        F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score"))).alias("spans"),
    )


def span_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    main = ("email", "ip", "card", "phone")
    found = find_personal_data(read_documents(spark, tables_dir))
    return found.select(
        "doc_id",
        *[F.size(of_kinds("spans", (k,))).cast("long").alias(f"n_{k}") for k in main],
        F.sha2(span_text(of_kinds("spans", main)).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
