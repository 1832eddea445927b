r"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the rest.

Four kinds count wherever their pattern and check hold: e-mail addresses, IP addresses with parts
up to 255, payment cards that pass Luhn's check, and international phone numbers of 10 to 15
digits. Two more are found by their surroundings: bank accounts (IBAN) must pass the mod-97 check,
and phone numbers without a country code start from a low score that words such as "call" or "tel"
nearby raise and words such as "order" or "invoice" lower; those that reach ``MIN_SCORE`` count.

Matches of a kind are leftmost and don't overlap; one that fails its check is dropped, not cut or
retried. Positions count code points from 0, ends exclusive. A NULL or empty text has no spans.

All steps are Spark SQL expressions. Splitting a text at a pattern gives what lies between the
matches, and the lengths of both give every match's place. The patterns never step back over what
they have taken, so their time stays in proportion to the text, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.texts import read_table

LOCAL_PART = "[A-Za-z0-9._%+-]"
# \G: a match may follow right after the last one; otherwise only the start of a run can begin one.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# A cheap test that every text with a match passes.
HINTS = {"email": "@", "phone": "+"}
SPANS = "array<struct<start:int,end:int,match:string>>"
BLOCK_MATCHES = 128
CONTEXT_LETTERS = 40
BASE_SCORE, MIN_SCORE = 0.4, 0.6
SUPPORTING = r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|whatsapp|sms)\b"
OPPOSING = r"(?i)\b(?:order|invoice|item|sku|serial|part|model|isbn|version)\b"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _length(piece: Column) -> Column:
    return F.length(piece["gap"]) + F.length(piece["match"])


def _spans(pieces: Column, offset: Column) -> Column:
    """The places of matches that follow each other from ``offset`` on."""
    start = F.struct(offset.alias("at"), F.array().cast(SPANS).alias("spans"))

    def placed(state: Column, x: Column) -> Column:
        last = state["at"] + _length(x)
        span = F.struct((last - F.length(x["match"])).alias("start"), last.alias("end"), x["match"].alias("match"))
        return F.struct(last.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pieces, start, placed, lambda state: state["spans"])


def _in_blocks(pieces: Column) -> Column:
    """The places of all matches. Adding to a list copies it, so each block of matches gets its own."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK_MATCHES).cast("int"))
    blocks = F.transform(numbers, lambda k: F.slice(pieces, k * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES)))

    def with_offsets(blocks: Column) -> Column:
        sums = F.aggregate(
            blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.aggregate(block, F.element_at(ends, -1), lambda at, x: at + _length(x))))
        )
        return F.zip_with(blocks, F.slice(sums, 1, F.size(blocks)), _spans)

    return F.flatten(_bound(blocks, with_offsets))


def proposals(text: Column, kind: str) -> Column:
    """Every match of a kind's pattern with its place and the text around it."""
    pattern = F.lit(PATTERNS[kind])
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    pieces = _bound(found, lambda found: F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(m.alias("match"), b.alias("gap"))))
    spans = _bound(pieces, lambda pieces: F.when(F.size(pieces) > 0, _in_blocks(pieces)).otherwise(F.array().cast(SPANS)))
    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else F.rlike(text, pattern)
    return F.when(hint, spans).otherwise(F.array().cast(SPANS))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_mod97(match: Column) -> Column:
    """The check of an IBAN: its first four signs moved to the end, letters as 10 to 35, mod 97 is 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def step(rest: Column, sign: Column) -> Column:
        value = F.when(F.rlike(sign, F.lit("[0-9]")), F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
        return F.when(sign == "", rest).otherwise((rest * F.when(value > 9, 100).otherwise(10) + value) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(signs, F.lit(0), step) == 1)


def context_score(text: Column, span: Column) -> Column:
    """How likely a span is personal, from the words near it."""
    near = F.concat(
        F.substr(text, F.greatest(span["start"] - CONTEXT_LETTERS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_LETTERS))),
        F.lit(" | "),
        F.substr(text, span["end"] + 1, F.lit(CONTEXT_LETTERS)),
    )
    helps, harms = (F.rlike(near, F.lit(words)).cast("double") for words in (SUPPORTING, OPPOSING))
    return BASE_SCORE + 0.4 * helps - 0.3 * harms


def confirmed(text: Column, span: Column, kind: str) -> Column:
    match = span["match"]
    if kind == "ip":
        return F.rlike(match, F.lit(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?){3}$"))
    if kind == "card":
        return F.length(digits(match)).between(14, 19) & F.call_function("luhn_check", digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(10, 15)
    if kind == "iban":
        return passes_mod97(match)
    if kind == "local_phone":
        return context_score(text, span) >= MIN_SCORE
    return F.lit(True)


def _check(text: Column, kind: str):
    return lambda span: confirmed(text, span, kind)


def _listed(kind: str, rank: int):
    return lambda s: F.struct(s["start"], F.lit(rank), F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("span"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The rows with an array of spans for each kind, in columns ``found_<kind>``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    proposed = documents.withColumns({f"found_{kind}": proposals(text, kind) for kind in PATTERNS})
    return proposed.withColumns({
        f"found_{kind}": F.filter(f"found_{kind}", _check(text, kind)) for kind in PATTERNS
    })


def span_list(kinds: tuple[str, ...]) -> Column:
    """All spans of these kinds as ``kind:start:end``, by start, then by kind as listed."""
    listed = [F.transform(f"found_{kind}", _listed(kind, rank)) for rank, kind in enumerate(kinds)]
    return F.array_join(F.transform(F.array_sort(reduce(F.concat, listed)), lambda s: s["span"]), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: how much of each kind, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(f"found_{kind}").cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(BASE_KINDS), 256).alias("base_sha256"), span_list(tuple(PATTERNS)).alias("spans"))
