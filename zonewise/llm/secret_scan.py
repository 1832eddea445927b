r"""Secrets in texts: three patterns, and values near credential words that are hard to guess.

``assign`` finds values given to a password, secret, token or API key, ``access`` finds cloud access
keys and ``hex`` long hexadecimal strings. They count wherever their pattern and length hold.

``credential`` finds what the patterns miss: values that follow words such as "password" or "pin".
Prose follows such words too, so each value's cost to a guesser decides. A guesser who knows how
people choose passwords puts them together from common words, dates, repeats, walks over the
keyboard and, failing these, single signs. The cheapest such segmentation gives the number of
guesses; values that take ``MIN_GUESSES`` (a power of ten) or more count. The common words are
counted over all documents.

Matches of a kind are leftmost and don't overlap; one that is too short is dropped, not retried.
Positions count code points from 0, ends exclusive. A NULL or empty text has no secrets. Each row is
judged on its own, so repeated rows and ids all stay.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.texts import EDGES, read_table

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")

CREDENTIAL = re.compile(
    r"""(?<![A-Za-z0-9])(?:pass(?:word|wd|phrase|code)|pwd|pin|secret|token|credentials?|bearer|(?:api|access|private|auth)[\x20_-]?key)
    (?![A-Za-z0-9])["'`]?\x20{0,3}(?:[:=]>?|->|(?:is|was)(?=\x20))?\x20{0,3}["'`]?(?P<value>[^\s"'`<>]+)""",
    re.I | re.A | re.X,
)
# Lower-case parts, one of which every text with a credential word or an assignment holds.
HINTS = ("passw", "passphrase", "passcode", "pwd", "pin", "secret", "token", "credential", "bearer", "key")
LETTER, DIGIT, INNER_CAPITAL = re.compile("[A-Za-z]"), re.compile("[0-9]"), re.compile("[a-z][A-Z]")
MIN_VALUE = 6
MIN_GUESSES = 8.0

# A word is common if it makes up this share of all words, so there are at most 1 / MIN_SHARE.
MIN_SHARE = 1e-5
MIN_COUNT = 5
WORD_LENGTHS = range(3, 25)

# Rows and columns of the keyboard, and the alphabet.
KEY_LINES = "1234567890 qwertyuiop asdfghjkl zxcvbnm 1qaz 2wsx 3edc 4rfv 5tgb 6yhn 7ujm abcdefghijklmnopqrstuvwxyz".split()
NEXT_KEYS = {pair for line in KEY_LINES for a, b in zip(line, line[1:]) for pair in (a + b, b + a)}
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12][0-9]|3[01]))?|(?:0[1-9]|[12][0-9]|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?[0-9]{2}", re.A)
# Guesses as powers of ten: each new piece, a date, the first key of a walk, a further key, a repetition.
PIECE, DATED, WALK_START, WALK_STEP, REPEATED = 0.7, 4.6, 1.6, 0.4, 1.0
LONGEST_REPEAT = 8


def sign_cost(sign: str) -> float:
    """Guesses for a single sign, as a power of ten: all signs of its kind are equally likely."""
    if sign.isdigit():
        return 1.0
    return math.log10(26) if sign.isalpha() else math.log10(33)


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """The number of guesses that find ``value``, as a power of ten.

    ``ranks`` numbers the common words from 1, most frequent first. Takes time in proportion to
    the length: for every position, the cheapest way to reach it is known before it is used.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    best = [0.0] + [math.inf] * len(value)
    brute = walk = math.inf
    repeats = [math.inf] * (LONGEST_REPEAT + 1)
    for i, sign in enumerate(lower):
        start = best[i] + PIECE
        brute = min(brute, start) + sign_cost(sign)
        walk = min(start + WALK_START, walk + WALK_STEP if lower[i - 1 : i + 1] in NEXT_KEYS else math.inf)
        for unit in range(1, min(i, LONGEST_REPEAT) + 1):
            again = start + REPEATED + math.log10(unit)
            repeats[unit] = min(repeats[unit], again) if sign == lower[i - unit] else math.inf
        best[i + 1] = min(best[i + 1], brute, walk, *repeats)
        for size in WORD_LENGTHS:
            if i + size > len(value):
                break
            rank = ranks.get(lower[i : i + size])
            if rank:
                capitals = 0.0 if value[i : i + size] == lower[i : i + size] else 0.5
                best[i + size] = min(best[i + size], start + math.log10(rank) + capitals)
        if sign.isdigit() and (date := DATE.match(lower, i)):
            best[date.end()] = min(best[date.end()], start + DATED)
    return best[-1]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = Counter()
        for text in batch.column(0).to_pylist():
            tokens.update((text or "").lower().split())
        words = Counter()
        for token, count in tokens.items():
            word = token.strip(EDGES)
            words[word if word.isalpha() and len(word) in WORD_LENGTHS else ""] += count
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])


def common_words(documents: DataFrame, min_share: float = MIN_SHARE) -> dict[str, int]:
    """The words that make up ``min_share`` or more of all documents' words, numbered by frequency.

    There can't be more than ``1 / min_share`` of them, however large the corpus is.
    """
    counts = documents.select(F.col("text").cast("string")).mapInArrow(_word_counts, "word string, n bigint")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = counts.where((F.col("n") >= max(MIN_COUNT, min_share * total)) & (F.col("word") != "")).orderBy(F.desc("n"), "word")
    ranks = {row["word"]: rank for rank, row in enumerate(often.collect(), 1)}
    counts.unpersist()
    return ranks


def base_secrets(text: str, hinted: bool) -> list[tuple[int, int, int]]:
    """``(start, rank of the kind, end)`` of the secrets that a pattern alone decides."""
    found = []
    if hinted:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def is_mixed(value: str) -> bool:
    """Whether digits or capitals stand among the letters; letters alone are a word of the text."""
    return bool(LETTER.search(value) and DIGIT.search(value) or INNER_CAPITAL.search(value))


def credentials(text: str, taken: list[tuple[int, int, int]], cost) -> list[tuple[int, int, int]]:
    """Values after credential words that are hard to guess and touch none of the ``taken`` spans."""
    found, taken, at, reach = [], sorted(taken), 0, 0
    for match in CREDENTIAL.finditer(text):
        value = match["value"].rstrip(".,;:!?)]}*#$%&|")
        start = match.start("value")
        end = start + len(value)
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][2])
            at += 1
        if len(value) >= MIN_VALUE and is_mixed(value) and reach <= start and cost(value) >= MIN_GUESSES:
            found.append((start, 3, end))
    return found


def _scanner(words):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = words.value
        for batch in batches:
            spans = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                lower = text.lower()
                hinted = any(hint in lower for hint in HINTS)
                found = base_secrets(text, hinted)
                if hinted:
                    found += credentials(text, found, lambda value: guess_cost(value, ranks))
                spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    return scan


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, secrets``: every row's secrets with kind and place, by start, then by kind as in ``KINDS``."""
    words = documents.sparkSession.sparkContext.broadcast(common_words(documents))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scanner(words), "doc_id bigint, secrets array<struct<kind:string,start:int,end:int>>")


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many of each kind, and where."""
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_of_kind(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
