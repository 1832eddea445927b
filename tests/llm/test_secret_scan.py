"""Secret scanning against a scan sign by sign and an exhaustive segmentation.

All credentials are made up for these tests.
"""

import hashlib
import random
import string

import pytest

from zonewise.llm import secret_scan

SCHEMA = "doc_id bigint, text string, secrets string, kind string, n_assign string"
WORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
VALUE = set(string.ascii_letters + string.digits + "+/_.=-")


def assigned_at(text, at):
    """The match that starts at ``at``, read sign by sign, as its end and the length of its value."""
    word = next((w for w in WORDS if text[at : at + len(w)].translate(LOWER) == w), None)
    if word is None:
        return None
    at += len(word)
    at += text[at : at + 1] in ("'", '"')
    while text[at : at + 1] == " ":
        at += 1
    if text[at : at + 1] not in (":", "="):
        return None
    at += 1
    while text[at : at + 1] == " ":
        at += 1
    at += text[at : at + 1] in ("'", '"')
    start = at
    while text[at : at + 1] and text[at] in VALUE:
        at += 1
    return (at, at - start) if at > start else None


LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}


def base_spans(text):
    found, at = [], 0
    while at < len(text):
        match = assigned_at(text, at)
        if match:
            if match[1] >= 12:
                found.append((at, 0, match[0]))
            at = match[0]
        else:
            at += 1
    for rank, start, signs, shortest in ((1, "AKIA", string.ascii_uppercase + string.digits, 18), (2, "", "0123456789abcdef", 16)):
        at = 0
        while at < len(text):
            end = at + len(start)
            if text[at:end] == start:
                while text[end : end + 1] and text[end] in signs:
                    end += 1
                if end > at + len(start):
                    if end - at >= shortest:
                        found.append((at, rank, end))
                    at = end
                    continue
            at += 1
    return sorted(found)


def made_up_text(seed):
    rng = random.Random(seed)
    parts = [*WORDS, "Password", "TOKEN", "ſecret", "toKen", "AKIA", "AKIAQ7RT", "X9PLM2WQ8Z", "deadbeef", "0123456789abcdef", "a", "F", "é", "'", '"', " ", " ", ":", "=", ": ", "\n", "Zq81+/_x", ".", "-"]
    return "".join(rng.choice(parts) for _ in range(rng.randrange(40)))


def test_patterns_match_a_scan_sign_by_sign():
    found = 0
    for seed in range(3_000):
        text = made_up_text(seed)
        assert sorted(secret_scan.base_secrets(text, True)) == base_spans(text), text
        found += len(base_spans(text))
    assert found > 600


def cheapest(value, ranks):
    """The least cost over every way to cut ``value`` into words and brute-force spans."""
    if not value:
        return 0.0
    costs = []
    for end in range(1, len(value) + 1):
        piece = value[:end]
        ways = [sum(map(secret_scan.sign_cost, piece))]
        if piece in ranks:
            ways.append(secret_scan.math.log10(ranks[piece]))
        costs.append(min(ways) + secret_scan.PIECE + cheapest(value[end:], ranks))
    return min(costs)


def test_guess_cost_is_the_least_over_all_segmentations():
    ranks = {"sun": 10, "sunset": 900, "set": 40, "river": 70, "ver": 3000}
    # No two neighbours on a keyboard line and no repeats, so only words and single signs count.
    for value in ("sunset", "sunriver", "xsunz", "rivsun", "vrivern", "x7sun4m"):
        assert secret_scan.guess_cost(value, ranks) == pytest.approx(cheapest(value, ranks)), value


def test_patterned_values_are_cheap_and_random_ones_are_not():
    ranks = {"summer": 50, "dragon": 80}
    for weak in ("qwertyuiop", "aaaaaaaaaaaa", "abcabcabcabc", "Summer2019", "dragon1234", "1990-12-31", "x" * 50_000):
        assert secret_scan.guess_cost(weak, ranks) < secret_scan.MIN_GUESSES, weak
    for strong in ("vX9$kq2!Lw", "T7#pz&0Rmb", "k3v9x0q7w2m5"):
        assert secret_scan.guess_cost(strong, ranks) > secret_scan.MIN_GUESSES, strong


def test_secrets_of_odd_and_ordinary_rows(spark):
    strong = "the pin is vX9$kq2!Lw, keep it"
    rows = [
        (1, None), (2, ""), (3, "é token = 'abcdefghijkl' end"), (3, "é token = 'abcdefghijkl' end"), (None, "AKIAQ7RTX9PLM2WQ8Z"),
        (4, strong), (5, "the password is required here and the token was accepted"), (6, "pin: qwertyuiop"), (7, "token " * 50_000), (8, "a" * 300_000),
    ]
    found = secret_scan.find_secrets(spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA))
    got = sorted((row.doc_id or 0, [(s.kind, s.start, s.end) for s in row.secrets]) for row in found.collect())
    start = strong.index("vX9")
    assert got == [
        (0, [("access", 0, 18)]), (1, []), (2, []), (3, [("assign", 2, 23)]), (3, [("assign", 2, 23)]),
        (4, [("credential", start, start + 10)]), (5, []), (6, []), (7, []), (8, [("hex", 0, 300_000)]),
    ]
    assert secret_scan.find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_cover_every_document(spark, sf0001):
    got = secret_scan.secret_spans(spark, sf0001).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for row in docs:
        want = base_spans(row.text or "")
        listed = ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in want)
        assert got.loc[row.doc_id, "base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert got.loc[row.doc_id, "n_hex"] == sum(kind == 2 for _, kind, _ in want)
