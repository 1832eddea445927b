"""Corpus operators against brute-force versions, on small rows built here.

All texts, addresses and numbers are made up for these tests.
"""

import hashlib
import io
import os
import re
import zlib
from collections import Counter
from functools import reduce
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import data_root
from zonewise.llm import (
    decontamination, html_wrappers, jaccard_join, line_dedup, personal_data, quality, source_mix, token_files, toxicity, vector_topk,
)
from zonewise.llm.components import components

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string, copies string"


def words(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def documents(spark, texts, sources=("a",)):
    rows = [(i, t, None, sources[i % len(sources)], None, "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = words(1, 200)
    return [None, "", " \n ", base, base, base.replace("w", "W", 3), base + " tail", words(2, 3), words(2, 3), "x" * 200_000, words(3, 30_000)]


def test_segments_equal_the_recursive_definition():
    def best(scores, low, high):
        found = [(scores[a:b].sum(), -a, -b) for a in range(low, high) for b in range(a + 1, high + 1)]
        if not found or max(found)[0] <= 0:
            return []
        total, a, b = max(found)
        return [*best(scores, low, -a), (-a, -b - 1, total), *best(scores, -b, high)]

    for seed in range(60):
        scores = np.random.default_rng(seed).integers(-5, 5, 14) + np.random.default_rng(seed + 99).random(14) / 100
        got = toxicity.maximal_segments(scores)
        want = best(scores, 0, len(scores))
        assert [x[:2] for x in got] == [x[:2] for x in want]


def test_toxic_words_are_learnt_and_clean_rows_stay(spark, odd_texts):
    toxic = [words(i, 60) + " grumble snarl " + words(i + 500, 60) for i in range(150)]
    clean = [words(i + 2000, 120) for i in range(300)]
    labelled = spark.createDataFrame([(t, 1) for t in toxic] + [(t, 0) for t in clean] + [(None, 0), ("", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    rows = documents(spark, [*odd_texts, words(9000, 50) + " snarl grumble " + words(9001, 50)])
    kept = {r.doc_id for r in toxicity.drop_toxic(rows, model).collect()}
    assert kept == set(range(len(odd_texts)))
    assert toxicity.fit_toxicity(labelled.where("toxic = 0")).words == {}
    assert toxicity.score_toxicity(rows.limit(0), model).count() == 0


def test_the_order_of_training_rows_does_not_matter(spark):
    toxic = [(words(i, 20) + " grumble snarl", 1) for i in range(300)]
    plain = [(words(i + 1000, 20), 0) for i in range(2100)]
    harsh = [(words(i + 5000, 60) + " snarl", 0) for i in range(200)]
    one, other = (toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int")) for rows in (toxic + plain + harsh, harsh + plain + toxic))
    assert one.words == pytest.approx(other.words)
    assert (one.decay, one.scale) == pytest.approx((other.decay, other.scale), rel=1e-9)


def test_labels_join_outside_the_held_out_fold(spark):
    rows = documents(spark, [f"text {i}" for i in range(2000)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(2000)] + [(1, 0), (2, None), (None, 1), (5000, 1)], "doc_id bigint, toxic int")
    got = {r.text: r.toxic for r in toxicity.labelled_documents(rows, labels, "toxic", 5, 0, 10_000).collect()}
    assert got == {f"text {i}": i % 2 for i in range(2000) if zlib.crc32(str(i).encode()) % 5}
    some = {r.text: r.toxic for r in toxicity.labelled_documents(rows, labels, "toxic", 5, 0, 400).collect()}
    assert 300 < len(some) < 500 and some.items() <= got.items()


def test_near_copies_equal_brute_force(spark, odd_texts):
    many = words(7, 80)
    variants = [many.replace(f" w{w[1:]} ", " changed ", 1) for w in many.split()[5:30]]
    texts = [*odd_texts, *variants, *variants[:4]]
    cache = jaccard_join.TokenCache(jaccard_join.word_hash)
    sets = [set(jaccard_join._shingle_set(t, cache).tolist()) for t in texts]
    links = {i: {j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(sets))}
    root = dict(zip(links, links))
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.near_copies(documents(spark, texts)).collect()}
    assert got == {i: (root[i], len(links[i])) for i in links}
    kept = sorted(r.doc_id for r in jaccard_join.drop_near_copies(documents(spark, texts)).collect())
    assert kept == sorted({root[i] for i in root})
    assert jaccard_join.near_copies(documents(spark, texts).limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51), (60, 60)], "a bigint, b bigint")
    assert {r.node: r.root for r in components(links).collect()} == {**dict.fromkeys(range(21), 0), 50: 50, 51: 50}


def test_edited_passages_are_found_and_others_not(spark, odd_texts):
    item = words(77, 40).split()
    edited = [*item[:10], "new", *item[11:25], *item[26:]]
    texts = [*odd_texts, f"{words(5, 300)} {' '.join(item)} {words(6, 20)}", " ".join(edited).upper(), " ".join(item[:12])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, words(78, 15))], "item_id bigint, text string")
    rows = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(rows, benchmark).collect()}
    n = len(odd_texts)
    assert found == {(n, 1): 0, (n + 1, 1): 2}
    assert {r.doc_id for r in decontamination.drop_leaks(rows, benchmark).collect()} == {*range(n), n + 2}
    assert decontamination.find_leaks(rows, benchmark.limit(0)).count() == 0


def test_passages_are_found_wherever_their_edits_are():
    item = np.arange(1, 21, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    other = np.random.default_rng(5).integers(1, 2**62, 400).astype(np.uint64)
    index = decontamination.BenchmarkIndex([(1, item), (2, other[:20])])
    # The second item follows at once, so its runs are next to the edited passage.
    changed = [*combinations(range(20), 1), *combinations(range(20), 2), *combinations(range(20), 4)]
    for places in changed:
        passage = item.copy()
        passage[list(places)] = other[100 : 100 + len(places)]
        found = {m[0]: m[3] for m in index.matches(np.concatenate([other[200:230], passage, other[:20]]))}
        assert set(found) == {1, 2} and found[1] == len(places) and found[2] == 0
        lost = np.delete(item, places)
        assert [m[3] for m in index.matches(np.concatenate([other[200:230], lost, other[300:]]))] == [len(places)]


def test_walks_find_what_an_exact_search_of_all_items_finds():
    random = np.random.default_rng(21)
    items = [(n, random.integers(1, 2**62, n).astype(np.uint64)) for n in (1, 2, 3, 7, 8, 13, 35, 60, 90, 150)]
    index = decontamination.BenchmarkIndex(items)
    found = wanted = 0
    for _ in range(40):
        text = [random.integers(1, 2**62, 20)]
        for n, item in items:
            # Change, drop or add about a fifth of the words.
            kinds = random.choice(4, n, p=[0.82, 0.08, 0.05, 0.05]) if n >= decontamination.MIN_WORDS else np.zeros(n)
            for word, kind in zip(item, kinds, strict=True):
                text.append([[word], [random.integers(1, 2**62)], [], [word, random.integers(1, 2**62)]][int(kind)])
        text = np.concatenate([np.array(x, np.uint64) for x in text])
        edits = {n: decontamination.closest_part(item.tolist(), text.tolist())[0] for n, item in items}
        want = {(n, k) for n, k in edits.items() if k <= decontamination.allowed_edits(n)}
        got = {(m[0], m[3]) for m in index.matches(text)}
        assert got <= want
        found, wanted = found + len(got), wanted + len(want)
    assert wanted > 250 and found >= 0.99 * wanted


def test_a_phrase_common_to_many_items_is_looked_up_in_parts(monkeypatch):
    random = np.random.default_rng(9)
    phrase = random.integers(1, 2**62, 6)
    items = [(i, np.concatenate([phrase, random.integers(1, 2**62, 12)]).astype(np.uint64)) for i in range(300)]
    text = np.concatenate([words for _, words in items[:80]])
    index = decontamination.BenchmarkIndex(items)
    whole = index.matches(text)
    assert [match[:4] for match in whole] == [(i, 18 * i, 18 * i + 17, 0) for i in range(80)]
    for size in (1, 700, 10_000):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", size)
        assert index.matches(text) == whole


def test_an_item_needs_no_more_runs_than_its_own_length_asks_for():
    # After the most edits, 14 words keep at least six runs and 15 words only four.
    shorter, longer, text = np.random.default_rng(6).integers(1, 2**62, (3, 15)).astype(np.uint64)
    index = decontamination.BenchmarkIndex([(1, shorter[:14]), (2, longer)])
    text[[0, 1, 3, 4, 6, 7, *range(9, 15)]] = longer[[0, 1, 3, 4, 6, 7, *range(9, 15)]]
    assert [(m[0], m[3]) for m in index.matches(text)] == [(2, 3)]


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Yes."), (3, "two words"), (4, "name the five largest lakes there")], "item_id bigint, text string")
    texts = ["so who wrote hamlet then", "who wrote the hamlet", "yes", "Two words", "now name the five largest lakes there", "name the six largest lakes there", None]
    rows = documents(spark, texts)
    found = {(r.doc_id, r.item_id, r.first_word, r.last_word, r.edits) for r in decontamination.find_leaks(rows, benchmark).collect()}
    assert found == {(0, 1, 1, 3, 0), (2, 2, 0, 0, 0), (3, 3, 0, 1, 0), (4, 4, 1, 6, 0)}
    assert decontamination.drop_leaks(rows, benchmark).count() == len(texts)
    assert {r.doc_id for r in decontamination.drop_leaks(rows, benchmark, min_words=3).collect()} == {1, 2, 3, 5, 6}


def test_line_dedup_equals_a_join_of_lines(spark, tmp_path):
    line = "A line that very many documents carry"
    texts = [None, "", line, f"  {line.upper()}\t\nown line of this document", f"{line}\n{line}\nÀ short one", "short\nshort", "short", f"\n{line}\n"]
    rows = documents(spark, texts)
    got = {r.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in line_dedup.drop_repeated_lines(rows).collect()}
    db = duckdb.connect()
    db.register("documents", rows.select("doc_id", "text").toPandas())
    sql = os.path.join(os.path.dirname(line_dedup.__file__), "line_dedup.sql")
    with open(sql, encoding="utf-8") as file:
        want = {r[0]: r[1:] for r in db.execute(file.read()).fetchall()}
    assert got == want and got[4][1] == 2 and got[7][1] == 0


def test_lines_that_share_a_key_are_told_apart():
    keys = np.array([7, 5, 7, 9, 7, 5], np.uint64)
    prints, counts, keepers = np.array([30, 10, 20, 40, 60, 50], np.uint64), np.arange(3, 9), np.arange(100, 106)
    shard = line_dedup.Shard.load(io.BytesIO(line_dedup.Shard.build(keys, prints, counts, keepers).dump()))
    found = shard.lookup(keys, prints)
    assert [x.tolist() for x in found] == [counts.tolist(), keepers.tolist()]
    assert shard.lookup(np.array([7, 5, 8], np.uint64), np.array([31, 99, 40], np.uint64))[0].tolist() == [0, 0, 0]


def test_each_index_shard_is_loaded_once_for_many_batches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 10)
    lines = [f"{words(i, 3)} line number {i}" for i in range(200)]
    texts = ["\n".join(lines[i % 20 :: 20] + ["a line of its own"]) for i in range(80)]
    files = line_dedup.repeated_lines(documents(spark, texts), 8, 3)
    loads, load = [], line_dedup.Shard.load
    monkeypatch.setattr(line_dedup.Shard, "load", lambda file: loads.append(1) or load(file))
    whole = pa.RecordBatch.from_pydict({"doc_id": list(range(80)), "text": texts})
    cleaned = list(line_dedup._cleaner(files, 8, 3)(whole.slice(i, 10) for i in range(0, 80, 10)))
    assert len(cleaned) == 8 and len(loads) == len(files) - 1 > line_dedup.LOADED_SHARDS
    # The line that all documents share stays in the last one, the others in the last of their four.
    dropped = [n for batch in cleaned for n in batch.column("n_dropped").to_pylist()]
    assert dropped == [11] * 60 + [1] * 19 + [0]


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64))
    assert sorted(line_dedup.PerfectHash.build(keys).places(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(ValueError):
        line_dedup.PerfectHash.build(np.array([5, 5], np.uint64))


def test_personal_data_spans(spark):
    texts = [
        None, "", "é a.b@x.org+c@y.example.com", "ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
        "+1 (212) 555-0100", "IBAN GB82 WEST 1234 5698 7654 32", "please call 212-555-0100 now", "order 212-555-0100", "9" * 50_000 + "@",
    ]
    found = personal_data.find_personal_data(documents(spark, texts))
    got = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.span_list(tuple(personal_data.PATTERNS)).alias("spans")).collect()}
    assert got == {
        0: "", 1: "", 2: "email:2:11,email:11:27", 3: "ip:3:13", 4: "card:5:24", 5: "phone:0:17",
        6: "iban:5:32", 7: "local_phone:12:24", 8: "", 9: "",
    }


def test_token_files_round_trip(spark, odd_texts):
    texts = [*odd_texts[:9], "Hello, World. It's ΑΣ, İ x y\x1cz <|endoftext|>, end"]
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    got = token_files.read_digests(token_files.write_token_files(documents(spark, texts), token_files.tokenizer_file()))
    start, want = 0, []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got.collect())) == want


class Bytes(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_a_damaged_frame_is_noticed():
    writer = token_files.TokenFileWriter()
    writer.add(None, np.arange(300_000, dtype=np.uint32))
    writer.add(7, np.array([4, 1], np.uint32))
    content = b"".join(writer.finish())
    reader = token_files.TokenFileReader(Bytes(content))
    assert reader.doc_ids == [None, 7] and reader.document(1).tolist() == [4, 1]
    reader.frames = reader.frames.copy()
    reader.frames[1, 2] ^= 1
    reader.frame = (-1, reader.frame[1])
    with pytest.raises(ValueError, match="checksum"):
        reader.document(1)


def test_source_targets_and_taken_words(spark):
    sizes = {"a": 100, "b": 5000, "c": 40, "d": 3000, None: 900}
    rows = [(i, words(i, n // 20 or 1), None, s, None, "x", "x", "x") for s, n in sizes.items() for i in range(hash(str(s)) % 7, 2000, 100)]
    mixed = source_mix.mixed_copies(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).collect()
    totals, taken, target = Counter(), Counter(), {}
    for r in mixed:
        totals[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    weight = dict(zip(sorted(filter(None, totals)) + [None], [1, 2, 3, 1, 2]))
    want, free, left = {}, set(totals), sum(totals.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * totals[s]}
        if not over:
            break
        want |= {s: 3 * totals[s] for s in over}
        left, free = left - sum(3 * totals[s] for s in over), free - over
    assert target == pytest.approx(want | share)
    assert all(abs(taken[s] - target[s]) <= 0.1 * target[s] + 5 for s in totals)


def test_main_text_of_pages(spark):
    article = "<article><h1>T&eacute;st  one</h1><p>Some <b>bo</b>ld text<br>here<p>last &amp; end</article>"
    page = f'<html><head><title>x</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>{article}<div class="comments"><p>A reader says</div><footer>foot</footer>'
    bare = '<body><div id="menu"><a href=1>m</a></div><div class="text"><p>Long main text of this page.</p></div><aside>side</aside></body>'
    pages = [(1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, "http://b.example/", bare), (4, None, None), (5, "nonsense", "")]
    got = {r.page_id: r.text for r in html_wrappers.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    text = "Tést one Some bold text here last & end"
    assert got == {1: text, 2: text, 3: "Long main text of this page.", 4: "", 5: ""}


def test_pages_of_one_host_may_use_several_templates(spark):
    bodies = {
        "In an article.": "<article><p>In an article.</p></article><p>around</p>",
        "In the main part.": "<main><p>In the main part.</p></main><p>around</p>",
        "In a plain part, and long enough.": "<div class=story><p>In a plain part, and long enough.</p></div><div class=legal>around</div>",
        "In a table, without any mark.": "<table><tr><td>In a table, without any mark.</table><div>around</div>",
    }
    pages = [(i, url, f"<body><nav>menu</nav>{body}</body>") for url in ("http://a.example/", None) for i, body in enumerate(bodies.values())]
    got = html_wrappers.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted([*enumerate(bodies)] * 2)


def test_article_parts_named_after_their_subject_stay():
    page = (
        "<body><div id='search-box'>find</div><article><h2 id='search-algorithms'>Search</h2><section id='related-work'><p>Earlier work.</p></section>"
        "<p>Thus <math><mi>a</mi><mo>=</mo><mn>2</mn></math>.</p><div class='share'>send</div><section id='comments'>first!</section></article></body>"
    )
    assert html_wrappers.PageReader(html_wrappers.page_wrapper(page)).read(page) == "Search Earlier work. Thus a=2."


def test_the_wrapper_tells_a_template_from_the_text_in_its_slots(spark):
    """No part of these pages is marked or holds most of the text."""
    page = "<body><table><tr><td>{0} first</td></tr></table><ul><li>{0} second</li></ul><p>Made with care</p><dl><dd>{0} third</dd></dl></body>"
    own = ["Apples and pears", "Rivers and lakes", "Trains and ships"]
    pages = [(i, "http://a.example/", page.format(x)) for i, x in enumerate(own)] + [(9, "http://alone.example/", page.format("One"))]
    found = html_wrappers.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    want = {i: f"{x} first {x} second {x} third" for i, x in enumerate(own)} | {9: "One first One second Made with care One third"}
    assert {r.page_id: r.text for r in found.collect()} == want


def test_wrappers_stay_small_however_parts_are_named():
    pages = [f"<body><article class='{words(i, 3)} {chr(97 + i % 26) * (i // 26 + 1)}'><h2 id='{chr(97 + i % 26) * (i // 26 + 2)}'>Title</h2><p>Text</p></article><{'x' * (i + 1)}>end" for i in range(300)]
    wrappers = list(map(html_wrappers.page_wrapper, pages))
    one = len(str(wrappers[0].dump()))
    assert len(str(reduce(html_wrappers.merged, wrappers).dump())) < 2 * one


def test_vector_search_equals_brute_force(spark):
    random = np.random.default_rng(4)
    rows = [(i, [float(x) for x in random.integers(-3, 4, 6) / 8]) for i in range(900)]
    rows += [(1000, None), (1050, [float("nan")] * 6), (1100, [None] * 6), (1150, [0.5, 0.5]), (1200, [])]
    vectors = vector_topk.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id", "embedding")
    got = sorted(map(tuple, vector_topk.top_k(vectors.where("id % 50 = 0"), vectors).collect()))
    whole = np.floor(256 * np.array([v for _, v in rows[:900]])).astype(int)
    want = []
    for q in range(0, 900, 50):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want


@pytest.mark.parametrize("size", [1e7, 3e8, 1e17])
def test_vectors_with_large_components_take_part(spark, size):
    random = np.random.default_rng(6)
    rows = [(i, [float(x) for x in random.integers(-9, 10, 4) * size]) for i in range(101)]
    vectors = vector_topk.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id", "embedding")
    got = sorted(map(tuple, vector_topk.top_k(vectors.where("id % 50 = 0"), vectors).collect()))
    whole = {i: [max(-(2**63), min(2**63 - 1, int(256 * x))) for x in v] for i, v in rows}
    want = []
    for q in (0, 50, 100):
        scores = {i: sum(a * b for a, b in zip(v, whole[q])) for i, v in whole.items() if i != q}
        scores = sorted((-max(-(2**63) + 1, min(2**63 - 1, s)), i) for i, s in scores.items())[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want


PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (doubled + sum(digits[-1::-2])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark):
    # All made up: signs and pieces of addresses and numbers, put together at random.
    pieces = ["a.b", "@", "x-1", ".", "com", " ", "-", "+1", "+44 20 7946 0958", "+1 (555) 010-0199", "(", ")", "4111 1111 1111 1111", "10.0.0.7", "256", "255.1", "555", "0", "é", "%", "\n", "79927398713000000"]
    texts = ["".join(np.random.default_rng(i).choice(pieces, 30)) for i in range(600)]
    # More matches than a block holds, the last block full, short and of one match.
    texts += [" ".join(f"n{i}@example.com" for i in range(n)) for n in (127, 128, 129, 256, 1000)]
    found = personal_data.find_personal_data(documents(spark, texts)).select("doc_id", *(f"found_{kind}" for kind in PLAIN_PATTERNS)).collect()
    some = Counter()
    for row in found:
        for kind, pattern in PLAIN_PATTERNS.items():
            want = [m.span() for m in re.finditer(pattern, texts[row.doc_id]) if passes(kind, m[0])]
            assert [(s.start, s.end) for s in row[f"found_{kind}"]] == want, (kind, texts[row.doc_id])
            some[kind] += len(want)
    assert min(some.values()) > 20


def test_large_token_outputs_go_to_several_files(spark):
    texts = [words(i, 40) for i in range(60)]
    one, many = (token_files.write_token_files(documents(spark, texts), token_files.tokenizer_file(), file_tokens=size) for size in (1 << 26, 500))
    assert many.count() > 2 * one.count()
    digests = token_files.read_digests(many)
    assert digests.rdd.getNumPartitions() == many.count()
    assert sorted(map(tuple, digests.collect())) == sorted(map(tuple, token_files.read_digests(one).collect()))


def test_pairwise_score_and_held_out_quality(spark):
    random = np.random.default_rng(8)
    machine = quality.FactorisationMachine(0.5, random.random(9), random.random((9, 3)))
    at, x = np.array([1, 4, 7]), np.array([0.5, 1.0, 2.0])
    pairs = sum(machine.factors[at[a]] @ machine.factors[at[b]] * x[a] * x[b] for a in range(3) for b in range(a))
    assert machine.margin(at, x) == pytest.approx(0.5 + machine.weights[at] @ x + pairs)
    scores = quality.quality_scores(spark, f"{data_root()}/sf0.01")
    labels = spark.read.parquet(f"{data_root()}/sf0.01/labels.parquet")
    judged = scores.where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.9
