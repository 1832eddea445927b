"""The main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without alternatives over the tags and texts of a host's pages:
sequences in which parts may be optional or repeat, with slots where the text goes. The first page
is the first wrapper. Every other page is aligned with it, level by level: siblings that follow
each other with the same tag fold into one repeated group, parts that only one side has become
optional, and texts that differ become slots to fill, while a text that stays the same belongs to the
template. Merging is the same in any order, so tasks fold their own pages first and only wrappers
travel.

The finished wrapper tells for each of its slots whether main text goes there, and a page is read by
finding its texts' slots. Main text lies in the article and in none of the parts that serve the page
around it, told by their tags and by the words in their class, id or role; inside an article only a
whole name counts, as headings and sections are named after what they say. Pages of one host may
mark their articles in several ways: a page takes the clearest mark under which it has text. Where
there is none, the part with the most text outside links on the host's pages takes the article's
place, if it holds at least half of the page's text, or else the next such part. If only the page as
a whole does, all text outside the serving parts counts, without the template's own unless that is most of it.

Texts come out in page order: character references decoded, white space within a block folded to
one space, blocks joined by one space. A NULL or empty page has an empty text. Pages without a host
share one wrapper. Unclosed and stray tags are put right as browsers do for the common cases.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm.texts import read_table, stored

# One piece of markup; what lies between pieces is text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^>]*+>?|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z][^>]*+>?",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACES = re.compile(r"\s+")
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img math mfrac mi mn mo mrow msqrt msub msubsup msup mtext".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag ends an open one of its group, as far as the nearest of the tags that hold them.
CLOSES = {
    **dict.fromkeys("p div ul ol dl table h1 h2 h3 h4 h5 h6 article section aside header footer nav main form blockquote pre figure hr address fieldset details".split(), frozenset(["p"])),
    "li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "option": frozenset(["option"]),
}
HOLDERS = frozenset("html body article section aside header footer nav main form div ul ol dl table blockquote figure td th details fieldset button".split())
# Parts of a page that aren't its article: tags, and words in a part's class, id or role.
SERVICE_TAGS = frozenset("head nav header footer aside form button select menu dialog object canvas audio video".split())
SERVICE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "promotion related replies reply search share sharing sidebar skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
WHOLE_SERVICE_NAMES = frozenset(f"={word}" for word in SERVICE_WORDS)
ARTICLE_TAGS, ARTICLE_WORDS = ("article", "main"), frozenset(["articlebody", "article", "main"])
KNOWN_TAGS = EMPTY_TAGS | INLINE_TAGS | CLOSES.keys() | HOLDERS | SERVICE_TAGS
SLOT = "#text"
# Groups in which a host's wrappers merge before the groups' wrappers do.
MERGE_GROUPS = 64


@dataclass
class Part:
    """A tag in a wrapper, with its parts in order and the text seen in it.

    ``constant`` is a hash of a slot's text while all pages agree on it, and 0 once they differ.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    text: int = 0
    linked: int = 0
    constant: int = 0
    parts: list[Part] = field(default_factory=list)

    def dump(self) -> list:
        return [self.label, int(self.optional), int(self.repeated), self.text, self.linked, self.constant, [p.dump() for p in self.parts]]

    @classmethod
    def load(cls, x: list) -> Part:
        return cls(x[0], bool(x[1]), bool(x[2]), *x[3:6], [cls.load(p) for p in x[6]])


def label_of(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role, which tell parts of one tag apart.

    Names that are a single word stand once more, behind "=".
    """
    if "=" not in attributes:
        return tag
    names = [name for m in NAMES.finditer(attributes) for name in "".join(filter(None, m.groups())).split()]
    words = {w.lower() for name in names for w in WORDS.findall(name)}
    return ".".join([tag, *sorted(words), *sorted({f"={name.lower()}" for name in names if name.isalpha()})])


@lru_cache(100_000)
def kind_of(label: str) -> str:
    """What a label says about a part's role; there are few kinds, however pages name their parts."""
    tag, *words = label.split(".")
    marks = [mark for mark, known in (("article", ARTICLE_WORDS), ("menu", SERVICE_WORDS), ("=menu", WHOLE_SERVICE_NAMES)) if not known.isdisjoint(words)]
    return ".".join([tag if tag in KNOWN_TAGS else "other", *marks])


def page_texts(html: str | None) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """The texts of a page in order: the labels they lie in, the raw text, whether a block starts."""
    open_: list[tuple[str, str]] = []
    at, new_block, html = 0, True, html or ""
    path: tuple[str, ...] = ()
    for piece in MARKUP.finditer(html):
        if piece.start() > at:
            yield path, html[at : piece.start()], new_block
            new_block = False
        at = piece.end()
        if not piece["tag"]:
            continue
        tag = piece["tag"].lower()
        new_block |= tag not in INLINE_TAGS
        if piece["close"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
                if open_[i][0] in HOLDERS and tag not in HOLDERS:
                    break
        else:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] in CLOSES.get(tag, ()):
                    del open_[i:]
                elif open_[i][0] in HOLDERS:
                    break
            if tag in EMPTY_TAGS or piece["attributes"].endswith("/") and tag not in HOLDERS:
                continue
            open_.append((tag, label_of(tag, piece["attributes"])))
        path = tuple(label for _, label in open_)
    if at < len(html):
        yield path, html[at:], new_block


def page_wrapper(html: str | None) -> Part:
    """A single page as a wrapper."""
    root = Part("")
    # The open parts with their full names, which tell siblings of one kind apart.
    way: list[tuple[str, Part]] = []
    for path, text, _ in page_texts(html):
        text = text.strip()
        if not text:
            continue
        same = 0
        while same < min(len(way), len(path)) and way[same][0] == path[same]:
            same += 1
        del way[same:]
        for label in path[same:]:
            part = Part(kind_of(label))
            (way[-1][1] if way else root).parts.append(part)
            way.append((label, part))
        linked = len(text) * any(part.label.partition(".")[0] == "a" for _, part in way)
        constant = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1
        (way[-1][1] if way else root).parts.append(Part(SLOT, text=len(text), linked=linked, constant=constant))
    return folded(root)


def folded(part: Part) -> Part:
    """Siblings that follow each other with one label, alone or in pairs, become repeated groups."""
    kept: list[Part] = []
    for below in map(folded, part.parts):
        for back in (1, 2):
            # In pairs: a, b, a merges into the first a, and the b that follows into the first b.
            if len(kept) >= back and kept[-back].label == below.label:
                kept[-back] = merged(kept[-back], below)
                kept[-back].repeated = True
                break
        else:
            kept.append(below)
    part.parts = kept
    return part


def merged(a: Part, b: Part) -> Part:
    """The wrapper that fits all that either fits."""
    out = Part(a.label, a.optional or b.optional, a.repeated or b.repeated, a.text + b.text, a.linked + b.linked, a.constant * (a.constant == b.constant))
    left, right = a.parts, b.parts
    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i].label == right[j].label:
            out.parts.append(merged(left[i], right[j]))
            i, j = i + 1, j + 1
            continue
        # Skip the side that gets back in step sooner.
        ahead = [next((k for k, p in enumerate(side[at:]) if p.label == label), None) if label is not None else None
                 for side, at, label in ((left, i, right[j].label if j < len(right) else None), (right, j, left[i].label if i < len(left) else None))]
        take_left = j == len(right) or i < len(left) and (ahead[1] is None or ahead[0] is not None and ahead[0] <= ahead[1])
        lone = left[i] if take_left else right[j]
        lone.optional = True
        out.parts.append(lone)
        i, j = i + take_left, j + (not take_left)
    return folded_shallow(out)


def folded_shallow(part: Part) -> Part:
    """Give each label one place among its siblings, so wrappers stay small however pages vary."""
    places: dict[str, Part] = {}
    for below in part.parts:
        if below.label in places:
            places[below.label] = merged(places[below.label], below)
            places[below.label].repeated = True
        else:
            places[below.label] = below
    part.parts = list(places.values())
    return part


@lru_cache(100_000)
def is_service(label: str) -> bool:
    tag, *words = label.split(".")
    return tag in SERVICE_TAGS or not SERVICE_WORDS.isdisjoint(words) and tag not in ("html", "body")


@lru_cache(100_000)
def is_service_inside(label: str) -> bool:
    """Whether a part of an article serves the page: there, ids and classes may hold any word of the text."""
    tag, *words = label.split(".")
    return tag in SERVICE_TAGS or tag not in HEADINGS and not WHOLE_SERVICE_NAMES.isdisjoint(words)


@lru_cache(100_000)
def article_mark(label: str) -> str | None:
    """How a part is marked as the article, if it is."""
    tag, *words = label.split(".")
    return tag if tag in ARTICLE_TAGS else None if ARTICLE_WORDS.isdisjoint(words) else "named"


def serves(path: tuple[str, ...]) -> bool:
    """Whether text at this path belongs to a part that serves the page."""
    inside = False
    for label in path:
        if article_mark(label) in ARTICLE_TAGS:
            inside = True
        elif is_service_inside(label) if inside else is_service(label):
            return True
    return False


def _own_text(part: Part) -> int:
    """Text of a part's paragraphs: outside links, not below another container."""
    return sum(p.text - p.linked + (_own_text(p) if p.label.partition(".")[0] not in HOLDERS else 0) for p in part.parts)


def dense_parts(wrapper: Part) -> list[list[str]]:
    """Label paths of the parts with text of their own, the most text first."""
    found: list[tuple[int, list[str]]] = []

    def look(part: Part, path: list[str]) -> None:
        if (own := _own_text(part)) > 0:
            found.append((-own, path))
        for below in part.parts:
            if below.label != SLOT and not serves((below.label,)):
                look(below, [*path, below.label])

    look(wrapper, [])
    return [path for _, path in sorted(found)]


class PageReader:
    """A host's wrapper, made ready to read the host's pages."""

    def __init__(self, wrapper: Part):
        # For each slot outside the serving parts, by its path: the marks of an article around it.
        self.slots: dict[tuple[str, ...], set[str]] = {}
        self.template: set[tuple[str, ...]] = set()
        self.repeated: set[tuple[str, ...]] = set()
        self._add(wrapper, (), True)
        self.dense = list(map(tuple, dense_parts(wrapper)))

    def _add(self, part: Part, path: tuple[str, ...], on_all_pages: bool) -> None:
        for below in part.parts:
            always = on_all_pages and not below.optional
            if below.label != SLOT:
                if below.repeated:
                    self.repeated.add((*path, below.label))
                self._add(below, (*path, below.label), always)
            elif not serves(path):
                self.slots[path] = set(filter(None, map(article_mark, path)))
                # What only some pages have may be constant because a single page has it.
                if below.constant and always:
                    self.template.add(path)

    def main_paths(self, texts: list[tuple[tuple[str, ...], str, bool]]) -> set[tuple[str, ...]]:
        """The paths of a page, by full names, whose slots hold its main text."""
        sizes = dict.fromkeys((path for path, *_ in texts), 0)
        for path, text, _ in texts:
            sizes[path] += len(text.strip())
        slot_of = {path: tuple(map(kind_of, path)) for path, size in sizes.items() if size}
        slot_of = {path: slot for path, slot in slot_of.items() if slot in self.slots}
        for mark in (*ARTICLE_TAGS, "named"):
            if marked := {path for path, slot in slot_of.items() if mark in self.slots[slot]}:
                return marked
        plain = {path: slot for path, slot in slot_of.items() if "a" not in slot}
        total = sum(sizes[path] for path in plain)
        for part in self.dense if total else ():
            # Where a page may repeat the part, each one counts for itself, told by its full names.
            several = any(part[:n] in self.repeated for n in range(1, len(part) + 1))
            named: dict[tuple[str, ...], int] = {}
            for path, slot in plain.items():
                if slot[: len(part)] == part:
                    name = path[: len(part)] if several else part
                    named[name] = named.get(name, 0) + sizes[path]
            if named and 2 * max(named.values()) >= total:
                if not part or part[-1].partition(".")[0] in ("html", "body"):
                    break
                best = max(named, key=named.__getitem__)
                return {path for path, slot in slot_of.items() if (path if several else slot)[: len(best)] == best}
        filled = {path for path, slot in slot_of.items() if slot not in self.template}
        return filled if 2 * sum(map(sizes.__getitem__, filled)) >= sum(map(sizes.__getitem__, slot_of)) else set(slot_of)

    def read(self, html: str | None) -> str:
        """A page's main text, block by block."""
        texts = list(page_texts(html))
        main = self.main_paths(texts)
        blocks, started = [[]], False
        for path, text, new_block in texts:
            started |= new_block
            # White space between two words of a block may lie in a path without any other text.
            if path in main or not text.strip():
                if started:
                    blocks.append([])
                started = False
                blocks[-1].append(text)
        return " ".join(filter(None, (SPACES.sub(" ", unescape("".join(block))).strip() for block in blocks)))


def _local_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Part] = {}
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page = page_wrapper(html)
            wrappers[host] = merged(wrappers[host], page) if host in wrappers else page
        if len(wrappers) > 5000:
            yield _wrapper_rows(wrappers)
            wrappers = {}
    yield _wrapper_rows(wrappers)


def _wrapper_rows(wrappers: dict[str, Part]) -> pa.RecordBatch:
    dumped = [json.dumps(w.dump()) for w in wrappers.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(dumped, pa.string())], ["host", "wrapper"])


def _merged_rows(table: pa.Table) -> pa.Table:
    wrapper = reduce(merged, (Part.load(json.loads(dumped.as_py())) for dumped in table.column("wrapper")))
    return pa.Table.from_batches([_wrapper_rows({table.column("host")[0].as_py(): wrapper})])


def host_of(url):
    """The host in a URL, without its port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper``: one wrapper for all pages of each host. pages: host, html."""
    local = pages.select("host", "html").mapInArrow(_local_wrappers, "host string, wrapper string")
    group = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_GROUPS))
    partly = local.groupBy("host", group.alias("group")).applyInArrow(_merged_rows, "host string, wrapper string")
    return partly.groupBy("host").applyInArrow(_merged_rows, "host string, wrapper string")


def _extractor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    readers: dict[str, PageReader] = {}
    for batch in batches:
        texts = []
        for wrapper, html in zip(batch.column("wrapper").to_pylist(), batch.column("html").to_pylist(), strict=True):
            if wrapper not in readers:
                if len(readers) > 5000:
                    readers.clear()
                readers[wrapper] = PageReader(Part.load(json.loads(wrapper)))
            texts.append(readers[wrapper].read(html))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page."""
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    rows = rows.withColumn("host", host_of(F.col("url")))
    # Once stored, the wrappers have a known size. While it allows sending them to all tasks, the
    # pages stay where they are, and a host with very many of them is no different.
    found = rows.join(stored(infer_wrappers(rows), "wrappers"), "host")
    return found.select("page_id", "url", "html", "wrapper").mapInArrow(_extractor, "page_id bigint, url string, text string")


def page_texts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
