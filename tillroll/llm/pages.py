"""The main text of web pages, without what a site repeats on its pages.

Every element of a page is hashed with all it contains.  Spark counts on how
many pages of a host, and of each section of it, each hash occurs; elements
found on a large share of these pages are template and are deleted there.  Elements
whose name or class says that they are menus, notices, adverts or the like go
too, since a host with few pages shows no template.  Of what is left, the
``article`` or ``main`` element is taken if there is one, else the body.

Copies of a page under other addresses count as one page.  Headings, list items
and table cells are template only with a larger element that holds them, and
so are paragraphs of the main element: what many articles say is text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import pieces, ship_package, stored

# Elements without content, elements that open a new block of text, and
# elements that never hold main text.
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
BOILERPLATE = set("""aside button dialog footer form head iframe nav noscript script select style svg template
textarea""".split())
# Words that mark such elements by their class, id or role.
MARKS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination
popup promo promotion related search share sharing sidebar social sponsored subscribe""".split())
# Words that only say what kind of box a marked element is.  A name with any
# other word is about something else: "social-history" may be a chapter, and
# "share-page" or "has-sidebar" a whole page.
BOXES = set("""area author bar block body bottom box button buttons container content entry footer form global group header
icon icons inline inner item items js left link links list main meta module outer panel post posts primary reply right row
secondary section signup site slot sticky text thread title top unit widget widgets wrap wrapper""".split())
MAIN = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Parts of a text that recur in other texts, and elements of running text.
ITEMS = HEADINGS | set("dd dt figcaption li summary tbody td tfoot th thead tr".split())
PROSE = set("blockquote p pre".split())
# An element is template on this share of a host's or section's pages, and so
# many.
TEMPLATE_SHARE = 0.3
TEMPLATE_PAGES = 4


class Element:
    """An element with its texts and elements in order, whether its name or
    class rules it out, whether it is in a main element, and the hash of its
    contents."""

    __slots__ = ("name", "skip", "main", "parts", "digest")

    def __init__(self, name: str, skip: bool, main: bool):
        self.name, self.skip, self.main, self.parts, self.digest = name, skip, main, [], 0


def _marked(name: str, attributes: list[tuple[str, str | None]], main: bool) -> bool:
    """Whether class, role or id mark an element.  Headings, and sections of a
    main element, have ids made from their titles, which mark nothing; other
    ids in a main element count as a whole."""
    for key, value in attributes:
        if key not in ("class", "id", "role") or not value:
            continue
        if key == "id" and (name in HEADINGS or main and name == "section"):
            continue
        for word in value.lower().split():
            parts = {word} if key == "id" and main else set(re.split(r"[_-]+|\d+(?:x\d+)?", word)) - {""}
            if not MARKS.isdisjoint(parts) and parts <= MARKS | BOXES:
                return True
    return False


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", False, False)
        self.open = [self.root]

    def handle_starttag(self, name: str, attributes: list[tuple[str, str | None]]) -> None:
        if name in BLOCKS and self.open[-1].name == "p" or name in ("li", "tr", "td", "th", "dt", "dd") and self.open[-1].name == name:
            self.open.pop()
        skip = name in BOILERPLATE
        if name == "header":
            skip = not any(e.name in MAIN for e in self.open)
        # Reader comments and teasers of other pages can be articles too.
        if attributes and name not in ("body", "html", "main"):
            skip = skip or _marked(name, attributes, self.open[-1].main)
        element = Element(name, skip, name in MAIN or self.open[-1].main)
        self.open[-1].parts.append(element)
        if name not in EMPTY:
            self.open.append(element)

    def handle_startendtag(self, name: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(name, attributes)

    def handle_endtag(self, name: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == name:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str | None) -> Element:
    """The elements of a page; unclosed ones end with what holds them."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    _keep_wrappers(reader.root)
    _digest(reader.root)
    return reader.root


def _below(root: Element) -> list[Element]:
    """All elements, each before those inside it."""
    found = [root]
    for element in found:
        found.extend(p for p in element.parts if isinstance(p, Element))
    return found


def _keep_wrappers(root: Element) -> None:
    """Rule out no element around the main one: around ``main``, or, on pages
    with no main element elsewhere, a form or an element around an article
    that has most of the page's text."""
    free, todo = False, [root]
    while todo and not free:
        element = todo.pop()
        free = element.name in MAIN
        todo.extend(p for p in element.parts if isinstance(p, Element) and not p.skip)
    below = _below(root)
    if not any(e.skip and e.parts for e in below):
        return
    sizes: dict[int, int] = {}
    holds: dict[int, set[str]] = {}
    for element in reversed(below):
        inside = [p for p in element.parts if isinstance(p, Element)]
        unseen = element.name in ("head", "noscript", "script", "style", "template")
        sizes[id(element)] = 0 if unseen else sum(sizes[id(p)] for p in inside) + sum(
            len("".join(p.split())) for p in element.parts if isinstance(p, str))
        holds[id(element)] = set() if unseen else set().union(*(holds[id(p)] for p in inside), {element.name} & MAIN)
    for element in below:
        if element.skip and element.name not in MAIN:
            most = 2 * sizes[id(element)] > sizes[id(root)]
            if "main" in holds[id(element)] or not free and most and (element.name == "form" or holds[id(element)]):
                element.skip = False


def _digest(root: Element) -> None:
    """Hash each element with its contents, from the innermost outwards."""
    for element in reversed(_below(root)):
        content = "\x01".join(f"\x02{p.digest}" if isinstance(p, Element) else " ".join(p.split()) for p in element.parts)
        digest = blake2b(f"{element.name}\x00{content}".encode("utf-8", "replace"), digest_size=8).digest()
        element.digest = int.from_bytes(digest, "big", signed=True)


def subtree_digests(root: Element) -> list[int]:
    """The distinct hashes of the blocks with content, other than the page
    itself and its main element."""
    return sorted({e.digest for e in _below(root) if e.parts and e.name in BLOCKS and e.name not in ("html", "body", *MAIN)})


def page_digest(root: Element) -> int:
    """The hash of the main element, or of the page if it has none."""
    return next((e.digest for e in _below(root) if e.name in MAIN and not e.skip), root.digest)


def main_text(root: Element, template: set[int]) -> str:
    """The blocks of the main element, one a line, without the elements in
    ``template``."""

    def kept(element: Element) -> bool:
        text = element.name in ITEMS or element.main and element.name in PROSE
        return not element.skip and (text or element.digest not in template)

    tops, todo = [], [root]
    while todo:
        element = todo.pop()
        if element.name in MAIN:
            tops.append(element)
        else:
            todo.extend(p for p in reversed(element.parts) if isinstance(p, Element) and kept(p))
    lines: list[str] = []
    words: list[str] = []

    def end_block() -> None:
        line = " ".join("".join(words).split())
        if line:
            lines.append(line)
        words.clear()

    # Elements are followed with a stack, since pages can nest very deeply.
    todo = [top for top in reversed(tops or [root])]
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            words.append(part)
        elif part in tops or part is root or kept(part):
            if part.name == "br":
                words.append(" ")
            if part.name in BLOCKS:
                end_block()
                todo.append(None)
            todo.extend(reversed(part.parts))
    end_block()
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with the columns ``keep`` and ``main_text``, empty where a
    page has none or is null.  Pages without a host have no template."""
    ship_package(pages.sparkSession)
    keep = [c for c in (pages.columns if keep is None else keep) if c != "main_text"]
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    # A section is the first folder of the path, if there is one.
    section = F.concat(host, F.lit("/"), F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+/([^/?#]+)/", 1))
    packed = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep], F.lit(True).alias("_present")).alias("_row"),
                          section.alias("_section"), F.col(html).alias("_html"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1):
                roots = [parse(h) for h in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([page_digest(r) for r in roots], pa.int64()),
                     pa.array([subtree_digests(r) for r in roots], pa.list_(pa.int64()))], ["_section", "page", "digests"])

    named = packed.where(~F.col("_section").startswith("/")).select("_section", "_html")
    # Each page counts for its section and for its host.
    both = F.explode(F.array("_section", F.substring_index("_section", "/", 1))).alias("_scope")
    distinct = stored(named.mapInArrow(digests, "_section string, page long, digests array<long>").select(
        both, "page", "digests").groupBy("_scope", "page").agg(F.min("digests").alias("digests")), "distinct-pages")
    counted = distinct.select("_scope", F.explode("digests").alias("digest"))
    counted = counted.groupBy("_scope", "digest").count().where(F.col("count") >= TEMPLATE_PAGES)
    scopes = distinct.groupBy("_scope").agg(F.count(F.lit(1)).alias("pages"))
    # A page has so many elements, so few of them can be on a large share of
    # all pages: the list of a host is short however many pages it has.
    lists = stored(
        counted.join(scopes, "_scope").where(F.col("count") >= F.col("pages") * TEMPLATE_SHARE)
        .groupBy("_scope").agg(F.collect_list("digest").alias("_list")), "page-templates")
    sections = distinct.where(F.col("_scope").contains("/")).select(
        F.col("_scope").alias("_section"), F.explode(F.array("_scope", F.substring_index("_scope", "/", 1))).alias("_scope")).distinct()
    templates = stored(sections.join(lists, "_scope").groupBy("_section").agg(
        F.array_distinct(F.flatten(F.collect_list("_list"))).alias("_template")), "section-templates")

    schema = T.StructType([packed.schema["_row"], T.StructField("main_text", T.StringType())])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1):
                found = [main_text(parse(h), set(t or ())) for h, t in
                         zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.string())], ["_row", "main_text"])

    joined = packed.join(templates, "_section", "left").select("_row", "_html", "_template")
    return joined.mapInArrow(texts, schema).select(*[F.col(f"_row.`{c}`") for c in keep], "main_text")
