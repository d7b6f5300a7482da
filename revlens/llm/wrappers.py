"""Main text of web pages through wrappers learned from all pages of a host.

Pages of one host are made from few templates. Each page is read as a tree of
block elements; the trees of a host are aligned one by one to a regular
expression without alternatives (after Crescenzi et al., 2001): an element that
is missing in some pages becomes optional, a run of equal elements becomes one
repeated element, and a text that differs becomes a slot. The expression shows
where the host keeps its article and which texts belong to the template.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from revlens.sources.tables import read_table

MARKUP = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")
DIGIT = re.compile(r"\d")
# Elements whose content is no text, and those that have no content.
RAW = frozenset(("script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "object"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
# Elements inside a line of text.
INLINE = frozenset((
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
))
# Elements that end an open paragraph.
FLOW = frozenset((
    "address", "article", "aside", "blockquote", "div", "dl", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
))
# An open element of the first kind ends where one of the others begins.
ENDED_BY = {
    "p": FLOW, "head": FLOW | {"body"},
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
    "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")), "option": frozenset(("option",)),
}
ASIDE_TAGS = frozenset(("nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "header"))
ASIDE_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|login|menu|nav\w*|newsletter|notices?|"
    r"popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[-_\s])", re.I
)
# Elements that an article, not the page, may have a header in.
SECTIONS = frozenset(("article", "main", "section"))
# What only an element around the whole page holds, besides most of the text; a form may also hold the page's own parts.
PAGE_PARTS = frozenset(("main", "h1"))
FORM_PARTS = PAGE_PARTS | {"article", "header", "nav", "footer"}
# Elements that introduce the text after them.
LEADS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6", "dt", "th", "td", "caption", "legend", "summary"))
# Pages that must agree on a text before it counts as part of the template.
TEMPLATE_PAGES = 5
# Partial expressions of a host are first merged in so many groups.
GROUPS = 32


class Element:
    """An open or closed block element: its tag, its label, the characters in it, and the tags it holds."""

    def __init__(self, tag: str, label: str):
        self.tag, self.label, self.size, self.holds = tag, label, 0, set()

    def is_page(self, total: int) -> bool:
        """Whether the element is the page itself, whatever its name says."""
        parts = FORM_PARTS if self.tag == "form" else PAGE_PARTS
        return self.tag in ("html", "body") or (2 * self.size > total and not parts.isdisjoint(self.holds))


def names_of(attributes: str | None) -> list[str]:
    """Words of an element's class, id and role. Names with digits number single pages or blocks."""
    found = " ".join(next(filter(None, m.groups()), "") for m in NAMES.finditer(attributes or ""))
    return [name for name in found.split() if not DIGIT.search(name)]


def read_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page with the block elements around them, outermost first.

    An element around the whole page is never labelled as an aside, nor is the
    header of an article. Asides within a line of text are left out of it.
    """
    path: list[Element] = []
    blocks: list[tuple[tuple[Element, ...], str]] = []
    parts: list[str] = []
    # An aside within the line: its tag, how many such tags are open, and where its text begins.
    aside: tuple[str, int, int] | None = None

    def close() -> None:
        nonlocal aside
        aside = None
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((tuple(path), text))
            for element in path:
                element.size += len(text)

    at = 0
    while found := MARKUP.search(html, at):
        parts.append(html[at : found.start()])
        at = found.end()
        if found[0] == "<!--":
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
            continue
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in VOID:
            parts.append(" ")
        elif tag in INLINE:
            if aside and tag == aside[0]:
                aside = (tag, aside[1] + (-1 if closing else 1), aside[2])
                if not aside[1]:
                    del parts[aside[2] :]
                    aside = None
            elif not aside and not closing and found[3] and ASIDE_NAMES.search(" ".join(names_of(found[3]))):
                aside = (tag, 1, len(parts))
        elif closing:
            close()
            if any(element.tag == tag for element in path):
                while path.pop().tag != tag:
                    pass
        else:
            close()
            while path and tag in ENDED_BY.get(path[-1].tag, ()):
                path.pop()
            for element in path:
                element.holds.add(tag)
            inside = tag == "header" and any(element.tag in SECTIONS for element in path)
            path.append(Element(tag, " ".join(["div" if inside else tag, *names_of(found[3])])))
    parts.append(html[at:])
    close()
    total = sum(len(text) for _, text in blocks)
    for element in {element for around, _ in blocks for element in around}:
        if is_aside(element.label) and element.is_page(total):
            element.label = "div"
    return [(tuple(element.label for element in around), text) for around, text in blocks]


def is_aside(label: str) -> bool:
    """Whether an element is named as something beside the article."""
    tag, _, names = label.partition(" ")
    return tag in ASIDE_TAGS or bool(names and ASIDE_NAMES.search(names))


def page_expression(blocks: list[tuple[tuple[str, ...], str]]) -> dict:
    """A page as an expression; runs of equal elements are already one repeated element.

    An item has a ``name``, the ``pages`` that have it, whether it is repeated
    (``many``), the characters in it (``size``), a digest of its ``text`` if that
    is the same on all pages, whether that text introduces others (``leads``), and
    its ``items``.
    """
    root = {"name": "", "pages": 1, "many": False, "size": 0, "text": None, "leads": False, "items": []}
    for path, text in blocks:
        item = root
        item["size"] += len(text)
        mark = xxh64_hexdigest(text)
        leads = text.endswith(":") or any(label.split(" ")[0] in LEADS for label in path)
        for label in (*path, "#text"):
            if item["items"] and item["items"][-1]["name"] == label:
                child = item["items"][-1]
                child["many"] = child["many"] or label == "#text" or label == path[-1]
            else:
                child = {"name": label, "pages": 1, "many": False, "size": 0, "text": None, "leads": False, "items": []}
                if label == "#text":
                    child |= {"text": mark, "leads": leads}
                item["items"].append(child)
            child["size"] += len(text)
            if child["text"] != mark:
                child["text"] = None
            item = child
    return root


def align(one: dict, other: dict) -> dict:
    """The expression that covers both: unmatched items are kept as optional, differing texts become slots."""
    mine, theirs = one["items"], other["items"]
    items, i, j = [], 0, 0
    for match in SequenceMatcher(None, [x["name"] for x in mine], [x["name"] for x in theirs], autojunk=False).get_matching_blocks():
        items += mine[i : match.a] + theirs[j : match.b]
        items += [align(a, b) for a, b in zip(mine[match.a : match.a + match.size], theirs[match.b : match.b + match.size], strict=True)]
        i, j = match.a + match.size, match.b + match.size
    return {
        "name": one["name"],
        "pages": one["pages"] + other["pages"],
        "many": one["many"] or other["many"],
        "size": one["size"] + other["size"],
        "text": one["text"] if one["text"] == other["text"] else None,
        "leads": one["leads"],
        "items": items,
    }


def article_path(expression: dict) -> list[str]:
    """The way to the host's largest ``article`` or ``main`` element.

    It is empty, for the whole page, if less than half of the text is in there:
    then such elements hold teasers and the article stands beside them.
    """
    total, sizes = 0, {(): 0}
    waiting = [(expression, (), ())]
    while waiting:
        item, path, article = waiting.pop()
        if item["name"] == "#text":
            total += item["size"]
            if article:
                sizes[article] = sizes.get(article, 0) + item["size"]
        elif not article and item["name"].split(" ")[0] in ("article", "main"):
            article = path
        waiting += [(x, (*path, x["name"]), article) for x in item["items"] if not is_aside(x["name"])]
    largest = max(sizes, key=lambda path: (sizes[path], path))
    return list(largest) if 2 * sizes[largest] >= total else []


def place_mark(path: tuple[str, ...], mark: str) -> str:
    """Digest of a text, given by its own digest, at its place in the page."""
    return xxh64_hexdigest("\n".join((*path, mark)))


def wrapper_of(expression: dict) -> dict:
    """What extraction needs of a host's expression: the ``path`` to the article and the ``template`` texts in it.

    A heading or label that all pages share belongs to the article if text that
    differs between pages follows before the next heading.
    """
    path = article_path(expression)
    fixed, kept, slots = set(), set(), 0
    # From the last text to the first.
    introduces = past_lead = False
    waiting = [(expression, ())]
    while waiting:
        at, where = waiting.pop()
        waiting += [(x, (*where, x["name"])) for x in at["items"] if not is_aside(x["name"])]
        if at["name"] != "#text" or list(where[: len(path)]) != path:
            continue
        if at["text"] is None or at["many"] or at["pages"] < TEMPLATE_PAGES:
            slots += 1
            introduces, past_lead = True, False
        elif at["leads"]:
            (kept if introduces else fixed).add(place_mark(where[:-1], at["text"]))
            past_lead = True
        else:
            fixed.add(place_mark(where[:-1], at["text"]))
            introduces = introduces and not past_lead
    # Where nothing differs, the pages are copies of one page and not a template.
    return {"path": path, "template": sorted(fixed - kept) if slots else []}


def main_text(html: str, wrapper: dict | None) -> str:
    """The article of a page: its blocks in order, joined by line feeds.

    A page without the host's article element is read whole, asides left out.
    """
    blocks = [(path, text) for path, text in read_blocks(html) if not any(map(is_aside, path))]
    where, template = (tuple(wrapper["path"]), set(wrapper["template"])) if wrapper else ((), set())
    inside = [(path, text) for path, text in blocks if path[: len(where)] == where]
    if not inside:
        inside = [(p, t) for p, t in blocks if any(x.split(" ")[0] in ("article", "main") for x in p)] or blocks
    return "\n".join(text for path, text in inside if not template or place_mark(path, xxh64_hexdigest(text)) not in template)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` from all pages of a table of ``host, html``.

    Every task aligns its own pages of a host; these partial expressions are
    merged in groups and then to one, so a host of any size is spread out.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {}
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page = page_expression(read_blocks(html))
                found[host] = align(found[host], page) if host in found else page
        yield as_rows(found.items())

    def as_rows(found: Iterable[tuple[str, dict]]) -> pa.RecordBatch:
        rows = [(host, json.dumps(expression)) for host, expression in found]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], pa.string()) for n in (0, 1)], ["host", "expression"])

    def merge(table: pa.Table) -> pa.Table:
        merged = None
        for text in sorted(table.column("expression").to_pylist()):
            merged = align(merged, json.loads(text)) if merged else json.loads(text)
        return pa.Table.from_batches([as_rows([(table.column("host")[0].as_py(), merged)])])

    def finish(table: pa.Table) -> pa.Table:
        host, expression = (c[0].as_py() for c in merge(table).columns)
        return pa.table({"host": [host], "wrapper": [json.dumps(wrapper_of(json.loads(expression)))]})

    partial = pages.mapInArrow(read, "host string, expression string")
    group = F.pmod(F.xxhash64("expression"), F.lit(GROUPS)).alias("part")
    merged = partial.groupBy("host", group).applyInArrow(merge, "host string, expression string")
    return merged.groupBy("host").applyInArrow(finish, "host string, wrapper string")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Adds ``text`` to pages with ``url`` and ``html``.

    A null html is empty and gives an empty text. Pages without a host in their
    address share one wrapper. Other columns and repeated rows stay as they are;
    a column ``text`` of the input is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    packed = pages.select(F.struct("*").alias("page"), host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = learn_wrappers(packed.select("host", "html"))

    @F.arrow_udf("string")
    def article(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array([main_text(h, json.loads(w)) for h, w in zip(html.to_pylist(), wrapper.to_pylist(), strict=True)], pa.string())

    found = packed.join(wrappers, "host").select("page", article("html", "wrapper").alias("text"))
    return found.select("page.*", F.col("text").alias("article_text")).drop("text").withColumnRenamed("article_text", "text")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
