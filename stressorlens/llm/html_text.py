"""Main text of web pages, with page templates deduced from equivalence classes.

A page is read as a sequence of tokens: elements and blocks of text, each with the
elements around it.  Tokens that occur equally often on each page of a host form
an equivalence class.  The class with most elements is the frame of the host's
template.  Blocks of text that almost every page repeats belong to the template
too, if they always lie in the same gap of the frame; a sentence that many articles
contain somewhere does not.  What is left fills the template's slots.  Of
these, menus, adverts, comments and the like are told by their elements.

Vectors of occurrences are never collected.  Two sums over pages identify
them, so the pages of a host are counted by many tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .urls import url_host

# Within a tag, "<" is taken for the start of the next one, so that each part of a page is read once.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+|[^<>]*)>|[!?/][^<>]*>)""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed frame hr input link meta param source track".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that an element of the same group ends.
ENDED_BY_NEXT = {name: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for name in group}

NO_ARTICLE = frozenset("head nav footer aside form noscript template dialog button select svg canvas object menu".split()) | RAW
# Words in class, id or role that mark parts of a page beside its article.
ASIDE_WORDS = frozenset(
    "ad ads adslot advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo promoted promotion related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar".split())
COMMENT_WORDS = frozenset("comment comments reply replies".split())
# After these words, the next one says what a page has, not what an element is ("has-sidebar").
ABOUT_PAGE = frozenset("has with without no is".split())


def token(path: str, value: str) -> int:
    """A signed 64-bit number for a text or an element at a place."""
    data = f"{path}\0{value}".encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


class Element:
    """An open element: where it is, whether it is in an article, and whether it is no part of one."""

    __slots__ = ("name", "path", "article", "aside")

    def __init__(self, name: str, attributes: str, parent: Element | None):
        marks, main = [], name in ("article", "main")
        if "=" in attributes:
            for key, *values in ATTRIBUTE.findall(attributes):
                value = "".join(values)
                main |= value in ("main", "articleBody") and key.lower() in ("role", "itemprop")
                parts = [p.lower() for p in NAME_PART.findall(value)]
                marks += [p for before, p in zip(["", *parts], parts, strict=False) if before not in ABOUT_PAGE]
        self.name = name
        self.path = str(token(parent.path if parent else "", f"{name} {' '.join(marks)}"))
        self.article = main or bool(parent and parent.article)
        words = COMMENT_WORDS if main else ASIDE_WORDS if name not in ("html", "body") else frozenset()
        found = words.intersection(marks) | ({name} & (NO_ARTICLE | {"header"}))
        # An article has a header of its own, with its title.
        self.aside = bool(parent and parent.aside) or bool(found - {"header"} if self.article else found)


def read_page(html: str) -> tuple[list[tuple[Element, str, bool]], list[Element]]:
    """The blocks of text in page order, each with its element and whether it is all links, and the page's elements.

    A block stands in the list of elements too, as None, to keep their order.
    """
    open_elements, blocks, order = [Element("html", "", None)], [], []
    still_open: Counter[str] = Counter()
    runs: list[str] = []
    in_link, all_links = False, True

    def close_from(place: int) -> None:
        still_open.subtract(e.name for e in open_elements[place:])
        del open_elements[place:]

    def end_block() -> None:
        nonlocal all_links
        text = " ".join("".join(runs).split())
        if text:
            blocks.append((open_elements[-1], text, all_links))
            order.append(None)
        runs.clear()
        all_links = True

    at = 0
    while at < len(html):
        tag = TAG.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            runs.append(unescape(text))
            all_links &= in_link or text.isspace()
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.group(1), (tag.group(2) or "").lower(), tag.group(3)
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                runs.append(" ")
            continue
        end_block()
        if closing:
            if still_open[name] > 0:
                close_from(next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].name == name))
            continue
        if name in EMPTY or name == "html":
            continue
        if name == "body":
            close_from(1)
        for ended in (("p",), ENDED_BY_NEXT.get(name, ())):
            if open_elements[-1].name in ended:
                close_from(len(open_elements) - 1)
        element = Element(name, attributes or "", open_elements[-1])
        order.append(element)
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
            after = html.find(">", at)
            at = after + 1 if after >= 0 else len(html)
        else:
            open_elements.append(element)
            still_open[name] += 1
    end_block()
    return blocks, order


def main_text(html: str, template: set[int]) -> str:
    """The article's blocks, without those whose tokens are in ``template``, joined by empty lines."""
    blocks, order = read_page(html)
    has_article = any(e is not None and e.article and not e.aside for e in order)
    own = [(e, text) for e, text, links in blocks if not e.aside and (e.article if has_article else not links)]
    # A page whose article is all template has no slot: then its text is the article.
    slots = [text for e, text in own if token(e.path, text) not in template] if template else None
    return "\n\n".join(slots or [text for _, text in own])


def page_tokens(pages: DataFrame) -> DataFrame:
    """For pages of (host, html): (host, key, tokens), the latter of each distinct token (token, is_text, n, first, last)."""
    import pyarrow as pa

    kind = pa.list_(pa.struct([("token", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int64()), ("first", pa.int64()),
                               ("last", pa.int64())]))

    def read(batches: Iterator) -> Iterator:
        for batch in batches:
            found = []
            for html in batch.column(1).to_pylist():
                blocks, order = read_page(html)
                texts, seen = iter(blocks), {}
                for place, element in enumerate(order):
                    if element is None:
                        own, text, _ = next(texts)
                        number = token(own.path, text)
                    else:
                        number = token(element.path, "")
                    n, first = seen[number][2:4] if number in seen else (0, place)
                    seen[number] = (number, element is None, n + 1, first, place)
                found.append([dict(zip(("token", "is_text", "n", "first", "last"), t, strict=True)) for t in seen.values()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, kind)], ["host", "key", "tokens"])

    return pages.select("host", "html", F.xxhash64("html").alias("key")).mapInArrow(
        read, "host string, key long, tokens array<struct<token: long, is_text: boolean, n: long, first: long, last: long>>")


def deduce_templates(pages: DataFrame, share: float = 0.9, least_pages: int = 4) -> DataFrame:
    """(host, texts): the tokens of each host's template texts, for hosts that have any.

    A token belongs to the template if at least ``least_pages`` pages and ``share`` of the host's pages agree.
    """
    tokens = stored(page_tokens(pages), "page-tokens")
    sizes = tokens.groupBy("host").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_pages)
    # Equal vectors of occurrences have equal sums of the pages' hashes, each times the occurrences there.
    halves = F.shiftrightunsigned("key", 33), F.col("key").bitwiseAND(0x7FFFFFFF)
    common = (tokens.select("host", *(h.alias(name) for h, name in zip(halves, ("high", "low"), strict=True)), F.inline("tokens"))
              .groupBy("host", "token", "is_text")
              .agg(F.count(F.lit(1)).alias("on_pages"), F.sum("n").alias("n"), F.avg("first").alias("place"),
                   F.sum(F.col("high") * F.col("n")).alias("high"), F.sum(F.col("low") * F.col("n")).alias("low"))
              .where(F.col("on_pages") >= least_pages)
              .join(sizes, "host").where(F.col("on_pages") >= F.col("size") * share))
    common = stored(common, "common-tokens")
    repeated = common.where("is_text").groupBy("host", "size").agg(F.collect_list("token").alias("texts"))
    # A page's elements bound the number of tokens of a class, and of all tokens that most pages share.
    frames = (common.where("not is_text and n = on_pages").groupBy("host", "on_pages", "high", "low")
              .agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("frame"))
              .groupBy("host").agg(F.max_by("frame.token", F.struct(F.size("frame"), "on_pages", "high", "low")).alias("frame")))
    hosts = repeated.join(frames, "host")

    places = F.map_from_arrays("tokens.token", "tokens")
    own = tokens.join(hosts, "host").select("host", "size", "texts", places.alias("at"), "frame")
    own = own.withColumn("frame", F.transform("frame", lambda t: F.try_element_at("at", t)["first"]))
    # Only pages that have the whole frame, in its order, tell in which gap a text lies.
    own = own.where(F.forall("frame", lambda p: p.isNotNull()) & (F.array_sort("frame") == F.col("frame")))
    gaps = own.select("host", "size", "frame", F.explode("texts").alias("token"), "at").select(
        "host", "size", "token", "frame", F.try_element_at("at", F.col("token")).alias("text")).where("text is not null")
    def elements_before(place: str) -> Column:
        return F.size(F.filter("frame", lambda p: p < F.col(f"text.{place}")))

    before = {place: elements_before(place) for place in ("first", "last")}
    return (gaps.withColumns(before).where(F.col("first") == F.col("last"))
            .groupBy("host", "size", "token", "first").agg(F.count(F.lit(1)).alias("pages"))
            .where(F.col("pages") >= F.greatest(F.lit(float(least_pages)), F.col("size") * share))
            .groupBy("host").agg(F.collect_list("token").alias("texts")))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of each page: (page_id, url, text, n_chars).

    Blocks of the article are joined by an empty line; white space within a block
    becomes one space, and character references are decoded.  A page with an
    ``article`` or ``main`` element is read there only.  On other pages, blocks that
    are all links are menus.  Null and empty pages have an empty text.  Pages
    without a host, and hosts with few pages, have no template; their elements alone
    decide.  Rows that repeat a page have a row each.
    """
    import pyarrow as pa

    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), url_host(F.col(url_column)).alias("host"),
                        F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    templates = stored(deduce_templates(rows.where("host != '' and html != ''")), "templates")

    def extract(batches: Iterator) -> Iterator:
        for batch in batches:
            texts = [main_text(html, set(template or ())) for html, template in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema[id_column].dataType.simpleString()
    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "texts")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long"))
