"""The main text of web pages, by deducing the template that pages of one host share.

A page is a sequence of tokens, blocks of text with the path of elements they stand in.  Over a host's pages every
token has an occurrence vector, how often it stands on each page.  Tokens with equal vectors form an
equivalence class.  Classes that most pages share and whose tokens keep one order are valid; nested by their
paths they are the host's template, and what varies between their tokens are slots.
Text that belongs to the template itself (notices, menus, slogans) is no content; the text in slots is,
unless the slot lies in a part that says it is something else: navigation, a form, comments.
"""

from __future__ import annotations

import hashlib
import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tables

#: Different pages that must share a token before it can belong to a template.
LEAST_PAGES = 4
#: Share of a host's pages above which what they have in common is its template, and from which on it is no part of a
#: single page's article when it stands outside the marked one.
TEMPLATE, NOTICE = 0.5, 0.05

#: Elements whose content is no text of the page.
RAW = frozenset("script style noscript template textarea svg math iframe object title".split())
#: Elements that never hold main text.
APART = frozenset("head nav aside form button select dialog menu fieldset datalist".split())
#: Elements that are apart unless they stand inside the article.
EDGES = frozenset("header footer".split())
ARTICLE = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup td th time tt u var wbr".split())
#: Words in a class, id or role that say what a part of the page is.
APART_NAMES = (r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
               r"sidebar|widget|menu|nav\w*|breadcrumbs?|comments?|replies|respond|share|sharing|social|related|recommended|pagination|pager|"
               r"toolbar|login|signup|complementary|contentinfo|search")
NAMED_APART = re.compile(rf"(?:^|[\s_-])(?:{APART_NAMES})(?:$|[\s_-])", re.I)
#: Inside an article only whole names count: its own search-results or share-prices are content.
WHOLLY_APART = re.compile(rf"(?:^|\s)(?:{APART_NAMES})(?:$|\s)", re.I)
NAMED_EDGE = re.compile(r"(?:^|[\s_-])(?:header|footer|masthead|copyright)(?:$|[\s_-])", re.I)
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Block:
    """A block of text, the path of elements it stands in, and what that says about it."""

    text: str
    path: str
    apart: bool
    article: bool


@dataclass
class _Element:
    tag: str
    label: str
    apart: bool
    article: bool


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    stack: list[_Element] = field(default_factory=list)

    def flush(self) -> None:
        if self.parts:
            if text := " ".join(html.unescape("".join(self.parts)).split()):
                top = self.stack[-1] if self.stack else _Element("", "", False, False)
                self.blocks.append(Block(text, "/".join(e.label for e in self.stack), top.apart, top.article))
            self.parts = []

    def open(self, tag: str, rest: str) -> None:
        if tag in ("p", "li", "tr", "dt", "dd", "option") and any(e.tag == tag for e in self.stack[-3:]):
            self.close(tag)  # these end where the next one begins
        names = " ".join(next(filter(None, m), "") for m in NAMES.findall(rest)) if "=" in rest else ""
        above = self.stack[-1] if self.stack else _Element("", "", False, False)
        article = above.article or tag in ARTICLE
        apart = above.apart or tag in APART or bool(
            names and tag not in ("html", "body") and (WHOLLY_APART if above.article else NAMED_APART).search(names))
        apart = apart or not article and (tag in EDGES or bool(names and NAMED_EDGE.search(names)))
        self.stack.append(_Element(tag, f"{tag}.{names}" if names else tag, apart, article))

    def close(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.  Unclosed elements end with the element around them."""
    out, at = _Page(), 0
    while match := TOKEN.search(page, at):
        out.parts += [page[at: match.start()]]
        at = match.end()
        if not (tag := (match["tag"] or "").lower()):
            continue
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                out.parts.append(" ")
            continue
        out.flush()
        if match["close"]:
            out.close(tag)
        elif tag in RAW:
            end = _end_of(tag).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not match["rest"].endswith("/"):
            out.open(tag, match["rest"])
    out.parts.append(page[at:])
    out.flush()
    return out.blocks


@lru_cache(maxsize=32)
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\s*>", re.I)


BLOCKS = "array<struct<token:long,text:string,article:boolean>>"


def _content_blocks(pages: pa.Array) -> pa.Array:
    """The text blocks of every page that no element sets apart.  A block's token stands for its text and path."""
    found = [[b for b in blocks(page or "") if not b.apart] for page in pages.to_pylist()]
    every = [b for page in found for b in page]
    tokens = np.array([int.from_bytes(hashlib.blake2b(f"{b.path} {b.text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)
                       for b in every], np.int64)
    offsets = np.concatenate([[0], np.cumsum([len(page) for page in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array(tokens), pa.array([b.text for b in every], pa.string()), pa.array([b.article for b in every], pa.bool_())], names=["token", "text", "article"]))


def content_blocks(page: str) -> Column:
    return F.arrow_udf(_content_blocks, BLOCKS)(F.col(page))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The tokens that the pages of a host share: (host, template), a list of (token, share of the pages).

    ``pages`` has host, page (a number that equal pages share) and blocks.  Tokens that occur equally often on each page are
    a class.  A class is told by the sum of its pages' numbers, each times the occurrences, and is valid when its
    tokens stand in the same order on every page.
    """
    different = pages.groupBy("host", "page").agg(F.first("blocks.token").alias("tokens"))
    sizes = different.groupBy("host").agg(F.count("*").alias("all")).where(F.col("all") >= LEAST_PAGES)
    each = (different.join(sizes, "host").select("host", "all", "page", F.posexplode("tokens").alias("at", "token"))
            .groupBy("host", "all", "page", "token").agg(F.min("at").alias("at"), F.count("*").alias("times")))
    mark = F.xxhash64("page", "times").cast("decimal(20,0)")
    shared = (each.groupBy("host", "all", "token").agg(F.count("*").alias("held"), F.sum(mark).alias("class"))
              .where((F.col("held") >= LEAST_PAGES) & (F.col("held") >= NOTICE * F.col("all"))).select("host", "token", "class", (F.col("held") / F.col("all")).alias("share")))
    orders = (each.join(shared, ["host", "token"]).groupBy("host", "class", "page")
              .agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("at", "token"))).getField("token")).alias("order"))
              .groupBy("host", "class").agg((F.min("order") == F.max("order")).alias("valid")).where("valid"))
    return shared.join(orders, ["host", "class"]).groupBy("host").agg(F.collect_list(F.struct("token", "share")).alias("template"))


def extract_main_text(pages: DataFrame, *, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the main text of each in a column ``text``, its blocks joined by empty lines.

    The text is what a page puts into the slots of its host's template.  Templates are deduced from all pages of a host, equal
    ones counted once; a host with fewer than ``LEAST_PAGES`` different ones has none.  A marked article is a check on both sides: nothing
    inside it is dropped as template, and what ``NOTICE`` of the pages share outside it is none of its text.

    Null and empty pages give an empty text.  Pages without a host share no template.  A column already named
    ``text`` is replaced; all others are kept.
    """
    kept = [c for c in pages.columns if c != "text"]
    host, found, template = tables.unused(pages, "host", "blocks", "template")
    name = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1))
    parsed = pages.select(*kept, name.alias(host), content_blocks(page).alias(found))
    templates = deduce_templates(pages.select(name.alias("host"), F.xxhash64(page).alias("page"), content_blocks(page).alias("blocks")).where("host != ''"))
    joined = parsed.join(templates.select(F.col("host").alias(host), F.col("template").alias(template)), host, "left")
    marked = F.exists(found, lambda b: b["article"])
    common = F.transform(F.filter(template, lambda t: t["share"] > F.when(marked, NOTICE).otherwise(TEMPLATE)), lambda t: t["token"])
    # Arrays of bounded size: a template has no more tokens than 1 / NOTICE pages.
    dropped = F.coalesce(common, F.array().cast("array<long>"))
    text = F.array_join(F.transform(F.filter(found, lambda b: b["article"] | ~F.array_contains(dropped, b["token"])), lambda b: b["text"]), "\n\n")
    return joined.select(*kept, text.alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(tables.read(spark, source_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
