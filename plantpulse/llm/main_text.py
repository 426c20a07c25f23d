"""The main text of web pages, without menus, notices, adverts and comments.

A page is cut into blocks at its block-level tags.  A first pass decides
blocks by their markup, share of links, share of stop words and length.  The
second gives each ambiguous block, such as a heading or a short paragraph, the
label of the nearest decided one.  Near means inside the same elements first,
in an element of the same kind second, and few blocks away third.  So the last
short paragraph of an article does not go with the footer that follows it, nor
one between two adverts with these.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantpulse.llm.columns import PART_BYTES, map_batches
from plantpulse.llm.hashing import groups_of, text_offsets
from plantpulse.sources.tables import read_table

#: A block whose text stands in links to this share is no running text.
MAX_LINKED = 0.5
#: Running text has this many characters and this share of stop words at least.
MIN_CHARS, MIN_STOP_WORDS = 80, 0.12

#: Frequent function words of the languages that stop-word density works for.
STOP_WORDS = frozenset(
    """
    the of and to in a is that for it was on are as with be at by this have from or not
    de la le et les des en un une du que qui est pour dans par sur au pas ne se ce avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch es
    el y los del las con no una su para al lo como más o pero
    di che è per non sono da i gli nel della
    e do os em um uma não é com
    het van een op te dat niet zijn
    """.split()
)

#: Elements whose content is not text of the page.
RAW = {"script", "style", "textarea", "title", "iframe", "template", "xmp"}
#: Elements that begin and end a block of text.
BLOCKS = set(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol p pre
    section summary table tbody td tfoot th thead tr ul
    """.split()
)
#: Inline elements that hold controls instead of text.
CONTROLS = {"button", "select", "option", "label", "svg", "object", "canvas"}
EMPTY = {"hr"}
ARTICLES = {"article", "main"}
BOILERPLATE = {"head", "nav", "footer", "aside", "form", "dialog", "menu", "noscript", "header", *CONTROLS}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "form"}
#: Words in the class or id of an element that tell what it is for.
PURPOSES = set(
    """
    ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies
    consent gdpr notice notification popup modal overlay newsletter subscribe signup login nav navbar navigation menu
    breadcrumb breadcrumbs masthead header footer sidebar widget related recommended share sharing social comment
    comments reply replies disqus pagination pager toolbar copyright
    """.split()
)
#: A class such as ``has-sidebar`` or ``comments-open`` describes the layout around it.
LAYOUT = {"has", "no", "with", "without", "is", "open", "closed", "enabled", "disabled"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>|<[a-zA-Z][^>]*+(?:>|\Z)", re.DOTALL
)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.IGNORECASE)
_WORDS = re.compile(r"[^\W\d_]+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    linked: int  #: characters inside links
    heading: bool
    boilerplate: bool  #: lies in an element that holds no main text
    article: int  #: depth of the article element around it, 0 if there is none
    dip: int  #: depth of the innermost element that holds both this block and the one before
    place: tuple[str, int]  #: name and depth of the element that it stands in


def _serves(attributes: str) -> bool:
    """Whether class, id or role say that an element is a menu, an advert or the like."""
    for name, value in _NAMED.findall(attributes):
        for word in value.strip("\"'").split():
            parts = [p.lower() for p in _NAME_PARTS.findall(word)]
            if name.lower() == "role" and word.lower() in ROLES:
                return True
            if name.lower() != "role" and not LAYOUT.intersection(parts) and PURPOSES.intersection(parts[:1] + parts[-1:]):
                return True
    return False


def blocks(page: str) -> Iterator[Block]:
    """Blocks of a page in reading order; markup may be broken or cut off."""
    open_ = [("", False, 0)]  # name, whether boilerplate, depth of the article
    text: list[str] = []
    linked, links, dip, heading = 0, 0, 0, False

    def close(depth: int) -> None:
        nonlocal dip
        del open_[depth:]
        dip = min(dip, depth)

    def block() -> Iterator[Block]:
        nonlocal linked, dip
        found = " ".join(markup.unescape("".join(text)).split())
        text.clear()
        if found:
            name, boilerplate, article = open_[-1]
            yield Block(found, linked, heading, boilerplate, article, dip, (name, len(open_)))
            dip = len(open_)
        linked = 0

    at, size = 0, len(page)
    while at < size:
        tag = _TOKEN.search(page, at)
        piece = page[at : tag.start() if tag else size]
        text.append(piece)
        linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else size
        elif name == "a":
            links = 0 if tag[1] else 1
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS or name in CONTROLS:
            yield from block()
            if tag[1]:
                depth = next((d for d in range(len(open_) - 1, max(0, len(open_) - 500), -1) if open_[d][0] == name), 0)
                if depth:
                    close(depth)
            elif name not in EMPTY:
                links = 0
                if open_[-1][0] == "p" or (name == open_[-1][0] and name in ("li", "td", "th", "dt", "dd", "option")):
                    close(len(open_) - 1)
                if name == "body":
                    close(1)
                _, boilerplate, article = open_[-1]
                own = name not in ("html", "body") and _serves(tag[3])
                if name in ARTICLES and not own and not any(o[0] in ("nav", "aside", "footer") for o in open_[-20:]):
                    boilerplate, article = False, article or len(open_) + 1
                elif own or (name in BOILERPLATE and not (name == "header" and article)):
                    boilerplate = True
                open_.append((name, boilerplate, article))
            heading = open_[-1][0] in ("h1", "h2", "h3", "h4", "h5", "h6")
    yield from block()


def _decided(b: Block) -> bool | None:
    """Label of a block by its own features, None if they do not tell."""
    if b.boilerplate:
        return False
    if b.linked > MAX_LINKED * len(b.text):
        return None if b.heading else False
    words = _WORDS.findall(b.text.lower())
    if len(b.text) >= MIN_CHARS and sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words):
        return True
    return None


def _nearest(found: list[Block], labels: list[bool | None], wanted: bool) -> Iterator[tuple[int, bool, int, bool]]:
    """How near the last block labelled ``wanted`` before each one is, greater values being nearer, and ``wanted``."""
    place, depth, away = None, 0, 0
    for b, label in zip(found, labels):
        depth, away = min(depth, b.dip), away + 1
        yield depth, b.place == place, -away, wanted
        if label is wanted:
            place, depth, away = b.place, 1 << 30, 0


def main_text(page: str) -> str:
    """The main text of one page, its blocks joined by an empty line."""
    found = list(blocks(page))
    labels = [_decided(b) for b in found]
    # If articles hold most of the running text, what stands outside is not part of it.
    running = [(b.article > 0, len(b.text)) for b, label in zip(found, labels) if label]
    inside = sum(n for own, n in running if own)
    if any(b.article and not b.boilerplate for b in found) and 2 * inside >= sum(n for _, n in running):
        labels = [label if b.article else False for b, label in zip(found, labels)]
    # Seen from the end, a block's dip belongs to the one after it.
    turned = [b._replace(dip=d) for b, d in zip(found[::-1], [0, *(b.dip for b in found[:0:-1])])]
    # An advert or form within an article says nothing about the blocks around it.
    telling = [None if b.boilerplate and b.article else label for b, label in zip(found, labels)]
    sides = [list(_nearest(found, telling, w)) for w in (True, False)]
    sides += [list(_nearest(turned, telling[::-1], w))[::-1] for w in (True, False)]
    kept = []
    for b, label, *near in zip(found, labels, *sides):
        if label is None:
            # The article counts as a decided neighbour that is farther than all blocks in it.
            near = [s for s in near if s[0]] + [(b.article, False, -len(found) - 1, True)] * (b.article > 0)
            # A block midway between text and boilerplate is boilerplate; one without neighbours is text.
            label = all(s[3] for s in near if s[:3] == max(near)[:3])
        if label:
            kept.append(b.text)
    return "\n\n".join(kept)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text`` and ``n_chars``, its code points.

    Other columns and all rows stay; columns that are named ``text`` or
    ``n_chars`` already are replaced.  A null or empty page, and one without
    main text, gets an empty text.  Pages are read whole, whatever their length.
    """
    pages = pages.select(*[c for c in pages.columns if c == html or c.lower() not in ("text", "n_chars")])
    at = pages.columns.index(html)
    fields = [f for f in pages.schema.fields if f.name != html]
    out = T.StructType([*fields, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in groups_of(text_offsets(batch.column(at)), PART_BYTES):
                part = batch.slice(i, j - i)
                texts = [main_text(page or "") for page in part.column(at).to_pylist()]
                rest = [part.column(k) for k in range(part.num_columns) if k != at]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=out.names)

    return map_batches(pages, run, out)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
