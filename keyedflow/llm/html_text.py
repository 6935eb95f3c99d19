"""The main text of web pages, from containers that the pages of a host agree on.

Every page scores its containers by the prose they hold, widens the best one to the
title and the prose beside it, and names it by its path of tags and classes, with
numbers left out so that pages of one template give one path. Spark counts these
votes per host. Each page is then read again and gives the text of the containers on
its host's winning path.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.session import job

#: Elements whose content is never prose, and elements that hold what surrounds an article.
#: Annotations repeat a formula in another notation and are not displayed.
RAW = "script|style|noscript|template|svg|iframe|textarea|select|title|annotation-xml|annotation|object|canvas"
ASIDE_TAGS = {"nav", "footer", "aside", "menu", "dialog", "button", "head", "header"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Words in an element's class or id that mark it as not part of an article: those of
#: texts that can be longer than the article, and those that also name page-wide layouts.
OTHER_TEXT_WORDS = set("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion related recommended
    comment comments commentlist disqus respond reply replies discussion cookie cookies consent gdpr notice
""".split())
ASIDE_WORDS = OTHER_TEXT_WORDS | set("""
    banner nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager toolbar
    footer sidebar aside widget notification alert popup modal overlay
    share sharing social subscribe subscription newsletter signup login search form copyright
""".split())
#: The same, but only outside an article, whose own header holds its title.
HEADER_WORDS = {"header", "masthead"}
#: Before such a word, these tell of an article's header.
ARTICLE_WORDS = {"article", "content", "entry", "page", "post", "story"}
#: Words that only tell what kind of part an element is. Within an article, "related-posts"
#: is an aside, while "related-work" is one of its sections.
PART_WORDS = set("""
    area article articles bar block body bottom box button buttons card column container content cta entry group
    icons inline inner item items js label left link links list main message page panel post posts reader right row
    section site slot stories text thread title tools top unit user wrap wrapper zone
""".split())
#: Words that also head sections of articles.
HEADING_WORDS = {"discussion"}
#: Before another word, these tell of a part that the element has or lacks, not what it is.
HAVING_WORDS = {"has", "have", "with", "no", "without"}
#: Ids of sections within an article repeat their headings, save for these.
SECTION_IDS = {"comments", "commentlist", "disqus", "respond"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr",
          "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mstyle", "mpadded", "mphantom", "merror",
          "menclose", "mfrac", "msqrt", "mroot", "msub", "msup", "msubsup", "munder", "mover", "munderover", "mmultiscripts"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "dd", "dt", "td", "th", "figcaption"}
ARTICLES = {"article", "main"}
LANDMARKS = {"article", "main", "h1"}
TITLES = {"h1", "h2"}
#: Elements whose ids are made from their text.
LABELS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt"}
#: So many characters outside of links are prose.
LEAST_PROSE = 25

# Tags are read as browsers do: a quote only counts where a value starts, comments may end at
# once, and what is left open lasts to the end of the page. No part is tried twice, so a
# page takes time in proportion to its length.
_attributes = r"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*+)?+)?+)*+"
_markup = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<svg(?=[\s/]){_attributes}(?<=/)>"
    rf"|<({RAW})(?=[\s/>]){_attributes}(?:>.*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_attributes})(?:>|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)", re.S | re.I)
_attribute = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*+))?+)?+")
_ends_in_value = re.compile(r"=\s*[^\s\"'>][^\s>]*\Z")
_word = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An element, with what it takes over from its parent, so that no text has to look up the tree.

    ``path`` numbers the element's path among those of the page. ``block`` is the nearest
    element that is not inline, ``holder`` the nearest that is no paragraph either; both
    may be the element itself. ``region`` is the nearest element marked as an aside, itself
    included, or the page's root.
    """

    __slots__ = ("tag", "path", "first", "last", "score", "parent", "region", "block", "holder", "linked", "paragraph",
                 "inline", "article", "landmarks", "certain", "hidden", "heads", "words", "kept", "prose", "holds")

    def __init__(self, tag: str, path: int, first: int, parent: Element | None):
        self.tag, self.path, self.first, self.last = tag, path, first, None
        self.score, self.parent, self.region = 0.0, parent, parent.region if parent else self
        inner = parent is not None and tag in INLINE
        self.block = parent.block if inner else self
        self.holder = parent.holder if inner or parent and tag in PARAGRAPHS else self
        self.linked = tag == "a" or self.holder is not self and parent.linked
        self.paragraph = tag == "p" or inner and parent.paragraph
        self.inline = (parent.inline if tag in parent.inline else parent.inline | {tag}) if inner else frozenset()
        self.article = tag in ARTICLES or parent is not None and parent.article
        self.landmarks = parent.landmarks if parent else frozenset()
        if tag in LANDMARKS and tag not in self.landmarks:
            self.landmarks |= {tag}

    def mark(self, certain: bool, words: set[str], heads: bool = False) -> None:
        """Start a region. It is ``hidden`` if it or one around it is certainly no part of an article."""
        self.region, self.certain, self.words, self.heads = self, certain, words, heads
        self.hidden = certain or self.parent is not None and self.parent.region.hidden
        self.kept, self.prose, self.holds = False, 0, set()
        self.landmarks = frozenset({self.tag} & LANDMARKS)

    @property
    def aside(self) -> bool:
        return not self.region.kept


class Page:
    """The text pieces of a page in order, None between blocks, and the elements that span them."""

    def __init__(self, source: str):
        self.pieces: list[str | None] = []
        self.steps: dict[tuple[int, str], int] = {}
        self.root = node = Element("", 0, 0, None)
        node.mark(False, set())
        node.kept = True
        self.elements, self.regions, self.owners, at = [node], [], [], 0
        self.open = Counter()
        for found in _markup.finditer(source):
            self._text(source[at:found.start()], node)
            at = found.end()
            closing, tag, attributes = found[2], (found[3] or "").lower(), found[4]
            if not tag:
                continue
            if tag not in INLINE:
                self.pieces.append(None)
            if closing:
                node = self._close(node, tag)
            elif tag not in EMPTY and (not attributes.endswith("/") or _ends_in_value.search(attributes)):
                node = self._open(node, tag, attributes)
        self._text(source[at:], node)
        while node:
            node.last, node = len(self.pieces), node.parent
        self._keep_wrappers()
        for k, owner in self.owners:
            if owner.aside:
                self.pieces[k] = ""
            else:
                self._score(len(self.pieces[k].strip()), owner)

    def _open(self, node: Element, tag: str, attributes: str) -> Element:
        if tag not in INLINE and node.paragraph:  # ends a paragraph that was left open
            node = self._close(node, "p")
        names = {}
        for name, a, b, c in _attribute.findall(attributes) if attributes else ():
            names.setdefault(name.lower(), a or b or c)
        own = names.get("class") or names.get("id") or ""
        path = node.path
        if tag not in INLINE:
            name = re.sub(r"[\d/]+", "", own.split()[0]) if own.split() else ""
            path = self.steps.setdefault((path, f"{tag}.{name}" if name else tag), len(self.steps) + 1)
        parent, node = node, Element(tag, path, len(self.pieces), node)
        self.open[tag] += 1
        words, role = _name_words(names, tag, parent) if own else set(), names.get("role", "").lower()
        if tag in ("html", "body") or tag in ARTICLES and not parent.region.words & OTHER_TEXT_WORDS:
            words = set()  # such names tell what a page or an article has
        if tag == "form" or role == "form":
            words.add("form")
        certain = tag in ASIDE_TAGS or role in ASIDE_ROLES
        if (tag == "header" or words & HEADER_WORDS) and parent.article:
            words, certain = words - HEADER_WORDS, certain and tag != "header"
        heads = "header" in words and not words & ASIDE_WORDS and bool(words & ARTICLE_WORDS)
        if certain or words & (ASIDE_WORDS | HEADER_WORDS):
            node.mark(certain and not (heads and tag == "header"), words, heads)
            self.regions.append(node)
        if tag not in INLINE:
            self.elements.append(node)
        return node

    def _close(self, node: Element, tag: str) -> Element:
        """Close the innermost open ``tag`` and all within; an end without a start is ignored.

        So is the end of an inline element around the current block.
        """
        if tag not in node.inline if tag in INLINE else not self.open[tag]:
            return node
        while True:
            node.last = len(self.pieces)
            self.open[node.tag] -= 1
            if node.tag == tag:
                return node.parent
            node = node.parent

    def _text(self, text: str, owner: Element) -> None:
        if not text:
            return
        self.owners.append((len(self.pieces), owner))
        self.pieces.append(text)
        if length := len(text.strip()):
            owner.region.prose += 0 if owner.linked else length
            owner.region.holds |= owner.landmarks

    def _score(self, credit: float, owner: Element) -> None:
        credit, node = -credit if owner.linked else credit, owner.holder
        for _ in range(3):
            node.score += credit
            credit, node = credit / 2, node.parent and node.parent.block
            if node is None:
                break

    def _keep_wrappers(self) -> None:
        """Lift the marks around the page's article: a form or a layout's name can span the whole page."""
        free = self.root

        def wraps(region: Element) -> bool:
            if region.prose <= free.prose or region.hidden:
                return False
            if region.holds & {"h1", "main"} - free.holds:
                return True
            if region.words & OTHER_TEXT_WORDS:
                return "article" in region.holds and not free.prose
            return ("article" in region.holds and not free.holds & ARTICLES
                    or region.prose >= max(LEAST_PROSE, 10 * free.prose))

        around = max(filter(wraps, self.regions), default=free, key=lambda region: (
            bool(region.holds & {"h1", "main"} or not region.words & OTHER_TEXT_WORDS), region.prose))
        for region in self.regions:
            same = region.path == around.path and region.tag == around.tag
            titles = region.heads and "h1" in region.holds - free.holds - around.holds
            if (same or titles) and not region.hidden:
                while not region.kept:
                    region.kept, region = True, region.parent.region

    def best(self) -> tuple[Element, Element]:
        """The container with most prose, and the one that also holds its title and the prose beside it.

        Both are the article, if there is one around it.
        """
        best = max((e for e in self.elements if not e.aside and e.tag not in PARAGRAPHS), key=lambda e: e.score)
        articles = [above for above in _up(best) if above.tag in ARTICLES]
        if articles:
            return articles[-1], articles[-1]
        return best, self._with_neighbours(best)

    def _with_neighbours(self, best: Element) -> Element:
        shown = [(k, owner.block.tag in TITLES, owner.linked, len(self.pieces[k].strip())) for k, owner in self.owners
                 if not owner.aside and self.pieces[k].strip()]
        start, end = (bisect_left(shown, (at,)) for at in (best.first, best.last))
        untitled = any(heads for _, heads, _, _ in shown[:start]) and not any(heads for _, heads, _, _ in shown[start:end])
        whole, prose, links, title = best, 0, 0, False
        for above in _up(best.parent):
            first, last = bisect_left(shown, (above.first,)), bisect_left(shown, (above.last,))
            for k, heads, linked, length in shown[first:start] + shown[end:last]:
                title = title or heads and k < best.first
                prose, links = (prose, links + length) if linked and not heads else (prose + length, links)
            start, end = first, last
            if prose > links and (title or prose >= LEAST_PROSE):
                whole, untitled = above, untitled and not title
                prose, links, title = 0, 0, False
                if not untitled:
                    break
            elif not untitled and prose + links:
                break
        return whole

    def path_of(self, element: Element) -> str:
        """The tags and classes from the page's root to the element, without inline elements."""
        return "".join(f"/{step}" for step in reversed([*self._steps_to(element.path)]))

    def _steps_to(self, path: int):
        around = {below: above_and_step for above_and_step, below in self.steps.items()}
        while path:
            path, step = around[path]
            yield step

    def _number_of(self, path: str | None) -> int | None:
        """The number of a path that some element of the page has, else None."""
        number = None if path is None else 0
        for step in (path or "").split("/")[1:]:
            number = self.steps.get((number, step))
        return number

    def text(self, path: str | None) -> str:
        """The blocks within all elements on ``path``; by the page's own best container if it has none there.

        A page whose prose lies on ``path`` also gives the title and the prose beside it.
        """
        number = self._number_of(path)
        chosen = [e for e in self.elements if e.path == number and not e.aside]
        best, whole = self.best()
        if not chosen or best.path == number:
            chosen = [e for e in self.elements if e.path == whole.path and not e.aside]
        blocks, end = [], 0
        for e in chosen:
            if e.last > end:  # one within another counts once
                blocks.append("".join(" " if piece is None else piece for piece in self.pieces[max(e.first, end):e.last]))
                end = e.last
        return " ".join(html.unescape(" ".join(blocks)).split())


def _up(node: Element | None):
    while node:
        yield node
        node = node.parent


def _name_words(names: dict[str, str], tag: str, parent: Element) -> set[str]:
    """The words of an element's class and id that tell what it is.

    Within an article, only names that say nothing else count.
    """
    kind, label = names.get("class") or "", names.get("id") or ""
    if tag in LABELS or tag in INLINE and parent.tag in LABELS:
        label = ""
    elif parent.article and (tag == "section" or "section" in kind.lower()) and label.lower() not in SECTION_IDS:
        label = ""
    told = set()
    for name in [*kind.split(), *label.split()]:
        words = [word.lower() for word in _word.findall(name) if len(word) > 1]
        if parent.article and not set(words) <= (ASIDE_WORDS | HEADER_WORDS | PART_WORDS) - HEADING_WORDS:
            continue
        told.update(word for before, word in zip(["", *words], words) if before not in HAVING_WORDS)
    return told


def host_of(url: Column) -> Column:
    """What a page's template belongs to: the host of its address, null without one."""
    host = F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    return F.when(host != "", host)


def _each(parts, schema, row):
    return corpus.batches((row(*values) for part in parts for values in zip(*(c.to_pylist() for c in part.columns))),
                          schema, lambda row: len(row[-1] or ""))


def _vote(host: str, source: str) -> tuple[str, str]:
    page = Page(source)
    return host, page.path_of(page.best()[1])


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of a host prefer, from (host, html)."""
    schema = pa.schema([("host", pa.string()), ("path", pa.string())])
    votes = (pages.filter("host is not null").select("host", "html")
             .mapInArrow(lambda parts: _each(parts, schema, _vote), "host string, path string"))
    return (votes.groupBy("host", "path").count().groupBy("host")
            .agg(F.max_by("path", F.struct("count", "path")).alias("path")))


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url and text.

    White space is one space within and between blocks, and character references are
    decoded. A page without text, or a null one, gives an empty string. A page without
    an address, or without its host's winning path, uses its own best container.
    Repeated rows are read each; other columns are ignored.
    """
    pages = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                         F.coalesce(F.col(html_column), F.lit("")).alias("html")).withColumn("host", host_of(F.col("url")))
    # Read back from storage, the paths have a known size: Spark sends them to all
    # tasks if they are few, and otherwise joins by host and splits crowded hosts.
    paths = corpus.stored(host_paths(pages), "host-paths")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
    return (pages.join(paths, "host", "left").select(F.col("page_id").cast("long"), "url", "path", "html")
            .mapInArrow(lambda parts: _each(parts, schema, lambda page_id, url, path, source:
                                            (page_id, url, Page(source).text(path))),
                        "page_id long, url string, text string"))


@job
def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(corpus.table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
