"""Main text of web pages, by the features of their tag paths.

A page is read as text blocks, each with its path of tags from the root.  For
every path the length of its texts, their punctuation and the share of link
text are added up.  Running text is long and punctuated; menus, notices and
footers are short lists of links.  The ratios are smoothed over paths that
stand in the same container, fused with what the tags' own names say, and
paths under a share of the best one are dropped.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimcast.llm.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*+(?<=/)>"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|title|object)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+(?=>)|[^>]*+)>"
    r"|</?[a-zA-Z][^<>]*+\Z"
    r"|([^<]+|<)", re.DOTALL | re.IGNORECASE)
_HINT = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MARKS = re.compile(r"[.,;:!?…、。，！？]")

# Elements inside a block; all others start and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr img br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of the same group, up to the container that holds them.
CLOSED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
                  "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot div section article main body".split())
CONTENT = frozenset("article main".split())
BOILERPLATE = frozenset("nav footer aside button menu dialog head".split())
# Words in class, id or role that name what surrounds an article.
AROUND = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promoted related replies search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo".split())
# These elements hold the article too, whatever their names say.
UNNAMED = frozenset("html body main article".split())
# Names such as post-header are the head of the article itself.
OWN_HEAD = frozenset("article content entry page post story title".split())
# Words that go with those above in names of page parts.  Other words tell of the content, as in related-work or ad-hoc.
PARTS = frozenset(
    "a all area article articles bar block body bottom box btn button buttons center col column container content contents cta "
    "desktop div entry feed fixed float footer form global group head holder icon icons image img inline inner input item items "
    "left level line link links list logo main message mid middle mobile module more nav news outer overlay page panel pane policy "
    "post posts primary promo right row secondary section shell signup site slot social static sticky stories story sub "
    "tag tags text thread title toggle top unit user view wrap wrapper".split())
# Ids of headings are made from their words.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _hint(tag: str, attributes: str, inside: bool) -> str | None:
    """The word in class, id or role that names an element as surroundings; ``inside``: of an article."""
    for kind, *values in _HINT.findall(attributes) if attributes and tag not in UNNAMED else ():
        if kind.lower() == "id" and tag in HEADINGS:
            continue
        for name in "".join(values).lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            around = [w for w in words if w in AROUND]
            if around == ["header"] and (inside or not OWN_HEAD.isdisjoint(words)):
                continue
            if around and all(w in AROUND or w in PARTS for w in words):
                return around[0]
    return None


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int, bool, str, tuple[int, ...]]]:
    """Text blocks in page order: path, text, characters in links, is surroundings by its tags,
    ``article`` or ``main`` if in one, and the elements around it that may be surroundings."""
    stack: list[tuple[str, str, int]] = []
    parts: list[str] = []
    linked = links = 0

    def block() -> tuple[tuple[str, ...], str, int, bool, str, tuple[int, ...]] | None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        size, linked = linked, 0
        parts.clear()
        if not text:
            return None
        tags = {tag for tag, _, _ in stack}
        inside = next((tag for tag in ("article", "main") if tag in tags), "")
        around = not BOILERPLATE.isdisjoint(tags) or ("header" in tags and not inside)
        return (tuple(name for tag, name, _ in stack if tag not in INLINE), text, size, around, inside,
                tuple(place for _, _, place in stack if place >= 0))

    for token in _TOKEN.finditer(page):
        text = token[5]
        if text is not None:
            parts.append(text)
            linked += len(text) if links else 0
            continue
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE and (done := block()):
            yield done
        if token[2]:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not token[4].endswith("/"):
            if tag not in INLINE:
                ends = ("p",) + CLOSED_BY_NEXT.get(tag, ())
                for at in range(len(stack) - 1, -1, -1):
                    if stack[at][0] in HOLDERS:
                        break
                    if stack[at][0] in ends:
                        del stack[at:]
            hint = _hint(tag, token[4], any(t in CONTENT for t, _, _ in stack))
            stack.append((tag, f"{tag}.{hint}" if hint else tag, token.start() if hint or tag == "form" else -1))
        links = sum(t == "a" for t, _, _ in stack)
    if done := block():
        yield done


def main_text(page: str | None, least: float = 0.2) -> str:
    """The blocks of the article, joined by empty lines.

    These are all blocks in an article element that nothing marks as surroundings, and those
    elsewhere whose path scores at least ``least`` of the best path.  Forms and names don't mark
    an element that holds most of the text.
    """
    read = list(blocks(page or ""))
    root = next((tag for tag in ("article", "main") if any(b[4] == tag and not b[3] for b in read)), "")
    held: dict[int, int] = defaultdict(int)
    total = 0
    for _, text, _, around, inside, places in read:
        if not around and (inside == root or not root):
            total += len(text)
            for place in places:
                held[place] += len(text)
    found = [(path, text, in_links, around or any(2 * held[place] <= total for place in places), inside)
             for path, text, in_links, around, inside, places in read]
    length: dict[tuple[str, ...], int] = defaultdict(int)
    marks: dict[tuple[str, ...], int] = defaultdict(int)
    linked: dict[tuple[str, ...], int] = defaultdict(int)
    count: dict[tuple[str, ...], int] = defaultdict(int)
    weight: dict[tuple[str, ...], float] = {}
    for path, text, in_links, around, inside in found:
        length[path] += len(text)
        marks[path] += len(_MARKS.findall(text))
        linked[path] += in_links
        count[path] += 1
        weight[path] = max(weight.get(path, 0.0), 0.0 if around else 1.0 if inside else 0.15)
    own = {p: log1p(length[p] / count[p]) * (1 + log1p(marks[p] / count[p])) * max(0.0, 1 - linked[p] / max(length[p], 1))
           for p in length}
    # Paths in one container support each other: a heading is content if the text below it is.
    near: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0])
    for p, score in own.items():
        if weight[p]:
            near[p[:-1]][0] += score * length[p]
            near[p[:-1]][1] += length[p]
    fused = {p: weight[p] * (own[p] + near[p[:-1]][0] / near[p[:-1]][1]) / 2 if weight[p] else 0.0 for p in own}
    best = max(fused.values(), default=0.0)
    return "\n\n".join(
        text for path, text, in_links, around, inside in found
        if not around and ((inside and inside == root and (root == "article" or 2 * in_links <= len(text)))
                           or (fused[path] > 0 and fused[path] >= least * best)))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """Main text of every page: id, url, text, n_chars (code points).

    Null and empty pages give an empty text, and so do pages of menus and footers only.
    Repeated rows are each extracted; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_column, url_column, "text", "n_chars"])

    kind = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select(id_column, url_column, html_column).mapInArrow(
        extract, f"`{id_column}` {kind[id_column]}, `{url_column}` {kind[url_column]}, text string, n_chars bigint")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
