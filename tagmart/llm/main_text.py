"""The main text of a web page: the contiguous run of blocks with the highest score.

Words score positive and tags negative. What a tag costs is learned from labelled pages, that is pages whose own markup
says where the article is: tags that stand outside articles (lists, links, containers) cost more than those inside.
One pass over a page's blocks then finds the best run. Elements that are never article text (scripts, menus, forms,
adverts, reader comments) are taken out first, wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 1000
SAMPLE_BYTES = 65_536
SCALES = (1.0, 2.0, 4.0, 8.0)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|title|textarea|svg|iframe|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in a class, id or role, that mark what is never article text.
CHROME_TAGS = frozenset("nav footer aside form header menu dialog button".split())
CHROME_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|advertising|sponsored|promo|promotion|sidebar|nav|navbar|navigation|menu|breadcrumbs?"
    r"|cookies?|consent|notice|notification|alert|banner|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended"
    r"|footer|header|masthead|login|signup|search|widget|toolbar|pagination|pager|complementary|contentinfo)(?![a-z])",
    re.I,
)
COMMENT_NAMES = re.compile(r"(?<![a-z])(?:comments?|commentlist|disqus|replies|respond)(?![a-z])", re.I)
NAMED = re.compile(r"(?:\s|^)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = ("article", "main")


@dataclass
class Block:
    """Text between two block-level tags, with the tags since the block before it and the tags inside it."""

    before: list[str]
    inside: list[str] = field(default_factory=list)
    text: str = ""
    labelled: bool = False

    @property
    def words(self) -> int:
        return len(self.text.split())


def _spans(tokens: list[re.Match]) -> dict[int, int]:
    """The position of each opening tag's closing tag; unclosed elements are left out."""
    waiting: dict[str, list[int]] = {}
    closed = {}
    for k, token in enumerate(tokens):
        if (tag := token["tag"]) and (tag := tag.lower()) not in VOID:
            if not token["end"]:
                waiting.setdefault(tag, []).append(k)
            elif waiting.get(tag):
                closed[waiting[tag].pop()] = k
    return closed


def _inside(spans: Iterable[tuple[int, int]], size: int) -> list[bool]:
    """For every position, whether it lies within one of the spans."""
    change = [0] * (size + 1)
    for start, end in spans:
        change[start + 1] += 1
        change[end] -= 1
    return [depth > 0 for depth in accumulate(change)]


def _name(token: re.Match, in_article: bool) -> str:
    """What a tag's class, role and id call it.

    Ids made from titles (``related-work``, ``search-methods``) say nothing about an element's part in the page. So a
    heading's id never counts, and inside an article an id only counts if it is nothing but one of the words.
    """
    tag, names = token["tag"].lower(), []
    for kind, value in NAMED.findall(token["more"]):
        value = value.strip("\"'")
        if kind.lower() == "id" and (tag in HEADINGS or in_article and not (
            COMMENT_NAMES.fullmatch(value) or tag != "section" and CHROME_NAMES.fullmatch(value)
        )):
            continue
        names.append(value)
    return " ".join(names)


def _chrome(tokens: list[re.Match], closed: dict[int, int]) -> dict[int, int]:
    """Where elements that hold no article text begin and end.

    An element around the article itself is no chrome, whatever its name. Where no element is marked as the article,
    the main heading stands for it. Takes time in proportion to the page.
    """
    size = len(tokens)
    tags = {k: tokens[k]["tag"].lower() for k in closed}
    marked = _inside([(k, closed[k]) for k in closed if tags[k] in ARTICLE], size)
    names = {k: _name(tokens[k], marked[k]) for k in closed}
    remarks = {k for k in closed if COMMENT_NAMES.search(names[k]) and tags[k] not in ("body", "html", "main")}
    in_remarks = _inside([(k, closed[k]) for k in remarks], size)
    articles = [k for k in closed if tags[k] in ARTICLE and k not in remarks and not in_remarks[k]]
    in_article = _inside([(k, closed[k]) for k in articles], size)
    heads = [k for k in closed if tags[k] == "h1"]
    anchors = [*(articles or heads), *(h for h in heads if in_article[h])]
    before = [0] * (size + 1)
    for k in anchors:
        before[k + 1] += 1
    before = list(accumulate(before))
    found = {}
    for k, end in closed.items():
        own = tags[k] in CHROME_TAGS or CHROME_NAMES.search(names[k]) or k in remarks
        if own and (k in remarks or tags[k] not in ("body", "html", *ARTICLE)) and before[end] == before[k + 1]:
            found[k] = end
    return found


def split_blocks(html: str) -> list[Block]:
    """A page's blocks in order, without what is never article text."""
    tokens = list(TOKEN.finditer(html))
    closed = _spans(tokens)
    chrome = _chrome(tokens, closed)
    in_article = _inside([(k, end) for k, end in closed.items() if tokens[k]["tag"].lower() in ARTICLE and k not in chrome], len(tokens))
    blocks, current, parts, skip = [], Block([]), [], -1

    def close() -> None:
        current.text = " ".join(unescape("".join(parts)).split())
        parts.clear()

    for k, token in enumerate(tokens):
        if k <= skip:
            continue
        tag = token["tag"] and token["tag"].lower()
        if tag and tag not in INLINE or k in chrome:
            close()
            if current.text:
                blocks.append(current)
                current = Block([])
            else:
                current = Block(current.before + current.inside)
        if k in chrome:
            skip = chrome[k]
        elif tag:
            (current.before if tag not in INLINE else current.inside).append(token["end"] + tag)
            parts.append(" " * (tag == "br"))
        elif token["text"]:
            parts.append(token["text"])
            current.labelled = current.labelled or in_article[k]
    close()
    return [*blocks, current] if current.text else blocks


@dataclass(frozen=True)
class TagCosts:
    """What each tag costs, in words; unknown tags cost ``other``."""

    costs: dict[str, float]
    other: float = 1.0

    def of(self, tags: list[str]) -> float:
        return sum(self.costs.get(t, self.other) for t in tags)

    def best_run(self, blocks: list[Block]) -> tuple[int, int]:
        """The first and the end of the run of blocks with the highest total; of equal runs, the longest."""
        best, first, end, total, start = 0.0, 0, 0, 0.0, 0
        for k, block in enumerate(blocks):
            total -= self.of(block.before)
            if total < 0:
                total, start = 0.0, k
            total += block.words - self.of(block.inside)
            if total >= best and total > 0:
                best, first, end = total, start, k + 1
        return first, end


#: Tags of text, and what they cost where labelled pages say nothing.
PLAIN = dict.fromkeys("p b i em strong span br h1 h2 h3 h4 blockquote pre code sub sup".split(), 0.0)
PLAIN |= dict.fromkeys("ul ol li dl dt dd table tbody tr td th figure figcaption".split(), 0.1)
DEFAULT = TagCosts({t: c for tag, c in PLAIN.items() for t in (tag, f"/{tag}")})


def learn_costs(pages: list[str]) -> TagCosts:
    """Costs from pages that mark their article; tags seen more outside articles than inside cost more.

    The cost of a tag is the log-odds of standing outside, times the scale that finds most articles exactly.
    """
    inside, outside = Counter(), Counter()
    labelled = [b for b in map(split_blocks, pages) if any(x.labelled for x in b)]
    for blocks in labelled:
        last = False
        for block in blocks:
            (inside if last and block.labelled else outside).update(block.before)
            (inside if block.labelled else outside).update(block.inside)
            last = block.labelled
    if not labelled:
        return DEFAULT
    odds = {t: log((outside[t] + 1) / (inside[t] + 1)) for t in inside | outside}

    def exact(costs: TagCosts) -> int:
        return sum([b.labelled for b in blocks] == [a <= k < e for k in range(len(blocks))]
                   for blocks in labelled for a, e in [costs.best_run(blocks)])

    tried = [TagCosts(DEFAULT.costs | {t: max(0.0, scale * x) for t, x in odds.items() if t.strip("/") not in PLAIN}) for scale in SCALES]
    return max(tried, key=exact)


def extract(html: str | None, costs: TagCosts) -> str:
    """The main text: blocks in page order with an empty line between them; empty for a null or wordless page."""
    blocks = split_blocks(html) if html else []
    first, end = costs.best_run(blocks)
    return "\n\n".join(b.text for b in blocks[first:end])


def fit_costs(pages: DataFrame, html: str = "html", rows: int = SAMPLE_PAGES) -> TagCosts:
    """Learn from up to ``rows`` pages of at most ``SAMPLE_BYTES``, chosen by a hash of the page.

    Tasks only hand on pages within a range of hashes that holds about twice that many, however large the table is.
    """
    share = min(1.0, 2 * rows / max(1, pages.count()))
    place = F.xxhash64(html)
    marked = pages.select(F.col(html).alias("html"), place.alias("place")).where(
        "octet_length(html) <= %d AND html ILIKE ANY ('%%<article%%', '%%<main%%')" % SAMPLE_BYTES
    )
    some = marked.where(F.col("place") < int(-(2**63) + share * (2**64 - 2**12))) if share < 1 else marked
    return learn_costs([r.html for r in some.orderBy("place", "html").limit(rows).collect()])


def main_text(html: Column, costs: TagCosts) -> Column:
    """The main text of a column of pages."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract(p, costs) for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(html)
