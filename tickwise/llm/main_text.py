"""The main text of web pages, by the best-scoring stretch of the page.

A page is a sequence of words and tags: words score positive, tags and the words
of links negative, and the stretch with the largest sum is the article.  The
scores come from whole pages whose markup names the article, with everything
around it counted: what is found mostly inside scores high.  An element whose
class, id or role says that it is a menu, an advert or the like only scores
lower.  A stretch that starts or ends within a marked article is extended to the
article's borders.  Elements that can't be read as text, or that HTML has for what surrounds
an article (`nav`, `footer`), are left out unless they hold the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
#: Elements whose content is text in another language than HTML.
RAW = {"script", "style"}
#: Elements for what surrounds an article, or for what can't be read.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "template", "noscript", "iframe", "svg", "object", "audio", "video", "canvas"}
#: Those of them that end the paragraph before them.
BLOCK_ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Words in an element's class, id or role that say the same.
ASIDE_LABELS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social",
    "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements without content and end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements without an end tag that a tag of the same group ends, and how far up to look for them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
LISTS = {"ul", "ol", "dl", "table", "menu"}
LOOK_UP = 100
#: Elements in which a block doesn't end the paragraph around them.
CLOSED_IN = ("button", "object", "svg")
#: What words of links and words beside the article score where the labelled pages don't tell.
LINK_SCORE = ASIDE_SCORE = -1.0
#: Scores without any labelled page.
DEFAULT_SCORES = {"": 1.0}
TAG_SCORE = -0.05
LABEL_PAGES = 2_000


def parts_of(page: str) -> list[tuple[str, str, bool, bool]]:
    """(kind, text, inside an article, beside it) of each tag and text of a page, without scripts and styles.

    A tag's kind is its name, its text empty.  A text's kind is "#link" in a
    link, "#item" in a list item, else "".  Beside the article is what an element
    of `ASIDE` or with a label of `ASIDE_LABELS` holds, except for an article in
    it.  On a page that marks no article, a label on an element with over half of
    the words says nothing.
    """
    # For each element beside the article: the one around it, the words in it, and whether only a label says so.
    around, words, by_label = [0], [0], [False]
    # Open elements: name, and what was the innermost element beside the article, and the number of open articles, before them.
    stack: list[tuple[str, int, int]] = []
    opened: Counter = Counter()
    parts, beside, inside, place, size = [], 0, 0, 0, len(page)

    def close(level: int) -> None:
        nonlocal beside, inside
        while len(stack) > level:
            name, beside, inside = stack.pop()
            opened[name] -= 1

    def close_last(names: set[str] | tuple[str, ...], stop: set[str] | tuple[str, ...] = (), most: int = size) -> None:
        if any(opened[name] for name in names):
            for level in range(len(stack) - 1, max(-1, len(stack) - 1 - most), -1):
                if stack[level][0] in names:
                    return close(level)
                if stack[level][0] in stop:
                    return None
        return None

    while place < size:
        match = MARKUP.search(page, place)
        text = page[place : match.start() if match else size]
        if text:
            words[beside] += len(text.split())
            parts.append(("#link" if opened["a"] else "#item" if opened["li"] else "", text, inside > 0, beside))
        if not match:
            break
        place = match.end()
        name, closing = (match[2] or "").lower(), match[1] == "/"
        if not name:
            continue
        if name in RAW:
            if not closing:
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, place)
                place = end.end() if end else size
            continue
        if closing:
            close_last((name,))
        elif name == "body":
            close(0)
        elif name not in VOID:
            if (name in BLOCKS or name in ASIDE) and name not in CLOSED_IN and not any(opened[n] for n in CLOSED_IN):
                close_last(("p",))
            if name in ENDED_BY:
                close_last(ENDED_BY[name], LISTS, LOOK_UP)
            stack.append((name, beside, inside))
            opened[name] += 1
            if name in ARTICLE:
                beside = beside if inside else 0
                inside += 1
            elif name != "html":
                labels = " ".join(a or b or c for a, b, c in LABEL.findall(match[3])).lower() if match[3] else ""
                sure = name in ASIDE or name == "header" and not inside
                # Within an article, "related-work" or "share-price" name a part of it.
                if sure or labels and ASIDE_LABELS.intersection(labels.split() if inside else WORD.findall(labels)):
                    around.append(beside)
                    words.append(0)
                    by_label.append(not sure)
                    beside = len(around) - 1
        parts.append((name, "", inside > 0, beside))
    marked = any(within and text.strip() for _, text, within, _ in parts)
    total = sum(words)
    for i in range(len(around) - 1, 0, -1):
        words[around[i]] += words[i]
    out = [False]
    for i in range(1, len(around)):
        out.append(out[around[i]] or not (by_label[i] and not marked and 2 * words[i] > total))
    return [(kind, text, within, out[i]) for kind, text, within, i in parts]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the consecutive scores with the largest sum; the first and then longest such, empty if none is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best > 0 and start == found[0]:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, scores: dict[str, float]) -> str:
    """The article of one page: its blocks in order, joined by newlines, empty if there is none.

    Character references are decoded, and white space within a block becomes
    one space.  `scores` has a word's score under "" and tags' under their names.
    """
    parts = parts_of(page)
    word = scores.get("", 1.0)
    of_text = {"": word, "#item": scores.get("#item", word), "#link": scores.get("#link", LINK_SCORE)}
    values = []
    for kind, text, _, beside in parts:
        if text:
            values.append((ASIDE_SCORE if beside else of_text[kind]) * len(text.split()))
        else:
            values.append(0.0 if beside else scores.get(kind, TAG_SCORE))
    first, last = best_stretch(values)
    # Lists and links at either end of a marked article belong to it.
    if first < last:
        while first and parts[first][2] and parts[first - 1][2]:
            first -= 1
        while last < len(parts) and parts[last - 1][2] and parts[last][2]:
            last += 1
    blocks, block = [], []
    for kind, text, _, beside in [*parts[first:last], ("p", "", False, False)]:
        if text:
            if not beside:
                block.append(text)
        elif kind == "br":
            block.append(" ")
        elif (kind in BLOCKS or kind in BLOCK_ASIDE) and block:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    return "\n".join(filter(None, blocks))


def learn_scores(pages: DataFrame, html_column: str = "html", label_pages: int = LABEL_PAGES) -> dict[str, float]:
    """Scores of words and tags from about `label_pages` of the pages that mark their article.

    A score is the log-odds of lying inside the article, over the whole page, with
    words held above zero, tags and the words of links below.  Pages are drawn by a hash of their content, so the
    same pages always give the same scores.
    """
    labelled = pages.select(F.col(html_column).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    total = labelled.count()
    if not total:
        return DEFAULT_SCORES
    share = min(1.0, label_pages / total)
    sample = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column("html"):
                for tag, text, inside, _ in parts_of(page.as_py()):
                    seen[tag if tag in BLOCKS or text or tag in ("a", "b", "i", "br", "span") else "other", inside] += len(text.split()) if text else 1
        rows = [{"tag": tag, "inside": inside, "n": n} for (tag, inside), n in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"tag": pa.string(), "inside": pa.bool_(), "n": pa.int64()}))

    counts = sample.mapInArrow(count, "tag string, inside boolean, n bigint").groupBy("tag").pivot("inside", [True, False])
    scores = {}
    for tag, inside, outside in counts.agg(F.sum("n")).collect():
        odds = math.log(((inside or 0) + 1) / ((outside or 0) + 1))
        scores[tag] = max(odds, 1.0) if not tag else odds if tag == "#item" else min(odds, 0.0) + TAG_SCORE
    return {"": 1.0} | scores


def extract(pages: DataFrame, html_column: str = "html", label_pages: int = LABEL_PAGES) -> DataFrame:
    """`pages` with `main_text` added (replacing a column of that name): the article of each whole page.

    Null or empty pages, and pages without an article, give an empty text.
    """
    scores = learn_scores(pages, html_column, label_pages)

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", scores) for page in column], pa.string())

    return pages.withColumn("main_text", extracted(F.col(html_column)))
