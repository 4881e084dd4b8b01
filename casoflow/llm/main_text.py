"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the part that links hold.
The element whose children have the largest sum of densities holds the article. The lowest density
on the way from it up to the body is the threshold for further elements with text of their own.
Menus, page headers and footers, sidebars, forms, adverts, notices and reader comments are known by
their element or by the name in their class, id or role, and never count, however much text they hold.
The name decides, not a word in it: `comments` and `comment-list` hold comments, `comments-open` doesn't.
Only if no article element stands outside them may one inside such an element, comments aside, count.

Broken markup is read as browsers do in the main: a new block ends an open paragraph, an end tag
closes everything inside it, end tags without a start are passed over. Null and empty pages, and
pages without text, give an empty text.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+>|[^>]*>)", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Names of reader comments.
_COMMENTS = set("comment comments disqus replies reply respond".split())
#: Names of other elements that aren't part of an article.
_NOT_ARTICLE = _COMMENTS | set(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored sponsors cookie cookies consent gdpr popup "
    "modal sidebar menu nav navbar navigation breadcrumb breadcrumbs newsletter subscribe siteheader pageheader masthead footer "
    "contentinfo complementary".split()
)
#: Names that mean the same on elements that hold others, but on a paragraph only say how it looks.
_HOLDER_NAMES = set("alert alerts banner notice notices promo promos promotion related share sharing social".split())
_HOLDERS = set("center div ol section table ul".split())
#: Words at the end of a name that only say what kind of box it is, or where.
_BOX_WORDS = set(
    "area articles bar block body bottom box button buttons container content dialog group holder inner item items left links list "
    "main message outer overlay panel posts region right row section slot stories text thread top unit widget wrap wrapper zone".split()
)
#: Words that make a name the state of an element which holds something else.
_STATE_WORDS = set("closed disabled enabled has hide is no not open show with without".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style title textarea iframe".split())
#: Elements without text of the page that hold others: they end with the element around them at the latest, or at once by "/>".
_NESTED = set("noscript template svg math object select".split())
_HIDDEN = set("nav header footer aside form button dialog menu head".split())
_BLOCK = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can hold an article; the others only hold parts of one.
_CONTAINERS = set("article body center div main section td".split())
#: What a new element of the first kind ends, if it is open and nothing of the second kind is open inside it.
_ENDS = {t: ({"p"}, set()) for t in _BLOCK - {"td", "th", "tr", "li", "dd", "dt", "tbody", "thead", "tfoot"}} | {
    "li": ({"li"}, {"ul", "ol"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


def _named(attributes: str, tag: str) -> str | None:
    """The word that tells by class, id or role that an element isn't part of an article."""
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() not in ("class", "id", "role"):
            continue
        for part in value.strip("\"'").split():
            words = [w.lower() for w in _WORD.findall(part)]
            if _STATE_WORDS.intersection(words):
                continue
            while words:
                for last in (words[-1], "".join(words[-2:])):
                    if last in _NOT_ARTICLE or (last in _HOLDER_NAMES and tag in _HOLDERS):
                        return last
                if words.pop() not in _BOX_WORDS:
                    break
    return None


def _nested_end(page: str, at: int, tag: str, around: set[str]) -> int:
    """Where an element that starts before `at` ends: after its end tag, or before that of an element around it."""
    inside = {tag: 1}
    for found in _MARKUP.finditer(page, at):
        name = (found[2] or "").lower()
        if name != tag and name not in around:
            continue
        if not found[1]:
            inside[name] = inside.get(name, 0) + (not found[3].endswith("/>"))
        elif inside.get(name, 0):
            inside[name] -= 1
            if name == tag and not inside[name]:
                return found.end()
        else:
            return found.start()
    return len(page)


def _tree(page: str):
    """The page's elements (tag, parent; parents first) and its pieces of text (element, text, starts a block)."""
    tags, parents, hidden, names = ["body"], [-1], [False], [None]
    pieces: list[tuple[int, str, bool]] = []
    open_elements, at, new_block = [0], 0, True
    while at < len(page):
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            pieces.append((open_elements[-1], html.unescape(text) if "&" in text else text, new_block))
            new_block = False
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        new_block |= tag in _BLOCK
        if tag == "br" and pieces and not new_block:
            pieces.append((open_elements[-1], " ", False))
        if found[1]:
            for k in range(len(open_elements) - 1, 0, -1):
                if tags[open_elements[k]] == tag:
                    del open_elements[k:]
                    break
            continue
        ended, inside = _ENDS.get(tag, ((), ()))
        if ended:
            for k in range(len(open_elements) - 1, 0, -1):
                if tags[open_elements[k]] in ended:
                    del open_elements[k:]
                    break
                if tags[open_elements[k]] in inside or (not inside and tags[open_elements[k]] in _BLOCK):
                    break
        if tag in ("html", "body"):
            continue
        if tag in _NESTED:
            if not (tag in ("svg", "math") and found[3].endswith("/>")):
                at = _nested_end(page, at, tag, {tags[k] for k in open_elements})
            continue
        if tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        up = open_elements[-1]
        tags.append(tag)
        parents.append(up)
        own_header = tag == "header" and any(tags[k] in ("article", "main") for k in open_elements)
        hidden.append(tag in _HIDDEN and not own_header)
        names.append(_named(found[3], tag) if "=" in found[3] else None)
        if tag not in _VOID:
            open_elements.append(len(tags) - 1)
    for k in range(1, len(tags)):
        hidden[k] = hidden[k] or hidden[parents[k]]
    for k in _wrappers(tags, parents, hidden, names):
        names[k] = None
    for k in range(1, len(tags)):
        hidden[k] = hidden[k] or hidden[parents[k]] or names[k] is not None
    shown, new_block = [], False
    for element, text, starts in pieces:
        new_block |= starts
        if not hidden[element]:
            shown.append((element, text, new_block))
            new_block = False
    return tags, parents, hidden, shown


def _wrappers(tags: list[str], parents: list[int], hidden: list[bool], names: list[str | None]) -> set[int]:
    """Elements with a telling name that hold the page's only article elements, so that the name can't be right."""
    around: set[int] = set()
    for k, tag in enumerate(tags):
        if tag in ("article", "main") and not hidden[k] and names[k] is None:
            named, up = set(), parents[k]
            while up >= 0:
                if names[up]:
                    named.add(up)
                up = parents[up]
            if not named:
                return set()
            if not any(names[n] in _COMMENTS for n in named):
                around |= named
    return around


def _article_elements(tags: list[str], parents: list[int], hidden: list[bool], pieces) -> list[bool]:
    """Which elements belong to the article."""
    count = len(tags)
    chars, links = [0] * count, [0] * count
    below, link_tags = [0 if h else 1 for h in hidden], [0] * count
    in_link = [False] * count
    for k in range(1, count):
        in_link[k] = tags[k] == "a" or in_link[parents[k]]
        link_tags[k] = int(tags[k] == "a" and not hidden[k])
    for element, text, _ in pieces:
        size = len(text.strip())
        chars[element] += size
        links[element] += size if in_link[element] else 0
    for k in range(count - 1, 0, -1):
        for values in (chars, links, below, link_tags):
            values[parents[k]] += values[k]
    page_links = links[0] / max(chars[0], 1)

    def density(k: int) -> float:
        if not chars[k]:
            return 0.0
        linked, plain = max(links[k], 1), max(chars[k] - links[k], 1)
        base = math.log(chars[k] / plain * linked + page_links * chars[k] + math.e)
        ratio = chars[k] / linked * below[k] / max(link_tags[k], 1)
        return chars[k] / max(below[k], 1) * max(math.log(ratio), 0.0) / math.log(base)

    densities = [density(k) for k in range(count)]
    sums = [0.0] * count
    for k in range(1, count):
        sums[parents[k]] += densities[k]
    # The element with the largest sum at or below each element; text right in an element counts for it.
    for element, text, _ in pieces:
        sums[element] += len(text.strip())
    best = list(range(count))
    for k in range(count - 1, 0, -1):
        if sums[best[k]] >= sums[best[parents[k]]]:
            best[parents[k]] = best[k]
    threshold, k = math.inf, best[0]
    while k >= 0:
        threshold, k = min(threshold, densities[k]), parents[k]
    chosen, dense = [False] * count, [False] * count
    # An article element is taken as a whole, with a title that stands apart from its text.
    whole = list(range(count))
    for k in range(1, count):
        above = whole[parents[k]]
        whole[k] = above if tags[above] == "article" else k
    for k in range(count):
        dense[k] = densities[k] >= threshold and (k == 0 or dense[parents[k]])
        if dense[k] and densities[k] > 0:
            holder = best[k]
            while tags[holder] not in _CONTAINERS:
                holder = parents[holder]
            chosen[whole[holder]] = True
    for k in range(1, count):
        chosen[k] = chosen[k] or chosen[parents[k]]
    return chosen


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line."""
    if not page:
        return ""
    tags, parents, hidden, pieces = _tree(page)
    chosen = _article_elements(tags, parents, hidden, pieces)
    blocks: list[list[str]] = [[]]
    for element, text, new_block in pieces:
        if new_block:
            blocks.append([])
        if chosen[element]:
            blocks[-1].append(text)
    lines = [" ".join("".join(block).split()) for block in blocks]
    return "\n".join(line for line in lines if line)


def extract_main_text(df: DataFrame, page: str = "html") -> DataFrame:
    """df with its page column replaced by `text`."""
    kept = [f for f in df.schema if f.name not in (page, "text")]
    names = [f.name for f in kept]

    def extract(batches):
        for batch in batches:
            texts = pa.array((main_text(p.as_py()) for p in batch.column(page)), pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], texts], [*names, "text"])

    rows = df.select(*[F.col(f"`{n}`") for n in names], F.col(f"`{page}`"))
    return rows.mapInArrow(extract, T.StructType([*kept, T.StructField("text", T.StringType())]))


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
