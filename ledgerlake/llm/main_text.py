"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block of the page.  Text lengths are summed over windows of
neighbouring lines; the article starts where those sums surge and ends where they dive.  Lines
that markup names as something else (menus, adverts, forms, comments) are left out before that.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that stand inside a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text never belongs to an article.
OUTSIDE = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object select svg template".split()
)
#: Elements whose content is no markup.
RAW = "script|style|textarea|title|xmp"
#: Elements that hold the article's own words.
TEXT_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre li figcaption".split())
#: Words in class or role attributes, and whole ids, that name something other than the article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted related replies reply search share sharing sidebar social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)

#: Elements with such an exact class, id or role hold a discussion, which can be longer than its article.
DISCUSSIONS = frozenset("comment comment-body comments comments-area comment-list disqus disqus_thread replies reply".split())

_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def _is_outside(name: str, attributes: str, in_article: bool) -> bool:
    if name in OUTSIDE or (name == "header" and not in_article):  # an article's own header has its title
        return True
    if not attributes or name in ("html", "body", "article", "main") and not _NAMES.search(attributes):
        return False
    # An id, or the class of a heading or paragraph, often says what the text is about; only a whole name counts there.
    named = set()
    for m in _NAMES.finditer(attributes):
        value = (m[1] or m[2] or m[3] or "").lower()
        whole = name in TEXT_ELEMENTS or m[0][:2].lower() == "id"
        named.update(value.split() if whole else re.split(r"[^a-z]+", value))
    return (bool(named & OUTSIDE_NAMES) and name not in ("html", "body", "main")) or bool(_HIDDEN.search(attributes))


def _can_wrap(name: str, attributes: str) -> bool:
    """Whether an element named as something else may still be a wrapper of most of the text."""
    named = {w for m in _NAMES.findall(attributes) for w in "".join(m).lower().split()}
    return name not in OUTSIDE - {"form"} and not named & DISCUSSIONS


def lines(html: str) -> list[tuple[str, int, bool]]:
    """Every non-empty block in page order: its text, its letters outside links, whether an article holds it.

    Blocks outside the article by their markup have no text.
    Markup can name a wrapper after something else that it holds too.  So an element is not outside
    if it is or holds the page's fullest article, or most of the text in articles, or of a page without any.
    """
    out: list[tuple[str, int, tuple[int, ...], tuple[int, ...]]] = []
    # Elements are numbered by where they start.
    wrappers: set[int] = set()
    mains: set[int] = set()
    around: dict[int, tuple[int, ...]] = {}
    text: list[str] = []
    plain = 0
    # Open elements, each with: the elements named as outside and the articles that hold it, is in a link.
    stack: list[tuple[str, tuple[int, ...], tuple[int, ...], bool]] = [("", (), (), False)]

    def end_block() -> None:
        nonlocal plain
        line = " ".join(unescape("".join(text)).split())
        if line:
            out.append((line, plain, *stack[-1][1:3]))
        text.clear()
        plain = 0

    def add(piece: str) -> None:
        nonlocal plain
        text.append(piece)
        if not stack[-1][3]:
            plain += len(piece.strip())

    at = 0
    for m in _TOKENS.finditer(html):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        closing, attributes = m[2] or m[5], m[4] or m[7] or ""
        if closing:
            if any(name == x[0] for x in stack):
                while True:
                    if stack[-1][0] not in INLINE or stack[-1][1] != stack[-2][1]:
                        end_block()
                    if stack.pop()[0] == name:
                        break
            elif name not in INLINE:
                end_block()
        elif name in VOID:
            if name not in INLINE:
                end_block()
            add(" ")
        else:
            _, outside, article, link = stack[-1]
            if name not in INLINE:
                end_block()
                # A paragraph or item ends where the next block of its kind starts.
                while (top := stack[-1][0]) in INLINE and any(x[0] == "p" for x in stack) or top == "p" or top == name == "li":
                    stack.pop()
                _, outside, article, link = stack[-1]
            elif name in ("td", "th"):
                add(" ")
            if _is_outside(name, attributes, bool(article)):
                end_block()
                outside = (*outside, m.start())
                if _can_wrap(name, attributes):
                    wrappers.add(m.start())
            if name in ("article", "main"):
                article = (*article, m.start())
                around[m.start()] = outside
                if name == "main":
                    mains.add(m.start())
            stack.append((name, outside, article, link or name == "a"))
    add(html[at:])
    end_block()
    if not any(outside for _, _, outside, _ in out):
        return [(line, size, bool(article)) for line, size, _, article in out]
    counted = [line for line in out if line[3]] or out
    in_articles, in_outside = Counter(), Counter()
    for _, size, outside, article in counted:
        in_articles.update(dict.fromkeys(article, size))
        in_outside.update(dict.fromkeys(outside, size))
    inside = {x for x in wrappers if 2 * in_outside[x] > sum(size for _, size, _, _ in counted)}
    if in_articles:
        # Comments and teasers can be article elements too; they count only if there is no other.
        inside.update(around[max(in_articles, key=lambda x: (wrappers.issuperset(around[x]), x not in mains, in_articles[x], -x))])
    return [("", 0, bool(article)) if set(outside) - inside else (line, size, bool(article)) for line, size, outside, article in out]


def extract(html: str | None, window: int = 3, surge: int = 80) -> str:
    """The main text of one page, its blocks joined by blank lines; empty if it has none.

    Text starts where the letters of ``window`` neighbouring lines surge to ``surge`` and ends
    where they last dive below it, each point moved out to the next empty line.  Between the two
    nothing is dropped but what markup names as something else, which interrupts no window either.
    Words in links don't count, since lists of links are menus.  If the page
    marks its article with ``article`` or ``main``, lines elsewhere are empty and any letter of
    the article counts.  On pages that never reach ``surge`` the fullest window does.
    """
    found = [line for line in lines(html or "") if line[0]]
    if marked := any(in_article and text for text, _, in_article in found):
        found = [(text, len(text), True) if in_article else ("", 0, False) for text, _, in_article in found]
    sizes = [size for _, size, _ in found]
    sums = [sum(sizes[i : i + window]) for i in range(len(sizes))]
    enough = 1 if marked else max(1, min(surge, max(sums, default=0)))
    full = [i for i, n in enumerate(sums) if n >= enough]
    if not full:
        return ""
    first, last = full[0], min(full[-1] + window, len(sizes))
    while not sizes[first]:
        first += 1
    while first and sizes[first - 1]:
        first -= 1
    while not sizes[last - 1]:
        last -= 1
    while last < len(sizes) and sizes[last]:
        last += 1
    return "\n\n".join(text for text, _, _ in found[first:last] if text)


def extract_pages(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns in ``keep``, text and n_chars for every page.

    A null or empty page has an empty text.  Repeated rows are kept; other columns are ignored.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [extract(h if isinstance(h, str) else None) for h in part["_html"]]
            yield part.drop(columns="_html").assign(text=texts, n_chars=list(map(len, texts)))

    rows = pages.select(*keep, F.col(html).cast("string").alias("_html"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema)
    return rows.mapInPandas(run, f"{kept}, text string, n_chars long")
