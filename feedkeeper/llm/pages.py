"""Main text of web pages by the distribution of text over lines.

Block tags end lines. The text lengths of neighbouring lines are added up; where
the sum surges past a threshold the article begins, where it dives to nothing it
ends. Menus, forms, adverts and other parts that their tags or classes name are
blank lines unless they hold most of the text, as is text that is all links.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.llm.texts import map_texts

#: Lines added up, and the most characters a surge needs (less on pages with little text).
WINDOW, SURGE = 3, 86

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
IDENTITY = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
SKIPPED = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "header"} | RAW
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in a class, id or role that mark what is not the article.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
         "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted",
         "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}

#: Tags and marks of parts that are never the article, however long.
NEVER = {"nav", "footer", "aside", "menu", "comment", "comments", "disqus", "replies", "sidebar", "ad", "ads", "advert", "adverts", "advertisement",
         "breadcrumb", "breadcrumbs", "related", "recommended", "sponsored", "newsletter", "cookie", "cookies", "navbar", "navigation"}
#: Words that make the next one say how a page is laid out, as in "has-sidebar".
LAYOUT = {"has", "no", "with", "without"}
#: Tags that end an open paragraph.
ENDS_P = set("""address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
             header hr li main menu nav ol p pre section table ul""".split())
#: Elements that a tag ends if they are open, and those that they must not lie outside of.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
        "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")), "body": (("head",), ()), "a": (("a",), ())}


def _marks(attributes: str) -> set[str]:
    """The marks in an element's class, id and role."""
    found = set()
    for value in IDENTITY.findall(attributes):
        words = re.split(r"[^a-z]+", value.lower())
        found |= {word for before, word in zip(["", *words], words) if word in MARKS and before not in LAYOUT}
    return found


class Part:
    """An element that its tag or class says is not the article."""

    def __init__(self, outer: Part | None, least: int, never: bool):
        self.outer, self.least, self.never = outer, least, never
        self.own = self.length = 0
        self.main = self.kept = False


def keep_large(parts: list[Part], plain: int) -> None:
    """Keep each part that holds the main element or more text than stands outside of all parts (``plain``).

    Parts such as comments and sidebars are not kept for their length.
    The text of a part that is kept counts as outside for the parts within it.
    """
    for part in reversed(parts):
        part.length += part.own
        if part.outer:
            part.outer.length += part.length
            part.outer.main |= part.main
    inner = defaultdict(list)
    for part in parts:
        inner[part.outer].append(part)
    level = inner[None]
    while level:
        kept = [part for part in level if part.main or not part.never and part.length > plain and part.length >= part.least]
        for part in kept:
            part.kept = True
            plain += part.own
        level = [x for part in kept for x in inner[part]]


def lines(page: str) -> list[tuple[str, int, bool]]:
    """Each line's text, the length of its text outside links, and whether it lies in an article element."""
    found: list[tuple[str | None, int, bool, Part | None]] = []
    texts: list[str] = []
    free, link = 0, False
    parts: list[Part] = []
    part: Part | None = None
    # Open elements with the part around them, the places of each name, and those of block elements.
    opened: list[tuple[str, Part | None]] = []
    places: dict[str, list[int]] = defaultdict(list)
    blocks: list[int] = []
    at = 0

    def inside() -> bool:
        return bool(places["article"] or places["main"])

    def end() -> None:
        nonlocal free
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            # A title may be a link; it then belongs to the text that follows, but starts no article.
            free = free or int(bool(places["h1"] or places["h2"]))
            found.append((text, free, inside(), part))
            if part:
                part.own += free
        texts.clear()
        free = 0

    def close(place: int) -> None:
        nonlocal part, link
        while len(opened) > place:
            name, outer = opened.pop()
            if outer is not part:
                end()
                part = outer
            places[name].pop()
            if name not in INLINE:
                blocks.pop()
            link &= name != "a"

    # No tag ends after the last bracket, so openings there need no search; a comment may run to the end.
    last = page.rfind(">") + 1
    for tag in TOKEN.finditer(page, 0, len(page) if page.find("<!--", last) >= 0 else last):
        if tag.start() < at:
            continue
        text = page[at:tag.start()]
        texts.append(text)
        free += 0 if link else len(text.strip())
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end()
        if tag[1]:
            link &= name != "a"
            if places[name] and (name not in INLINE or not blocks or places[name][-1] > blocks[-1]):
                close(places[name][-1])
            continue
        if name in ENDS_P and places["p"]:
            close(places["p"][-1])
        if name in ENDS:
            last, bound = (max((places[x][-1] for x in names if places[x]), default=-1) for names in ENDS[name])
            if last > bound and (name != "a" or not blocks or last > blocks[-1]):
                close(last)
        if name in VOID or name == "svg" and tag[3].endswith("/"):
            continue
        if name in RAW:
            ending = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = ending.end() if ending else len(page)
            continue
        outer = part
        marked = _marks(tag[3]) if tag[3] and name not in ("html", "body", "article", "main") else set()
        if marked or name in SKIPPED and not (name == "header" and inside()):
            before = len(found)
            end()
            part = Part(outer, 1 if name == "form" and not marked else SURGE, bool(({name} | marked) & NEVER))
            parts.append(part)
            if len(found) == before:
                found.append((None, 0, False, part))
        elif name == "main" and part:
            part.main = True
        link |= name == "a"
        places[name].append(len(opened))
        if name not in INLINE:
            blocks.append(len(opened))
        opened.append((name, outer))
    texts.append(page[at:])
    free += 0 if link else len(page[at:].strip())
    end()
    keep_large(parts, sum(length for _, length, _, own in found if own is None))
    kept = []
    for text, length, within, own in found:
        if text is None:  # Where a part begins: one blank line if it is left out.
            if not own.kept and (own.outer is None or own.outer.kept):
                kept.append(("", 0, False))
        elif own is None or own.kept:
            kept.append((text, length, within))
    return kept


def main_text(page: str) -> str:
    """The article's lines, joined by line ends; empty if there is none."""
    found = lines(page)
    if any(inside and text for text, _, inside in found):
        found = [(text, max(free, 1) if text and inside else 0, inside) for text, free, inside in found]
    lengths = [free for _, free, _ in found]
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    if not sums or not max(sums):
        return ""
    surge = 1 if any(inside for _, _, inside in found) else min(SURGE, max(sums) / 2)
    kept, region, reached = [], [], False
    for (text, free, inside), total in zip(found, sums):
        if total == 0:
            kept += region if reached else []
            region, reached = [], False
        elif free:
            region.append(text)
            reached |= total >= surge
        elif text and region and not any(i for _, _, i in found):
            region.append(text)
    return "\n".join(kept + (region if reached else []))


def extract_text(pages: DataFrame, keep: list, source: str = "html") -> DataFrame:
    """``keep`` with each page's main text and its length in code points; a null page counts as empty."""

    def make():
        def run(sources):
            texts = [main_text(s.decode()) if s else "" for s in sources]
            return texts, [len(t) for t in texts]

        return run

    return map_texts(pages, make, "text string, n_chars long", keep, source)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"), ["page_id", "url"])
