"""The main text of web pages, found through what each tag path holds."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

# Elements whose content is never text of the page.
UNSEEN = "script style title textarea noscript noframes noembed iframe template svg math object".split()
# A comment, an unseen element, a tag with its attributes, other markup, or text.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(UNSEEN)})\b(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"']++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?+")
# Elements within a line; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = set("article body center div html main section table tbody td tr".split())
# What an opening element closes if it comes directly within.
CLOSES = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "td", "th", "tr"}, "td": {"p", "td", "th"},
          "th": {"p", "td", "th"}, "option": {"option"}, "body": {"head"}}  # others close a paragraph
# Elements, roles, and words in classes or ids that tell page furniture.
FURNITURE = set("aside button dialog footer form head header menu nav select".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
MARKS = set("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
            "disclaimer disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices overlay pager "
            "pagination popup promo promoted promotion recommended related replies reply search share sharing sidebar signup social "
            "sponsor sponsored subscribe toolbar widget".split())
COMMENTS = {"comment", "comments", "disqus", "replies", "reply"}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？؟،।]")


class TagPaths:
    """Blocks of text of one page in page order, and the tree of tag paths that they stand in."""

    def __init__(self, html: str) -> None:
        self.numbers: dict[tuple, int] = {}
        self.parent, self.tag, self.furniture, self.article = [0], ["html"], [False], [False]
        self.path, self.texts, self.links = [], [], []
        open_elements, opened, held, linked, in_link = [0], Counter(), [], 0, False

        def close_block() -> None:
            nonlocal held, linked
            text = " ".join("".join(held).split())
            if text:
                self.path.append(open_elements[-1])
                self.texts.append(text)
                self.links.append(linked)
            held, linked = [], 0

        def close_element() -> str:
            tag = self.tag[open_elements.pop()]
            opened[tag] -= 1
            return tag

        for token in TOKEN.finditer(html):
            if text := token["text"]:
                text = unescape(text)
                held.append(text)
                linked += len(text.strip()) if in_link else 0
                continue
            tag, end = (token["tag"] or "").lower(), token["end"]
            if tag == "br":
                held.append(" ")
            if tag == "a":
                in_link = not end
            if not tag or tag in INLINE or tag == "br":
                continue
            close_block()
            if end and opened[tag]:
                while close_element() != tag:
                    pass
                in_link = False
            elif not end and tag not in VOID and tag != "html":
                while self.tag[open_elements[-1]] in CLOSES.get(tag, {"p"}):
                    close_element()
                open_elements.append(self.child(open_elements[-1], tag, token["attributes"]))
                opened[tag] += 1
        close_block()

    def child(self, parent: int, tag: str, attributes: str) -> int:
        """The number of a path that goes on from ``parent`` with ``tag``, its class, id and role."""
        found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        label = (parent, tag, found.get("class"), found.get("id"), found.get("role"), "hidden" in found)
        if label not in self.numbers:
            self.numbers[label] = len(self.tag)
            words = {w.lower() for w in WORD.findall(f"{label[2] or ''} {label[3] or ''}")}
            marks = COMMENTS if tag == "article" else set() if tag in HEADINGS | {"body", "main"} else MARKS
            named = bool(words & marks) or tag in FURNITURE or label[4] in ROLES
            if self.article[parent] and (tag == "header" or words & MARKS == {"header"}) and tag not in FURNITURE - {"header"}:
                named = False  # an article's own header holds its title
            self.parent.append(parent)
            self.tag.append(tag)
            self.furniture.append(self.furniture[parent] or named or label[5])
            self.article.append(self.article[parent] or tag in ("article", "main"))
        return self.numbers[label]


def main_text(html: str | None, threshold: float = 0.25) -> str:
    """The article of a page, one line for each block of text.

    Every tag path is rated by the text outside links and the punctuation of its blocks.  Ratings
    are smoothed over neighbouring blocks, multiplied and compared with ``threshold`` of their
    mean by length; page furniture counts nothing.  The innermost container that holds most of the
    paths chosen this way is the article, and all of it stays but furniture and lists of links.
    """
    page = TagPaths(html or "")
    if not page.texts:
        return ""
    path, size = np.array(page.path), np.array([len(t) for t in page.texts], float)
    furniture, article = np.array(page.furniture), np.array(page.article)
    count = lambda values: np.bincount(path, values, minlength=len(furniture))
    allowed = ~furniture[path]
    if (allowed & article[path]).any():
        allowed &= article[path]
    own = (size - page.links).clip(0) * allowed
    marks = np.array([len(PUNCTUATION.findall(t)) for t in page.texts]) * allowed
    blocks = count(None).clip(1)
    smooth = lambda rating: np.convolve(np.pad(rating[path], 1, "edge"), [0.25, 0.5, 0.25], "valid")
    fused = count(smooth(count(own) / blocks) * (1 + smooth(count(marks) / blocks))) / blocks
    chosen = (fused[path] >= threshold * np.average(fused[path], weights=own + 1e-9)) & allowed
    linked = count(np.array(page.links, float)) > 0.75 * count(size)
    chosen &= ~linked[path]
    if not chosen.any():
        return ""

    held = count(size * chosen)
    for k in range(len(held) - 1, 0, -1):
        held[page.parent[k]] += held[k]
    within_article = article[path[chosen]].any()
    fitting = [k for k, tag in enumerate(page.tag) if held[k] >= 0.8 * held[0] and (tag in ("article", "main") if within_article else tag in CONTAINERS)]
    container = max(fitting, default=0)
    inside = np.zeros(len(held), bool)
    inside[container] = True
    for k in range(container + 1, len(held)):
        inside[k] = inside[page.parent[k]]
    kept = allowed & inside[path] & ~linked[path]
    if page.tag[container] in ("html", "body"):
        kept &= chosen | np.array([page.tag[p] in HEADINGS for p in path])
    title = [k for k in range(int(np.argmax(kept))) if page.tag[path[k]] == "h1" and allowed[k]]
    return "\n".join(page.texts[k] for k in [*title[-1:], *np.flatnonzero(kept)])


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_column`` in place of the column of markup.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line feeds.  Pages that are null, empty or hold no article give an empty text, broken
    markup is read as far as it goes, and repeated rows stay.  An input column ``text_column`` is replaced.
    """
    extract = F.pandas_udf(lambda html: html.map(main_text, na_action=None).astype(object), StringType())
    others = [F.col(c) for c in pages.columns if c not in (html_column, text_column)]
    return pages.select(*others, extract(html_column).alias(text_column))
