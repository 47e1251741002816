"""Main text of web pages by two passes of rules over their blocks.

The markup is cut into blocks: stretches of text between block-level tags,
each with its length, its share of linked text, its share of stop words and
the part of the page it stands in.  The first pass decides blocks that are
clear by themselves.  The second gives each short block in doubt the label of
its nearest decided neighbours in the same part of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was were will with "
    "au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui se sur un une "
    "auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von war zu "
    "al como con del el la las lo los más no para pero por se su una y".split()
)

#: Elements whose content is never page text.
UNSEEN = "script style noscript template svg math iframe object canvas textarea select title audio video map datalist button".split()
#: Elements that hold parts of a page beside the main text.
ASIDE = frozenset("nav footer aside menu dialog".split())
#: Words in class, id and role that mark such parts.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert|popup|modal"
    r"|overlay|newsletter|subscribe|subscription|signup|login|search|sidebar|side|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager"
    r"|footer|masthead|toolbar|share|sharing|social|related|recommended|recommendations|comments?|replies|respond|disqus|discussion"
    r"|complementary|contentinfo|hidden|skip)(?=$|[\s_-])",
    re.I,
)
#: Those of them that a wrapper of the main text can have for what else it holds or how it is laid out.
LAYOUT_NAMES = re.compile(r"(?:^|[_-])(?:sidebar|side|widget|menu|nav|navbar|navigation|toolbar|banner|share|sharing|social|search|login|hidden|form)(?:$|[_-])")
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the first group ends an open one of the second.
IMPLIED_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^>]*/>"
    rf"|<(?P<unseen>{'|'.join(UNSEEN)})\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Thai to Khmer, kana and Han characters, whose scripts put no space between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNSPACED_WORD = 2  # their characters that count as a word

LONG_WORDS, LINKED_SHARE, STOP_SHARE = 12, 0.5, 0.15
GOOD, BAD, UNSURE = 1, 0, None


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    aside: bool  # in a part of the page beside the main text
    part: int  # the article or main element around it; 0: none
    marks: frozenset[str]  # names around it that mark parts beside the main text
    stated: bool  # in an article or main element inside such names


def name_marks(attributes: str) -> frozenset[str]:
    """The names in class, id and role that mark a part beside the main text.

    What follows the marking word of a compound is left out, so ``page-widget-text`` counts as ``page-widget``.
    """
    names = " ".join("".join(x[1:]) for x in ATTRIBUTE.findall(attributes)).lower()
    return frozenset(name[: m.end()] if m.start() else name for name in names.split() for m in ASIDE_NAMES.finditer(name))


def settle_marks(found: list[Block]) -> None:
    """Put the blocks inside marking names aside, unless the names mark the main text itself.

    They do where an article or main element inside them has more unlinked
    text than all that is unmarked, or where a layout name holds most of the
    page's unlinked text.  If an unmarked article or main element has text,
    only names inside such elements are in question.
    """
    open_text = [b for b in found if not b.aside]
    parts = {b.part for b in open_text if b.part and not b.marks}
    sizes: dict[frozenset[str], int] = {}
    stated = set()
    for b in open_text:
        if not parts or b.part in parts:
            sizes[b.marks] = sizes.get(b.marks, 0) + max(0, len(b.text) - b.linked)
            if b.stated:
                stated.add(b.marks)
    total, unmarked = sum(sizes.values()), sizes.pop(frozenset(), 0)
    fitting = [
        (size, sorted(marks))
        for marks, size in sizes.items()
        if size > unmarked and (marks in stated or 2 * size > total and all(LAYOUT_NAMES.search(m) for m in marks))
    ]
    wrappers = set(max(fitting)[1]) if fitting else set()
    for b in open_text:
        b.aside = not b.marks <= wrappers


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in their order."""
    found: list[Block] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, bool, int, frozenset[str], bool]] = []  # element, aside, part, marks, stated
    outside = ("", False, 0, frozenset(), False)
    linked = links = parts = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, linked, *(open_tags[-1] if open_tags else outside)[1:]))
        pieces.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        if m["text"]:
            pieces.append(m["text"])
            linked += len(m["text"].strip()) * (links > 0)
            continue
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag == "br":
            pieces.append(" ")
        if tag not in BLOCK:
            continue
        close()
        if open_tags and open_tags[-1][0] == "p":  # a paragraph holds no other block
            open_tags.pop()
        if tag in VOID:
            continue
        ended = (tag,) if m["end"] else IMPLIED_END.get(tag, ())
        for i in range(len(open_tags) - 1, -1 if m["end"] else max(-1, len(open_tags) - 4), -1):
            if open_tags[i][0] in ended:
                del open_tags[i:]
                break
        if not m["end"]:
            _, aside, part, marks, stated = open_tags[-1] if open_tags else outside
            own = name_marks(m["attributes"]) if tag not in ("body", "html") else frozenset()
            if tag == "form":  # some servers put the whole page into one
                own |= {"form"}
            if tag in ("article", "main"):
                if not part:
                    parts += 1
                    part = parts
                stated = stated or bool(marks) and not own
            elif own:
                marks, stated = marks | own, stated and own <= marks
            # A header inside an article holds its title.
            beside = tag in ASIDE or tag == "header" and not part
            open_tags.append((tag, aside or beside, part, marks, stated))
    close()
    settle_marks(found)
    return found


def count_words(text: str) -> int:
    """Words between spaces, or as many as the characters of scripts without spaces make up."""
    n = len(text.split())
    return n if text.isascii() else max(n, len(UNSPACED.findall(text)) // UNSPACED_WORD)


def first_pass(block: Block, stop_words: frozenset[str]) -> int | None:
    """The label that a block earns by itself."""
    words = block.text.lower().split()
    if block.aside or block.linked > LINKED_SHARE * len(block.text):
        return BAD
    if count_words(block.text) < LONG_WORDS:
        return UNSURE
    if block.part or sum(w.strip(".,;:!?()\"'") in stop_words for w in words) >= STOP_SHARE * len(words):
        return GOOD
    return UNSURE


def without_stop_words(found: list[Block], labels: list[int | None]) -> list[int | None]:
    """``labels`` with all long blocks in doubt as good ones, if they have more words than the good ones.

    The page is then in a language that the stop words don't cover, so length
    and links alone decide.
    """
    words = [count_words(b.text) for b in found]
    doubtful = [label is UNSURE and n >= LONG_WORDS for label, n in zip(labels, words, strict=True)]
    if sum(n for n, d in zip(words, doubtful, strict=True) if d) <= sum(n for n, label in zip(words, labels, strict=True) if label == GOOD):
        return labels
    return [GOOD if d else label for label, d in zip(labels, doubtful, strict=True)]


def second_pass(found: list[Block], labels: list[int | None]) -> list[int]:
    """Blocks in doubt take the label of the nearest decided ones around them in their part.

    Where the two sides differ, the nearer one counts, and the good one if
    both are as near.  Without any decided block around, text inside an
    article is good and other text isn't.
    """
    out = list(labels)
    near: list[tuple[int, int] | None] = [None] * len(found)
    for order, step in ((range(len(found)), 1), (range(len(found) - 1, -1, -1), -1)):
        last: dict[int, int] = {}
        for i in order:
            if labels[i] is not UNSURE:
                if not found[i].aside:
                    last[found[i].part] = i
            elif (j := last.get(found[i].part)) is not None:
                seen = (abs(i - j), -labels[j])
                near[i] = min(near[i] or seen, seen)
    for i, label in enumerate(labels):
        if label is UNSURE:
            out[i] = -near[i][1] if near[i] else (GOOD if found[i].part else BAD)
    return out


def main_text(page: str | None, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The main text's blocks, one on each line; empty for null or a page without any."""
    found = blocks(page or "")
    if any(b.part and not b.aside for b in found):  # the page says where its article is
        found = [b for b in found if b.part]
    labels = second_pass(found, without_stop_words(found, [first_pass(b, stop_words) for b in found]))
    return "\n".join(b.text for b, label in zip(found, labels, strict=True) if label == GOOD)


def extract_text(pages: DataFrame, html_col: str = "html", stop_words: frozenset[str] = STOP_WORDS) -> DataFrame:
    """The rows of ``pages`` with ``text`` and ``n_chars`` (code points); input columns of these names are replaced.

    Pages that are null, empty or without main text get an empty text.
    """

    @F.pandas_udf("string")
    def convert(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(lambda page: main_text(page, stop_words)).astype(object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars")]
    return pages.select(*kept, convert(F.col(html_col)).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
