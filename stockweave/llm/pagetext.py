"""The main text of web pages: flat text blocks, judged by a small decision tree.

A page is cut into blocks at its block-level tags. Each block is described by where it stands, its word
count and link density, and those of its neighbours. A decision tree, trained on the labelled blocks
below, tells main text from menus, notices, adverts and the like. Tags and names only hint at where a
block stands: a hint that the page's running text speaks against is overruled.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from stockweave.llm.text import map_batches

# Elements that run on inside a line of text; any other tag ends the block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
HIDDEN = "script style template noscript textarea title select button svg math iframe object canvas audio video".split()
# Elements that hold the article, those that never do, and those that do only if they wrap the whole page.
MAIN = frozenset(["article", "main"])
SIDE = frozenset("nav footer aside menu".split())
WRAPPERS = frozenset("form dialog".split())
# Words in class, id or role that name a part of the page beside the article.
SIDE_WORDS = ("ad ads adv advert advertisement advertising adverts sponsor sponsored promo promotion banner cookie cookies consent gdpr "
              "notice notices alert popup modal overlay newsletter subscribe subscription signup paywall sidebar side widget widgets related "
              "recommended recommendations trending popular share sharing social breadcrumb breadcrumbs menu nav navbar navigation "
              "navigational pagination pager toolbar footer masthead complementary contentinfo copyright legal disclaimer comment comments "
              "disqus reply replies responses discussion login search skip").split()

# Of these, the words that name what readers wrote: never main text, however long.
READER_WORDS = "comment comments disqus reply replies responses discussion".split()

# Running text: blocks of so many words at least, without those in links.
RUNNING = 10
# A part that holds more than this share of a page's running text is no part beside the main text.
WRAPS = 0.9
# Words of running text that can speak against a tag or name; on short pages a notice is soon the longest text.
ENOUGH = 50
# Stands for all parts that never hold the main text or that a page does not show.
NEVER = 0
# Stands for all parts that readers wrote.
READERS = -1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<hidden>" + "|".join(HIDDEN) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SIDE_WORD = re.compile(r"(?<![^\W_])(?:" + "|".join(SIDE_WORDS) + r")(?![^\W_])", re.IGNORECASE)
_READER_WORD = re.compile(r"(?<![^\W_])(?:" + "|".join(READER_WORDS) + r")(?![^\W_])", re.IGNORECASE)
_HIDES = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

# Labelled blocks: place (1 in the article, 0 on a page without one that holds its text, -1 outside it), beside (1 in a part
# named as something else), words and link density of the block, of the one before and the one after;
# then 1 for main text.
LABELLED = [
    (1, 0, 1, 0.0, 0, 0.0, 80, 0.0, 1), (1, 0, 8, 0.0, 0, 0.0, 120, 0.0, 1), (1, 0, 120, 0.0, 8, 0.0, 60, 0.0, 1),
    (1, 0, 60, 0.1, 90, 0.0, 3, 0.0, 1), (1, 0, 2, 0.0, 60, 0.0, 0, 0.0, 1), (1, 0, 25, 0.4, 40, 0.0, 50, 0.1, 1),
    (1, 0, 4, 1.0, 70, 0.0, 45, 0.0, 1), (1, 0, 300, 0.0, 0, 0.0, 0, 0.0, 1), (1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 1),
    (1, 1, 40, 0.0, 60, 0.0, 50, 0.0, 0), (1, 1, 3, 1.0, 60, 0.0, 0, 0.0, 0), (1, 1, 200, 0.0, 5, 0.0, 90, 0.0, 0),
    (1, 1, 12, 0.2, 80, 0.0, 12, 0.2, 0), (1, 1, 1, 0.0, 0, 0.0, 0, 0.0, 0),
    (-1, 0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (-1, 0, 60, 0.0, 2, 1.0, 9, 0.0, 0), (-1, 0, 150, 0.0, 60, 0.0, 60, 0.0, 0),
    (-1, 0, 12, 0.0, 80, 0.0, 0, 0.0, 0), (-1, 1, 40, 0.0, 1, 1.0, 8, 0.0, 0), (-1, 1, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (-1, 1, 200, 0.0, 90, 0.0, 0, 0.0, 0),
    (0, 1, 150, 0.0, 90, 0.0, 90, 0.0, 0), (0, 1, 2, 1.0, 2, 1.0, 2, 1.0, 0), (0, 1, 30, 0.1, 80, 0.0, 0, 0.0, 0),
    (0, 1, 18, 0.0, 0, 0.0, 120, 0.0, 0),
    (0, 0, 90, 0.0, 70, 0.0, 80, 0.0, 1), (0, 0, 45, 0.1, 6, 0.0, 60, 0.0, 1), (0, 0, 22, 0.0, 60, 0.0, 40, 0.0, 1),
    (0, 0, 200, 0.2, 3, 1.0, 2, 1.0, 1), (0, 0, 30, 0.0, 2, 1.0, 0, 0.0, 1), (0, 0, 16, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 6, 0.0, 2, 1.0, 70, 0.0, 1), (0, 0, 3, 0.0, 90, 0.0, 70, 0.0, 1), (0, 0, 9, 0.0, 0, 0.0, 45, 0.0, 1),
    (0, 0, 5, 0.0, 60, 0.1, 24, 0.0, 1), (0, 0, 7, 0.0, 0, 0.0, 30, 0.0, 1),
    (0, 0, 50, 0.0, 0, 0.0, 1, 1.0, 1), (0, 0, 35, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0, 100, 0.0, 1, 1.0, 1, 1.0, 1),
    (0, 0, 25, 0.1, 1, 1.0, 1, 1.0, 1), (0, 0, 40, 0.0, 12, 0.0, 5, 0.5, 1), (0, 0, 60, 0.0, 4, 0.0, 4, 0.0, 1),
    (0, 0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (0, 0, 3, 1.0, 90, 0.0, 60, 0.0, 0), (0, 0, 40, 0.9, 60, 0.0, 3, 1.0, 0),
    (0, 0, 60, 0.8, 2, 1.0, 2, 1.0, 0), (0, 0, 12, 0.7, 30, 0.1, 50, 0.0, 0),
    (0, 0, 4, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 5, 0.0, 80, 0.0, 0, 0.0, 0), (0, 0, 3, 0.0, 3, 0.0, 4, 0.0, 0),
    (0, 0, 2, 0.0, 70, 0.0, 2, 1.0, 0), (0, 0, 8, 0.0, 4, 0.0, 3, 1.0, 0),
]


def grow(rows: list[tuple], depth: int = 7) -> tuple | int:
    """A decision tree (feature, limit, at most, above) by least Gini impurity; leaves are 0 or 1."""
    ones = sum(r[-1] for r in rows)
    if not depth or ones in (0, len(rows)):
        return int(2 * ones >= len(rows))
    best = None
    for f in range(len(rows[0]) - 1):
        values = sorted({r[f] for r in rows})
        for low, high in zip(values, values[1:]):
            limit, cost = (low + high) / 2, 0.0
            for side in ([r for r in rows if r[f] <= limit], [r for r in rows if r[f] > limit]):
                n = sum(r[-1] for r in side)
                cost += n * (len(side) - n) / len(side)
            if best is None or cost < best[0]:
                best = cost, f, limit
    if best is None:
        return int(2 * ones >= len(rows))
    _, f, limit = best
    return f, limit, grow([r for r in rows if r[f] <= limit], depth - 1), grow([r for r in rows if r[f] > limit], depth - 1)


def is_main(tree: tuple | int, block: tuple) -> int:
    while not isinstance(tree, int):
        tree = tree[2] if block[tree[0]] <= tree[1] else tree[3]
    return tree


def blocks(page: str) -> list[tuple[str, int, int, int]]:
    """(text, words in links, place, beside the main text) of every text block, in page order."""
    # Open elements: tag, in the article, parts beside it that they stand in, and those of them told by name.
    found, open_, text, linked, link, parts, seen = [], [("", False, (), ())], [], 0, 0, 0, False

    def close() -> None:
        nonlocal text, linked
        if text:
            whole = _SPACE.sub(" ", "".join(text)).strip()
            if whole:
                found.append((whole, linked, *open_[-1][1:3]))
        text, linked = [], 0

    def say(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            text.append(piece)
            if link:
                linked += len(piece.split())

    at = 0
    for token in _TOKEN.finditer(page):
        say(page[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag, ends = tag.lower(), token["end"]
        if tag in INLINE:
            if tag == "a":
                link = 0 if ends else 1
            elif tag == "br":
                text.append("\n")
            if ends or tag in VOID or not token["rest"]:
                continue
            if tag != "span" or not _HIDES.search(token["rest"]):
                continue
        close()
        if tag in VOID:
            continue
        if ends:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
            continue
        link = 0
        if open_[-1][0] == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or open_[-1][0] == "p":
            open_.pop()
        _, main, side, named = open_[-1]
        rest = token["rest"]
        if tag in MAIN and not (seen and READERS in side):  # the name of what is around an article says nothing about it
            side, named, seen = tuple(p for p in side if p not in named), (), True
        if tag in SIDE or tag == "header" and not main:
            side += NEVER,
        elif tag in WRAPPERS:
            parts += 1
            side += parts,
        elif rest and tag not in ("html", "body"):
            names = " ".join(filter(None, (x for m in _NAMED.finditer(rest) for x in m.groups())))
            if _HIDES.search(re.sub(r"\"[^\"]*\"", "", rest) if "style" not in rest else rest):
                side += NEVER,
            elif names and _SIDE_WORD.search(names):
                parts += 1
                part = READERS if _READER_WORD.search(names) else parts
                side, named = (*side, part), (*named, part)
        if not rest.rstrip().endswith("/"):
            open_.append((tag, main or tag in MAIN, side, named))
    say(page[at:])
    close()
    return placed(found)


def placed(found: list[tuple[str, int, bool, tuple[int, ...]]]) -> list[tuple[str, int, int, int]]:
    """Blocks with their place and whether they stand beside the main text, as far as the running text bears it out."""
    running = [n - linked if (n := len(text.split())) >= RUNNING else 0 for text, linked, _, _ in found]
    held, whole = Counter(), 0
    for n, (_, _, _, parts) in zip(running, found):
        if NEVER not in parts and READERS not in parts:
            whole += n
            held.update(dict.fromkeys(parts, n))
    beside = [any(p in (NEVER, READERS) or held[p] <= max(ENOUGH, WRAPS * whole) for p in parts) for _, _, _, parts in found]
    inside, outside = (sum(n for n, side, (_, _, main, _) in zip(running, beside, found) if not side and main == where) for where in (True, False))
    article = outside <= max(ENOUGH, inside) and any(main and not side for side, (_, _, main, _) in zip(beside, found))
    return [(text, linked, (1 if main else -1) if article else 0, int(side)) for side, (text, linked, main, _) in zip(beside, found)]


def main_text(page: str, tree: tuple | int) -> str:
    found = blocks(page)
    size = [(0, 0.0), *((n := len(t.split()), linked / n) for t, linked, _, _ in found), (0, 0.0)]
    keep = [t for i, (t, _, place, side) in enumerate(found)
            if is_main(tree, (place, side, *size[i + 1], *size[i], *size[i + 2]))]
    return " ".join(keep)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page, from its whole html.

    The text is the main text: blocks in page order, joined by a space, with character references
    decoded and white space inside a block turned into one space. n_chars counts code points. A null or
    empty page, or one without main text, has an empty text. Broken markup is read as far as it goes: a
    tag or comment that never ends hides the rest. Repeated rows and null ids stay; other columns are
    ignored; an empty table gives an empty table."""
    tree = grow(LABELLED)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page, tree) if page else "" for page in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])

    kind = {f.name: f.dataType.simpleString() for f in pages.schema}
    return map_batches(pages.select("page_id", "url", "html"),
                       f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long", work)
