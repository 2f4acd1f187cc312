"""The main text of web pages, found by boosted trees over the nodes of each page.

Every element and every piece of text is a node.  Trees judge from its tag, its class, id
and role words, those of its ancestors, its depth, text and link density and its siblings
how likely it holds main text.  The final choice is the likeliest one without
contradictions: nothing is kept below a node that is dropped.

Kept text is decoded, white space within a block becomes one space, and blocks follow each
other on lines of their own.  Null and empty pages have an empty text.  Text after an
unclosed comment or inside an unclosed tag is markup.  Nothing is cut, whatever its length;
repeated rows give repeated results; extra columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from certreg.llm import boosting
from certreg.llm.labelled_pages import MARK, labelled_pages

TAG = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*?)(>|$)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
WORD = re.compile(r"[a-z]+")
#: Elements without content, without readable text, and those that end a line.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
XHTML = re.compile(r"<!doctype[^>]*\bxhtml\b|<html[^>]*\bxmlns\s*=", re.I)
UNREADABLE = frozenset("script style template noscript iframe svg object canvas select textarea".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
#: A tag ends an open element of the same group that no element of the last column encloses.
CLOSES = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
          "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr",)), "th": (("td", "th"), ("tr",)), "option": (("option",), ("select",))}
TEXT = "#text"


@dataclass
class Nodes:
    """Nodes of several pages in page order; a node's subtree is node to ``end[node]``."""

    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    block: list[int] = field(default_factory=list)
    pages: list[int] = field(default_factory=lambda: [0])

    def add(self, parent: int, tag: str, names: tuple[str, ...], text: str, block: int) -> int:
        new = len(self.tag)
        self.parent.append(parent)
        self.end.append(new + 1)
        self.tag.append(tag)
        self.names.append(names)
        self.text.append(text)
        self.block.append(block)
        return new

    def parse(self, page: str) -> None:
        """Add the nodes of one page below one node that stands for the page."""
        at, block = 0, 0
        xhtml = XHTML.search(page[:2000]) is not None
        open_ = [self.add(-1, "#page", (), "", 0)]

        def close(depth: int) -> None:
            while len(open_) > depth:
                self.end[open_.pop()] = len(self.tag)

        while at < len(page):
            found = TAG.search(page, at)
            text = page[at:found.start() if found else len(page)]
            if text and not text.isspace():
                self.add(open_[-1], TEXT, (), html.unescape(text) if "&" in text else text, block)
            elif text and self.tag[-1] == TEXT and self.block[-1] == block:
                self.text[-1] += " "
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                block += 1
            elif tag == "br" and self.tag[-1] == TEXT:
                self.text[-1] += " "
            if found[1]:
                for depth in range(len(open_) - 1, 0, -1):
                    if self.tag[open_[depth]] == tag:
                        close(depth)
                        break
                continue
            if found[0].endswith("/>") and (tag == "svg" or (xhtml and tag in UNREADABLE)):  # empty, so no end tag follows
                continue
            if tag in UNREADABLE:
                stop = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
                at = stop.end() if stop else len(page)
                continue
            same, within = CLOSES.get(tag, ((), ())) if tag in CLOSES or tag in INLINE else (("p",), ("td", "th", "li", "div"))
            for depth in range(len(open_) - 1, 0, -1):
                name = self.tag[open_[depth]]
                if name in same:
                    close(depth)
                    break
                if name in within:
                    break
            names = tuple(WORD.findall(" ".join("".join(n) for n in NAMES.findall(found[3])).lower())) if "=" in found[3] else ()
            new = self.add(open_[-1], tag, names, "", block)
            if tag not in VOID:
                open_.append(new)
        close(0)
        self.pages.append(len(self.tag))


def features(nodes: Nodes, odds: dict[str, float]) -> np.ndarray:
    """What the trees see of each node; ``odds`` rates tags and attribute words."""
    parent, end = np.array(nodes.parent), np.array(nodes.end)
    n, here = len(parent), np.arange(len(parent))
    up = np.where(parent < 0, here, parent)
    tag = [odds.get(t, 0.0) for t in nodes.tag]
    name = [min((odds.get(f".{w}", 0.0) for w in ws), default=0.0) if ws else 0.0 for ws in nodes.names]
    low_tag, low_name, depth, linked = tag[:], name[:], [0] * n, [t == "a" for t in nodes.tag]
    for i, p in enumerate(nodes.parent):
        if p >= 0:
            depth[i] = depth[p] + 1
            linked[i] |= linked[p]
            if low_tag[p] < low_tag[i]:
                low_tag[i] = low_tag[p]
            if low_name[p] < low_name[i]:
                low_name[i] = low_name[p]
    size = np.array([len(t) for t in nodes.text], float)
    stops = np.array([t.count(".") + t.count(",") for t in nodes.text], float)
    below = lambda v: (total := np.r_[0.0, np.cumsum(v)])[end] - total[here]
    chars, links, signs = below(size), below(size * np.array(linked)), below(stops)
    page = np.repeat(np.array(nodes.pages[:-1]), np.diff(nodes.pages))
    children = np.bincount(up, minlength=n)
    kin = np.bincount(up, chars, n)[up] / children[up]
    before = (total := np.r_[0.0, np.cumsum(size)])[here] - total[page]
    return np.stack([tag, name, low_tag, low_name, depth, np.log1p(chars), links / (chars + 1), (end - here) / (chars + 10),
                     signs / (chars + 1), children[up], np.log1p(kin), np.log1p(chars[up]), chars / (chars[page] + 1),
                     before / (chars[page] + 1), children], axis=1)


@dataclass(frozen=True)
class Extractor:
    odds: dict[str, float]
    trees: boosting.Boosted

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each page."""
        nodes = Nodes()
        for page in pages:
            nodes.parse(page or "")
        kept = consistent(nodes, self.trees.log_odds(features(nodes, self.odds)))
        out = []
        for low, high in zip(nodes.pages[:-1], nodes.pages[1:], strict=True):
            blocks: dict[int, list[str]] = defaultdict(list)
            for i in range(low, high):
                if kept[i] and nodes.tag[i] == TEXT:
                    blocks[nodes.block[i]].append(nodes.text[i])
            lines = (" ".join("".join(b).split()) for b in blocks.values())
            out.append("\n".join(line for line in lines if line))
        return out


def consistent(nodes: Nodes, log_odds: np.ndarray) -> list[bool]:
    """The likeliest set of kept nodes in which every kept node's parent is kept.

    ``gain`` is what keeping a node, with the best choice below it, adds to the total over
    dropping its whole subtree.
    """
    gain = log_odds.tolist()
    for i in range(len(gain) - 1, -1, -1):
        p = nodes.parent[i]
        if p >= 0 and gain[i] > 0:
            gain[p] += gain[i]
    kept = [False] * len(gain)
    for i, p in enumerate(nodes.parent):
        kept[i] = gain[i] > 0 and (p < 0 or kept[p])
    return kept


def train(pages: list[str] | None = None) -> Extractor:
    """Learn from pages whose main text is marked."""
    nodes = Nodes()
    for page in labelled_pages() if pages is None else pages:
        nodes.parse(page)
    marked = np.array([t.lstrip().startswith(MARK) for t in nodes.text])
    nodes.text = [t.replace(MARK, "") for t in nodes.text]
    total = np.r_[0, np.cumsum(marked)]
    main = total[np.array(nodes.end)] - total[:-1] > 0
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for tag, names, good in zip(nodes.tag, nodes.names, main, strict=True):
        for key in (tag, *(f".{w}" for w in names)):
            seen[key][int(good)] += 1
    odds = {k: float(np.log((good + 1) / (bad + 1))) for k, (bad, good) in seen.items()}
    return Extractor(odds, boosting.fit(features(nodes, odds), main.astype(float)))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html)."""
    model = pages.sparkSession.sparkContext.broadcast(train())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 200):
                some = batch.slice(low, 200)
                yield pa.record_batch({"page_id": some.column(0), "url": some.column(1),
                                       "text": pa.array(model.value.extract(some.column(2).to_pylist()), pa.string())})

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).selectExpr(
        "page_id", "url", "text", "cast(length(text) as long) as n_chars")
