"""The main text of web pages, by a conditional random field over the pages' blocks of text.

A page is cut into its blocks: stretches of text that no block element interrupts. The tags, classes
and ids around a block and the length, links and marks of its text are its features. A linear-chain
conditional random field, trained on labelled pages, weighs them together with the labels of the
neighbouring blocks, and the Viterbi path tells which blocks are the article.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.llm.labelled_pages import labelled_pages

BUCKETS = 1 << 13
#: A value opens a quote only right after `=`, so that stray quotes in a tag do no harm. If the quotes of
#: a tag never close, it ends at the next `>`. Nothing is read twice, whatever is broken.
VALUES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<([/!?]?)([a-zA-Z][a-zA-Z0-9:-]*+)({VALUES}|[^>]*+)>|<[!?][^>]*+>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "title", "textarea", "select", "iframe"}
#: Elements within a line of text.
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
#: Elements that end when the next of their kind begins.
ALIKE = {"p": "p", "li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th", "option": "option"}


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


def blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with the elements around each. Character references are decoded."""
    found: list[Block] = []
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()
    held: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                found.append(Block(text, tuple(name for _, name in stack), linked))
            held.clear()
        linked = 0

    last = html.rfind(">") + 1
    while match := MARKUP.search(html, at, last):
        if match.start() > at:
            held.append(html[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            at = len(html)
        closing, tag = match[1], (match[2] or "").lower()
        if not tag or closing in ("!", "?"):
            continue
        if tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            continue
        if tag == "br":
            held.append(" ")
            continue
        if tag in SILENT:
            if not closing:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        end_block()
        if tag in VOID:
            continue
        kind = tag if closing else ALIKE.get(tag)
        if kind and (opened[kind] if closing else any(t == kind for t, _ in stack[-12:])):
            ended = None
            while ended != kind:
                ended = stack.pop()[0]
                opened[ended] -= 1
        if not closing:
            names = " ".join(a or b or c for a, b, c in NAMES.findall(match[3])) if match[3] else ""
            stack.append((tag, f"{tag} {names}".lower()))
            opened[tag] += 1
    held.append(html[at:].partition("<!--")[0])
    end_block()
    return found


@lru_cache(maxsize=100_000)
def _around(path: tuple[str, ...]) -> tuple[int, ...]:
    """Features of the elements around a block."""
    names = [f"in:{part}" for element in path for part in re.split(r"[^a-z0-9]+", element) if part]
    names.append("last:" + (path[-1].split(" ")[0] if path else ""))
    return tuple({crc32(n.encode()) % BUCKETS for n in names})


def features(block: Block) -> tuple[int, ...]:
    text = block.text
    size = min(len(text).bit_length(), 11)
    share = min(4, 4 * block.linked // len(text))
    marks = min(3, text.count(".") + text.count(","))
    own = (f"size:{size}", f"links:{share}", f"marks:{marks}", f"end:{text[-1] in '.!?'}")
    return _around(block.path) + tuple(crc32(n.encode()) % BUCKETS for n in own)


@dataclass
class BlockField:
    """Weights of a chain with two labels: a block is other text (0) or main text (1)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def label(self, page: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks together (Viterbi)."""
        (a, b), (c, d) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(page):
            value = float(self.weights[list(features(block))].sum())
            if i:
                back.append((int(main + c > other + a), int(main + d > other + b)))
                other, main = max(other + a, main + c), max(other + b, main + d)
            main += value
        now = int(main > other)
        labels = [now]
        for step in reversed(back):
            now = step[now]
            labels.append(now)
        return labels[::-1][: len(page)]

    def extract(self, html: str | None) -> str:
        """The main text, its blocks joined by spaces; empty for a page without any."""
        page = blocks(html or "")
        return " ".join(b.text for b, main in zip(page, self.label(page), strict=True) if main)


def train(pages: list[list[tuple[str, int]]] | None = None, rounds: int = 150, penalty: float = 1e-3) -> BlockField:
    """Maximise the likelihood of labelled pages, given as parts of HTML with their labels."""
    chains = []
    for page in labelled_pages() if pages is None else pages:
        # A sign before each part tells its label; it is taken off the text again.
        marked = "".join(re.sub(r">(?=[^<])", f">{chr(0xE000 + label)}", html) for html, label in page)
        found = blocks(marked)
        labels = [max(ord(c) - 0xE000 for c in b.text if 0xE000 <= ord(c) <= 0xE001) for b in found]
        for b in found:
            b.text = re.sub("[]", "", b.text) or "."
        chains.append(([features(b) for b in found], labels))
    chains = [c for c in chains if c[1]]
    longest = max(len(labels) for _, labels in chains)
    used = np.zeros((len(chains), longest), dtype=bool)
    truth = np.zeros((len(chains), longest), dtype=int)
    place, bucket = [], []
    for row, (found, labels) in enumerate(chains):
        used[row, : len(labels)], truth[row, : len(labels)] = True, labels
        for i, own in enumerate(found):
            place += [row * longest + i] * len(own)
            bucket += own
    place, bucket = np.array(place), np.array(bucket)
    model = BlockField()
    theta = np.zeros(BUCKETS + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    pair = used[:, 1:]
    for step in range(1, rounds + 1):
        weights, steps = theta[:BUCKETS], theta[BUCKETS:].reshape(2, 2)
        value = np.zeros((len(chains), longest, 2))
        value[..., 1] = np.bincount(place, weights=weights[bucket], minlength=used.size).reshape(used.shape)
        ahead, behind = value.copy(), np.zeros_like(value)
        for i in range(1, longest):
            ahead[:, i] += np.logaddexp(*(ahead[:, i - 1, k, None] + steps[k] for k in (0, 1)))
        for i in range(longest - 2, -1, -1):
            after = np.logaddexp(*(steps[:, k] + (value[:, i + 1, k] + behind[:, i + 1, k])[:, None] for k in (0, 1)))
            behind[:, i] = np.where(used[:, i + 1, None], after, 0)
        both = ahead + behind
        total = np.logaddexp(both[..., 0], both[..., 1])
        slope = np.zeros_like(theta)
        wrong = np.where(used, np.exp(both[..., 1] - total) - truth, 0).ravel()
        slope[:BUCKETS] = np.bincount(bucket, weights=wrong[place], minlength=BUCKETS)
        for j in (0, 1):
            for k in (0, 1):
                chance = np.exp(ahead[:, :-1, j] + steps[j, k] + value[:, 1:, k] + behind[:, 1:, k] - total[:, 1:])
                seen = (truth[:, :-1] == j) & (truth[:, 1:] == k)
                slope[BUCKETS + 2 * j + k] = (chance - seen)[pair].sum()
        slope = slope / len(chains) + penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.steps = theta[:BUCKETS], theta[BUCKETS:].reshape(2, 2)
    return model


def main_text(pages: DataFrame, model: BlockField, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every row: the article of its whole html.

    A null or empty html has an empty text, and so has a page on which no block is main text.
    Repeated rows are treated alike, and other columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.extract(html) for html in batch], dtype=object)

    found = pages.select(id_col, url_col, extract(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
