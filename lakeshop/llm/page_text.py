"""Main text of HTML pages by a linear-chain conditional random field over their text blocks.

A page is read into leaf blocks: runs of text between tags that break a line, each with its
ancestors. The model gives each block a score from its ancestors' tags and class names and
from its text, and each pair of neighbours one for staying in or leaving the main text; the
best sequence is found by Viterbi's algorithm.

It is trained on pages that label their own main text with an ``article`` or ``main``
element. In every other training page those elements are hidden from the features, so that
the model also learns to do without them. Training takes a fixed draw of ``SAMPLE_PAGES``
pages of at most ``SAMPLE_CHARS`` characters; every page is then read whole.

* null or empty page: empty text; broken markup: read as far as browsers would forgive;
* no page labels its text: every block outside menus, forms and the like is main text;
* extra columns are kept; ``text`` is added or replaced.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES, SAMPLE_CHARS = 300, 50_000
PASSES, RATE, DECAY = 8, 0.2, 1e-4

# A comment, a tag with its attributes, or text.
TOKEN = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|([^<]++|<)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = ("script", "style", "title", "template", "noscript", "textarea", "select", "svg", "iframe", "object")
MAIN = {"article", "main"}
# Elements, and words in class names, ids and roles, that mark what surrounds a page's text.
ASIDE_TAGS = set("nav aside footer header form menu dialog button fieldset".split())
ASIDE_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
                  "form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
                  "related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


@dataclass
class Block:
    """Text between line breaks. ``zone``: ``main``, ``aside`` or empty, whichever the nearest
    telling ancestor is."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    tag: str = ""
    zone: str = ""

    @property
    def text(self) -> str:
        return SPACE.sub(" ", html.unescape("".join(self.parts))).strip(" ")


def _zone(tag: str, attributes: str) -> str:
    if tag in ASIDE_TAGS:
        return "aside"
    words = {w for names in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", names.lower())} if attributes else ()
    if ASIDE_WORDS.intersection(words):
        return "aside"
    return "main" if tag in MAIN or "main" in words else ""


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page that hold any text."""
    page, out, at = page or "", [Block()], 0
    above: list[tuple[str, str]] = [("", "")]  # open elements with their zones
    while match := TOKEN.match(page, at):
        at = match.end()
        closing, tag, attributes, text = match.groups()
        if text is not None:
            if not out[-1].parts:
                out[-1].tag = next((t for t, _ in reversed(above) if t not in INLINE), "")
                out[-1].zone = above[-1][1]
            out[-1].parts.append(text)
            out[-1].linked += len(text) * (above[-1][0] == "a")
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE and out[-1].parts:
            out.append(Block())
        if closing:
            depth = next((i for i in range(len(above) - 1, 0, -1) if above[i][0] == tag), 0)
            if depth:
                del above[depth:]
        elif tag in UNSEEN:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            above.append((tag, _zone(tag, attributes) or above[-1][1]))
    return [b for b in out if b.parts and b.text]


def features(page: list[Block], hide_main: bool = False) -> list[list[str]]:
    """Names of what holds for each block."""
    out = []
    for b in page:
        text, zone = b.text, "" if hide_main and b.zone == "main" else b.zone
        out.append(["any", f"zone {zone}", f"tag {b.tag}", f"length {min(int(math.log2(len(text) + 1)), 9)}",
                    f"stop {text[-1] in '.!?:…。'}", f"linked {2 * b.linked > len(text)}"])
    return out


@dataclass
class Field:
    """Weights of features for main text, and of staying in or changing between the two."""

    weights: dict[str, float] = field(default_factory=lambda: {"any": 1.0, "zone aside": -8.0})
    moves: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, page: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in fs) for fs in page]

    def decode(self, page: list[list[str]]) -> list[bool]:
        """The most likely labels (Viterbi)."""
        best, back, m = [0.0, 0.0], [], self.moves
        for k, s in enumerate(self.scores(page)):
            came = [0, 0]
            if k:
                came = [int(best[1] + m[1][j] > best[0] + m[0][j]) for j in (0, 1)]
                best = [best[came[j]] + m[came[j]][j] for j in (0, 1)]
            best = [best[0], best[1] + s]
            back.append(came)
        label, labels = int(best[1] > best[0]), []
        for came in reversed(back):
            labels.append(bool(label))
            label = came[label]
        return labels[::-1]

    def learn(self, page: list[list[str]], labels: list[bool], rate: float) -> None:
        """One step up the gradient of the labels' log-likelihood (forward-backward)."""
        s, m, n = self.scores(page), self.moves, len(page)
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        fore, aft = [[0.0, s[0]]], [[0.0, 0.0]]
        for k in range(1, n):
            fore.append([add(fore[-1][0] + m[0][j], fore[-1][1] + m[1][j]) + j * s[k] for j in (0, 1)])
            aft.append([add(m[i][0] + aft[-1][0], m[i][1] + s[n - k] + aft[-1][1]) for i in (0, 1)])
        aft.reverse()
        total = add(*fore[-1])
        steps = [[0.0, 0.0], [0.0, 0.0]]
        for k in range(n):
            error = labels[k] - math.exp(fore[k][1] + aft[k][1] - total)
            for f in page[k]:
                self.weights[f] = self.weights.get(f, 0.0) * (1 - rate * DECAY) + rate * error
            for i in (0, 1):
                for j in (0, 1):
                    if k:
                        expected = math.exp(fore[k - 1][i] + m[i][j] + j * s[k] + aft[k][j] - total)
                        steps[i][j] += (labels[k - 1] == i and labels[k] == j) - expected
        for i in (0, 1):
            for j in (0, 1):
                m[i][j] += rate * steps[i][j] / n


def train(pages: DataFrame, column: str = "html") -> Field:
    """Fit the model on a fixed draw of pages that have an ``article`` or ``main`` element."""
    page = F.col(column)
    labelled = pages.select(page.alias("page")).filter((F.length("page") <= SAMPLE_CHARS) & F.col("page").rlike(r"(?i)<(article|main)[\s>]"))
    sample = [r.page for r in labelled.orderBy(F.xxhash64("page"), "page").limit(SAMPLE_PAGES).collect()]
    model, read = Field(), [b for b in map(blocks, sample) if b]
    for turn in range(PASSES):
        for k, page_blocks in enumerate(read):
            labels = [b.zone == "main" for b in page_blocks]
            model.learn(features(page_blocks, hide_main=(k + turn) % 2 == 1), labels, RATE / (1 + turn))
    return model


def main_text(page: str | None, model: Field) -> str:
    """The blocks that the model takes for main text, joined by a space."""
    found = blocks(page)
    return " ".join(b.text for b, keep in zip(found, model.decode(features(found))) if keep)


def extract(pages: DataFrame, model: Field, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the page's source."""
    kept = [c for c in pages.columns if c not in (column, "text")]
    rows = pages.select(F.struct(*kept).alias("row") if kept else F.struct(F.lit(0).alias("none")).alias("row"), F.col(column).alias("page"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(p.as_py(), model) for p in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), text], ["row", "text"])

    done = rows.mapInArrow(read, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return done.select(*[F.col("row")[c].alias(c) for c in kept], "text")
