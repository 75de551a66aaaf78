"""Main text of web pages by a conditional random field over their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.layouts import LAYOUTS
from sparkfold.sources import read_table

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe label legend li main menu nav ol optgroup option p pre section select summary table
tbody td textarea tfoot th thead title tr ul""".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no text of the page.
HIDDEN = frozenset("script style template noscript svg iframe".split())
#: An element that begins ends an open one of these, up to the elements that hold them.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_PARAGRAPH = ({"p"}, {"td", "th", "li", "table", "button"})

#: What a word in a class, id or role says about an element.  Up to three letters are the whole word, more are its beginning.
NAMES = {
    "comments": "comment disqus respond reply replies discuss feedback review",
    "advert": "ad ads adv advert adsense adslot sponsor promo banner commercial outbrain taboola",
    "notice": "cookie gdpr consent notice alert popup modal overlay newsletter subscri signup paywall privacy",
    "menu": "nav navbar navig menu breadcrumb toolbar pager pagination login search",
    "aside": "sidebar aside related recommend popular trending widget share sharing social tags recent complementary",
    "edge": "top header footer masthead copyright colophon contentinfo",
    "content": "main content article post entry story body text prose",
}

#: Pages that the model is trained on: layouts filled with different words.
TRAINING_PAGES = 480


@lru_cache(maxsize=4096)
def name_kinds(names: str) -> tuple[str, ...]:
    """The keys of NAMES that words in ``names`` stand for."""
    words = re.findall("[a-z]+", names[:1000].lower())
    return tuple(kind for kind, parts in NAMES.items()
                 if any(w == p or len(p) > 3 and w.startswith(p) for p in parts.split() for w in words))


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool = False


@dataclass
class _Element:
    tag: str
    features: list[str]
    hidden: bool
    main: bool


class _Blocks(HTMLParser):
    """Cuts a page into its blocks of text with their surroundings as features.

    ``places`` holds where the open elements of each tag are, innermost last, so
    that finding one takes the same time however many are open.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = [_Element("", [], False, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.around: list[int] = [0]  # where the open elements of BLOCKS are
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            here = self.open[self.around[-1]]
            self.blocks.append(Block(text, [*here.features, *_text_features(text, self.links)], here.main))
        self.parts, self.links = [], 0

    def _innermost(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag in BLOCKS:
                self.around.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.flush()
            ended, within = CLOSES.get(tag, _PARAGRAPH)
            at = self._innermost(ended)
            if at > self._innermost(within - ended):
                self._close(at)
        if tag in VOID:
            return
        above = self.open[-1]
        names = dict(attrs)
        features = above.features
        if tag in BLOCKS:
            # names of the whole page say nothing about its parts
            kinds = () if tag in ("html", "body") else name_kinds(" ".join(names.get(n) or "" for n in ("class", "id", "role")))
            outer = [f for f in features if f[0] != "." and not (kinds and f[0] == "~")]
            features = list(dict.fromkeys([*outer, f"<{tag}", *(f"in={k}" for k in kinds), *(f"~{k}" for k in kinds), f".{tag}"]))
            self.around.append(len(self.open))
        self.places[tag].append(len(self.open))
        self.open.append(_Element(tag, features, above.hidden or tag in HIDDEN, (above.main or "main" in names) and "rest" not in names))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        at = self._innermost({tag})
        if at and (tag in BLOCKS or at > self.around[-1]):  # an inline element ends in its own block
            self._close(at)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)
            if any(e.tag == "a" for e in self.open[-3:]):
                self.links += len(data.strip())


def _text_features(text: str, links: int) -> list[str]:
    words = text.count(" ") + 1
    return ["bias", f"words={min(words.bit_length(), 7)}", f"links={4 * min(links, len(text)) // len(text)}",
            f"end={text[-1] in '.!?:;' or text[-1] in '”»"'}", f"sign={text[0] in '©®™' or '©' in text}", f"sentences={min(text.count('. '), 3)}"]


def page_blocks(html: str | None) -> list[Block]:
    """Blocks of text of a page in order, white space single, character references decoded.

    A tag that the page's end cuts off is no text.  ``<![...>`` is a comment,
    as in browsers; the parser would refuse some of them.
    """
    html = (html or "").replace("<![", "<!-[")
    cut = re.compile("<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    parser = _Blocks()
    parser.feed(html[:cut.start()] if cut else html)
    parser.close()
    parser.flush()
    return parser.blocks


@dataclass
class PageModel:
    """Weights of a two-label chain: by feature and label (0 rest, 1 main), and by neighbouring labels."""

    weights: dict[str, tuple[float, float]] = field(default_factory=dict)
    steps: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        if not blocks:
            return []
        (rr, rm), (mr, mm) = self.steps
        get, none = self.weights.get, (0.0, 0.0)
        rest, main, came = 0.0, 0.0, []
        for block in blocks:
            found = [get(f, none) for f in block.features]
            a, b = sum(x for x, _ in found), sum(x for _, x in found)
            came.append((mr + main > rr + rest, mm + main >= rm + rest))
            rest, main = max(rr + rest, mr + main) + a, max(rm + rest, mm + main) + b
        label, out = main > rest, []
        for step in reversed(came):
            out.append(label)
            label = step[label]
        return out[::-1]


def train(pages: list[list[Block]], turns: int = 150, rate: float = 0.3, penalty: float = 0.02) -> PageModel:
    """Fit the field to labelled pages by gradient steps on the likelihood of their labels.

    All pages are padded to one length; the forward and backward sums run over
    them side by side.
    """
    names = {f: i for i, f in enumerate(sorted({f for p in pages for b in p for f in b.features}))}
    longest = max(map(len, pages))
    active = np.zeros((len(pages), longest, len(names)), np.float32)
    label = np.zeros((len(pages), longest), np.int64)
    inside = np.arange(longest) < np.array([len(p) for p in pages])[:, None]
    for i, page in enumerate(pages):
        for t, block in enumerate(page):
            active[i, t, [names[f] for f in block.features]] = 1
            label[i, t] = block.main
    truth = np.eye(2)[label] * inside[..., None]
    pairs = np.einsum("pta,ptb->ab", truth[:, :-1], truth[:, 1:])
    weight, step = np.zeros((len(names), 2)), np.zeros((2, 2))
    seen = [np.zeros_like(weight), np.zeros_like(step)]
    for _ in range(turns):
        score = active @ weight
        score[~inside] = 0
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            go = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + score[:, t]
            ahead[:, t] = np.where(inside[:, t, None], go, ahead[:, t - 1])
            u = longest - 1 - t
            go = np.logaddexp.reduce(step + (score[:, u + 1] + back[:, u + 1])[:, None], axis=2)
            back[:, u] = np.where(inside[:, u + 1, None], go, back[:, u + 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        single = np.exp(ahead + back - total) * inside[..., None]
        double = np.exp(ahead[:, :-1, :, None] + step + (score + back)[:, 1:, None] - total[..., None]) * inside[:, 1:, None, None]
        slopes = (np.einsum("ptf,ptl->fl", active, truth - single) / len(pages) - penalty * weight, (pairs - double.sum(axis=(0, 1))) / len(pages) - penalty * step)
        for x, g, s in zip((weight, step), slopes, seen):
            s += g * g
            x += rate * g / np.sqrt(s + 1e-8)
    return PageModel({f: (float(weight[i, 0]), float(weight[i, 1])) for f, i in names.items()}, tuple(map(tuple, step.tolist())))


def labelled_pages(n: int = TRAINING_PAGES, seed: int = 0) -> list[list[Block]]:
    """Pages from LAYOUTS in turn, filled with made-up words, repeated parts and lengths at random."""
    draw = np.random.default_rng(seed)

    def words(low: int, high: int) -> str:
        return " ".join("w" * int(k) for k in draw.integers(1, 9, int(draw.integers(low, high))))

    fill = {"{s}": lambda: words(1, 4), "{m}": lambda: words(4, 16) + draw.choice([".", ""], p=[0.8, 0.2]),
            "{l}": lambda: ". ".join(words(3, 20) for _ in range(draw.integers(1, 7))) + "."}
    out = []
    for i in range(n):
        # a paragraph or list item may come several times
        page = re.sub(r"<(p|li|div)>\{\w\}</\1>", lambda m: m[0] * int(draw.integers(1, 5)), LAYOUTS[i % len(LAYOUTS)])
        out.append(page_blocks(re.sub(r"\{\w\}", lambda m: fill[m[0]](), page)))
    return out


def main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text) with the main text of every whole page.

    Blocks that the model labels as main are joined by line breaks, in page
    order; nothing else is dropped.  A null, empty or textless page has an empty
    text.  Repeated rows stay repeated; other columns are not read.
    """
    held = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = []
                for html in part["html"]:
                    blocks = page_blocks(html.as_py())
                    texts.append("\n".join(b.text for b, main in zip(blocks, held.value.decode(blocks)) if main))
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all pages and its length in characters."""
    found = main_text(read_table(spark, base, "pages"), train(labelled_pages()))
    return found.withColumn("n_chars", F.length("text").cast("long"))
