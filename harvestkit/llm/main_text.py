"""Main text of web pages by text-to-tag ratio.

The standard library's streaming parser turns a page into lines, one per block
element.  Forms and blocks with telling names, such as comments, are left out
unless they hold an article or most of the page's text.  Lines of an article
have much text for few tags.  The ratio per line
is smoothed with a Gaussian, lines above a threshold form clusters, and the
region that holds the clusters is the article.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select"
    " summary table tbody td tfoot th thead title tr ul".split()
)
# Never article text, whatever their ratio.
OTHER = frozenset(
    "aside button canvas datalist dialog footer form head iframe math menu nav noscript object script select style svg"
    " template textarea title".split()
)
OTHER_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter notice popup promo promoted related"
    " replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
OTHER_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
REGIONS = frozenset(["article", "main"])

SMOOTHING = 1.0
# Lines count as content above this share of the standard deviation of the ratios.
THRESHOLD = 0.5


@dataclass
class Line:
    """One block of text: its pieces, the tags met in it, and the article element around it."""

    region: int
    tags: int = 1
    parts: list[tuple[str, int]] = field(default_factory=list)  # text, doubtful block around it

    def text(self) -> str:
        return " ".join("".join(part for part, _ in self.parts).split())


class LineParser(HTMLParser):
    """Collects the lines of a page outside elements that never hold article text.

    Blocks that only their name, role or form element speaks against are numbered;
    :meth:`kept_lines` decides on them when the whole page is known.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, is it other text, region, doubtful block
        self.lines = [Line(0)]
        self.region_blocks = [0]  # the doubtful block around each region
        self.block_parents = [0]
        self.minor = [False]  # per doubtful block, whether it or one around it lacks most of the text

    def _around(self) -> tuple[bool, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, 0)

    def _new_line(self) -> None:
        region = self._around()[1]
        if self.lines[-1].parts or self.lines[-1].region != region:
            self.lines.append(Line(region))

    def _is_other(self, tag: str, given: dict[str, str | None], region: int) -> bool:
        if (tag in OTHER and tag != "form") or (tag == "header" and not region):
            return True
        return tag not in ("html", "body", *REGIONS) and ("hidden" in given or given.get("aria-hidden") == "true")

    def _is_doubtful(self, tag: str, given: dict[str, str | None]) -> bool:
        if tag in ("html", "body", *REGIONS):
            return False
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower().replace("-", " ").replace("_", " ")
        role = (given.get("role") or "").lower()
        return tag == "form" or role in OTHER_ROLES or not OTHER_NAMES.isdisjoint(names.split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        other, region, block = self._around()
        if tag not in VOID:
            given = dict(attrs)
            if tag in REGIONS and not region and not other:
                region = len(self.region_blocks)
                self.region_blocks.append(block)
            other = other or self._is_other(tag, given, region)
            if not other and self._is_doubtful(tag, given):
                self.block_parents.append(block)
                block = len(self.block_parents) - 1
            self.open.append((tag, other, region, block))
        if tag in BLOCKS:
            self._new_line()
        self.lines[-1].tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._new_line()

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            # Inline and paragraph ends never close the sections around them.
            if tag not in BLOCKS and self.open[k][0] in BLOCKS or tag == "p" and self.open[k][0] in REGIONS | OTHER:
                break
        if tag in BLOCKS:
            self._new_line()
        self.lines[-1].tags += 1

    def handle_data(self, data: str) -> None:
        other, _, block = self._around()
        if not other:
            self.lines[-1].parts.append((data, block))

    def _dropped_blocks(self) -> list[bool]:
        """Per doubtful block, whether it or one around it holds neither an article nor most of the text."""
        sizes, holds = [0] * len(self.block_parents), [False] * len(self.block_parents)
        for line in self.lines:
            for part, block in line.parts:
                sizes[block] += len(part.strip())
        for block in self.region_blocks[1:]:
            holds[block] = True
        for block in range(len(sizes) - 1, 0, -1):
            parent = self.block_parents[block]
            sizes[parent] += sizes[block]
            holds[parent] = holds[parent] or holds[block]
        dropped, self.minor = [False], [False]
        for block, parent in enumerate(self.block_parents[1:], 1):
            small = 2 * sizes[block] <= sizes[0]
            self.minor.append(self.minor[parent] or small)
            dropped.append(dropped[parent] or (small and not holds[block]))
        return dropped

    def kept_lines(self) -> list[Line]:
        """The lines without the doubtful blocks that hold no article; their tags count to the line before."""
        if len(self.block_parents) == 1:
            return self.lines
        dropped = self._dropped_blocks()
        kept: list[Line] = []
        for line in self.lines:
            parts = [p for p in line.parts if not dropped[p[1]]]
            if kept and not kept[-1].parts and kept[-1].region == line.region:
                kept[-1].tags += line.tags - 1
                kept[-1].parts = parts
            else:
                kept.append(Line(line.region, line.tags, parts))
        return kept


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing over three standard deviations, with the ends repeated."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), "valid")


def extract(html: str) -> str:
    """The article's blocks in page order, joined by one space; empty if there is none.

    The region with most text in content lines wins: an ``article`` or ``main``
    element, taken whole, or else the text from the first to the last content line
    outside such elements.  An ``article`` inside a smaller block named like comments
    has no such precedence: it wins only with more text than the rest.
    """
    parser = LineParser()
    parser.feed(html)
    parser.close()
    lines = [(line.region, line.tags, text) for line in parser.kept_lines() if (text := line.text())]
    if not lines:
        return ""
    regions = np.array([r for r, _, _ in lines])
    sizes = np.array([len(t) for _, _, t in lines], float)
    ratios = smoothed(sizes / np.array([n for _, n, _ in lines]))
    content = ratios >= min(THRESHOLD * ratios.std(), ratios.max())
    weight = np.bincount(regions, sizes * content)
    clear = weight * [not parser.minor[b] for b in parser.region_blocks[: len(weight)]]
    best = int(clear[1:].argmax()) + 1 if clear[1:].any() else int(weight.argmax())
    chosen = np.flatnonzero((regions == best) & (content | (best > 0)))
    return " ".join(lines[k][2] for k in range(chosen[0], chosen[-1] + 1) if regions[k] == best)


def extract_pages(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The columns ``keep`` and ``text`` per row of ``pages``; null html has empty text."""

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.drop(columns="_html").assign(_text=[extract(h) for h in b["_html"]])

    kept = {f"_{k}": pages.schema[c].dataType.simpleString() for k, c in enumerate(keep)}
    rows = pages.select(*[F.col(c).alias(n) for n, c in zip(kept, keep)], F.coalesce(F.col(html), F.lit("")).alias("_html"))
    schema = ", ".join(f"`{n}` {t}" for n, t in kept.items()) + ", _text string"
    return rows.mapInPandas(extracted, schema).select(*[F.col(n).alias(c) for n, c in zip(kept, keep)], F.col("_text").alias("text"))
