"""Extract the main text of web pages by rules on blocks.

A page is cut into blocks at block-level tags.  A first pass decides each block by itself:
blocks in menus, footers, forms, adverts, comments and the like are boilerplate, and so are
blocks made of links; long blocks of running text, which has many stop words, are content.
Short blocks say too little.  A second pass gives each of them the label of its nearest
decided neighbours: content if both sides agree on it, or if the nearer one is content.
Stop words are known for a few languages only.  In other scripts, and on pages with hardly
any known stop words, long blocks are content unless they are made of links.
Where a page marks its article, blocks outside it are boilerplate, and long blocks inside
it are content in any language.

Elements end where HTML ends them, with or without an end tag.  A form, or an element with a
name like "sidebar", can also be the frame of a whole page; it counts as boilerplate only if
the page's text is elsewhere.

Null and empty pages have an empty text, pages of any length are read whole, and repeated pages
are extracted alike.  No pages give no rows.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.llm.text_columns import map_record_batches
from starforge.session import read_input

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that it for was on are as with his they at be this have from or by not but what all were when your can
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei
le la les de des du et en un une est que qui dans pour pas sur plus par au avec ce il sont elle aux ne se
el los las del y que un una por con para es se lo como más o pero sus su al no si
""".split())

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN_TAGS = frozenset(("article", "main"))
OUTSIDE_TAGS = frozenset("head nav footer aside form button select menu dialog".split())
#: Words in a tag's class, id or role that mark what does not belong to the article.
OUTSIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup
modal newsletter subscribe subscription signup login comment comments disqus respond reply replies breadcrumb
breadcrumbs pagination pager share sharing social footer contentinfo complementary alert""".split())
#: Words that mark either such a part or the frame around everything that has one.
FRAME_WORDS = frozenset("sidebar related recommended widget menu navbar nav navigation masthead toolbar search".split())
#: A name that begins with one of these tells what else the page has: "no-sidebar", "has-related".
STATE_WORDS = frozenset("no not has with without is hide hidden show".split())
#: Start tags that end an open element of the given names, unless one of the boundaries was opened in between.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
SCOPES = frozenset("table td th caption".split())
WORD = re.compile(r"[^\W\d_]+")
#: Chinese and Japanese characters, which say about as much as three letters each.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LONG_BLOCK, STOP_SHARE, LINK_SHARE = 70, 0.25, 0.33


class Region:
    """An element whose tag or name marks it as no part of the article; `fixed` if it cannot be the page's frame."""

    def __init__(self, parent: Region | None, fixed: bool, long_chars: int, main_chars: int):
        self.parent, self.fixed = parent, fixed or parent is not None and parent.fixed
        self.long_chars, self.main_chars = -long_chars, -main_chars
        self.outside = True


@dataclass
class Block:
    text: str
    linked: int
    region: Region | None
    inside_main: bool

    @property
    def outside(self) -> bool:
        return self.region is not None and self.region.outside


class PageReader:
    """Cuts a page into blocks; `blocks` has those with any text, in page order."""

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.main_depth = self.long_chars = self.main_chars = 0
        self.in_link = False
        self.region = self.block_region = None
        self.regions: list[Region] = []
        self.open: list[tuple[str, Region | None]] = []     # open elements, with the region around each
        self.n_open: Counter = Counter()
        at = 0
        for tag in TAG.finditer(page):
            self._add(page[at:tag.start()])
            at = tag.end()
            if tag["name"]:
                self._tag(tag["name"].lower(), tag["rest"], bool(tag["end"]))
        self._add(page[at:])
        self._close_elements(0)
        self._close_block()
        self._find_frames()

    def _add(self, piece: str) -> None:
        if piece and self.region is self.block_region:      # else it lies in a marked part of a line
            self.parts.append(piece)
            self.linked += len(" ".join(piece.split())) if self.in_link else 0

    def _close_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            linked, region = min(self.linked, len(text)), self.block_region
            self.blocks.append(Block(text, linked, region, self.main_depth > 0))
            if region is None or not region.fixed:
                self.main_chars += len(text) if self.main_depth else 0
                self.long_chars += len(text) if linked <= LINK_SHARE * len(text) and is_long(text) else 0
        self.parts.clear()
        self.linked = 0
        self.block_region = self.region

    def _tag(self, name: str, rest: str, ends: bool) -> None:
        is_block = name in BLOCK_TAGS or name in OUTSIDE_TAGS
        if name == "br":
            self._add(" ")
        if is_block:
            self._close_block()
        if name == "a":
            self.in_link = not ends
        if ends:
            self._end((name,), () if name in SCOPES else SCOPES)
        elif name in ("html", "body"):
            self._end(("head",), ())
        elif name not in VOID_TAGS and not rest.endswith("/"):
            if is_block:
                self._end(("head",), ())
                self._end(("p",), SCOPES)
                self._end(*IMPLIED_ENDS.get(name, ((), ())))
            self._start(name, rest, is_block)

    def _start(self, name: str, rest: str, is_block: bool) -> None:
        marks = marking_words(rest)
        around = self.region
        if marks or name in OUTSIDE_TAGS or name == "header" and not self.main_depth:
            frame = is_block and (name == "form" or name not in OUTSIDE_TAGS and name != "header") and marks <= FRAME_WORDS
            self.region = Region(around, not frame, self.long_chars, self.main_chars)
            self.regions.append(self.region)
            if is_block:
                self.block_region = self.region
        if is_block or self.region is not around or self.n_open[name]:
            self.open.append((name, around))
            self.n_open[name] += 1
            self.main_depth += name in MAIN_TAGS

    def _end(self, names: tuple[str, ...], boundaries) -> None:
        """End the innermost open element of one of the names, and all inside it."""
        if not any(self.n_open[n] for n in names):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in names:
                return self._close_elements(i)
            if self.open[i][0] in boundaries:
                return

    def _close_elements(self, first: int) -> None:
        if self.open[first:] and self.block_region is not self.open[first][1]:
            self._close_block()
        while len(self.open) > first:
            name, around = self.open.pop()
            self.n_open[name] -= 1
            self.main_depth -= name in MAIN_TAGS
            if self.region is not around:
                self.region.long_chars += self.long_chars
                self.region.main_chars += self.main_chars
                self.region = around
        if not self.parts:
            self.block_region = self.region

    def _find_frames(self) -> None:
        """A region is the page's frame if it holds most of the marked article, or nearly all long blocks where none is marked."""
        for r in self.regions:
            frame = 2 * r.main_chars > self.main_chars if self.main_chars else 10 * r.long_chars > 9 * self.long_chars
            r.outside = r.fixed or not frame or r.parent is not None and r.parent.outside


def marking_words(rest: str) -> set[str]:
    """The words in a tag's class, id and role that mark what is no part of an article."""
    names = " ".join("".join(m) for m in ATTRIBUTE.findall(rest)).lower().split() if rest else ()
    parts = [re.split(r"[^a-z]+", name) for name in names]
    return {word for words in parts if words[0] not in STATE_WORDS for word in words if word in OUTSIDE_WORDS or word in FRAME_WORDS}


def is_long(text: str, long_block: int = LONG_BLOCK) -> bool:
    return len(text) >= long_block or not text.isascii() and len(text) + 2 * len(DENSE.findall(text)) >= long_block


def stop_words_in(text: str) -> tuple[int, int]:
    """How many words are stop words, and how many there are; (0, 0) if most letters are not Latin."""
    words = WORD.findall(text.lower())
    if not text.isascii() and 2 * sum(c < "\u0250" for w in words for c in w) < sum(map(len, words)):
        return 0, 0
    return sum(w in STOP_WORDS for w in words), len(words)


def has_known_language(blocks: list[Block]) -> bool:
    """Whether stop words can tell running text on this page: some long block is full of them, and they are not rare in all."""
    counts = [stop_words_in(b.text) for b in blocks if not b.outside and b.linked <= LINK_SHARE * len(b.text) and is_long(b.text)]
    found, words = sum(c[0] for c in counts), sum(c[1] for c in counts)
    return any(n and k >= STOP_SHARE * n for k, n in counts) and found >= STOP_SHARE / 2 * words


def first_pass(block: Block, has_main: bool, known_language: bool = True, long_block: int = LONG_BLOCK, stop_words: float = STOP_SHARE, links: float = LINK_SHARE) -> bool | None:
    """True for content, False for boilerplate, None where the block is too short to tell."""
    if block.outside or has_main and not block.inside_main or block.linked > links * len(block.text):
        return False
    if not is_long(block.text, long_block):
        return None
    if has_main or not known_language:
        return bool(has_main or WORD.search(block.text))
    found, words = stop_words_in(block.text)
    if not words:
        return bool(WORD.search(block.text))
    share = found / words
    return True if share >= stop_words else None if share >= stop_words / 2 else False


def second_pass(labels: list[bool | None], otherwise: bool) -> list[bool]:
    """Undecided blocks take the label of the nearest decided neighbour; at equal distance content wins."""
    before, after = [None] * len(labels), [None] * len(labels)
    for order, nearest in ((range(len(labels)), before), (range(len(labels) - 1, -1, -1), after)):
        last = None
        for i in order:
            if labels[i] is not None:
                last = i
            nearest[i] = last
    out = []
    for i, label in enumerate(labels):
        near = [(abs(i - k), not labels[k]) for k in (before[i], after[i]) if k is not None]
        out.append(label if label is not None else not min(near)[1] if near else otherwise)
    return out


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line breaks."""
    blocks = PageReader(page or "").blocks
    has_main = any(b.inside_main and not b.outside for b in blocks)
    if has_main:  # what surrounds a marked article says nothing about the short blocks in it
        blocks = [b for b in blocks if b.inside_main and not b.outside]
    known_language = has_main or has_known_language(blocks)
    labels = second_pass([first_pass(b, has_main, known_language) for b in blocks], has_main)
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_texts(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """Put the main text of the pages in `source` into the column `text`, replacing one of that name."""
    kept = [i for i, column in enumerate(pages.columns) if column != text]

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(batch.schema.get_field_index(source))], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), texts], [*(batch.schema.names[i] for i in kept), text])

    return map_record_batches(pages, run, StructType([pages.schema[i] for i in kept] + [StructField(text, StringType())]))


def run_page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(read_input(spark, sf_dir, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
