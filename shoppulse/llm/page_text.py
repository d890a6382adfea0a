"""Main text of web pages by wrapper induction.

Pages of one host come from one template. A few pages of each host are aligned
by simple tree matching: nodes whose text never changes are template, nodes
whose text varies are slots. The host's wrapper says whether the articles that
its pages declare hold most of the varying text, once menus, adverts and the
like are set aside, and which texts are template. Every page is then read from
its articles, or else as a whole, without template nodes.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.batches import annotate
from shoppulse.settings import job_dir

# So many pages of each host, chosen by a hash of their id, are aligned.
SAMPLE_PAGES = 8

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
CONTAINERS = set("html body main article section div table tbody tr td center".split())
# What an open paragraph ends at.
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                     "section table ul".split())
LEFT_OUT = set("head title script style noscript template iframe svg nav footer aside form button select textarea".split())
LEFT_OUT_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                     "disqus footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar "
                     "social sponsor sponsored subscribe widget".split())


class Node:
    """An element: its name, whether it is set aside, and children and strings in order."""

    __slots__ = ("name", "aside", "parts")

    def __init__(self, tag: str, names: str = "") -> None:
        words = set(re.split(r"[^a-z]+", names.lower()))
        self.name, self.aside, self.parts = (tag, names), tag in LEFT_OUT or bool(words & LEFT_OUT_NAMES), []

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class Reader(HTMLParser):
    """Builds the tree of a page, however badly its tags are closed."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self.handle_endtag("p", implied=True)
        node = Node(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str, implied: bool = False) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i].name[0]
            if name == tag:
                del self.open[i:]
                return
            # A stray end tag closes nothing outside the container it stands in.
            if name in CONTAINERS and (implied or tag not in CONTAINERS | LEFT_OUT):
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


class Slot:
    """Aligned nodes of several pages: texts seen directly in them, and the slots below."""

    def __init__(self, node: Node) -> None:
        self.name, self.aside = node.name, node.aside
        self.texts, self.below = [own_text(node)], [Slot(c) for c in node.children()]

    def fixed(self, pages: int) -> list[str]:
        """Texts that are the same on all pages, here and below, without what is set aside."""
        if self.aside:
            return []
        own = self.texts[:1] if self.texts[0] and len(self.texts) == pages > 1 and len(set(self.texts)) == 1 else []
        return own + [t for s in self.below for t in s.fixed(pages)]

    def varying(self) -> int:
        """Words of texts that differ from page to page, here and below, without what is set aside."""
        if self.aside:
            return 0
        own = sum(len(t.split()) for t in self.texts) if len(set(self.texts)) > 1 or len(self.texts) == 1 else 0
        return own + sum(s.varying() for s in self.below)


def own_text(node: Node) -> str:
    """The text of a block with the inline elements in it, without the blocks in it; inline elements have none of their own."""

    def flow(part: Node) -> str:
        return "".join(p if isinstance(p, str) else flow(p) if p.name[0] in INLINE and not p.aside and p.parts else " "
                       for p in part.parts)

    return "" if node.name[0] in INLINE else " ".join(flow(node).split())


def mark(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def template(slots: list[Slot], pages: int) -> str:
    """Marks of the texts that all pages share. Pages that share most of their text are versions of one and keep it all."""
    fixed = [t for s in slots for t in s.fixed(pages)]
    few = pages * sum(len(t.split()) for t in fixed) < sum(s.varying() for s in slots)
    return " ".join(sorted({mark(t) for t in fixed})) if few else ""


def matched(slots: list[Slot], nodes: list[Node]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two child lists: the largest number of pairs in order, and the pairs of this level."""
    best = [[0] * (len(nodes) + 1) for _ in range(len(slots) + 1)]
    gain = {}
    for i, slot in enumerate(slots):
        for j, node in enumerate(nodes):
            if slot.name == node.name:
                gain[i, j] = 1 + (matched(slot.below, node.children())[0] if slot.below and node.parts else 0)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain.get((i, j), 0))
    pairs, i, j = [], len(slots), len(nodes)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def align(slot: Slot, node: Node) -> None:
    """Add a page's node to the slot it was matched with, and its children to theirs; unmatched ones become new slots."""
    slot.texts.append(own_text(node))
    children = node.children()
    pairs = dict((j, i) for i, j in matched(slot.below, children)[1])
    merged, taken = [], 0
    for j, child in enumerate(children):
        if j in pairs:
            merged += slot.below[taken : pairs[j] + 1]
            taken = pairs[j] + 1
            align(merged[-1], child)
        else:
            merged.append(Slot(child))
    slot.below = merged + slot.below[taken:]


def declared(part: Slot | Node) -> list:
    """The outermost elements that a page itself calls its main content."""
    if part.aside or part.name[0] in ("article", "main"):
        return [] if part.aside else [part]
    return [d for p in (part.below if isinstance(part, Slot) else part.children()) for d in declared(p)]


def main_slots(root: Slot) -> list[Slot]:
    """What is declared as main content if it holds most of the varying text, or else the whole page."""
    found = declared(root)
    return found if 2 * sum(s.varying() for s in found) > root.varying() else [root]


def wrapper(pages: list[str]) -> str:
    """The wrapper of a host: whether to read declared content or the whole page, and marks of the template texts in it."""
    tree = Slot(Reader(pages[0]).root)
    for html in pages[1:]:
        align(tree, Reader(html).root)
    slots = main_slots(tree)
    return f"{'page' if slots == [tree] else 'declared'}\t{template(slots, len(pages))}"


def main_text(html: str, steps: str) -> str:
    """The page's blocks that the wrapper keeps, one a line; a page without declared content is read as a whole."""
    root = Reader(html).root
    scope, _, marks = (steps or wrapper([html])).partition("\t")
    known = set(marks.split())
    blocks: list[list[str]] = [[]]

    def read(part: Node, left_out: bool) -> None:
        for p in part.parts:
            if isinstance(p, str):
                if not left_out:
                    blocks[-1].append(p)
            elif p.name[0] == "br":
                blocks[-1].append(" ")
            elif not p.aside:
                inline = p.name[0] in INLINE
                if not inline:
                    blocks.append([])
                read(p, left_out if inline else fixed(p))
                if not inline:
                    blocks.append([])

    def fixed(part: Node) -> bool:
        return bool(known) and mark(own_text(part)) in known

    for node in scope == "declared" and declared(root) or [root]:
        blocks.append([])
        read(node, fixed(node))
    return "\n".join(b for b in (" ".join("".join(x).split()) for x in blocks) if b)


def extract(pages: DataFrame, carry: list[str], page_id: str = "page_id", url: str = "url", html: str = "html",
            name: str = "main_text") -> DataFrame:
    """The columns ``carry`` of ``pages`` and the main text ``name`` of each whole page.

    Null and empty pages give an empty text. Pages without a host, or the only
    ones of theirs, are read by their own structure. Repeated rows are read
    each time; the wrapper counts a repeated page once.

    The chosen ids and the wrappers are stored first. Spark then knows their
    size and sends small ones to the pages, which so stay where they are; it
    joins large ones by a shuffle.
    """
    store = job_dir(pages.sparkSession, "wrappers")

    def stored(rows: DataFrame, part: str) -> DataFrame:
        rows.write.parquet(f"{store}/{part}")
        return pages.sparkSession.read.schema(rows.schema).parquet(f"{store}/{part}")

    host = F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), host.alias("host"), F.col(html).alias("html"),
                        *[F.col(c).alias(f"kept_{c}") for c in carry])
    order = F.xxhash64(F.lit(17), "id")
    chosen = rows.where("host != '' and html is not null").groupBy("host", F.pmod(order, F.lit(SAMPLE_PAGES)).alias("slot")).agg(
        F.min(F.struct(order.alias("order"), F.col("id"))).alias("first")).select(F.col("first.id").alias("id"))
    sample = rows.select("id", "host", "html").join(stored(chosen, "chosen"), "id", "left_semi")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        once = group[group["html"].str.strip() != ""].drop_duplicates("html").sort_values("id")
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [wrapper(list(once["html"])) if len(once) else ""]})

    wrappers = stored(sample.groupBy("host").applyInPandas(learn, "host string, wrapper string"), "wrappers")
    both = F.concat(F.coalesce("wrapper", F.lit("")), F.lit("\n"), F.coalesce("html", F.lit("")))

    def read(texts: pa.Array) -> list[str]:
        return [main_text(html, steps) for steps, _, html in (t.partition("\n") for t in texts.to_pylist())]

    made = annotate(rows.join(wrappers, "host", "left"), both, name, "string", lambda: read, [f"kept_{c}" for c in carry])
    return made.select(*[F.col(f"kept_{c}").alias(c) for c in carry], name)
