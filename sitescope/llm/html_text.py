"""Extract the main text of web pages with the help of the other pages of the same site.

The pages of a host are merged into one style tree: nodes are chains of block elements with their
classes, and each keeps how its child elements and its text vary over the site's distinct pages. Where
a branch's layout and text both have low entropy, the texts that repeat over the site are furniture and
are cut; a page with a text of its own there keeps it. Branches whose element or class says that they
are furniture are always cut, which also serves sites of a few pages. An article's own headings may
repeat as well, so inside it a repeated text goes only if part of a class name hints at furniture.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that stand inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that separate words but not blocks, and elements without content.
SPACING = {"br", "td", "th", "img"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and words of class, id or role that mark furniture; a header inside an article holds its title.
FURNITURE = set("nav footer aside form script style noscript template iframe button select textarea svg dialog menu head object".split())
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer login menu modal nav navbar navigation "
    "newsletter notice notices popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
MAIN = {"article", "main"}
#: Elements that hold the page's text, whatever their classes say about what stands beside it.
HOLDERS = MAIN | {"html", "body"}
#: Pages from which on a site's statistics count, and the entropy (0 to 1) under which a branch is furniture.
MIN_PAGES, MIN_IMPORTANCE = 10, 0.3
#: A text repeats if it stands on so many of a site's distinct pages, and on this share of those with its branch.
MIN_REPEATS, MIN_SHARE = 5, 0.1


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Page(HTMLParser):
    """Blocks of a page in order: (chain of its branches, whether inside the main part, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # element, branch, furniture, main
        self.children: dict[str, list[str]] = {}
        self.hinted: set[str] = set()  # branches of the main part with a furniture word as part of a name
        self.blocks: list[tuple[str, bool, str]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        _, branch, furniture, main = self.stack[-1]
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text and not furniture:
                self.blocks.append((branch, main, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE and not any(k in ("class", "id") for k, _ in attrs):
            return
        if tag in SPACING:
            self.text.append(" ")
            return
        if tag in VOID:
            self.end_block()
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        marked = tag not in HOLDERS and not FURNITURE_WORDS.isdisjoint(names.split())
        if tag in INLINE:
            if not marked:
                return
        else:
            self.end_block()
            if tag in ("p", "li") and self.stack[-1][0] in ("p", tag) or self.stack[-1][0] == "p":
                self.stack.pop()
        _, branch, furniture, main = self.stack[-1]
        label = f"{tag}.{names}" if names else tag
        self.children.setdefault(branch, []).append(label)
        header = tag == "header" and not main
        if tag in INLINE:
            self.end_block()
        if main and names and tag not in HOLDERS and not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z]+", names)):
            self.hinted.add(f"{branch}/{label}")
        self.stack.append((tag, f"{branch}/{label}", furniture or marked or header or tag in FURNITURE, main or tag in MAIN))

    def handle_endtag(self, tag: str) -> None:
        open_tags = [s[0] for s in self.stack]
        if tag in open_tags[1:]:
            self.end_block()
            at = len(open_tags) - 1 - open_tags[::-1].index(tag)
            del self.stack[at:]
        elif tag in SPACING:
            self.text.append(" ")

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def _branches(branch: str) -> Iterator[str]:
    """The branch and all that it hangs on."""
    at = len(branch)
    while at > 0:
        yield branch[:at]
        at = branch.rfind("/", 0, at)


def _branch_texts(page: Page) -> dict[str, list[str]]:
    texts: dict[str, list[str]] = {}
    for branch, _, text in page.blocks:
        for b in _branches(branch):
            texts.setdefault(b, []).append(text)
    return texts


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each branch of a page, hashes of its layout and its text."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            page = Page(html.as_py() or "")
            texts = _branch_texts(page)
            whole = _hash("\n".join(t for *_, t in page.blocks))
            for branch, own in texts.items():
                rows += [(host, _hash(branch), True, _hash(" ".join(page.children.get(branch, []))), whole), (host, _hash(branch), False, _hash("\n".join(own)), whole)]
        types = (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "branch", "layout", "value", "page"])


def repeated_texts(pages: DataFrame) -> DataFrame:
    """Per host the texts that repeat in branches that are much the same on all its pages: host, low (hashes of both)."""
    features = pages.select("host", "html").mapInArrow(_features, "host string, branch long, layout boolean, value long, page long")
    counts = features.distinct().groupBy("host", "branch", "layout", "value").agg(F.count("*").alias("n"))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    # Only the most frequent texts can have the share, so a few go on from each branch.
    frequent = F.slice(F.sort_array(F.collect_list(F.when(~F.col("layout") & (F.col("n") >= MIN_REPEATS), F.struct("n", "value"))), asc=False), 1, round(1 / MIN_SHARE))
    spread = counts.groupBy("host", "branch", "layout").agg(total.alias("pages"), F.when(total > 1, entropy).otherwise(1.0).alias("entropy"), frequent.alias("texts"))
    nodes = spread.groupBy("host", "branch").agg(F.max("entropy").alias("importance"), F.max("pages").alias("pages"), F.flatten(F.collect_list("texts")).alias("texts"))
    low = nodes.where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE)).select("host", "branch", "pages", F.explode("texts").alias("text"))
    return low.where(F.col("text.n") >= MIN_SHARE * F.col("pages")).groupBy("host").agg(F.collect_list(F.struct("branch", "text.value")).alias("low"))


def _main_text(html: str, low: list[dict]) -> str:
    page = Page(html)
    has_main = any(main for _, main, _ in page.blocks)
    cut: set[str] = set()
    if low and (page.hinted or not has_main):
        branches, repeated = {r["branch"] for r in low}, {(r["branch"], r["value"]) for r in low}
        for branch, own in _branch_texts(page).items():
            if (branch in page.hinted or not has_main) and (key := _hash(branch)) in branches and (key, _hash("\n".join(own))) in repeated:
                cut.add(branch)
    return "\n".join(text for branch, main, text in page.blocks if main >= has_main and not (cut and any(b in cut for b in _branches(branch))))


def extract_text(pages: DataFrame, broadcast_hosts: int = 20_000) -> DataFrame:
    """One row per page: page_id, url, text (blocks joined by line feeds) and n_chars.

    A null or empty page has the text "". Pages without a host in their url count as one site. Where an
    article or main element exists, only text inside it counts. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    low = repeated_texts(pages).persist()
    # A host has a few such texts, so this many hosts fit every task; beyond, the join shuffles.
    small = low.limit(broadcast_hosts + 1).count() <= broadcast_hosts
    joined = pages.join(F.broadcast(low) if small else low, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_main_text(html.as_py() or "", low or []) for html, low in zip(batch.column("html"), batch.column("low").to_pylist(), strict=True)]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    types = dict(pages.dtypes)
    return joined.select("page_id", "url", "html", "low").mapInArrow(extract, f"page_id {types['page_id']}, url string, text string, n_chars long")
