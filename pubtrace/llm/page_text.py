"""Main text of web pages, by a style tree of each site.

The pages of a host are laid over each other: elements with the same path of tags and names are one node of
the site's tree. For every node, the entropy of its contents and of its layouts over the host's pages says how
much it varies, and so how much it matters: menus and notices repeat, articles don't. Branches that matter
little are cut from each page. The fewer pages a node is on, the nearer its importance is to the middle. What
elements are called counts as well, because a host may have only one page: articles are kept, whatever their class
says, and menus, headers, footers, forms and the like are cut anywhere.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pubtrace.llm.host_reputation import host_of

#: Elements that don't end a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template head title iframe object svg canvas button select textarea option form nav footer aside header menu dialog".split())
#: Elements without text of their own that may stand inside a line; they end with their own end tag.
QUIET = frozenset("script style svg canvas".split())
#: Elements that are never cut for their class, id or role.
WHOLE = frozenset("html body article main".split())
#: Elements that end where the next of the kind begins.
REPLACED = frozenset("li tr td th dt dd option".split())
MAIN = frozenset("article main".split())
#: Words in class, id or role that name what isn't part of an article.
NOISE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer header menu nav navbar navigation "
                  "newsletter notice notices pagination popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that name a single reader comment, which pages may mark up as an article.
REMARK = frozenset("comment reply".split())
_NAMES = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """Text blocks of a page, each with its path, and what every path holds: all its text and its layout."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, cut, inside an article
        self.quiet = ""
        self.words: list[str] = []
        self.blocks: list[tuple[str, bool, bool, str]] = []
        self.layout: dict[str, list[str]] = defaultdict(list)
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.words:
            if text := " ".join("".join(self.words).split()):
                _, path, cut, main = self.open[-1]
                self.blocks.append((path, cut, main, text))
            self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.quiet:
            return
        if tag in QUIET:
            self.quiet = tag
            return
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            return
        self.end_block()
        if self.open[-1][0] == "p" or self.open[-1][0] == tag in REPLACED:
            self.open.pop()
        if tag in VOID:
            return
        named = sorted(x for key, value in attrs if key in ("class", "id", "role") and value for x in _NAMES.findall(value.lower()))
        _, path, cut, main = self.open[-1]
        style = ".".join([tag, *named])
        self.layout[path].append(style)
        if tag in MAIN and not main and not any(t in SILENT for t, *_ in self.open) and REMARK.isdisjoint(named):
            cut = False  # an article inside an element that is only named like a sidebar
        self.open.append((tag, f"{path}/{style}", cut or tag in SILENT or (tag not in WHOLE and not NOISE.isdisjoint(named)), main or tag in MAIN))

    def handle_endtag(self, tag: str) -> None:
        if self.quiet:
            # An element that was never closed ends with the one around it.
            if tag != self.quiet and all(tag != t for t, *_ in self.open):
                return
            ended, self.quiet = self.quiet, ""
            if tag == ended:
                return
        if tag in INLINE:
            return
        self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in QUIET:
            return
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.quiet:
            self.words.append(data)


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each node of each host has each content and each layout, summed by batch."""
    for batch in batches:
        counts: Counter[tuple[str, str, bool, int]] = Counter()
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page, contents = _Page(html), defaultdict(list)
            for path, _, _, text in page.blocks:
                for end in [i for i, c in enumerate(path) if c == "/"][1:] + [len(path)]:
                    contents[path[:end]].append(text)
            for kind, found in ((False, contents), (True, page.layout)):
                for path, parts in found.items():
                    value = xxh3_64_intdigest("\n".join(parts)) - 2**63
                    counts[host, path, kind, value] += 1
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["host", "path", "layout", "value", "n"])


def site_trees(pages: DataFrame) -> DataFrame:
    """Nodes of each host's tree: host, path, n_pages and ``importance`` from 0 (all alike) to 1 (all different).

    ``pages`` has host and html. Importance is the entropy of the node's contents, or of its layouts if that
    is larger, as a share of the most that so many pages can have. A node that only one page has counts 1.
    """
    seen = pages.mapInPandas(_nodes, "host string, path string, layout boolean, value long, n long").groupBy("host", "path", "layout", "value").agg(F.sum("n").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    varied = seen.groupBy("host", "path", "layout").agg(F.sum("n").alias("n_pages"), F.when(F.sum("n") > 1, entropy / F.log(F.sum("n"))).otherwise(1.0).alias("importance"))
    return varied.groupBy("host", "path").agg(F.max("n_pages").alias("n_pages"), F.max("importance").alias("importance"))


def main_texts(pages: DataFrame, least: float = 0.5, least_in_article: float = 0.02) -> DataFrame:
    """Extract the article of each row of ``pages`` (page_id, url, html; other columns are ignored).

    Returns page_id, url and text: the blocks that stay, one a line, with white space as single spaces.
    Outside an article, nodes under ``least`` importance are cut; inside one, only nodes that hardly ever vary
    while the whole article does. A node's importance is averaged with one more page of middling importance,
    so it decides from two pages on and more surely with more. A page of which nothing would stay repeats as
    a whole and is kept. If a page has an article element, only that is taken. A null or empty html has an
    empty text; a null url belongs to the host without name.
    """
    hosted = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    n = F.col("n_pages")
    trees = site_trees(hosted.select("host", "html")).filter(n > 1).withColumn("importance", (F.col("importance") * n + 0.5) / (n + 1))
    dull = trees.filter(F.col("importance") < least).groupBy("host").agg(
        F.collect_list(F.struct("path", (F.col("importance") < least_in_article).alias("always"))).alias("dull"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, nodes in zip(batch["html"], batch["dull"], strict=True):
                marked = {n["path"]: n["always"] for n in nodes} if nodes is not None else {}
                page = _Page(html)
                main = any(inside and not cut for _, cut, inside, _ in page.blocks)
                # An article that is the same on all pages says nothing about its parts.
                told = not any(path.rsplit("/", 1)[-1].split(".")[0] in MAIN for path in marked)
                kept, dull = [], []
                for path, cut, inside, text in page.blocks:
                    if cut or inside != main:
                        continue
                    ends = [i for i, c in enumerate(path) if c == "/"][1:] + [len(path)]
                    if main:
                        drop = told and any(marked.get(path[:end], False) for end in ends)
                    else:
                        drop = any(path[:end] in marked for end in ends)
                    (dull if drop else kept).append(text)
                texts.append("\n".join(kept or dull))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return hosted.join(dull, "host", "left").select("page_id", "url", "html", "dull").mapInPandas(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every row of ``pages``."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
