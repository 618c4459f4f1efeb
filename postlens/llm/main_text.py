"""Main text of web pages, found with a style tree of each site.

All pages of a host are laid over each other: text blocks in elements with the same
path (tags, classes and ids) belong to one node of the site's tree.  A node is important
if its blocks differ from page to page, in content and, with less weight, in the elements
they are made of.  Both are measured by entropy: what all pages repeat, such as a menu or
a notice, scores 0, and what only one page has scores 1.  What an element says about its
purpose weighs this importance: menus, adverts or comments count little, articles much.
Nodes of low importance are cut out of every page.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import bound_batches
from postlens.llm.joins import beside_texts
from postlens.llm.markup import Block, Node, blocks

#: Blocks of nodes below this importance are cut.
THRESHOLD = 0.3
#: A site's tree says nothing about a node that fewer different pages have.
PAGES = 5
#: Share of the style in an importance.
STYLE = 0.1
#: What the purpose of an element multiplies its importance by.
ASIDE, PLAIN, ARTICLE = 0.2, 1.0, 10.0
#: Nodes that a task keeps for the pages to come.
NODES = 100_000

HOST = r"^[^:]*://([^/?#]*)"


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), signed=True)


class _Pages:
    """Reads pages one after the other; equal paths share their nodes."""

    def __init__(self):
        self.root, self.read = Node(), 0

    def __call__(self, html: str | None) -> list[Block]:
        self.read += len(html or "")
        if self.read > 100 * NODES:
            self.__init__()
        return list(blocks(html or "", self.root))


def purpose(node: Node, article: bool) -> float:
    """The weight of a node in a page that has an ``article``, or that has none."""
    if node.aside or node.wrapper or (article and not node.article):
        return ASIDE
    return ARTICLE if node.article else PLAIN


def site_nodes(pages: DataFrame) -> DataFrame:
    """(host, node, importance): every node of each site's tree that enough different pages have.

    A block that stands in n of a node's m pages has an entropy of log n / log m.  Equal
    pages count once.
    """
    def read(batches):
        parse = _Pages()
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = parse(html)
                page = _hash("\n".join(b.text for b in found))
                styles = {b.node.key: _hash(b.style) for b in reversed(found)}
                rows += [(host, node, True, style, page) for node, style in styles.items()]
                rows += [(host, node, False, text, page) for node, text in {(b.node.key, _hash(b.text)) for b in found}]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()))],
                                             names=["host", "node", "styled", "value", "page"])

    seen = pages.where("host != ''").select("host", "html").mapInArrow(read, "host string, node long, styled boolean, value long, page long")
    n = seen.groupBy("host", "node", "styled", "value").agg(F.countDistinct("page").alias("n"))
    # Every page has one style per node, so the styles' counts add up to its pages.
    total = n.groupBy("host", "node").agg(
        F.sum(F.when(F.col("styled"), F.col("n"))).alias("m"),
        F.sum(F.when(F.col("styled"), F.col("n") * F.log("n"))).alias("style"),
        F.avg(F.when(~F.col("styled"), F.log("n"))).alias("text")).where(F.col("m") >= PAGES)
    differing = lambda entropy: 1 - entropy / F.log("m")
    return total.select("host", "node", (STYLE * differing(F.col("style") / F.col("m")) + (1 - STYLE) * differing(F.col("text"))).alias("importance"))


def with_main_text(pages: DataFrame, out: str = "main_text") -> DataFrame:
    """Add ``out``: the main text of each page's html, one line per block; empty if there is none.

    ``pages`` has url and html; all columns and rows pass through, and an existing column
    ``out`` is replaced.  Character references are decoded, and white space inside a block
    becomes one blank.  Null html counts as empty.  Pages without a host have no site, so
    only their elements' purpose counts.  Where a page's importances would leave nothing,
    all blocks stay that are not menus and the like by purpose.
    """
    bound_batches(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", HOST, 1), F.lit("")))
    nodes = site_nodes(pages.select(host.alias("host"), "html"))
    # Only what can turn a decision travels to the pages.
    low = nodes.where(F.col("importance") < THRESHOLD).groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("node", "importance"))).alias("_low")).withColumnRenamed("host", "_host")

    @F.pandas_udf("string")
    def extract(html, low):
        parse = _Pages()
        return html.combine(low, lambda page, known: _main_text(parse(page), dict(known or {})))

    joined = pages.withColumn("_site", host).join(beside_texts(low, "sites"), F.col("_site") == F.col("_host"), "left")
    return joined.withColumn(out, extract("html", "_low")).drop("_site", "_host", "_low")


def _main_text(found: list[Block], low: dict[int, float]) -> str:
    article = any(b.node.article and not b.node.aside for b in found)
    weighed = [(purpose(b.node, article), b) for b in found]
    kept = [b.text for weight, b in weighed if weight * low.get(b.node.key, 1.0) >= THRESHOLD]
    return "\n".join(kept or [b.text for weight, b in weighed if weight >= THRESHOLD])
