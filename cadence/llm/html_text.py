"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of containers. Each branch is judged
by the text that it holds itself, outside its inner branches: text that hardly
differs between pages (its entropy is low) is site furniture and is removed. So
are parts that name themselves menus, adverts, forms or comments, unless they hold
most of the host's text. Hosts with a single page are judged by the tree of all hosts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.html_blocks import ROOT, read_blocks
from cadence.llm.tables import broadcast_small, read_pages, stored

#: Importance from which a branch counts as content.
IMPORTANT = 0.7
#: A branch is judged as if so many more pages had shown it to be content, which matters while there are few.
PRIOR_PAGES = 2
ALL_HOSTS = ""
#: Share of a host's text from which a branch is content although its name says otherwise.
TRUSTED_SHARE, TRUSTED_SHARE_OF_ONE_PAGE = 0.5, 0.8
MAX_BROADCAST_HOSTS = 50_000
MAX_BROADCAST_BRANCHES = 1_000_000
SEEN = pa.schema([("site", pa.string()), ("branch", pa.int64()), ("text", pa.int64()), ("page", pa.int64()), ("n_chars", pa.int64())])


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def page_branches(html: str | None) -> list[tuple[int, int | None, int | None, int]]:
    """Rows (branch, text, page, n_chars) of a page.

    text is a digest of the branch's own text and page one of all text that isn't
    furniture by name, or of what only a class or the like calls furniture if
    there is no other. n_chars is the length of all text in the page, for its
    root, or in a branch that says it is furniture.
    """
    texts: dict[int, int] = {}
    chars = {ROOT: 0}
    page = doubtful = 0
    for b in read_blocks(html):
        data = b.text.encode("utf-8", "replace")
        texts[b.branch] = crc32(data, texts.get(b.branch, 0))
        chars[ROOT] += len(b.text)
        if b.furniture is None:
            page = crc32(data, page)
        else:
            chars[b.furniture] = chars.get(b.furniture, 0) + len(b.text)
            doubtful = doubtful if b.certain else crc32(data, doubtful)
    return [(k, texts.get(k), (page or doubtful) if k in texts else None, chars.get(k, 0)) for k in texts.keys() | chars.keys()]


def style_trees(pages: DataFrame) -> DataFrame:
    """Rows (site, branch, n_pages, importance, n_chars) of every host's tree and, as site '', of all hosts together.

    Importance is the entropy of the branch's own text as a share of the entropy
    of the pages that have it, so copies of a page count for nothing; it is null
    where all these pages are alike. Counts are combined before each shuffle, so
    a hot host costs no more than others.
    """

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(site, *row) for site, html in zip(batch["site"].to_pylist(), batch["html"]) for row in page_branches(html.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(SEEN)], schema=SEEN)

    seen = pages.select(host(F.col("url")).alias("site"), "html").mapInArrow(
        branches, "site string, branch long, text long, page long, n_chars long")
    counted = (seen.withColumn("site", F.explode(F.array_distinct(F.array("site", F.lit(ALL_HOSTS)))))
               .withColumn("_kind", F.explode(F.array(F.struct(F.lit(True).alias("of_text"), F.col("text").alias("digest")),
                                                      F.struct(F.lit(False).alias("of_text"), F.col("page").alias("digest")))))
               .groupBy("site", "branch", "_kind").agg(F.count(F.lit(1)).alias("n"), F.sum("n_chars").alias("n_chars")))
    spread = F.col("n") * F.log(F.col("n").cast("double"))

    def entropy(of_text: bool) -> Column:
        mine = (F.col("_kind.of_text") == of_text) & F.col("_kind.digest").isNotNull()
        n = F.sum(F.when(mine, F.col("n")))
        return F.log(n.cast("double")) - F.sum(F.when(mine, spread)) / n

    tree = counted.groupBy("site", "branch").agg(
        F.sum(F.when(F.col("_kind.of_text"), F.col("n"))).alias("n_pages"), entropy(True).alias("_text"), entropy(False).alias("_page"),
        F.sum(F.when(F.col("_kind.of_text"), F.col("n_chars"))).alias("n_chars"))
    distinct = F.exp("_page")
    share = F.least(F.lit(1.0), F.col("_text") / F.col("_page"))
    importance = F.when(F.col("_page") > 1e-9, (distinct * share + PRIOR_PAGES) / (distinct + PRIOR_PAGES))
    return stored(tree.select("site", "branch", "n_pages", importance.alias("importance"), "n_chars"), "style-tree")


def judged_branches(trees: DataFrame) -> DataFrame:
    """Rows (site, repeated, trusted): branches whose own text is furniture, and those that are content despite their name."""
    hosts = trees.where(F.col("site") != ALL_HOSTS)
    whole = hosts.where(F.col("branch") == ROOT).select("site", F.col("n_pages").alias("_pages"), F.col("n_chars").alias("_chars"))
    placed = hosts.join(broadcast_small(whole, MAX_BROADCAST_HOSTS), "site")
    repeated = F.coalesce(F.col("importance") < IMPORTANT, F.lit(False))
    # One page alone says less: a branch has to hold nearly all of it.
    most = F.when(F.col("_pages") > 1, TRUSTED_SHARE).otherwise(TRUSTED_SHARE_OF_ONE_PAGE)
    trusted = (F.col("branch") != ROOT) & (F.col("n_chars") > most * F.col("_chars"))
    own = placed.where("_pages > 1").select("site", "branch", repeated.alias("repeated"), trusted.alias("trusted"))
    general = trees.where((F.col("site") == ALL_HOSTS) & repeated).select("branch")
    lone = (placed.where("_pages = 1").select("site", "branch", trusted.alias("trusted"))
            .join(broadcast_small(general.withColumn("_general", F.lit(True)), MAX_BROADCAST_BRANCHES), "branch", "left")
            .select("site", "branch", F.col("_general").isNotNull().alias("repeated"), "trusted"))
    return own.union(lone).where("repeated or trusted").groupBy("site").agg(
        *[F.collect_list(F.when(F.col(k), F.col("branch"))).alias(k) for k in ("repeated", "trusted")])


def main_text(html: str | None, repeated: Collection[int] = (), trusted: Collection[int] = ()) -> str:
    """Text of the page without furniture, a line per block.

    If that leaves nothing, repeated text stays, and then what only a class or
    the like calls furniture.
    """
    blocks = list(read_blocks(html))
    content = [b for b in blocks if b.furniture is None or not b.certain and b.furniture in trusted]
    kept = [b for b in content if b.branch not in repeated] or content or [b for b in blocks if not b.certain]
    return "\n".join(b.text for b in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with text, the main text of html.

    A null html or a page without text gives an empty text; a null url counts as
    a host without name. Equal pages of a host get equal texts. A column named
    text that ``pages`` already has is replaced.
    """
    sites = stored(judged_branches(style_trees(pages)), "style-furniture").toDF("_site", "_repeated", "_trusted")

    @F.arrow_udf("string")
    def extract(html: pa.Array, repeated: pa.Array, trusted: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), frozenset(r or ()), frozenset(t or ()))
                         for h, r, t in zip(html, repeated.to_pylist(), trusted.to_pylist())], pa.string())

    placed = pages.withColumn("_host", host(F.col("url"))).join(
        broadcast_small(sites, MAX_BROADCAST_HOSTS), F.col("_host") == F.col("_site"), "left")
    return (placed.withColumn("text", extract(F.col("html"), F.col("_repeated"), F.col("_trusted")))
            .drop("_host", "_site", "_repeated", "_trusted"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_text(read_pages(spark, root).select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
