"""Removing boilerplate lines: those that many pages of one site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.session import stable

# Lines on a larger share of a site's pages are boilerplate. On fewer pages than MIN_PAGES they are not repeated, however small the site.
MAX_SHARE = 0.1
MIN_PAGES = 3
# Near copies share lines too, but have little else. A shared line is boilerplate only if of the pages
# with it at least OWN_PAGES have OWN_TEXT of their text or more in lines that are not shared.
OWN_TEXT = 0.2
OWN_PAGES = 0.25
# Boilerplate lists of all sites together are sent to every executor up to so many lines (8 bytes each).
BROADCAST_LINES = 1_000_000
BLOCK_TAGS = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&copy;": "©", "&middot;": "·", "&amp;": "&"}


def html_text(html: Column) -> Column:
    """The text of a web page, with a line for each block."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, rf"(?i)\s*</?(?:{BLOCK_TAGS})\b[^>]*>\s*", "\n")
    text = F.regexp_replace(text, r"<[^>]+>", "")
    for name, character in ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\n{2,}", "\n"), F.lit(" \n"))


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def total_size(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["size"])


def drop_site_boilerplate(df: DataFrame, site: str, text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Drop each line that stands on more than ``max_share`` of its site's pages, and on ``min_pages`` at least.

    Adds ``n_lines`` and ``n_dropped``, replacing columns of these names. Lines are compared without
    the spaces around them; blank lines stay. A page counts once for a line however often it repeats
    it. Pages without a site form a site of their own; null texts stay null, without lines.

    Copied contents are no boilerplate: pages with the same lines count as one, and lines found
    almost only on pages that have hardly any other text, as near copies do, stay. So does a page of
    which nothing would be left.

    A site's boilerplate is a short list: no more than its lines per page over ``max_share``. Only
    these lists are joined to the pages, and lines are counted by their hashes. While the lists are
    small, which is checked, the pages themselves are not shuffled.
    """
    # The row's other columns lie in a struct, where their names clash with none of those used here.
    rows = df.select(F.struct(*(df[c] for c in df.columns if c != text)).alias("row"), F.coalesce(df[site].cast("string"), F.lit("")).alias("site"), df[text].alias("text"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.struct(line_key(x).alias("line"), F.length(F.trim(x)).alias("size"))))
    pages = stable(rows.select("site", F.coalesce(lines, F.array().cast("array<struct<line:bigint,size:int>>")).alias("lines")).distinct())
    totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    shared = stable(pages.select("site", F.explode("lines.line").alias("line")).groupBy("site", "line").agg(F.count("*").alias("pages"))
                    .where(F.col("pages") >= min_pages).join(totals, "site")
                    .where(F.col("pages") > max_share * F.col("site_pages"))
                    .groupBy("site").agg(F.collect_list("line").alias("shared")))
    n_shared = shared.agg(F.sum(F.size("shared"))).first()[0] or 0
    sent = F.broadcast if n_shared <= BROADCAST_LINES else lambda lists: lists
    own_size = total_size(F.filter("lines", lambda x: ~F.array_contains("shared", x["line"])))
    repeated = (pages.join(sent(shared), "site")
                .select("site", (own_size >= OWN_TEXT * total_size(F.col("lines"))).cast("int").alias("has_own"), F.explode(F.array_intersect("lines.line", "shared")).alias("line"))
                .groupBy("site", "line").agg(F.avg("has_own").alias("with_own")).where(F.col("with_own") >= OWN_PAGES)
                .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))
    split = F.split("text", "\n")
    kept = F.filter(split, lambda x: (F.trim(x) == "") | ~F.array_contains("boilerplate", line_key(x)))
    cut = rows.join(sent(repeated), "site", "left").select("row", "text", F.greatest(F.size(split), F.lit(0)).cast("long").alias("n_lines"), F.when(F.col("boilerplate").isNotNull(), kept).alias("kept"))
    changed = F.exists("kept", lambda x: F.trim(x) != "")
    clean = cut.select("row", F.when(changed, F.array_join("kept", "\n")).otherwise(F.col("text")).alias("text"), "n_lines",
                       F.when(changed, F.col("n_lines") - F.size("kept")).otherwise(F.lit(0)).cast("long").alias("n_dropped"))
    own = (F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns if c not in ("n_lines", "n_dropped"))
    return clean.select(*own, "n_lines", "n_dropped")
