"""Drop the lines that a site repeats on many of its pages.

For every site, the pages that contain a line are counted and divided by the
site's pages; a line above the boilerplate ratio is dropped from all of them.
Short lines may recur by chance, long ones hardly do: from ``SHORT`` words on
the ratio falls with the line's length, and a line of ``LONG`` words or more is
dropped once it is on a few pages, however large the site. Pages with the same
whole text count once, because copies of a page say nothing about its lines.

Lines are compared without the white space around them. Lines without visible
characters stay, as do null texts. Pages without a site form a site of their
own. A page may end up empty.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import run_dir

SHORT, LONG = 10, 50  # words of a line
FEW = 3  # pages that say something about a site's lines


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    """A hash of the line, or null if it has no visible character."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def _words(line: Column) -> Column:
    return F.size(F.split(F.btrim(line, F.lit(" \t\r\f\v")), r"\s+"))


def page_lines(docs: DataFrame, site: str, text: str) -> DataFrame:
    """One row for each different line of each different page of a site: ``site``, ``page``, ``line`` and its ``words``.

    ``line`` is null for lines without visible characters, so every page has a row.
    """
    lines = F.transform(_lines(F.col(text)), lambda x: F.struct(_line_key(x).alias("line"), F.least(_words(x), F.lit(LONG)).alias("words")))
    return (docs.where(F.col(text).isNotNull())
            .select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.explode(F.array_distinct(lines)).alias("x"))
            .select("site", "page", "x.line", "x.words").distinct())


def repeated_lines(lines: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """The ``site`` and ``line`` of repeated lines, and whether each is ``common``: above the full ratio.

    A page has few lines, so a site has at most its lines a page divided by the
    ratio that are common. The number of others grows with the site.
    """
    totals = lines.groupBy(F.col("site").alias("of")).agg(F.count_distinct("page").alias("pages"))
    counted = (lines.where("line is not null").groupBy("site", "line").agg(F.count("*").alias("n"), F.max("words").alias("words"))
               .where(F.col("n") >= min(min_pages, FEW)))
    share = ratio * F.col("pages")
    falling = F.least(F.lit(1.0), (LONG - F.col("words")) / (LONG - SHORT))
    return (counted.join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where(F.col("n") >= F.least(F.lit(min_pages), F.greatest(F.lit(FEW), F.col("pages"))))
            .where(F.col("n") > share * falling)
            .select("site", "line", (F.col("n") > share).alias("common")))


def drop_lines(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02, min_pages: int = 5,
               dropped: str | None = None) -> DataFrame:
    """``docs`` without the lines found on over ``ratio`` of their site's pages and on ``min_pages`` at least.

    The ratio is that of short lines. On a site of fewer than ``min_pages``
    pages, a line is dropped if it is on all of them and they are ``FEW`` at
    least. ``dropped`` names a column for the number of lines that a page lost.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated-lines")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = written(page_lines(docs, site, text), "lines")
    repeated = written(repeated_lines(lines, ratio, min_pages), "repeated")
    # Written first, so that their size is known: a small table goes to every task and the pages stay where they are.
    common = written(repeated.where("common").groupBy(F.col("site").alias("_repeating_site"))
                     .agg(F.collect_set("line").alias("_repeated")), "common")
    others = repeated.where("not common").select(F.col("site").alias("of"), F.col("line").alias("found"))
    own = written(lines.join(others, (F.col("line") == F.col("found")) & F.col("site").eqNullSafe(F.col("of")))
                  .groupBy(F.col("site").alias("_page_site"), F.col("page").alias("_page")).agg(F.collect_set("line").alias("_own")), "own")

    def keep(*keys: str) -> Column:
        def kept(line: Column) -> Column:
            return ~reduce(or_, (F.coalesce(F.array_contains(k, _line_key(line)), F.lit(False)) for k in keys))
        return F.filter(_lines(F.col(text)), kept)

    joined = (docs.join(common, docs[site].eqNullSafe(common["_repeating_site"]), "left")
              .join(own, (F.xxhash64(docs[text]) == own["_page"]) & docs[site].eqNullSafe(own["_page_site"]), "left")
              .withColumn("_kept", F.when(F.col("_own").isNull(), keep("_repeated")).otherwise(keep("_repeated", "_own"))))
    same = F.col("_repeated").isNull() & F.col("_own").isNull()
    columns = {text: F.when(same, F.col(text)).otherwise(F.array_join("_kept", "\n"))}
    if dropped:
        columns[dropped] = F.when(same | F.col(text).isNull(), 0).otherwise(F.size(_lines(F.col(text))) - F.size("_kept"))
    return joined.withColumns(columns).drop("_repeating_site", "_repeated", "_page_site", "_page", "_own", "_kept")
