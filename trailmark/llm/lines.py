"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.corpus import read_documents, stored

# A line on fewer pages isn't boilerplate on any host.
FEWEST_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(docs: DataFrame, host: str = "source", max_share: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Lines found on more than ``max_share`` of a host's pages and on at least
    ``min_pages`` of them: ``host``, ``line_key``, ``pages``, ``share``.

    On a host with few pages, half of them are enough, but for fewer than
    three: two pages with a line in common may as well be quotes.

    Every non-blank line counts once per page, whatever blanks stand around
    it.  Pages without a host form one host.  Counts are summed up before the
    shuffle and keyed by host and line, so a large host is spread over all
    tasks.
    """
    pages = docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.btrim(x, F.lit(" \t\r")) != ""), _line_key))
    counts = (pages.select("host", F.explode(keys).alias("line_key")).groupBy("host", "line_key")
              .agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= min(min_pages, FEWEST_PAGES)))
    enough = F.least(F.lit(min_pages), F.greatest(F.lit(FEWEST_PAGES), F.col("host_pages") / 2))
    share = F.col("pages") / F.col("host_pages")
    return counts.join(totals, "host").filter(F.col("pages") >= enough).select("host", "line_key", "pages", share.alias("share")).filter(F.col("share") > max_share)


def drop_boilerplate_lines(docs: DataFrame, host: str = "source", max_share: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``docs`` with their host's boilerplate lines cut out of ``text``.

    All rows and columns stay; ``n_chars``, where there is one, follows the
    new text.  A null text stays null, one that held only boilerplate becomes
    empty, and a text without boilerplate stays as it is.

    A host can have at most (lines per page) / ``max_share`` such lines, so
    they travel as one short list per host.  The planner broadcasts the lists
    if the stored table is small and joins by host otherwise.
    """
    found = boilerplate_lines(docs, host, max_share, min_pages)
    lists = stored(found.groupBy(F.col("host").alias("boilerplate_host")).agg(F.collect_list("line_key").alias("boilerplate_keys")), "boilerplate")
    joined = docs.join(lists, F.coalesce(docs[host].cast("string"), F.lit("")) == lists["boilerplate_host"], "left")
    kept = F.filter(_lines(docs["text"]), lambda x: ~F.array_contains(lists["boilerplate_keys"], _line_key(x)))
    text = F.when(lists["boilerplate_keys"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    out = joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's boilerplate lines removed."""
    return drop_boilerplate_lines(read_documents(spark, data_dir))
