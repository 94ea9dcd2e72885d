"""Jobs over stored raw web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.html_text import PAGE_PARTS_SCHEMA, parse_pages
from tessera.session import job
from tessera.sources.tables import read_table


@job
def page_link_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, visible text (scripts and styles dropped, whitespace collapsed)
    and absolute outgoing links of every stored page, with a link count and
    whether each page links off its own host."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    parts = pages.mapInArrow(parse_pages, PAGE_PARTS_SCHEMA)
    host = F.lower(F.regexp_extract(F.col("url"), r"://([^/?#]*)", 1))
    external = F.filter("links", lambda u: F.lower(F.regexp_extract(u, r"://([^/?#]*)", 1)) != host)
    return parts.select("page_id", "url", "title", "text", "links", F.size("links").alias("link_count"),
                        F.size(external).alias("external_links"))


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "page_link_extract",
)
