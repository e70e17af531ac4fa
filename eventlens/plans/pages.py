"""Pages that visitors look at together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import session_ids, top_n
from eventlens.session import fresh_dir
from eventlens.tables import read_table


def numbered_pages(clicks: DataFrame, out: str) -> DataFrame:
    """``url`` and ``page``, a number that rises with the URL, of every page in ``clicks``.
    They are written to ``out``, so that every use sees the same numbers."""
    urls = clicks.select("url").where(F.col("url").isNotNull()).distinct().orderBy("url")
    urls.withColumn("page", F.monotonically_increasing_id()).write.parquet(out)
    return clicks.sparkSession.read.schema("url string, page long").parquet(out)


def related_pages(spark: SparkSession, root: str, n: int = 5, gap_ms: int = 5000) -> DataFrame:
    """For each page, the ``n`` pages that share its visits most closely: visits with both
    pages over visits with either. A visit is a user's clicks without a gap over ``gap_ms``.

    Many visits see the same pages, so visits are first counted by their set of pages. Pages
    meet by a join on the set, each pair once, which Spark can split for sets of many pages.
    Pairs hold the pages' numbers, in the order of their URLs, as URLs can be thousands of
    characters long.
    """
    raw = read_table(spark, root, "click_events").select("click_id", "user_name", "url", "ts_ms")
    names = numbered_pages(raw, fresh_dir(spark, "pages"))
    raw = raw.join(names, "url", "left").drop("url")
    visits = session_ids(raw, "user_name", "ts_ms", gap_ms, distinct=True).where(F.col("page").isNotNull())
    seen = visits.groupBy("user_name", "session_start_ms").agg(F.sort_array(F.collect_set("page")).alias("pages"))
    # Any one of the visits stands for the set.
    sets = seen.groupBy("pages").agg(F.count(F.lit(1)).alias("visits"), F.min(F.struct("user_name", "session_start_ms")).alias("of"))
    pages = sets.select("of", "visits", F.explode("pages").alias("page"))
    pairs = pages.join(pages.select("of", F.col("page").alias("other")), "of").where(F.col("page") < F.col("other"))
    shared = pairs.groupBy("page", "other").agg(F.sum("visits").alias("shared_visits"))
    totals = pages.groupBy("page").agg(F.sum("visits").alias("n"))
    shared = shared.join(totals, "page").join(totals.select(F.col("page").alias("other"), F.col("n").alias("n_other")), "other")
    close = shared.withColumn("similarity", F.col("shared_visits") / (F.col("n") + F.col("n_other") - F.col("shared_visits")))
    ways = F.array(F.struct("page", F.col("other").alias("related")), F.struct(F.col("other").alias("page"), F.col("page").alias("related")))
    both = close.select(F.inline(ways), "shared_visits", "similarity")
    ranked = top_n(both, ["page"], [F.desc("similarity"), F.desc("shared_visits"), F.asc("related")], n)
    ranked = ranked.join(names, "page").join(names.toDF("related_url", "related"), "related")
    return ranked.select("url", "rank", "related_url", "shared_visits", "similarity")


RELATED_PAGES_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name, url, ts_ms FROM click_events),
f AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) <= 5000 THEN 0 ELSE 1 END AS st FROM c),
v AS (SELECT *, sum(st) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id ROWS UNBOUNDED PRECEDING) AS visit FROM f),
p AS (SELECT DISTINCT user_name, visit, url FROM v WHERE url IS NOT NULL),
t AS (SELECT url, count(*) AS n FROM p GROUP BY url),
s AS (SELECT a.url, b.url AS related_url, count(*) AS shared_visits
      FROM p a JOIN p b ON a.user_name = b.user_name AND a.visit = b.visit AND a.url <> b.url GROUP BY ALL),
r AS (SELECT s.*, shared_visits / (t.n + o.n - shared_visits) AS similarity
      FROM s JOIN t ON t.url = s.url JOIN t o ON o.url = s.related_url)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY similarity DESC, shared_visits DESC, related_url)::INT AS rank,
       related_url, shared_visits, similarity
FROM r QUALIFY rank <= 5
"""
