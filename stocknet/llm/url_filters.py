"""URL lists applied as they stood when each page was fetched.

Lists change: a domain is added, taken off and added again. Dated entries
become intervals in which they hold, and every capture is joined with the
entries of its host, parent domains and path that held at its fetch time, so a
page is neither judged by a later listing nor forgiven for an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocknet.llm.html_wrappers import host
from stocknet.llm.storage import stored


#: Keys over which the URLs below one top-level domain are spread.
SPREAD = 64


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals [``since``, ``until``) in which ``entries`` (list, pattern, listed, changed_at) hold.

    Every change lasts until the next of the same list and pattern; ``until`` is
    null for the last. Of changes at the same instant, a listing prevails. A
    pattern is a domain, which covers its subdomains, or a host with a path
    that covers what lies below it; case, a trailing dot and a trailing slash
    do not matter. Rows with a null field are ignored.
    """
    pattern = F.lower(F.regexp_replace(F.trim("pattern"), r"[./]+$", ""))
    changes = (entries.select("list", pattern.alias("pattern"), "listed", F.col("changed_at").cast("timestamp").alias("since"))
               .dropna().where("pattern != ''").groupBy("list", "pattern", "since").agg(F.max("listed").alias("listed")))
    following = Window.partitionBy("list", "pattern").orderBy("since")
    return changes.withColumn("until", F.lead("since").over(following)).where("listed").drop("listed")


def url_keys(url: Column) -> Column:
    """Patterns that cover a URL: its host, the domains above it, and its host with every leading part of the path."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.lower(F.regexp_extract(url, r"^[^:]+://[^/?#]+/([^?#]*)", 1))
    folders = F.array_remove(F.split(path, "/+"), "")
    below = F.transform(F.sequence(F.lit(0), F.size(folders)),
                        lambda n: F.concat_ws("/", host(url), F.array_join(F.slice(folders, 1, n), "/")))
    return F.when(host(url) != "", F.array_distinct(F.concat(domains, F.slice(below, 2, F.greatest(F.size(folders), F.lit(0))))))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at) with ``lists``: the names of the lists that covered each URL when it was fetched.

    Sorted and without repeats; empty if no list did, and for null or unreadable
    URLs and null times. A column of that name is replaced. Repeated captures
    are judged alike; without captures or entries nothing is listed.

    Every URL lies below a top-level domain, which a list may name as well:
    such entries are copied for ``SPREAD`` parts of the URLs, so that one
    domain's URLs never meet in one task.
    """
    captures = captures.drop("lists")
    when = F.col("fetched_at").cast("timestamp")
    asked = (captures.select("url", when.alias("at")).dropna().distinct()
             .withColumn("pattern", F.explode(url_keys(F.col("url")))))
    intervals = stored(validity_intervals(entries), "list-intervals")
    held = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    top = ~F.col("pattern").contains(".")
    asked = asked.withColumn("part", F.when(top, F.pmod(F.xxhash64("url"), F.lit(SPREAD)).cast("int")).otherwise(0))
    parts = F.when(top, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    found = stored(asked.join(intervals.withColumn("part", F.explode(parts)), ["pattern", "part"]).where(held).groupBy("url", "at")
                   .agg(F.sort_array(F.collect_set("list")).alias("lists")), "listed-captures")
    found = found.withColumnsRenamed({"url": "__url", "at": "__at"})
    return (captures.join(found, (F.col("url") == F.col("__url")) & (when == F.col("__at")), "left").drop("__url", "__at")
            .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>"))))
