"""Web archives (WARC 1.1) written and read back by Spark's own text source.

A record's text may itself contain ``WARC/1.1``, so finding that string does not
find a record. Readers cut archives at it anywhere, and every piece with a
readable header names the offset of its successor. Only a chain that begins at
the file's start leads from record to record: pieces outside it are payload.
Chains are followed within a split first; across splits pointers are doubled,
so a file takes as many rounds as the logarithm of its number of splits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocknet.llm.storage import stored

MAGIC, BREAK = "WARC/1.1\r\n", "\r\n\r\n"
#: Payloads from this size on (bytes) are stored once; later copies refer to the first.
REVISIT_BYTES = 100
_PAGE_URN = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as uncompressed archives, one per task.

    Of equal payloads with at least ``REVISIT_BYTES`` bytes the one with the
    smallest page_id is a ``response``; the others are ``revisit`` records that
    refer to it. A null html is an empty payload; control characters in URLs
    are dropped. Pages without an id are always responses.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload.cast("binary"), 256)
    first = stored(pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", digest.alias("digest"))
                   .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first_id"), "repeated-payloads")
    marked = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest")).join(first, "digest", "left")
    revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    block = F.concat(F.lit(_HTTP + BREAK), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    urn = lambda page_id: F.concat(F.lit(f"<{_PAGE_URN}"), page_id.cast("string"), F.lit(">"))
    headers = [("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
               ("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
               ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
               ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "")),
               ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
               ("WARC-Refers-To", F.when(revisit, urn(F.col("first_id")))),
               ("Content-Type", F.lit("application/http; msgtype=response")),
               ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *lines), F.lit(BREAK), block)
    marked.select(record.alias("value")).write.option("lineSep", BREAK).text(folder)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Archives cut at every magic string; ``key`` finds a piece's text again."""
    text = spark.read.option("lineSep", MAGIC).text(folder)
    return text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                       F.monotonically_increasing_id().alias("place"), F.octet_length("value").alias("size"),
                       F.struct(F.xxhash64("value"), F.octet_length("value")).alias("key"))


def _header(text: Column, name: str) -> Column:
    found = F.regexp_extract(text, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _page_id(urn: Column) -> Column:
    return F.regexp_extract(urn, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _exits(split: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a split the offset at which its chain leaves the split."""
    split = split.sort_values("start")
    leaves: dict[int, int | None] = {}
    for start, after in zip(reversed(split["start"].tolist()), reversed(split["next"].tolist())):
        leaves[start] = leaves.get(after, after)
    return pd.DataFrame({"file": split["file"].iloc[0], "start": list(leaves), "leave": list(leaves.values())})


def _chain(split: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a split on the chain that enters it."""
    after = dict(zip(split["start"].tolist(), split["next"].tolist()))
    at, chain = split["entry"].iloc[0], []
    while at in after:
        chain.append(at)
        at = after[at]
    return split.loc[split["start"].isin(chain), ["file", "start"]]


def _true_starts(candidates: DataFrame) -> DataFrame:
    """(file, start) of the candidates that the chain from their file's start reaches."""
    links = candidates.select("file", "split", "start", "next")
    exits = stored(links.groupBy("file", "split").applyInPandas(_exits, "file string, start long, leave long"), "exits")
    # Where chains can enter a split, and where they enter the next one.
    jumps = stored(exits.join(exits.select("file", F.col("leave").alias("start")).distinct(), ["file", "start"], "left_semi")
                   .unionByName(exits.where("start = 0")).distinct(), "jumps")
    reached = jumps.where("start = 0").select("file", "start")
    n, before = reached.count(), -1
    while n != before:
        step = reached.join(jumps, ["file", "start"]).select("file", F.col("leave").alias("start"))
        reached = stored(reached.union(step).distinct(), "reached")
        ahead = jumps.select("file", F.col("start").alias("leave"), F.col("leave").alias("then"))
        jumps = stored(jumps.join(ahead, ["file", "leave"]).select("file", "start", F.col("then").alias("leave")), "jumps")
        before, n = n, reached.count()
    entries = (links.select("file", "split", "start").join(reached, ["file", "start"])
               .groupBy("file", "split").agg(F.min("start").alias("entry")))
    return (links.join(stored(entries, "entries"), ["file", "split"]).groupBy("file", "split")
            .applyInPandas(_chain, "file string, start long"))


def _with_owner(pieces: DataFrame, starts: DataFrame) -> DataFrame:
    """``pieces`` with ``owner``: the start of the record that each belongs to."""
    marked = pieces.join(starts.withColumn("owner", F.col("start")), ["file", "start"], "left")
    before = (marked.groupBy("file", "split").agg(F.max("owner").alias("last"))
              .withColumn("last", F.max("last").over(Window.partitionBy("file").orderBy("split")
                                                     .rowsBetween(Window.unboundedPreceding, -1))))
    within = Window.partitionBy("file", "split").orderBy("place")
    return (marked.withColumn("owner", F.max("owner").over(within)).join(stored(before, "last-starts"), ["file", "split"])
            .withColumn("owner", F.coalesce("owner", "last")).drop("last").where("owner IS NOT NULL"))


def read_payloads(spark: SparkSession, folder: str, records: DataFrame) -> DataFrame:
    """``records`` (from ``read_archives``) with their ``payload`` text."""
    parts = stored(records.select("file", "start", F.posexplode("keys").alias("part", "key")), "payload-parts")
    # Only the pieces asked for travel: the stored list tells the planner whether it is small enough to send instead.
    texts = (_pieces(spark, folder).join(parts.select("key"), "key", "left_semi")
             .groupBy("key").agg(F.first("value").alias("value")))
    whole = (parts.join(texts, "key").groupBy("file", "start")
             .agg(F.array_join(F.sort_array(F.collect_list(F.struct("part", "value")))["value"], MAGIC).alias("whole")))
    payload = F.expr("substring(cast(whole AS binary), payload_at + 1, stored_bytes)").cast("string")
    return records.join(whole, ["file", "start"]).withColumn("payload", payload).drop("whole")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives in ``folder``, one row each, without their payloads.

    Columns: page_id, url, record_type, refers_to, ``payload_bytes`` and
    ``payload_digest`` (SHA-256) of the full payload, which a revisit has from
    the record that it refers to, and what ``read_payloads`` needs. Digests are
    computed from the bytes read, whatever the header says.
    """
    head = F.substring_index("value", BREAK, 1)
    body_at = (F.octet_length(head) + 4).cast("long")
    payload_at = (F.octet_length(F.substring_index("value", BREAK, 2)) + 4).cast("long")
    length = _header(head, "Content-Length").try_cast("long")
    stored_bytes = F.greatest(body_at + length - payload_at, F.lit(0).cast("long"))
    digest = F.sha2(F.expr("substring(cast(value AS binary), payload_at + 1, stored_bytes)"), 256)
    pieces = stored(
        _pieces(spark, folder).withColumns({"payload_at": payload_at, "stored_bytes": stored_bytes}).select(
            "file", "split", "place", "size", "key", "payload_at", "stored_bytes", (body_at + length + 4).alias("length"),
            _page_id(_header(head, "WARC-Record-ID")).alias("page_id"), _header(head, "WARC-Target-URI").alias("url"),
            _header(head, "WARC-Type").alias("record_type"), _page_id(_header(head, "WARC-Refers-To")).alias("refers_to"),
            F.when(F.col("payload_at") + F.col("stored_bytes") <= F.col("size"), digest).alias("payload_digest")), "pieces")
    # Offsets are sums of all sizes before: first of whole splits, then within the split.
    step = F.col("size") + len(MAGIC)
    before = (pieces.groupBy("file", "split").agg(F.sum(step).alias("bytes"))
              .withColumn("base", F.coalesce(F.sum("bytes").over(Window.partitionBy("file").orderBy("split")
                                                                 .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    within = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(pieces.withColumn("offset", F.coalesce(F.sum(step).over(within), F.lit(0)))
                    .join(stored(before.drop("bytes"), "splits"), ["file", "split"])
                    .withColumn("start", F.col("base") + F.col("offset") - len(MAGIC)).drop("base", "offset")
                    .withColumn("next", F.col("start") + len(MAGIC) + F.col("length")), "candidates")
    starts = stored(_true_starts(placed.where("start >= 0 AND next IS NOT NULL AND record_type IS NOT NULL")), "record-starts")
    owned = stored(_with_owner(placed, starts), "owned-pieces")
    keys = F.sort_array(F.collect_list(F.struct("start", "key")))["key"]
    records = stored(owned.where("start = owner").drop("key", "split", "place", "size", "length", "next", "owner")
                     .join(owned.groupBy("file", F.col("owner").alias("start")).agg(keys.alias("keys")), ["file", "start"]),
                     "records")
    # Payloads that hold the magic string lie in several pieces and are digested as a whole.
    cut = records.where("payload_digest IS NULL").select("file", "start", "keys", "payload_at", "stored_bytes")
    whole = stored(read_payloads(spark, folder, cut).select(
        "file", "start", F.sha2(F.col("payload").cast("binary"), 256).alias("whole_digest")), "whole-payloads")
    records = records.join(whole, ["file", "start"], "left").withColumn(
        "payload_digest", F.coalesce("payload_digest", "whole_digest")).drop("whole_digest")
    first = records.join(records.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("page_id")).distinct(), "page_id")
    first = stored(first.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"))
                   .agg(F.min(F.struct("stored_bytes", "payload_digest")).alias("first")), "referred-records")
    return (records.join(first, "refers_to", "left")
            .withColumns({"payload_bytes": F.coalesce("first.stored_bytes", "stored_bytes"),
                          "payload_digest": F.coalesce("first.payload_digest", "payload_digest")}).drop("first"))
