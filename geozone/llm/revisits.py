"""Complete the not-modified records of a web crawl.

A crawler that is told "not modified" stores a record without a body.  Its body is that
of the latest earlier full response for the same address.  This is an as-of join on the
canonical URL.  It runs on narrow rows, in two levels: within each day of an address,
then over the last responses of its days.  So no task holds all captures of a busy
address, and bodies move once, to the records that use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import settle

#: Headers of a not-modified answer that say nothing about the stored body.
NOT_MERGED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
              "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
DAY = 86_400_000_000


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port, fragment, tracking
    parameters and final slash, the host in lower case.  Null stays null."""
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"(?i)^https?://(?:www\.)?", "")
    rest = F.regexp_replace(rest, r"(?i)([?&])(?:utm_[a-z]+|ref)=[^&]*&?", "$1")
    rest = F.regexp_replace(F.regexp_replace(rest, r"[?&]+$", ""), "^([^/?:]*):(?:80|443)(?=[/?]|$)", "$1")
    host = F.regexp_extract(rest, "^[^/?]*", 0)
    return F.concat(F.lower(host), F.regexp_replace(F.substring(rest, F.length(host) + 1, F.length(rest)), "/$", ""))


def header(headers: Column, name: str) -> Column:
    """A header's value whatever the case of its name; of several, the first."""
    return F.get(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == name)), F.lit(0))


def merge_headers(stored: Column, update: Column) -> Column:
    """Stored headers, replaced and extended by those of a not-modified answer that may
    be taken over."""
    stored, update = (F.coalesce(h, F.create_map().cast("map<string,string>")) for h in (stored, update))
    new = F.map_filter(update, lambda k, _: ~F.lower(k).isin(*NOT_MERGED))
    names = F.transform(F.map_keys(new), F.lower)
    return F.map_concat(F.map_filter(stored, lambda k, _: ~F.array_contains(names, F.lower(k))), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per not-modified record of ``records``: record_id, url, captured_at,
    response_id, outcome, headers and body.

    ``records`` has record_id (rows that share one are copies), url, kind (``response`` or ``revisit``),
    captured_at (timestamp), headers (map of strings) and body.  outcome is

    - ``resolved``: response_id, the merged headers and the body are those of the latest
      response captured strictly earlier (of several at one time, the largest record_id);
    - ``changed``: that response has another ETag, or, where the record has no ETag,
      another Last-Modified; the record keeps its own headers and has no body;
    - ``missing``: there is no earlier response, or url or captured_at is null.

    A record without validators takes the response.  A revisit without record_id can't be
    told from others and is ``missing``.  Records of another kind are
    ignored, as are other columns."""
    micros = F.unix_micros(F.col("captured_at").cast("timestamp"))
    narrow = settle(records.where(F.col("kind").isin("response", "revisit")).select(
        canonical_url(F.col("url")).alias("address"), micros.alias("at"), F.expr(f"unix_micros(cast(captured_at as timestamp)) div {DAY}").alias("day"),
        "record_id", "kind", F.regexp_replace(header(F.col("headers"), "etag"), "^W/", "").alias("etag"),
        header(F.col("headers"), "last-modified").alias("modified")))
    placed = narrow.where("address is not null and at is not null")
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id", "etag", "modified"))
    earlier = Window.partitionBy("address", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days = placed.where("kind = 'response'").groupBy("address", "day").agg(F.max(response).alias("last"))
    both = days.unionByName(placed.where("kind = 'revisit'").select("address", "day").distinct(), allowMissingColumns=True)
    before = Window.partitionBy("address").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    carried = both.withColumn("carried", F.max("last").over(before)).groupBy("address", "day").agg(F.max("carried").alias("carried"))
    found = (placed.withColumn("same_day", F.max(response).over(earlier)).where("kind = 'revisit'")
             .join(carried, ["address", "day"]).withColumn("found", F.coalesce("same_day", "carried")))
    agrees = F.when(F.col("etag").isNotNull(), F.col("etag").eqNullSafe(F.regexp_replace("found.etag", "^W/", ""))).when(
        F.col("modified").isNotNull(), F.col("modified").eqNullSafe(F.col("found.modified"))).otherwise(True)
    matched = found.select("record_id", F.when(F.col("found").isNull(), "missing").when(agrees, "resolved").otherwise("changed").alias("outcome"),
                           F.when(agrees, F.col("found.record_id")).alias("response_id")).dropDuplicates(["record_id"])
    stored = records.where("kind = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body").dropDuplicates(["response_id"])
    revisits = records.where("kind = 'revisit'").select("record_id", "url", "captured_at", "headers").join(matched, "record_id", "left")
    # Records without a response match nothing; the second key spreads them over all tasks.
    own = F.xxhash64("response_id")
    spread = F.when(F.col("response_id").isNull(), F.xxhash64("record_id", "url", "captured_at")).otherwise(own)
    return (revisits.withColumn("spread", spread).join(stored.withColumn("spread", own), ["response_id", "spread"], "left")
            .select("record_id", "url", "captured_at", "response_id", F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                    F.when(F.col("response_id").isNotNull(), merge_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"), "body"))
