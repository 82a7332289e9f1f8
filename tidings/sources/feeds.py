"""Feed payloads to articles: RSS, WordPress JSON and HTML listings.

A *payload* is one stored fetch of a registered feed (``feed_fetches``)
joined to the feed registry (``feeds``) for its label, kind and item cap.
Each kind has its own extraction; all three produce the one article record
keyed by ``(fetch_id, item_pos)`` and are unioned, duplicates kept.

Per-payload work is embarrassingly parallel: a payload is parsed once, in the
task that reads it, and nothing is shuffled except the join to the registry,
which the optimizer broadcasts when its measured size allows (the registry is
a small configuration table).  The item cap is applied with ``slice`` on the
parsed array before ``posexplode``, so capped items are never materialised —
a per-payload limit, not a global ``limit``.

A failed fetch, a body that does not parse for its kind or a body without
items yields no articles and shows up in ``fetch_errors`` instead; it never
stops the other payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import dates, json, text
from tidings.sources import markup

ARTICLE_KEY = ["fetch_id", "item_pos"]
ARTICLE_COLUMNS = ["fetch_id", "item_pos", "source", "title", "summary", "event_date", "publish_date"]

# Defaults of the HTML listing extraction: the title when an article has no
# heading, and the constant summary of fact-check listings.
UNTITLED = "Titre indisponible"
LISTING_SUMMARY = "Vérification de faits par l'agence..."


def payloads(feeds: DataFrame, fetches: DataFrame) -> DataFrame:
    """Fetches joined to their feed; fetches of unknown feeds are dropped."""
    f = feeds.select("feed_id", "source", "kind", "item_limit")
    return fetches.join(f, "feed_id", "inner")


def _fetched_ok() -> Column:
    return F.col("error").isNull() & F.col("body").isNotNull()


def _fallback_date() -> Column:
    return dates.iso_text_utc("fetched_at")


def _explode_capped(df: DataFrame, items: Column) -> DataFrame:
    # Payloads without items give no rows; a filter on them would parse every payload a second time.
    capped = F.slice(items, 1, F.greatest(F.col("item_limit"), F.lit(0)))
    return df.select("*", F.posexplode(capped).alias("pos", "item")).withColumn(
        "item_pos", (F.col("pos") + 1).cast("int")
    )


def _articles(df: DataFrame, title: Column, summary: Column, date: Column, keep: tuple = ()) -> DataFrame:
    return df.select(
        *keep,
        "fetch_id",
        "item_pos",
        "source",
        title.alias("title"),
        summary.alias("summary"),
        date.alias("event_date"),
        date.alias("publish_date"),
    )


KINDS = ("rss", "wordpress", "html")


def _item(a: Column, b: Column, c: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"), c.alias("c"))


def parsed_payloads(p: DataFrame, heading_tags=("h3", "h4")) -> DataFrame:
    """Each payload parsed once by its own kind's parser, in one pass over the fetches.

    Adds ``items``, the payload's items in document order as raw
    ``(a, b, c)`` structs — RSS (title, description, pubDate), WordPress
    (post JSON), HTML (first heading text) — and ``n_parsed``, the number of
    items, null when the body does not parse for its kind or the fetch
    failed.  Each parser receives null for bodies of other kinds, so no body
    is parsed twice.
    """
    ok = _fetched_ok()
    kind = F.col("kind")

    def body_of(k: str) -> Column:
        return F.when(ok & (kind == k), F.col("body"))

    posts = F.when(json.is_json(body_of("wordpress")), body_of("wordpress"))
    out = (
        p.withColumn("rss", markup.parse_rss(body_of("rss")))
        .withColumn("headings", markup.parse_listing_udf(heading_tags)(body_of("html")))
        .withColumn("posts", F.from_json(posts, "array<string>"))
    )
    none = F.lit(None).cast("string")
    rss_items = F.when(
        F.col("rss.well_formed"),
        F.transform("rss.items", lambda i: _item(i["title"], i["description"], i["pubdate"])),
    )
    items = (
        F.when(~ok, F.lit(None))
        .when(kind == "rss", rss_items)
        .when(kind == "wordpress", F.transform("posts", lambda e: _item(e, none, none)))
        .when(kind == "html", F.transform("headings", lambda h: _item(h, none, none)))
    )
    n_parsed = (
        F.when(~ok, F.lit(None).cast("int"))
        .when(kind == "rss", F.when(F.col("rss.well_formed"), F.size("rss.items")))
        .when(kind == "wordpress", F.json_array_length(posts))
        .when(kind == "html", F.size("headings"))
    )
    return out.withColumn("items", items).withColumn("n_parsed", n_parsed.cast("int")).drop("rss", "headings", "posts")


def _articles_of(items: DataFrame, untitled: str, listing_summary: str, keep: tuple = ()) -> DataFrame:
    kind = F.col("kind")
    a, b, c = F.col("item.a"), F.col("item.b"), F.col("item.c")
    # WordPress: each post read as a map, so a missing ``date`` (collection time
    # stands in) differs from an explicit null (kept); a post that is not an
    # object gives the defaults instead of removing its neighbours.
    post = F.when(kind == "wordpress", F.from_json(a, "map<string,string>"))

    def rendered(key: str) -> Column:
        return F.element_at(F.from_json(F.element_at(post, F.lit(key)), "map<string,string>"), F.lit("rendered"))

    has_date = F.coalesce(F.map_contains_key(post, F.lit("date")), F.lit(False))
    with_src = items.withColumn("wp_title", rendered("title")).withColumn("wp_excerpt", rendered("excerpt"))
    wp_title = F.coalesce(markup.markup_to_text(F.col("wp_title")), F.lit(""))
    wp_summary = text.summarise(F.coalesce(markup.markup_to_text(F.col("wp_excerpt")), F.lit("")))
    title = (
        F.when(kind == "rss", F.coalesce(a, F.lit("")))
        .when(kind == "wordpress", wp_title)
        .otherwise(F.when(a.isNull(), F.lit(untitled)).otherwise(text.strip_unicode(a)))
    )
    summary = (
        F.when(kind == "rss", F.when(b.isNull(), F.lit("")).otherwise(text.summarise(b)))
        .when(kind == "wordpress", wp_summary)
        .otherwise(F.lit(listing_summary))
    )
    date = (
        F.when(kind == "rss", F.coalesce(dates.rfc2822_to_iso(c), _fallback_date()))
        .when(kind == "wordpress", F.when(has_date, F.element_at(post, F.lit("date"))).otherwise(_fallback_date()))
        .otherwise(_fallback_date())
    )
    return _articles(with_src, title, summary, date, keep)


def collect_articles(
    p: DataFrame, heading_tags=("h3", "h4"), untitled: str = UNTITLED, summary: str = LISTING_SUMMARY, keep: tuple = ()
) -> DataFrame:
    """Every payload's articles, all kinds, duplicates kept, from one pass over the fetches.

    ``keep`` names columns of the payloads to put before the others.
    """
    parsed = parsed_payloads(p.where(F.col("kind").isin(*KINDS)), heading_tags)
    items = _explode_capped(parsed, F.col("items"))
    return _articles_of(items, untitled, summary, keep)


def uncollected_items(p: DataFrame) -> DataFrame:
    """Items that every payload shows only beyond its feed's cap, so that none was ever collected.

    An item is known by its feed, title and summary.
    """
    cap = F.greatest(F.col("item_limit"), F.lit(0))
    every = p.withColumn("cap", cap).withColumn("item_limit", F.lit(2**31 - 1))
    items = collect_articles(every, keep=("feed_id", "cap", "fetched_at"))
    key = ["feed_id", "title", "summary"]
    per_fetch = items.groupBy(*key, "source", "cap", "fetch_id").agg(
        F.min("item_pos").alias("best_pos"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    seen = per_fetch.groupBy(*key, "source", "cap").agg(
        F.min("best_pos").alias("best_pos"),
        F.count("*").alias("n_fetches"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return seen.where(F.col("best_pos") > F.col("cap")).drop("cap").select(*key, "source", "best_pos", "n_fetches", "first_seen", "last_seen")


def rss_articles(p: DataFrame) -> DataFrame:
    """Articles of RSS payloads: first title, 200-character summary, pubDate as ISO 8601."""
    return collect_articles(p.where(F.col("kind") == "rss"))


def wordpress_articles(p: DataFrame) -> DataFrame:
    """Articles of WordPress post lists: markup-free title and excerpt, date passed through."""
    return collect_articles(p.where(F.col("kind") == "wordpress"))


def html_articles(
    p: DataFrame, heading_tags=("h3", "h4"), untitled: str = UNTITLED, summary: str = LISTING_SUMMARY
) -> DataFrame:
    """Articles of HTML listings: one per article element, titled by its first heading."""
    return collect_articles(p.where(F.col("kind") == "html"), heading_tags, untitled, summary)


def rss_pubdates(p: DataFrame) -> DataFrame:
    """Each kept RSS item's pubDate text and its ISO 8601 form (null when unparseable)."""
    parsed = parsed_payloads(p.where(F.col("kind") == "rss"))
    items = _explode_capped(parsed, F.col("items"))
    items = items.where(F.col("item.c").isNotNull())
    return items.select(
        "fetch_id", "item_pos", F.col("item.c").alias("raw"), dates.rfc2822_to_iso(F.col("item.c")).alias("iso")
    )


def fetch_outcomes(p: DataFrame) -> DataFrame:
    """Per fetch: items found in the payload, items kept under the cap, and why nothing came."""
    o = parsed_payloads(p)
    n_found = F.coalesce(F.col("n_parsed"), F.lit(0)).cast("int")
    n_kept = F.least(n_found, F.greatest(F.col("item_limit"), F.lit(0))).cast("int")
    reason = (
        F.when(F.col("error").isNotNull() | F.col("body").isNull(), F.lit("fetch_error"))
        .when(F.col("n_parsed").isNull(), F.lit("unparseable"))
        .when(n_kept == 0, F.lit("no_items"))
    )
    return o.select(
        "fetch_id",
        "feed_id",
        "source",
        "kind",
        "item_limit",
        "fetched_at",
        n_found.alias("n_found"),
        n_kept.alias("n_kept"),
        reason.alias("reason"),
    )


def fetch_errors(p: DataFrame) -> DataFrame:
    """Fetches that yield no article, with the reason."""
    o = fetch_outcomes(p).where(F.col("reason").isNotNull())
    return o.select("fetch_id", "feed_id", "source", "fetched_at", "reason")


def feed_health(feeds: DataFrame, p: DataFrame) -> DataFrame:
    """Per registered feed: fetches, failures, articles, last fetch with articles, failure share."""
    o = fetch_outcomes(p)
    per_feed = o.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count("reason").alias("failed"),
        F.sum("n_kept").cast("long").alias("articles"),
        F.max(F.when(F.col("n_kept") > 0, F.col("fetched_at"))).alias("last_ok_at"),
    )
    h = feeds.select("feed_id", "source").join(per_feed, "feed_id", "left")
    return h.select(
        "feed_id",
        "source",
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
        "last_ok_at",
        F.when(F.col("fetches") > 0, F.col("failed") / F.col("fetches")).alias("fail_share"),
    )




def registry_problems(feeds: DataFrame) -> DataFrame:
    """Validate the feed registry: known kind, positive cap, absolute https URL, unique label.

    Duplicate labels are found with a count per label joined back on the
    label; the registry is small, so this join is cheap.
    """
    per_source = feeds.groupBy("source").agg(F.count(F.lit(1)).alias("n_same"))
    f = feeds.join(per_source, feeds["source"].eqNullSafe(per_source["source"]), "left").drop(per_source["source"])
    checks = [
        ("bad_kind", ~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False))),
        ("bad_limit", F.coalesce(F.col("item_limit") < 1, F.lit(True))),
        ("bad_url", ~F.coalesce(F.col("url").rlike(r"^https://[^/?#\s]+"), F.lit(False))),
        ("dup_source", F.coalesce(F.col("n_same") > 1, F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(code)) for code, c in checks]), lambda x: x.isNotNull())
    return f.select("feed_id", problems.alias("problems")).withColumn("ok", F.size("problems") == 0)


def unregistered_sources(articles: DataFrame, feeds: DataFrame) -> DataFrame:
    """Article source texts that are no label of the registry, with their row counts.

    Null and '' are reported too, as their own rows.  The anti join is keyed
    by the source text; the registry side is small and broadcast by the
    optimizer when its measured size allows.
    """
    per_source = articles.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
    labels = feeds.select("source").distinct()
    unknown = per_source.join(labels, "source", "left_anti")
    return unknown.select("source", "n_rows")
