"""Article-level analyses of a serving-style table: repeats, profiles and rankings.

An *article* is the five text fields, compared as exact text with null equal
to null (Spark's grouping semantics).  Every operator here is a ``groupBy``
with partial (map-side) aggregation, so a hot article or source — the
all-null rows of corrupt messages, or one feed that holds a third of the
table — is pre-combined in each task before anything is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import dates
from tidings.functions.text import WORDS, title_words
from tidings.schema import ARTICLE_FIELDS
from tidings.sources.feeds import UNTITLED
from tidings.sources.scratch import stored


def _n() -> Column:
    return F.count(F.lit(1))


def duplicates(df: DataFrame) -> DataFrame:
    """Articles stored more than once, with their row count and first and last row ids."""
    g = df.groupBy(*ARTICLE_FIELDS).agg(
        _n().alias("n_rows"), F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id")
    )
    return g.where(F.col("n_rows") > 1)


def first_rows(df: DataFrame) -> DataFrame:
    """One row per article: the stored row with the least ``row_id``.

    ``min_by`` keeps a fixed-width buffer (label, row id), so this stays a hash
    aggregate with partial aggregation instead of a sort or a window.
    """
    g = df.groupBy(*ARTICLE_FIELDS).agg(
        F.min("row_id").alias("row_id"),
        F.min_by(F.col("is_fake"), F.col("row_id")).alias("is_fake"),
    )
    return g.select("row_id", *ARTICLE_FIELDS, "is_fake")


def label_conflicts(df: DataFrame) -> DataFrame:
    """Articles whose stored rows carry more than one label value (null counts as one)."""
    g = df.groupBy(*ARTICLE_FIELDS).agg(
        _n().alias("n_rows"),
        F.count_if(F.col("is_fake") == F.lit(True)).alias("n_true"),
        F.count_if(F.col("is_fake") == F.lit(False)).alias("n_false"),
        F.count_if(F.col("is_fake").isNull()).alias("n_null"),
    )
    kinds = sum(F.when(F.col(c) > 0, 1).otherwise(0) for c in ("n_true", "n_false", "n_null"))
    return g.where(kinds > 1)


def fake_share(df: DataFrame, keys: list[str]) -> DataFrame:
    """Labelled rows, fake rows and their ratio per group; the ratio is null with no labels."""
    g = df.groupBy(*keys).agg(
        F.count("is_fake").alias("n_labelled"),
        F.count_if(F.col("is_fake") == F.lit(True)).alias("n_fake"),
    )
    return g.withColumn(
        "fake_share", F.when(F.col("n_labelled") > 0, F.col("n_fake") / F.col("n_labelled"))
    )


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank``.

    The limit is a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``k`` rows and only those reach the final task, which numbers them.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_sources_by_fake_share(df: DataFrame, min_labelled: int = 100, k: int = 5) -> DataFrame:
    shares = fake_share(df, ["source"]).where(
        (F.col("n_labelled") >= min_labelled) & F.col("source").isNotNull() & (F.col("source") != "")
    )
    r = ranked(shares, [F.col("fake_share").desc(), F.col("source").asc()], k)
    return r.select("rank", "source", "n_labelled", "fake_share")


def top_repeated_titles(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles stored most often, with how many distinct sources carry each.

    Distinct sources are counted in two aggregation steps, (title, source) then
    title, both with partial aggregation.
    """
    titled = df.where(F.col("title").isNotNull() & (F.col("title") != ""))
    per_source = titled.groupBy("title", "source").agg(_n().alias("n"))
    per_title = per_source.groupBy("title").agg(
        F.sum("n").alias("n_rows"), F.count("source").alias("n_sources")
    )
    r = ranked(per_title, [F.col("n_rows").desc(), F.col("title").asc()], k)
    return r.select("rank", "title", "n_rows", "n_sources")


def title_lengths(df: DataFrame) -> DataFrame:
    """Count, shortest, longest and mean title length (code points) per source."""
    t = df.where(F.col("title").isNotNull()).withColumn("len", F.length("title"))
    return t.groupBy("source").agg(
        _n().alias("n"), F.min("len").alias("min_len"), F.max("len").alias("max_len"), F.avg("len").alias("mean_len")
    )


def approx_title_length_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile title length per source, from a quantile sketch.

    ``percentile_approx`` merges fixed-size sketches per group, so memory per
    group is bounded however many rows a source holds; with the default
    accuracy the rank error is at most 1/10,000 of the group size.
    """
    t = df.where(F.col("title").isNotNull()).withColumn("len", F.length("title"))
    g = t.groupBy("source").agg(
        _n().alias("n"), F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return g.select(
        "source",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_articles(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct (title, summary) pairs per source.

    HyperLogLog++ registers are a fixed few kilobytes per group and merge map
    side, so the estimate costs one pass and no shuffle of the texts.  The
    pair is wrapped in a struct so that null fields are counted as values.
    """
    return df.groupBy("source").agg(
        _n().alias("n_rows"),
        F.approx_count_distinct(F.struct("title", "summary"), rsd).cast("double").alias("approx_distinct"),
    )


def source_freshness(df: DataFrame, as_of: datetime) -> DataFrame:
    """Rows, newest valid event instant and hours since it, per source."""
    g = df.groupBy("source").agg(
        _n().alias("n_rows"), F.max(dates.event_instant("event_date")).alias("latest_event")
    )
    hours = (F.unix_micros(F.lit(as_of)) - F.unix_micros("latest_event")) / 3_600_000_000
    return g.withColumn("hours_since", hours.cast("double"))


def date_shapes(df: DataFrame) -> DataFrame:
    """Rows per (source, shape of the event_date text)."""
    return df.groupBy("source", dates.date_shape("event_date").alias("shape")).agg(_n().alias("n"))


def recollection_by_source(df: DataFrame) -> DataFrame:
    """Per source: rows, distinct articles and the share of rows that repeat an earlier article.

    Articles are counted per (source, article) first, then per source, both
    with partial aggregation; a source's repeated rows are rows minus distinct
    articles.
    """
    per_article = df.groupBy(*ARTICLE_FIELDS).agg(_n().alias("n"))
    g = per_article.groupBy("source").agg(F.sum("n").alias("n_rows"), _n().alias("n_articles"))
    return g.withColumn("n_repeats", F.col("n_rows") - F.col("n_articles")).withColumn(
        "repeat_share", F.col("n_repeats") / F.col("n_rows")
    )


def label_flip_history(df: DataFrame) -> DataFrame:
    """Per article stored several times, its runs of equal labels in row order.

    Rows of an article are sorted, which spills to disk if need be; only the
    rows where a run starts are then gathered.
    """
    rows = Window.partitionBy(*ARTICLE_FIELDS).orderBy("row_id", "is_fake")
    place = F.row_number().over(rows)
    starts = (place == 1) | ~F.lag("is_fake").over(rows).eqNullSafe(F.col("is_fake"))
    start = F.when(F.col("_starts"), F.struct(F.col("_place").cast("long").alias("place"), "row_id", "is_fake"))
    found = (
        df.withColumns({"_place": place, "_starts": starts})
        .groupBy(*ARTICLE_FIELDS)
        .agg(F.count("*").alias("n_rows"), F.sort_array(F.collect_list(start)).alias("runs"))
        .where("n_rows > 1")
    )

    def next_start(i: Column) -> Column:
        return F.coalesce(F.get("runs", i + 1)["place"], F.col("n_rows") + 1)

    return found.select(
        *ARTICLE_FIELDS,
        "n_rows",
        (F.size("runs") - 1).cast("long").alias("n_flips"),
        F.transform("runs", lambda run: run["is_fake"]).alias("labels"),
        F.transform("runs", lambda run, i: next_start(i) - run["place"]).alias("run_rows"),
        F.transform("runs", lambda run: run["row_id"]).alias("from_row_ids"),
    )


def current_labels(df: DataFrame) -> DataFrame:
    """Each article's last known label: the one of its latest row that has any."""
    labelled = df.where(F.col("is_fake").isNotNull())
    return labelled.groupBy(*ARTICLE_FIELDS).agg(F.max_by("is_fake", "row_id").alias("is_fake"))


def missing_articles(published: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Articles that were published more often than they are stored, with both counts."""
    one, none = F.lit(1), F.lit(0)
    both = published.select(*ARTICLE_FIELDS, one.alias("t"), none.alias("s")).unionByName(
        stored_rows.select(*ARTICLE_FIELDS, none.alias("t"), one.alias("s"))
    )
    counts = both.groupBy(*ARTICLE_FIELDS).agg(F.sum("t").alias("n_topic"), F.sum("s").alias("n_stored"))
    return counts.where(F.col("n_topic") > F.col("n_stored"))


def repair_dates(df: DataFrame) -> DataFrame:
    """``df`` with both dates repaired where they still name one, and ``repaired`` telling whether either changed."""
    new = df.select("*", dates.repaired("event_date").alias("new_event"), dates.repaired("publish_date").alias("new_publish"))
    same = F.col("new_event").eqNullSafe(F.col("event_date")) & F.col("new_publish").eqNullSafe(F.col("publish_date"))
    return new.withColumns({"repaired": ~same, "event_date": F.col("new_event"), "publish_date": F.col("new_publish")}).drop("new_event", "new_publish")


def rising_terms(df: DataFrame, k: int = 10, days: int = 7, untitled: str = UNTITLED) -> DataFrame:
    """The ``k`` words of each day's credible titles that rose most over the ``days`` before.

    A word's rise is its articles of the day, times ``days``, less those of the
    days before together.  Articles labelled fake or without a valid date are left out.
    """
    credible = df.where(~F.coalesce("is_fake", F.lit(False)) & F.col("title").isNotNull() & (F.col("title") != untitled))
    day = dates.utc_day("event_date")
    once = credible.select(*ARTICLE_FIELDS).distinct().select(day.alias("day"), F.explode(title_words("title")).alias("word"))
    counts = once.where("day is not null").groupBy("day", "word").agg(F.count("*").alias("n_articles"))
    number = F.unix_date("day")
    before = Window.partitionBy("word").orderBy(number).rangeBetween(-days, -1)
    risen = counts.withColumn("n_before", F.coalesce(F.sum("n_articles").over(before), F.lit(0)))
    risen = risen.withColumn("rise", days * F.col("n_articles") - F.col("n_before")).where("rise > 0")
    order = [F.desc("rise"), F.desc("n_articles"), F.asc("word")]
    return ranked_within(risen, ["day"], order, k).select("day", "rank", "word", "n_articles", "n_before")


def ranked_within(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``; every task first keeps only its own best ones."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= k)


def quoted_titles(news: DataFrame, checks: DataFrame, least: int = 3) -> DataFrame:
    """Rows of ``news`` whose title stands word for word in the title or summary of a row of ``checks``.

    Different titles and texts are compared once, whatever the number of rows.
    They meet at the first ``least`` words of a title; shorter titles count as
    never quoted.  Returns ``row_id``, the number of sources that quote it and
    the first row that does.
    """

    def words(text: str) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(WORDS), 0), F.lower)

    def key(all_words: Column, i) -> Column:
        return F.xxhash64(*[F.get(all_words, i + j) for j in range(least)])

    titled = news.select("row_id", words("title").alias("quote")).where(F.size("quote") >= least)
    titles = titled.select("quote").distinct().withColumn("key", key(F.col("quote"), F.lit(0)))
    texts = checks.select("source", "row_id", F.explode(F.array("title", "summary")).alias("text")).where("text is not null")
    texts = texts.groupBy("text", "source").agg(F.min("row_id").alias("first"))
    texts = stored(texts, "checking-texts")
    spoken = texts.select("text").distinct().withColumn("spoken", words("text")).where(F.size("spoken") >= least)
    starts = F.transform(F.sequence(F.lit(0), F.size("spoken") - least), lambda i: F.struct(key(F.col("spoken"), i).alias("key"), i.alias("at")))
    places = spoken.select("text", "spoken", F.inline(starts))
    found = places.join(titles, "key").where(F.slice("spoken", F.col("at") + 1, F.size("quote")) == F.col("quote"))
    quotes = found.select("quote", "text").distinct().join(texts, "text")
    by_title = quotes.groupBy("quote").agg(F.count_distinct("source").alias("n_checkers"), F.min("first").alias("first_check_row_id"))
    return titled.join(stored(by_title, "quoted-titles"), "quote").select("row_id", "n_checkers", "first_check_row_id")
