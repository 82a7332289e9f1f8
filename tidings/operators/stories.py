"""Articles that tell the same story, found by like titles.

Titles count as sets of words.  Most are stored many times, so all the work is
done on different sets.  Two like sets both hold the words that they share, and
each has few others.  So a set is listed under itself and under all that is
left of it without a few words, and like sets meet in the list of what they
share.  There sizes alone tell who is alike: whoever is like any set of a list
is like its smallest, and a list needs one link for each set, not one for each
pair.  Work grows with the number of titles, even if they use few words.

Long titles have too many such subsets.  They are cut into parts, of which two
like ones have one in common but for a word, and those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import is_short_title, title_words
from tidings.operators.graph import linked_groups
from tidings.sources.feeds import UNTITLED
from tidings.sources.scratch import stored

#: A set is listed under its subsets if it can lack no more words than this of them.
FEW = 3


def _together(hashes: Column) -> Column:
    """One hash for a set of hashes; a word is taken out by adding it again."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda all_, one: all_.bitwiseXOR(one))


def _meeting_in_subsets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect all like sets of few words."""
    spare = F.floor(F.col("n") * (100 - percent) / 100)
    whole = F.array(F.struct(_together(F.col("hashes")).alias("key"), F.col("n").alias("left")))

    def without(found: Column, word: Column) -> Column:
        larger = F.filter(found, lambda subset: subset["left"] > F.col("n") - spare)
        less = F.transform(larger, lambda s: F.struct(s["key"].bitwiseXOR(word).alias("key"), (s["left"] - 1).alias("left")))
        return F.concat(found, less)

    subsets = F.aggregate("hashes", whole, without)
    listed = sets.where(spare <= FEW).select("id", "n", F.inline(subsets))
    smallest = Window.partitionBy("key", "left").orderBy("n", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = listed.withColumn("least", F.first(F.struct("n", "id")).over(smallest))
    alike = 100 * F.col("left") >= percent * (F.col("n") + F.col("least.n") - F.col("left"))
    return met.where((F.col("id") != F.col("least.id")) & alike).select(F.col("least.id").alias("a"), F.col("id").alias("b"))


def _meeting_in_parts(sets: DataFrame, percent: int, longest: int) -> DataFrame:
    """Pairs that may be alike and of which one set has too many words for ``_meeting_in_subsets``."""
    lows = [-(-100 * (FEW + 1) // (100 - percent))]
    while lows[-1] <= longest:  # like sets are of one band, or the smaller one reaches up to the next
        lows.append(-(-lows[-1] * 100 // percent))
    # In a band's like sets so many words differ at most that one of the parts has no more than one of them.
    parts = [2 * (high - 1) * (100 - percent) // (100 + percent) // 2 + 1 for high in lows[1:]]
    if not parts:
        return sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    limits = [dict(low=low, high=high, parts=n) for low, high, n in zip(lows, lows[1:], parts)]
    bands = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in band.items()]) for band in limits])
    reached = F.filter(bands, lambda band: (F.col("n") < band["high"]) & (100 * F.col("n") >= percent * band["low"]))
    banded = sets.select("id", "n", "hashes", F.inline(reached))
    cut = banded.select("id", "n", "low", "hashes", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    own = F.filter("hashes", lambda word: F.pmod(F.shiftright(word, 8), F.col("parts")) == F.col("part"))
    cut = cut.select("id", "n", "low", "part", own.alias("own")).withColumn("key", _together(F.col("own")))
    cut = stored(cut, "title-parts")
    but_one = F.transform("own", lambda word: F.col("key").bitwiseXOR(word))
    one = cut.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "low", "part", F.explode(F.concat(F.array("key"), but_one)).alias("key"))
    other = cut.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "low", "part", "key")
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    near = (F.col("a") != F.col("b")) & (large >= F.col("low")) & (100 * small >= percent * large)
    return one.join(other, ["low", "part", "key"]).where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def like_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs ``a`` and ``b`` of ids of like ``sets``, enough to connect all that are alike.

    Different sets are alike if they share at least ``percent`` of all their
    words.  ``sets`` holds an ``id`` and the array ``words``, without repeats.
    """
    if not 66 < percent <= 100:
        raise ValueError("percent must be over 66 and at most 100")
    if percent == 100:  # different sets are never alike
        return sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    hashed = sets.select("id", F.size("words").alias("n"), F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    longest = sets.agg(F.max(F.size("words"))).first()[0] or 0
    met = _meeting_in_subsets(hashed, percent).union(_meeting_in_parts(hashed, percent, longest))
    met = stored(met.distinct(), "titles-met")
    for end in ("a", "b"):
        met = met.join(sets.select(F.col("id").alias(end), F.col("words").alias(f"words_{end}")), end)
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return met.where(100 * shared >= percent * (F.size("words_a") + F.size("words_b") - shared)).select("a", "b")


def story_coverage(articles: DataFrame, percent: int = 80, untitled: str = UNTITLED) -> DataFrame:
    """How many rows and sources each story has, and how its rows are labelled.

    Titles that are alike (see ``like_sets``) belong to one story, as do titles
    linked through others.  Rows without a title, with a short one, one
    without words or the placeholder ``untitled`` are left out.
    """
    titled = articles.where(F.col("title").isNotNull() & (F.col("title") != untitled) & ~is_short_title("title"))
    titled = titled.withColumn("words", title_words("title")).where(F.size("words") > 0)
    by_source = titled.groupBy("words", "source").agg(
        F.min("row_id").alias("first"),
        F.count("*").alias("n_rows"),
        F.count_if("is_fake").alias("n_fake"),
        F.count_if(~F.col("is_fake")).alias("n_real"),
    )
    by_source = stored(by_source, "titles-by-source")
    sets = stored(by_source.groupBy("words").agg(F.min("first").alias("id")), "titles")
    groups = linked_groups(like_sets(sets, percent)).withColumnRenamed("node", "id")
    story = sets.join(groups, "id", "left").select("words", F.coalesce("group", "id").alias("story_id"))
    sums = [F.sum(n).alias(n) for n in ("n_rows", "n_fake", "n_real")]
    per_source = by_source.join(story, "words").groupBy("story_id", "source").agg(*sums)
    named = F.count_if(F.col("source").isNotNull() & (F.col("source") != "")).alias("n_sources")
    return per_source.groupBy("story_id").agg(*sums, named).select("story_id", "n_rows", "n_sources", "n_fake", "n_real")
