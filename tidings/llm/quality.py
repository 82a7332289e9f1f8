"""Quality rules for documents and for the hosts they come from.

``measure`` counts words, symbols, repeated lines and repeated phrases of each
text and marks the texts that fail the base rules.  ``judge_hosts`` then looks
at whole hosts: it counts the failures of each, draws every host's failure
rate towards the rate that is usual across hosts (a beta prior fitted to all
of them, which outweighs the few documents of a small host and yields to the
many of a large one), and drops all documents of hosts that fail too often.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.sources.scratch import stored

BLANKS = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"

#: Columns that ``measure`` adds.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and never written to a row of its own."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in three-word windows that occur more than once among them."""
    size = F.size(words)

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def hashes(use: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), size - 3), lambda i: use(window(i), i))

    def alike(values: Column, part: Callable[[Column], Column]) -> Column:
        """Those of the sorted ``values`` that agree with a neighbour in ``part``."""
        return F.filter(
            values,
            lambda x, i: (part(x) == part(F.get(values, i - 1))) | (part(x) == part(F.get(values, i + 1))),
        )

    def covered(bits: Column) -> Column:
        # Each window as one number, the start of its hash in the high bits and its position in the low ones: sorted,
        # equal windows are neighbours.  Those few are then told apart by their whole hashes.
        def high(code: Column) -> Column:
            return F.call_function("shiftright", code, bits)

        def position(code: Column) -> Column:
            return code.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

        def whole(codes: Column) -> Column:
            return F.sort_array(
                F.transform(codes, lambda code: _let(position(code), lambda i: F.struct(window(i).alias("hash"), i.alias("at"))))
            )

        def places(found: Column) -> Column:
            at = F.transform(alike(found, lambda x: x["hash"]), lambda x: x["at"])
            return F.size(F.array_distinct(F.flatten(F.transform(at, lambda x: F.array(x, x + 1, x + 2)))))

        codes = hashes(lambda hash_, i: F.call_function("shiftleft", high(hash_), bits).bitwiseOR(i.cast("long")))
        return _let(_let(F.sort_array(codes), lambda x: whole(alike(x, high))), places)

    # Most texts repeat nothing, which the hashes alone tell.
    alone = _let(hashes(lambda hash_, _: hash_), lambda all_: F.size(F.array_distinct(all_)) == F.size(all_))
    return F.when(size < 3, 0).when(alone, 0).otherwise(_let(F.length(F.bin(size.cast("long"))), covered))


def measure(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, which replace columns of the same name.

    Words are runs of anything but white space; a null text has none.  The
    base rules fail texts of fewer than ``min_words`` words and those with
    over ``max_repeated`` percent of their words in repeated phrases.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    symbols = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(s), F.lit(""))) for s in SYMBOLS]
    of_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("count"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")
        ),
    )
    found = docs.withColumn("_words", of_words)
    return found.withColumns(
        {
            "n_words": F.col("_words.count").cast("long"),
            "word_chars": F.col("_words.chars").cast("long"),
            "n_symbols": reduce(add, symbols).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": F.col("_words.repeated").cast("long"),
            "base_failed": (F.col("_words.count") < min_words)
            | (100 * F.col("_words.repeated") > max_repeated * F.col("_words.count")),
        }
    ).drop("_words")


def host_rates(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """Per host its documents, failures and shrunken failure rate.

    The prior is fitted by moments to the failures of all hosts, each weighted
    by its documents: what hosts differ by beyond the chance of small numbers
    sets how far a host's own rate counts.  The prior weighs as much as two
    documents at least.  Where hosts do not differ beyond chance, each gets the
    common rate.
    """
    hosts = measured.groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
    )
    n, failed = F.col("documents").cast("double"), F.col("failures")
    sums = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum(n).alias("all"),
        F.sum(n * n).alias("squares"),
        (F.sum(failed) / F.sum(n)).alias("mean"),
        F.sum(failed * failed / n).alias("spread"),
    )
    mean, all_ = F.col("mean"), F.col("all")
    chance = F.col("hosts") - 1
    # The correlation of two documents of one host, from 0 (hosts do not matter) to that of an even prior.
    beyond = (F.col("spread") - all_ * mean * mean) / F.nullif(mean * (1 - mean), F.lit(0.0)) - chance
    alike = F.least(beyond / F.nullif(all_ - F.col("squares") / all_ - chance, F.lit(0.0)), F.lit(1 / 3))
    strength = F.when(alike > 0, 1 / alike - 1)
    prior = sums.select(F.struct(mean.alias("mean"), strength.alias("strength"))).scalar()

    mean, strength = F.col("prior.mean"), F.col("prior.strength")
    rate = F.coalesce((failed + mean * strength) / (n + strength), mean)
    return hosts.withColumn("prior", prior).withColumn("failure_rate", rate).drop("prior")


def judge_hosts(measured: DataFrame, host_col: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """``measured`` with ``kept``: false for texts that fail the base rules or whose host fails them too often.

    Documents without a host form one of their own.  ``measured`` is read
    twice, so it should be stored.
    """
    rejected = host_rates(measured, host_col).where(F.col("failure_rate") > max_failure_rate)
    rejected = stored(rejected.select(F.col("host").alias("_host"), F.lit(True).alias("_rejected")), "rejected-hosts")
    return (
        measured.join(rejected, F.col(host_col).eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull())
        .drop("_host", "_rejected")
    )
