"""Judge web addresses by rules and, where no rule fits, by how their letters run.

Two character models, one of accepted and one of rejected addresses, predict
each character from up to two before it.  Longer contexts are trusted as far
as they were seen and fall back on shorter ones (Witten-Bell smoothing).  An
address is scored by the mean difference of the two models' log-likelihoods
per character, and the cut is set so that a chosen share of the accepted
addresses passes.

Characters are folded to 40 symbols, so a model is a table of 64,000 numbers
however much data it has seen.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The symbols; digits count as 0 and anything else as the space at the end.
SYMBOLS = string.ascii_lowercase + "0./-_?=&%#:+~ "
SIZE = len(SYMBOLS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    mark = F.locate("://", url)
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, and its verdict; null where none does.

    A rule holds for its host and all hosts below it, for paths that start
    with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the longest is asked first
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def grams(url: Column) -> Column:
    """For every character of an address, a number for it and the two before it."""
    folded = F.translate(F.lower(url), string.digits, "0" * 10)
    # An unknown character is found at 0 and so becomes the last symbol.
    symbols = F.transform(
        F.split(F.concat(F.lit("  "), folded), ""), lambda c: (F.call_function("instr", F.lit(SYMBOLS), c) + SIZE - 1) % SIZE
    )
    return F.transform(
        F.slice(symbols, 3, F.greatest(F.size(symbols) - 2, F.lit(0))),
        lambda c, i: (F.get(symbols, i) * SIZE + F.get(symbols, i + 1)) * SIZE + c,
    )


def _log_likelihoods(counts: DataFrame, seen: str) -> Column:
    """Log-probability of each gram's last character, from the counts in column ``seen``."""
    count = F.col(seen)

    def smoothed(total: Column, context: list, shorter: Column) -> Column:
        # ``total``: how often the character followed this context.
        window = Window.partitionBy(*context)
        every = F.sum(count).over(window)
        kinds = F.size(F.collect_set(F.when(count > 0, F.col("last"))).over(window))
        return F.when(every > 0, (total + kinds * shorter) / (every + kinds)).otherwise(shorter)

    alone = F.sum(count).over(Window.partitionBy("last"))
    everything = F.sum(count).over(Window.partitionBy(F.lit(0)))
    letter = (alone + 1) / (everything + SIZE)
    after_one = smoothed(F.sum(count).over(Window.partitionBy("before", "last")), ["before"], letter)
    return F.log(smoothed(count, ["context"], after_one))


def letter_weights(labelled: DataFrame, url_col: str, accepted_col: str) -> Column:
    """Fit both models on all labelled addresses.

    The result is a constant, an array that holds for each of the 64,000 grams
    the log-likelihood under the accepted model less that under the rejected
    one.  Without any labelled address all weights are zero.
    """
    spark = labelled.sparkSession
    accepted = F.col(accepted_col)
    seen = (
        labelled.select(accepted.alias("accepted"), F.explode(grams(F.col(url_col))).alias("gram"))
        .groupBy("gram")
        .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    )
    table = (
        spark.range(0, SIZE**3, 1, 1)
        .withColumnRenamed("id", "gram")
        .join(seen, "gram", "left")
        .fillna(0, ["good", "bad"])
        .withColumn("last", F.col("gram") % SIZE)
        .withColumn("before", F.floor(F.col("gram") / SIZE) % SIZE)
        .withColumn("context", F.floor(F.col("gram") / SIZE))
    )
    weighed = table.select("gram", (_log_likelihoods(table, "good") - _log_likelihoods(table, "bad")).alias("weight"))
    ordered = F.array_sort(F.collect_list(F.struct("gram", "weight")))
    text = weighed.agg(F.array_join(F.transform(ordered, lambda x: F.round(x["weight"], 6)), ",")).first()[0]
    return F.split(F.lit(text), ",").cast("array<double>")


def judge(
    pages: DataFrame, rules: dict[str, str], url_col: str = "url", accepted_share: float = 0.98
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``).

    Addresses that a rule settles teach the models; the cut lets
    ``accepted_share`` of the allowed ones pass.  An empty or null address, or
    a table in which no rule allows anything, leaves the verdict at ``allow``.
    Result columns replace input columns of the same name.
    """
    host, path = host_and_path(F.col(url_col))
    named = pages.withColumns({"host": host, "path": path})
    rule, settled = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = named.withColumns({"rule": rule, "verdict": settled})
    # The last two labels of a host are what rules go by; the models see what the site itself chose.
    address = F.concat(F.regexp_extract("host", r"^(.*?)[^.]*\.?[^.]*$", 1), F.col("path"))
    labelled = ruled.where("rule is not null").select(
        address.alias("address"), (F.col("verdict") == "allow").alias("accepted")
    )
    weights = letter_weights(labelled, "address", "accepted")

    def score(address: Column) -> Column:
        codes = grams(address)
        total = F.aggregate(codes, F.lit(0.0), lambda sum_, code: sum_ + F.get(weights, code.cast("int")))
        return total / F.nullif(F.size(codes), F.lit(0))

    cut = (
        labelled.where("accepted")
        .agg(F.percentile_approx(score(F.col("address")), 1 - accepted_share, 10_000))
        .scalar()
    )
    judged = F.when(F.col("score") < cut, "block").otherwise("allow")
    return ruled.withColumn("score", score(address)).withColumn(
        "verdict", F.coalesce("verdict", judged)
    )
