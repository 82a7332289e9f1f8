"""Data-quality audit of the serving table.

The audit measures six metrics over the whole table and raises four anomaly
rules.  All metrics come from **one aggregate over one scan**: every rule is a
``count_if`` over a native predicate, so each task ships a handful of partial
counts to the final aggregate and nothing else crosses the network.  The
per-source and per-day breakdowns reuse the same predicates under a
``groupBy`` with map-side partial aggregation, so a hot source costs no more
than any other.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions import dates, text

DEFAULT_AS_OF = datetime(2026, 6, 30, 0, 0, 0, tzinfo=timezone.utc)
LOOKBACK = timedelta(hours=24)


def _as_utc(as_of: datetime) -> datetime:
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)


def cutoff_of(as_of: datetime = DEFAULT_AS_OF) -> datetime:
    """The recency cutoff: 24 hours before the audit time."""
    return _as_utc(as_of) - LOOKBACK


def cutoff_text(as_of: datetime = DEFAULT_AS_OF) -> str:
    """The cutoff in UTC as ``yyyy-mm-ddThh:mm:ss``, with ``.ffffff`` only when non-zero."""
    c = cutoff_of(as_of).astimezone(timezone.utc).replace(tzinfo=None)
    return c.isoformat(timespec="microseconds" if c.microsecond else "seconds")


def is_recent(event_date="event_date", as_of: datetime = DEFAULT_AS_OF, mode: str = "instant") -> Column:
    """Whether an article counts as recent; never null.

    ``mode="instant"`` compares the event instant of a valid ISO date with the
    cutoff.  ``mode="text"`` compares the raw text with the cutoff text by code
    point, ignoring offsets and admitting any text that sorts high.  Neither
    mode has an upper bound.
    """
    c = F.col(event_date) if isinstance(event_date, str) else event_date
    if mode == "instant":
        cond = dates.event_instant(c) >= F.lit(cutoff_of(as_of))
    elif mode == "text":
        cond = c >= F.lit(cutoff_text(as_of))
    else:
        raise ValueError(f"unknown recency mode {mode!r}")
    return F.coalesce(cond, F.lit(False))


def is_incomplete() -> Column:
    """Title, summary or source is null or exactly ''."""
    return text.is_missing("title") | text.is_missing("summary") | text.is_missing("source")


def has_invalid_date() -> Column:
    return ~dates.is_valid_iso("event_date")


def metric_columns(as_of: datetime = DEFAULT_AS_OF, mode: str = "instant") -> list[Column]:
    """Aggregate expressions of the audit metrics, shared by every breakdown."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_recent("event_date", as_of, mode)).alias("records_last_24h"),
        F.count_if(is_incomplete()).alias("missing_fields_records"),
        F.count_if(text.is_short_title("title")).alias("short_titles_records"),
        F.count_if(has_invalid_date()).alias("invalid_dates_records"),
        F.count_if(F.col("is_fake") == F.lit(True)).alias("n_fake"),
        F.count_if(F.col("is_fake") == F.lit(False)).alias("n_not_fake"),
        F.count_if(F.col("is_fake").isNull()).alias("n_unlabelled"),
    ]


METRIC_NAMES = [
    "total_records",
    "records_last_24h",
    "missing_fields_records",
    "short_titles_records",
    "invalid_dates_records",
]


def label_histogram(n_true: Column, n_false: Column, n_null: Column) -> Column:
    """Rows per label as a map keyed ``True``/``False``/``None``; empty groups absent."""
    m = F.create_map(F.lit("True"), n_true, F.lit("False"), n_false, F.lit("None"), n_null)
    return F.map_filter(m, lambda k, v: v > 0)


def metrics(df: DataFrame, as_of: datetime = DEFAULT_AS_OF, mode: str = "instant") -> DataFrame:
    """The six audit metrics of a serving table in one pass, as one row."""
    agg = df.agg(*metric_columns(as_of, mode))
    return agg.select(
        *METRIC_NAMES,
        label_histogram(F.col("n_fake"), F.col("n_not_fake"), F.col("n_unlabelled")).alias("is_fake_distribution"),
        "n_fake",
    )


# Anomaly rules in the order they are reported: code, metric tested, message.
RULES = [
    ("missing_fields", "missing_fields_records", "{n} article(s) miss a title, summary or source"),
    ("short_titles", "short_titles_records", "{n} article(s) have a title shorter than 5 characters"),
    ("invalid_dates", "invalid_dates_records", "{n} article(s) have a missing or invalid event date"),
    (
        "no_fake_labels",
        "total_records",
        "no article labelled fake among {n}; the classifier may be failing silently",
    ),
]

ANOMALY = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


def _message(template: str, n: Column) -> Column:
    head, tail = template.split("{n}")
    return F.concat(F.lit(head), n.cast("string"), F.lit(tail))


def anomalies(m: DataFrame) -> Column:
    """Raised anomalies, in rule order, as an array of (rule, n, message) structs.

    ``m`` must carry the metric columns and ``n_fake``.  Recency never raises.
    """
    items = []
    for code, metric, template in RULES:
        n = F.col(metric)
        raised = (n > 10) & (F.col("n_fake") == 0) if code == "no_fake_labels" else n > 0
        items.append(
            F.when(raised, F.struct(F.lit(code).alias("rule"), n.alias("n"), _message(template, n).alias("message")))
        )
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def anomaly_rows(m: DataFrame) -> DataFrame:
    """One row per raised anomaly: position (1-based), rule, n, message."""
    return m.select(F.posexplode(anomalies(m)).alias("pos", "a")).select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.rule").alias("rule"),
        F.col("a.n").alias("n"),
        F.col("a.message").alias("message"),
    )


REPORT_COLUMNS = [
    "report_time",
    "status",
    *METRIC_NAMES,
    "is_fake_distribution",
    "anomalies",
    "reason",
]

REPORT = T.StructType(
    [
        T.StructField("report_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        *[T.StructField(n, T.LongType()) for n in METRIC_NAMES],
        T.StructField("is_fake_distribution", T.MapType(T.StringType(), T.LongType())),
        T.StructField("anomalies", T.ArrayType(T.StringType())),
        T.StructField("reason", T.StringType()),
    ]
)


def report(df: DataFrame, as_of: datetime = DEFAULT_AS_OF, mode: str = "instant") -> DataFrame:
    """The audit report row: status, metrics, rule codes raised and a null reason."""
    m = metrics(df, as_of, mode)
    codes = F.transform(anomalies(m), lambda a: a["rule"])
    return m.select(
        F.lit(_as_utc(as_of)).alias("report_time"),
        F.when(F.size(codes) > 0, F.lit("WARNING")).otherwise(F.lit("SUCCESS")).alias("status"),
        *METRIC_NAMES,
        "is_fake_distribution",
        codes.alias("anomalies"),
        F.lit(None).cast("string").alias("reason"),
    )


def failed_report(spark: SparkSession, error: BaseException, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The report of an audit whose table could not be read."""
    row = (
        _as_utc(as_of),
        "FAILED",
        None,
        None,
        None,
        None,
        None,
        None,
        ["read_failure: the serving table could not be read"],
        f"{type(error).__name__}: {error}",
    )
    return spark.createDataFrame([row], REPORT)


def safe_report(spark: SparkSession, read, as_of: datetime = DEFAULT_AS_OF, mode: str = "instant") -> DataFrame:
    """Run the audit over ``read()``; a read error gives a FAILED report instead of raising."""
    try:
        row = report(read(), as_of, mode).first()  # run it here, so that damaged files show
        return spark.createDataFrame([row], REPORT)
    except Exception as exc:  # the report carries the failure
        return failed_report(spark, exc, as_of)


def by_group(df: DataFrame, keys: list, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audit metrics per group, label counts included."""
    return df.groupBy(*keys).agg(*metric_columns(as_of))
