"""Streaming jobs over the article topic.

Each job replays the landed topic (``raw_news``) as a stream: the table is
staged once as a folder in offset order and read some files per
micro-batch with ``trigger(availableNow=True)``, so the stream processes
everything in bounded batches and stops when caught up.  With a live broker
the same jobs take a ``KafkaTopic`` instead.  All outputs go to fresh folders
under the session's shared work folder; the jobs return them read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions import dates
from tidings.operators import cycles, enrich, quality
from tidings.plans import duckdb_expr as dx
from tidings.plans import topic as topic_plan
from tidings.plans.audit import report_place
from tidings.plans.scoring import STAND_IN
from tidings.schema import ARTICLE_FIELDS, LAKE, SERVING_COLUMNS
from tidings.session import new_location, work_root
from tidings.sources import tables
from tidings.sources.reports import write_report
from tidings.sources.scratch import stored
from tidings.streaming import enrich as stream_enrich_ops
from tidings.streaming.enrich import ENRICHED_COLUMNS, KEY, EnrichSinks, StopRequested, run_available
from tidings.streaming.topic import TopicFolder, stage_topic

KEY_FIELDS = [
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("copy", T.IntegerType()),
]


def staged_topic(spark: SparkSession, folder: str, batches: int = 3, files: int = 8) -> TopicFolder:
    """The landed topic written for replay in ``batches`` micro-batches, each read by ``files`` tasks.

    Choose them so that a batch fits the cluster: fewer, larger batches leave
    fewer files in the lake.
    """
    work_root(spark)
    path = new_location(spark, "topic")
    stage_topic(tables.raw_news(spark, folder), path, batches, files)
    return TopicFolder(path, files)


def _lake_schema(extra: list[T.StructField]) -> T.StructType:
    return T.StructType(KEY_FIELDS + LAKE.fields + extra)


def read_enriched_lake(spark: SparkSession, path: str) -> DataFrame:
    schema = _lake_schema([T.StructField("run", T.StringType()), T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).json(path)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(
        [f for f in LAKE.fields if f.name in SERVING_COLUMNS]
        + KEY_FIELDS
        + [T.StructField("run", T.StringType()), T.StructField("batch", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path)


def _served(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The serving table's rows, with the date parts that it does not store."""
    return read_serving(spark, run.serving).select(
        *KEY, *ARTICLE_FIELDS, "is_fake", *dates.partition_values("event_date", "UTC")
    )


@dataclass
class StreamRun:
    """Locations of one enrichment stream run."""

    serving: str
    lake: str
    park: str
    checkpoint: str


def new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(
        new_location(spark, "serving"),
        new_location(spark, "lake"),
        new_location(spark, "parked"),
        new_location(spark, "checkpoint"),
    )


def _enrich_stream(spark, topic: TopicFolder):
    return topic.read_stream(spark)


def stream_enrich(spark: SparkSession, folder: str, scorer=STAND_IN) -> DataFrame:
    """Stream the topic through decode, labelling and partitioning into both sinks; the lake read back."""
    topic = staged_topic(spark, folder)
    run = new_run(spark)
    sinks = EnrichSinks(run.serving, run.lake, run_id="1", scorer=scorer)
    run_available(_enrich_stream(spark, topic), sinks, run.checkpoint)
    return read_enriched_lake(spark, run.lake).select(*ENRICHED_COLUMNS)


def stream_restart(spark: SparkSession, folder: str, stop_after: int = 1, scorer=STAND_IN) -> DataFrame:
    """Crash the stream in the middle of a batch, restart from its checkpoint; the serving table read back.

    The first run stops right after the serving write of batch ``stop_after``,
    before its lake write; the restart re-executes that batch, whose tagged
    writes replace their own output, so no row is lost or doubled.
    """
    topic = staged_topic(spark, folder)
    run = new_run(spark)
    first = EnrichSinks(
        run.serving, run.lake, run_id="1", scorer=scorer, stop_after=stop_after
    )
    try:
        run_available(_enrich_stream(spark, topic), first, run.checkpoint)
    except Exception as exc:  # the rehearsed crash surfaces as a failed query
        if StopRequested.__name__ not in str(exc):
            raise
    again = EnrichSinks(run.serving, run.lake, run_id="1", scorer=scorer)
    run_available(_enrich_stream(spark, topic), again, run.checkpoint)
    return _served(spark, run)


def stream_sink_failure(spark: SparkSession, folder: str, failing_batch: int = 1, scorer=STAND_IN) -> DataFrame:
    """Stream with one failing serving write parked; the serving table and parked rows together."""
    topic = staged_topic(spark, folder)
    run = new_run(spark)
    sinks = EnrichSinks(
        run.serving,
        run.lake,
        run_id="1",
        scorer=scorer,
        on_error="park",
        park_path=run.park,
        fail_serving=frozenset({failing_batch}),
    )
    run_available(_enrich_stream(spark, topic), sinks, run.checkpoint)
    served = _served(spark, run)
    if not sinks.parked:
        return served
    schema = _lake_schema([T.StructField("run", T.StringType()), T.StructField("batch", T.StringType())])
    return served.unionByName(spark.read.schema(schema).parquet(run.park).select(*ENRICHED_COLUMNS))


def stream_replay_new_checkpoint(spark: SparkSession, folder: str, scorer=STAND_IN) -> DataFrame:
    """Run the stream twice with two checkpoints into the same sinks; the serving table with its run."""
    topic = staged_topic(spark, folder)
    run = new_run(spark)
    for run_id in ("1", "2"):
        sinks = EnrichSinks(run.serving, run.lake, run_id=run_id, scorer=scorer)
        run_available(_enrich_stream(spark, topic), sinks, f"{run.checkpoint}/{run_id}")
    serving = read_serving(spark, run.serving)
    return serving.select(
        F.col("run").cast("int").alias("run"), *KEY, *ARTICLE_FIELDS, "is_fake"
    )


@dataclass
class TaggedSink:
    """``foreachBatch`` writer of a transformed batch under a replay-safe batch tag."""

    path: str
    transform: object
    run_id: str = "1"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"{self.run_id}-{batch_id:012d}"
        out = self.transform(batch)
        if out.isEmpty():
            return
        tagged = out.withColumn("batch", F.lit(tag))
        stream_enrich_ops.write_tagged(tagged, self.path, "parquet", ["batch"])


DECODED_COLUMNS = KEY + ARTICLE_FIELDS + ["corrupt"]


def _decoded(batch: DataFrame) -> DataFrame:
    return stream_enrich_ops.decode_rows(batch).select(*DECODED_COLUMNS)


def stream_available_now(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the whole retained topic as a finite stream in bounded batches; the output read back."""
    topic = staged_topic(spark, folder)
    out, checkpoint = new_location(spark, "decoded"), new_location(spark, "checkpoint")
    sink = TaggedSink(out, _decoded)
    run_available(_enrich_stream(spark, topic), sink, checkpoint)
    return spark.read.parquet(out).select(*DECODED_COLUMNS)


@dataclass
class QuarantineSink:
    """Corrupt messages to a quarantine folder, decodable ones labelled to the main output."""

    quarantine: str
    main: str
    scorer: object

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"1-{batch_id:012d}"
        rows = stream_enrich_ops.decode_rows(batch).persist()
        try:
            if rows.isEmpty():
                return
            tag = F.lit(name)
            bad = rows.where(F.col("corrupt")).select(*KEY, "broker_ts", "n_bytes", "raw")
            stream_enrich_ops.write_tagged(bad.withColumn("batch", tag), self.quarantine, "parquet", ["batch"])
            good = enrich.classify(rows.where(~F.col("corrupt")).select(*KEY, *ARTICLE_FIELDS), self.scorer)
            stream_enrich_ops.write_tagged(good.withColumn("batch", tag), self.main, "parquet", ["batch"])
        finally:
            rows.unpersist()


def stream_corrupt_quarantine(spark: SparkSession, folder: str, scorer=STAND_IN) -> DataFrame:
    """Divert undecodable messages to quarantine while good ones go on to labelling; the main output."""
    topic = staged_topic(spark, folder)
    q, main, checkpoint = (new_location(spark, n) for n in ("quarantine", "main", "checkpoint"))
    sink = QuarantineSink(q, main, scorer)
    run_available(_enrich_stream(spark, topic), sink, checkpoint)
    return spark.read.parquet(main).select(*KEY, *ARTICLE_FIELDS)


def stream_quality_counts(spark: SparkSession, folder: str, scorer=STAND_IN) -> DataFrame:
    """Running counts per source and label while the topic streams in; the final counts.

    A streaming aggregation keeps one counter pair per (source, label) in
    checkpointed state; each micro-batch rewrites the small current-counts
    table with the complete, updated result.
    """
    topic = staged_topic(spark, folder)
    out, checkpoint = new_location(spark, "counts"), new_location(spark, "checkpoint")
    decoded = stream_enrich_ops.decode_rows(topic.read_stream(spark))
    labelled = enrich.classify(decoded, scorer)
    counts = labelled.groupBy("source", "is_fake").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("corrupt")).alias("n_corrupt")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).select("source", "is_fake", "n", "n_corrupt")


def _by_cycle(spark: SparkSession, folder: str, name: str, reduce) -> DataFrame:
    """The topic streamed in and every batch stored as what ``reduce`` makes of its decoded rows."""
    out, checkpoint = new_location(spark, name), new_location(spark, "checkpoint")
    sink = TaggedSink(out, lambda batch: reduce(stream_enrich_ops.decode_rows(batch)))
    run_available(_enrich_stream(spark, staged_topic(spark, folder)), sink, checkpoint)
    return spark.read.parquet(out)


def late_partition_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection cycle, how many of the streamed rows go to lake partitions that earlier cycles wrote."""
    return cycles.late_writes(_by_cycle(spark, folder, "partition-writes", cycles.partition_writes))


def audit_each_cycle(spark: SparkSession, folder: str, scorer=STAND_IN) -> DataFrame:
    """The audit of all rows stored by the end of each collection cycle, from sums that are stored once per batch.

    The newest audit is also written as the current report.
    """
    sums = _by_cycle(spark, folder, "cycle-metrics", lambda rows: cycles.partial_metrics(enrich.classify(rows, scorer)))
    audits = stored(cycles.audits(sums), "cycle-audits")
    end = F.timestamp_seconds(F.unix_seconds("cycle_start") + cycles.SECONDS)
    newest = audits.orderBy(F.desc("cycle_start")).limit(1).withColumns({"report_time": end, "reason": F.lit(None).cast("string")})
    write_report(newest.select(*quality.REPORT_COLUMNS), report_place(spark))
    return audits


# Reference SQL: a stream's final output equals the batch decode, labelled and partitioned.
_ENRICHED_SQL = f"""
SELECT msg_partition, msg_offset, copy, source, title, summary, event_date, publish_date,
       substr(md5({dx.model_input()}), 1, 1) IN ('0', '1', '2') AS is_fake,
       CAST(year(w) AS INTEGER) AS year, CAST(month(w) AS INTEGER) AS month, CAST(day(w) AS INTEGER) AS day
FROM (SELECT *, {dx.utc_wall('event_date')} AS w FROM ({topic_plan.DECODE_MESSAGES_SQL}))
"""

STREAM_ENRICH_SQL = _ENRICHED_SQL
STREAM_RESTART_SQL = _ENRICHED_SQL
STREAM_SINK_FAILURE_SQL = _ENRICHED_SQL

STREAM_REPLAY_NEW_CHECKPOINT_SQL = f"""
SELECT r.run, e.msg_partition, e.msg_offset, e.copy, e.source, e.title, e.summary, e.event_date,
       e.publish_date, e.is_fake
FROM ({_ENRICHED_SQL}) e CROSS JOIN (SELECT 1 AS run UNION ALL SELECT 2) r
"""

STREAM_AVAILABLE_NOW_SQL = f"""
SELECT msg_partition, msg_offset, copy, source, title, summary, event_date, publish_date, corrupt
FROM ({topic_plan.DECODE_MESSAGES_SQL})
"""

STREAM_CORRUPT_QUARANTINE_SQL = f"""
SELECT msg_partition, msg_offset, copy, source, title, summary, event_date, publish_date
FROM ({topic_plan.DECODE_MESSAGES_SQL}) WHERE NOT corrupt
"""

STREAM_QUALITY_COUNTS_SQL = f"""
SELECT source, substr(md5({dx.model_input()}), 1, 1) IN ('0', '1', '2') AS is_fake, count(*) AS n,
       count(*) FILTER (WHERE corrupt) AS n_corrupt
FROM ({topic_plan.DECODE_MESSAGES_SQL}) GROUP BY ALL
"""

_BY_CYCLE_SQL = f"""
SELECT e.*, r.cycle FROM ({_ENRICHED_SQL}) e
JOIN (SELECT DISTINCT msg_partition, msg_offset, CAST(floor(epoch(broker_ts) / 21600) AS BIGINT) AS cycle FROM raw_news) r
USING (msg_partition, msg_offset)
"""

LATE_PARTITION_WRITES_SQL = f"""
SELECT to_timestamp(cycle * 21600) AS batch_start, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_partitions,
       count(*) FILTER (WHERE cycle > first) AS n_rewritten,
       CAST(coalesce(sum(n) FILTER (WHERE cycle > first), 0) AS BIGINT) AS n_late_rows
FROM (SELECT cycle, n, min(cycle) OVER (PARTITION BY year, month, day) AS first
      FROM (SELECT cycle, year, month, day, count(*) AS n FROM ({_BY_CYCLE_SQL}) GROUP BY ALL))
GROUP BY cycle
"""
