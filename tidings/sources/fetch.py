"""Fetching a table of feeds over the network.

``fetch`` maps a registry DataFrame to one payload row per feed.  The
requests run in Python workers through ``mapInPandas``: the registry is spread
over ``parallelism`` tasks, each task reuses one transport, and every failure
is recorded in the row (``error``) instead of failing the job.  The transport
is a parameter, so a job can fetch live, replay recorded payloads or run
offline in tests.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = (
    "feed_id bigint, source string, url string, kind string, item_limit int, "
    "fetched_at timestamp, http_status int, body string, error string"
)


@dataclass(frozen=True)
class HttpTransport:
    """Plain HTTP GET with a timeout; the body is decoded as UTF-8 with replacement."""

    timeout: float = 10.0
    user_agent: str = "tidings-feed-fetcher"

    def get(self, url: str):
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:  # transport errors become rows, not job failures
            return None, None, f"{type(e).__name__}: {e}"


def fetch(feeds: DataFrame, transport=HttpTransport(), parallelism: int | None = None) -> DataFrame:
    """One payload row per registered feed: fetch time, HTTP status, body and error.

    Feeds are dealt to ``parallelism`` tasks, by default as many as the session
    has shuffle partitions, so that a slow one holds up few others.
    """
    cols = feeds.select("feed_id", "source", "url", "kind", "item_limit")
    cols = cols.repartition(parallelism or int(feeds.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def run(batches):
        for pdf in batches:
            statuses, bodies, errors, times = [], [], [], []
            for url in pdf["url"]:
                times.append(datetime.now(timezone.utc))
                status, body, error = transport.get(url)
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
            out = pdf.copy()
            out["fetched_at"] = pd.to_datetime(pd.Series(times, dtype=object), utc=True)
            out["http_status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["error"] = errors
            yield out

    return cols.mapInPandas(run, FETCH_SCHEMA)
