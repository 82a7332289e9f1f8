"""Pluggable translation and scoring backends.

Labelling an article means translating its model input to English, posting it
to a scoring service and reading the reply (see ``functions.verdict``).  The
services are parameters, so jobs run the same against a live service, a
recorded one or an offline stand-in.

A backend comes in one of two forms:

* **native** – it has ``column(text) -> Column`` and is evaluated by Spark
  itself, row by row inside generated code.  Deterministic offline stand-ins
  take this form, so dry runs cost no Python at all.
* **remote** – it has ``call(text)`` and runs in Python workers through
  ``mapInPandas``, one client per task, with bounded concurrency and retries.
  Jobs score each distinct text once and join the labels back.

Scoring replies are returned raw (status code and body); the verdict is always
computed natively from the body.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- translators


@dataclass(frozen=True)
class WordSwapTranslator:
    """Offline translator: swaps a few whole words, fails on a marker character.

    Words are the space-separated tokens of the text, matched with exact
    case.  A text containing ``fail_marker`` fails to translate.
    """

    words: tuple = (("le", "the"), ("la", "the"), ("les", "the"), ("et", "and"), ("marché", "market"))
    fail_marker: str = "€"

    def column(self, text: Column) -> tuple[Column, Column]:
        mapping = F.create_map(*[F.lit(x) for pair in self.words for x in pair])
        swapped = F.array_join(
            F.transform(F.split(text, " ", -1), lambda w: F.coalesce(F.element_at(mapping, w), w)), " "
        )
        failed = F.coalesce(F.contains(text, F.lit(self.fail_marker)), F.lit(False))
        return F.when(failed, F.lit(None).cast("string")).otherwise(swapped), failed


@dataclass(frozen=True)
class IdentityTranslator:
    """A translator that returns its input: for English sources or when no service is wanted."""

    def column(self, text: Column) -> tuple[Column, Column]:
        return text, F.lit(False)


@dataclass(frozen=True)
class HttpTranslator:
    """Client of a LibreTranslate service: ``POST url`` with the text, its language detected by the service.

    A failed request raises, so that the caller keeps the original text.
    """

    url: str
    target: str = "en"
    timeout: float = 15.0
    headers: tuple = ()

    def translate(self, text: str) -> str:
        data = json.dumps({"q": text, "source": "auto", "target": self.target, "format": "text"}).encode("utf-8")
        headers = {"Content-Type": "application/json", **dict(self.headers)}
        req = urllib.request.Request(self.url, data=data, headers=headers, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read())["translatedText"]


# ------------------------------------------------------------------- scorers


@dataclass(frozen=True)
class HashStandInScorer:
    """Offline scorer with the service's reply shape, decided by the MD5 of the text.

    Replies ``{"text": input, "label": "FAKE"}`` when the lower-case hex MD5 of
    the UTF-8 text starts with one of ``fake_prefixes``, else label ``REAL``.
    ``fail_digit`` (1-based position) and ``fail_char`` make every attempt
    fail for texts whose MD5 has that character there, to rehearse outages.
    """

    fake_prefixes: str = "012"
    fail_digit: int | None = None
    fail_char: str = "f"

    def column(self, text: Column) -> Column:
        h = F.md5(text)
        label = F.when(F.substring(h, 1, 1).isin(*self.fake_prefixes), F.lit("FAKE")).otherwise(F.lit("REAL"))
        body = F.to_json(F.struct(text.alias("text"), label.alias("label")))
        if self.fail_digit is None:
            failed = F.lit(False)
        else:
            failed = F.substring(h, self.fail_digit, 1) == F.lit(self.fail_char)
        return F.struct(
            F.when(failed, F.lit(None).cast("int")).otherwise(F.lit(200)).alias("status_code"),
            F.when(failed, F.lit(None).cast("string")).otherwise(body).alias("reply"),
        )


@dataclass(frozen=True)
class Reply:
    status_code: int | None
    body: str | None
    error: str | None


@dataclass(frozen=True)
class HttpScorer:
    """Client of a JSON scoring service: ``POST url {"text": ...}`` with a timeout.

    Credentials or headers come from the caller; nothing is read from the
    environment here.
    """

    url: str
    timeout: float = 15.0
    headers: tuple = ()

    def call(self, text: str) -> Reply:
        data = json.dumps({"text": text}).encode("utf-8")
        req = urllib.request.Request(self.url, data=data, method="POST")
        req.add_header("Content-Type", "application/json")
        for k, v in self.headers:
            req.add_header(k, v)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return Reply(resp.status, resp.read().decode("utf-8", "replace"), None)
        except urllib.error.HTTPError as e:
            return Reply(e.code, e.read().decode("utf-8", "replace"), None)
        except Exception as e:  # transport failures are recorded, not raised
            return Reply(None, None, f"{type(e).__name__}: {e}")


def _parses(body: str | None) -> bool:
    if body is None:
        return False
    try:
        json.loads(body)
        return True
    except ValueError:
        return False


@dataclass(frozen=True)
class RetryPolicy:
    """Two attempts; a non-200 reply retries at once, a failure or bad JSON after ``wait`` seconds."""

    attempts: int = 2
    wait: float = 2.0

    def run(self, client, text: str) -> Reply:
        last = Reply(None, None, "not attempted")
        for i in range(self.attempts):
            last = client.call(text)
            if last.status_code == 200 and _parses(last.body):
                return last
            exhausted = i + 1 >= self.attempts
            if not exhausted and (last.status_code is None or last.status_code == 200):
                time.sleep(self.wait)
        return last


def call_all(client, texts: list[str], policy: RetryPolicy, concurrency: int) -> list[Reply]:
    """Score ``texts`` with up to ``concurrency`` calls in flight."""
    if concurrency <= 1:
        return [policy.run(client, t) for t in texts]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return list(pool.map(lambda t: policy.run(client, t), texts))


def is_native(backend) -> bool:
    return hasattr(backend, "column")
