"""Reading live HTTP services inside Spark tasks.

Requests run in ``mapInPandas`` over a DataFrame of keys, so concurrency is the
number of partitions.  The transport is injected: a callable
``transport(method, url, body=None) -> (status, text or bytes)`` that raises
``ConnectionError`` on a connection failure and keeps the cookies of a login.  Every attempt comes back as a row
(key, attempt, requested_at, status, error, body), so failed keys are data, not
log lines, and replies can be landed before anything parses them (a task that
Spark repeats would otherwise fetch a live feed twice).
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from transitlake.schemas import table_schema

Transport = Callable[..., tuple]
ATTEMPTS = table_schema(
    "key string, attempt int, requested_at timestamp, status int, error string, body string")
BINARY_ATTEMPTS = StructType([*ATTEMPTS.fields[:-1], StructField("body", BinaryType())])


def http_session(timeout: float = 30.0) -> Transport:
    """A plain HTTP transport that sends back the cookies it was given.

    Bodies are bytes as received; non-2xx replies are returned, not raised.
    """
    opener = urllib.request.build_opener(urllib.request.HTTPCookieProcessor())

    def transport(method: str, url: str, body: bytes | None = None) -> tuple[int, bytes]:
        try:
            with opener.open(urllib.request.Request(url, data=body, method=method), timeout=timeout) as reply:
                return reply.status, reply.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read()
        except (urllib.error.URLError, OSError) as err:
            raise ConnectionError(str(err)) from err

    return transport


def body_text(body: str | bytes) -> str:
    """A reply's body as text; bytes that are no UTF-8 are replaced."""
    return body if isinstance(body, str) else body.decode("utf-8", "replace")


class LoginFailed(RuntimeError):
    """The service refused the token."""


def login(transport: Transport, url: str | None) -> None:
    """Authenticate; only status 200 with the body ``true`` counts as success."""
    if url is None:
        return
    status, body = transport("POST", url)
    if status != 200 or body_text(body).strip().lower() != "true":
        raise LoginFailed(f"login refused with status {status}")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def fetch_with_retry(transport: Transport, url: str, key: str, attempts: int = 3,
                     wait_seconds: float = 5.0, login_url: str | None = None) -> list[dict]:
    """Request one key up to ``attempts`` times; every attempt is returned as a row.

    A non-200 reply is retried after logging in again; a connection error
    waits ``wait_seconds`` first.  A repeated login that fails or is refused uses up the
    attempt like any other error.  A key that never succeeds simply has no status-200 row.
    """
    rows = []
    for attempt in range(1, attempts + 1):
        requested = _now()
        try:
            if attempt > 1:
                login(transport, login_url)
            status, body = transport("GET", url)
            rows.append(dict(key=key, attempt=attempt, requested_at=requested, status=status,
                             error=None, body=body))
            if status == 200:
                break
        except (ConnectionError, LoginFailed) as err:
            rows.append(dict(key=key, attempt=attempt, requested_at=requested, status=None,
                             error=str(err), body=None))
            if attempt < attempts and isinstance(err, ConnectionError):
                time.sleep(wait_seconds)
    return rows


def keyed_fetch(keys: DataFrame, key_col: str, url_template: str,
                transport_factory: Callable[[], Transport], attempts: int = 3,
                wait_seconds: float = 5.0, login_url: str | None = None,
                partitions: int | None = None, binary: bool = False) -> DataFrame:
    """One request per key (with retries), spread over ``partitions`` tasks.

    Login is per task, as part of the task's setup; a refused login fails the
    task, so the job does not go on with stale data.  Bodies are text, or bytes as received
    if ``binary``.
    """
    src = keys.select(keys[key_col].cast("string").alias("key"))
    if partitions:
        src = src.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        login(transport, login_url)
        for batch in batches:
            out = []
            for key in batch["key"]:
                out.extend(fetch_with_retry(transport, url_template.format(key=key), key,
                                            attempts, wait_seconds, login_url))
            for row in out:
                if row["body"] is not None:
                    body = row["body"]
                    row["body"] = (body.encode() if isinstance(body, str) else body) if binary else body_text(body)
            yield pd.DataFrame(out, columns=ATTEMPTS.fieldNames())

    return src.mapInPandas(run, BINARY_ATTEMPTS if binary else ATTEMPTS)


def term_sweep(spark: SparkSession, terms: list[str], url_template: str,
               transport_factory: Callable[[], Transport], login_url: str | None = None
               ) -> DataFrame:
    """Search a catalogue once per term (digits for lines, letters for stops), no retry."""
    keys = spark.createDataFrame([(t,) for t in terms], "term string")
    return keyed_fetch(keys, "term", url_template, transport_factory, attempts=1,
                       login_url=login_url, partitions=min(len(terms), 8) or 1)


def fetch_records(spark: SparkSession, urls: list[str],
                  transport_factory: Callable[[], Transport]) -> DataFrame:
    """Fetch JSON-array endpoints without login; any HTTP error fails the job."""
    keys = spark.createDataFrame([(u,) for u in urls], "key string")

    def run(batches):
        transport = transport_factory()
        for batch in batches:
            out = []
            for url in batch["key"]:
                status, body = transport("GET", url)
                if status >= 400:
                    raise RuntimeError(f"{url} answered {status}")
                out.append(dict(key=url, attempt=1, requested_at=_now(), status=status,
                                error=None, body=body_text(body)))
            yield pd.DataFrame(out, columns=ATTEMPTS.fieldNames())

    return keys.mapInPandas(run, ATTEMPTS)


def manifest_fetch(manifest: DataFrame, url_col: str,
                   transport_factory: Callable[[], Transport]) -> DataFrame:
    """Download each listed file as bytes; the row of a missing one tells its status or error."""
    return keyed_fetch(manifest, url_col, "{key}", transport_factory, attempts=1, binary=True)
