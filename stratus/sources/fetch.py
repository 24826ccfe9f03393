"""Distributed fetch job: request table in, landed responses out.

The city list expands into a request table (archive month windows of both
kinds plus one current-conditions poll per location). ``mapInPandas`` sends
each partition's requests through a transport and lands every raw body with
its status, error text and fetch time, so parsing never needs the network and
each response is fetched once however many actions read it later. The
partition count bounds request concurrency. The API key travels inside the
transport object, never in a DataFrame column, and is scrubbed from errors.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.archive import HISTORY_END, HISTORY_START, archive_request_plan

ENVELOPE_SCHEMA = (
    "city string, latitude double, longitude double, kind string, start_date date, end_date date, "
    "fetched_at timestamp_ntz, status int, body string, error string"
)

# Public endpoints of the two weather APIs and their query parameters.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
CURRENT_URL = "https://api.openweathermap.org/data/2.5/weather"
DAILY_VARIABLES = "temperature_2m_min,temperature_2m_max,precipitation_sum"
HOURLY_VARIABLES = "relative_humidity_2m,pressure_msl,windspeed_10m"
TIMEOUT_S = 10
#: Answers leave a fetch task once their bodies reach this many characters.
LANDED_CHARS = 4 << 20


@dataclass(frozen=True)
class Request:
    city: str
    latitude: float
    longitude: float
    kind: str
    start_date: dt.date | None
    end_date: dt.date | None


# A transport turns a request into (status, body, error).
Transport = Callable[[Request], tuple[int, str | None, str | None]]


def _utc_now() -> pd.Timestamp:
    return pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def scrub(text: str | None) -> str | None:
    """Remove the value of every 'appid=' query parameter from a message."""
    if text is None:
        return None
    return re.sub(r"(appid=)[^&\s#\"']*", r"\1***", text)


def request_url(req: Request, api_key: str | None = None) -> str:
    if req.kind == "current":
        query = {"lat": req.latitude, "lon": req.longitude, "appid": api_key or "", "units": "metric", "lang": "fr"}
        return CURRENT_URL + "?" + urllib.parse.urlencode(query)
    query = {
        "latitude": req.latitude,
        "longitude": req.longitude,
        "start_date": req.start_date.isoformat(),
        "end_date": req.end_date.isoformat(),
        req.kind: DAILY_VARIABLES if req.kind == "daily" else HOURLY_VARIABLES,
        "timezone": "UTC",
    }
    return ARCHIVE_URL + "?" + urllib.parse.urlencode(query)


class HttpTransport:
    """Plain HTTP transport (standard library only); the key stays inside the object."""

    def __init__(self, api_key: str | None = None, timeout_s: float = TIMEOUT_S):
        self._api_key = api_key
        self._timeout = timeout_s

    def __call__(self, req: Request) -> tuple[int, str | None, str | None]:
        url = request_url(req, self._api_key)
        try:
            with urllib.request.urlopen(url, timeout=self._timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else None
            return exc.code, body, scrub(f"{exc.code} Error: {exc.reason} for url: {url}")
        except Exception as exc:  # network failures become a landed row, not a job failure
            return 0, None, scrub(f"{type(exc).__name__}: {exc} for url: {url}")


def fetch_requests(
    cities: DataFrame, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END, poll_date: dt.date | None = None
) -> DataFrame:
    """Archive month windows of both kinds plus one current poll per distinct location, dated ``poll_date`` if given."""
    archive = archive_request_plan(cities, start, end).drop("days")
    current = (
        cities.select("city", "latitude", "longitude")
        .distinct()
        .select(
            "city",
            "latitude",
            "longitude",
            F.lit("current").alias("kind"),
            F.lit(poll_date).cast("date").alias("start_date"),
            F.lit(poll_date).cast("date").alias("end_date"),
        )
    )
    return archive.unionByName(current)


def answer_batches(batches: Iterator[pd.DataFrame], transport: Transport, columns: list[str]) -> Iterator[pd.DataFrame]:
    """Send requests one by one; answers are passed on in small batches, so a task never holds many bodies."""
    extra = [c for c in ("attempt", "sent_at") if c in columns]
    for pdf in batches:
        out, chars = [], 0
        for rec in pdf.itertuples(index=False):
            req = Request(
                rec.city,
                float(rec.latitude),
                float(rec.longitude),
                rec.kind,
                None if pd.isna(rec.start_date) else rec.start_date,
                None if pd.isna(rec.end_date) else rec.end_date,
            )
            if "sent_at" in extra:
                time.sleep(max(0.0, (rec.sent_at - _utc_now()).total_seconds()))
            status, body, error = transport(req)
            out.append(
                {
                    "city": req.city,
                    "latitude": req.latitude,
                    "longitude": req.longitude,
                    "kind": req.kind,
                    "start_date": req.start_date,
                    "end_date": req.end_date,
                    "fetched_at": _utc_now(),
                    "status": int(status),
                    "body": body,
                    "error": scrub(error),
                    **{c: getattr(rec, c) for c in extra},
                }
            )
            chars += len(body or "")
            if chars >= LANDED_CHARS:
                yield pd.DataFrame(out, columns=columns)
                out, chars = [], 0
        if out:
            yield pd.DataFrame(out, columns=columns)


def fetch_payloads(requests: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """Send every request through ``transport`` in parallel tasks and land the raw responses.

    A request with a ``sent_at`` (UTC) is held back until then. ``attempt``,
    ``sent_at`` and the other request columns are returned with the answer.
    """
    extra = [c for c in ("attempt", "sent_at") if c in requests.columns]
    schema = ", ".join([ENVELOPE_SCHEMA, *[f"{c} {requests.schema[c].dataType.simpleString()}" for c in extra]])
    columns = [c.split()[0] for c in schema.split(", ")]
    if parallelism:
        requests = requests.repartition(parallelism)
    return requests.mapInPandas(lambda batches: answer_batches(batches, transport, columns), schema)
