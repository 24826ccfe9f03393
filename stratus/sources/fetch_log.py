"""Fetch a request table within the providers' budgets, with retries, and resume after a stop.

Every answered attempt is a row of one log table that holds the raw answer too,
so what counts as sent is exactly what has landed. A run works in rounds: each
round sends the next attempt of every request that still needs one and appends
its answers to the log. A run that starts later reads the log and goes on from
there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import scrub_api_key
from stratus.operators.numbering import number_rows
from stratus.session import write_once
from stratus.sources.tables import read_or_empty

KEYS = ["city", "latitude", "longitude", "kind", "start_date", "end_date"]
LOG_SCHEMA = (
    "city string, latitude double, longitude double, kind string, start_date date, end_date date, attempt int, run int, "
    "sent_at timestamp_ntz, status int, answer_id bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string, error string"
)
#: The provider that answers a request.
PROVIDER = "if(kind = 'current', 'current', 'archive')"

#: Turns attempts (request columns, ``attempt`` and ``sent_at``) into answers, over the network or from recordings.
Answer = Callable[[DataFrame], DataFrame]


def wants_retry(status: F.Column) -> F.Column:
    """Too many requests, a fault of the server, or no answer at all."""
    return (status == 429) | (status >= 500) | (status == 0) | status.isNull()


def next_attempts(requests: DataFrame, log: DataFrame, max_attempts: int) -> DataFrame:
    """The next ``attempt`` of every request that has no final answer in the log."""
    # Grouping, unlike a join, also matches requests without dates.
    planned = requests.select(*KEYS, F.lit(0).alias("attempt"), F.lit(None).cast("int").alias("status"), F.lit(True).alias("planned"))
    tries = planned.unionByName(log.select(*KEYS, "attempt", "status", F.lit(False).alias("planned")))
    last = tries.groupBy(*KEYS).agg(F.max(F.struct("attempt", "status")).alias("last"), F.max("planned").alias("planned"))
    tried = F.col("last.attempt")
    due = last.where(F.col("planned") & ((tried == 0) | (wants_retry(F.col("last.status")) & (tried < max_attempts))))
    return due.select(*KEYS, (tried + 1).alias("attempt"))


def scheduled(attempts: DataFrame, start: dt.datetime, per_minute: int) -> DataFrame:
    """Add ``sent_at``: at most ``per_minute`` attempts of each provider in any clock minute from ``start`` on."""
    order = [F.expr(PROVIDER), *KEYS]
    numbered = number_rows(attempts, order, "place")
    first = numbered.groupBy(F.expr(PROVIDER).alias("provider")).agg(F.min("place").alias("first"))
    place = F.col("place") - F.col("first")
    wait = F.floor(place / per_minute) * 60_000_000 + F.floor(place % per_minute * 60_000_000 / per_minute)
    micros = F.lit(int((start - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000) + wait
    sent = F.timestamp_micros(micros.cast("long")).cast("timestamp_ntz")
    return numbered.withColumn("provider", F.expr(PROVIDER)).join(F.broadcast(first), "provider").select(*KEYS, "attempt", sent.alias("sent_at"))


def fetch_with_log(
    spark: SparkSession,
    requests: DataFrame,
    answer: Answer,
    log_path: str,
    start: dt.datetime,
    per_minute: int = 600,
    max_attempts: int = 5,
    run_limit: int | None = None,
) -> DataFrame:
    """Send what the log lacks, until every request is settled, and return the log.

    ``start`` is the earliest minute to send in. A round begins when the pause
    after any attempt before it is over: 2 ** n seconds after attempt n. Each
    provider gets at most ``per_minute`` attempts a clock minute. ``run_limit``
    ends the run after so many attempts; the next run takes up the rest.
    """
    log = read_or_empty(spark, log_path, LOG_SCHEMA)
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    pause, sent = dt.timedelta(seconds=2**max_attempts), 0
    while run_limit is None or sent < run_limit:
        log = read_or_empty(spark, log_path, LOG_SCHEMA)
        before = log.agg(F.max("sent_at")).first()[0]
        begin = max(start, before + pause) if before else start
        begin = begin.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
        due = next_attempts(requests, log, max_attempts)
        if run_limit is not None:
            due = number_rows(due, KEYS, "place").where(F.col("place") <= run_limit - sent).drop("place")
        due = write_once(scheduled(due, begin, per_minute), "scheduled-requests")
        n = due.count()
        if not n:
            break
        answers = answer(due)
        known = set(answers.columns)
        row = {"run": F.lit(run), "error": scrub_api_key("error")}
        fields = [c.split() for c in LOG_SCHEMA.split(", ")]
        columns = [row.get(c, F.col(c) if c in known else F.lit(None)).cast(t).alias(c) for c, t in fields]
        answers.select(*columns).write.mode("append").parquet(log_path)
        sent += n
    return read_or_empty(spark, log_path, LOG_SCHEMA)


def settled_answers(log: DataFrame) -> DataFrame:
    """The last answer to each request, which is what the store is loaded from."""
    last = log.groupBy(*KEYS).agg(F.max("attempt").alias("attempt")).alias("last")
    same = [F.col(f"log.{k}").eqNullSafe(F.col(f"last.{k}")) for k in [*KEYS, "attempt"]]
    return log.alias("log").join(last, same, "left_semi")
