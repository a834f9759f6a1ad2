"""Exchange rates from a remote rate service, one request per day, run on executors.

Days are spread over a few partitions; each partition asks the service for its days one at a
time with a pause between requests, so the load on the service is bounded by the partition
count. A transport failure skips its day; an answer without the expected fields fails the job,
since it means the service changed and every later row would be wrong. The resolved rates should
be stored (see ``ingest.currency_rates_load``) so a recomputation never repeats the requests.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import materialize, ship_library
from cadenza.sources.sinks import append_missing

RATE_ROW_SCHEMA = T.StructType([
    T.StructField("requested_date", T.DateType()),
    T.StructField("api_rate_date", T.DateType()),
    T.StructField("from_currency", T.StringType()),
    T.StructField("to_currency", T.StringType()),
    T.StructField("exchange_rate", T.DecimalType(12, 6)),
])


class TransportError(Exception):
    """The service could not be reached or refused the request; the day is skipped."""


class MalformedAnswer(Exception):
    """The service answered without the expected fields; the load fails."""


class HttpRateFetcher:
    """Fetch one day's rate document from a URL template with ``{date}``, ``{base}``, ``{quote}``.

    The document is expected as ``{"date": "YYYY-MM-DD", "base": "USD", "rates": {"ILS": 3.61}}``.
    """

    def __init__(self, url_template: str, timeout: float = 15.0):
        self.url_template = url_template
        self.timeout = timeout

    def __call__(self, day, base: str, quote: str) -> dict:
        url = self.url_template.format(date=day.isoformat(), base=base, quote=quote)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            raise TransportError(str(err)) from err


def _parse(day, quote: str, doc: dict) -> dict:
    try:
        return {
            "requested_date": day,
            "api_rate_date": pd.Timestamp(doc["date"]).date(),
            "from_currency": doc["base"],
            "to_currency": quote,
            "exchange_rate": doc["rates"][quote],
        }
    except (KeyError, TypeError, ValueError) as err:
        raise MalformedAnswer(f"rate answer for {day} lacks {err}") from err


def fetch_rates(days: DataFrame, day_col: str, fetch: Callable, base: str = "USD", quote: str = "ILS",
                partitions: int = 4, pause_seconds: float = 0.1, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Ask ``fetch(day, base, quote)`` for every distinct non-null day of ``days``.

    ``fetch`` must be picklable (it runs on executors). It raises ``TransportError`` for a day the
    service cannot answer, which skips the day. Each task pauses after each call by ``sleep``.
    """
    from decimal import Decimal

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for pdf in batches:
            for day in pdf["day"]:
                try:
                    doc = fetch(day, base, quote)
                except TransportError:
                    doc = None
                if doc is not None:
                    row = _parse(day, quote, doc)
                    row["exchange_rate"] = Decimal(str(row["exchange_rate"])).quantize(Decimal("0.000001"))
                    out.append(row)
                if pause_seconds:
                    sleep(pause_seconds)
        yield pd.DataFrame(out, columns=[f.name for f in RATE_ROW_SCHEMA.fields])

    ship_library(days.sparkSession)
    distinct_days = days.select(F.col(day_col).alias("day")).where(F.col("day").isNotNull()).distinct()
    return distinct_days.repartition(partitions, "day").mapInPandas(run, RATE_ROW_SCHEMA)


def load_missing_rates(days: DataFrame, day_col: str, fetch: Callable, table: str, **options) -> DataFrame:
    """Ask for the rates of those days that ``table`` lacks, add them to it, and return the table.

    A repeated load makes no request for days it has. A day that the service couldn't answer isn't stored, so the
    next load asks for it again. ``options`` go to ``fetch_rates``.
    """
    spark = days.sparkSession
    wanted = days.select(F.col(day_col).cast("date").alias("requested_date"))
    if spark.catalog.tableExists(table):
        wanted = wanted.join(spark.table(table), "requested_date", "left_anti")
    # Stored before it is added, so that no day is asked for twice.
    append_missing(materialize(fetch_rates(wanted, "requested_date", fetch, **options), "fetched-rates"), table, "requested_date")
    return spark.table(table)


RATE_DOCUMENT_SCHEMA = "date STRING, base STRING, rates MAP<STRING, DECIMAL(12,6)>"


def parse_rate_documents(answers: DataFrame, day_col: str, doc_col: str, quote: str = "ILS") -> DataFrame:
    """Typed rate rows from stored service answers (one JSON document per requested day), parsed
    inside the JVM.

    A null document stands for a failed request and its day is skipped. A document that does not
    parse, or lacks the date, the base or the quoted rate, fails the job, as the service's format
    has changed.
    """
    doc = F.from_json(F.col(doc_col), RATE_DOCUMENT_SCHEMA)
    rate = F.try_element_at(doc.getField("rates"), F.lit(quote))
    answered = answers.where(F.col(doc_col).isNotNull()).select(F.col(day_col).alias("requested_date"), doc.alias("_doc"), rate.alias("_rate"))
    well_formed = F.col("_doc").getField("date").isNotNull() & F.col("_doc").getField("base").isNotNull() & F.col("_rate").isNotNull()
    failure = F.raise_error(F.concat(F.lit("malformed rate answer for "), F.col("requested_date").cast("string")))
    # The check is part of an output column, so the optimizer cannot prune it away.
    return answered.select(
        F.col("requested_date").cast("date"),
        F.to_date(F.col("_doc").getField("date")).alias("api_rate_date"),
        F.col("_doc").getField("base").alias("from_currency"),
        F.lit(quote).alias("to_currency"),
        F.when(well_formed, F.col("_rate")).otherwise(failure.cast("decimal(12,6)")).alias("exchange_rate"),
    )
