"""A Spark data source that fetches helpline API slices on the executors.

``spark.read.format("helpline_api")`` issues one GET per slice (state,
district, year, month) from the executors, one input partition per slice,
and returns one row per request attempt in the same shape as the stored
fetch table: fetch_id, StateCD, DistrictCd, Month, Year, url, status,
fetched_at, body.  An attempt without an answer has NULL status and body; an
HTTP error keeps its status and body.  Failed attempts are repeated a bounded
number of times; every attempt is a row, so the audit sees them.

Options:

* ``url_template`` (required): URL with ``{StateCD}``, ``{DistrictCd}``,
  ``{Year}`` and ``{Month}`` placeholders.
* ``slices``: ``StateCD:DistrictCd:Year:Month`` items separated by commas.
* ``timeout`` (seconds, default 30), ``retries`` (default 2),
  ``user_agent``.

Fetched bodies should be stored (see :func:`fetch_to_table`) before they
are used, so that later actions do not repeat the requests.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = ("fetch_id bigint, StateCD string, DistrictCd string, "
                "Month string, Year string, url string, status int, "
                "fetched_at timestamp, body string")


class SlicePartition(InputPartition):
    def __init__(self, state: str, district: str, year: str, month: str):
        super().__init__((state, district, year, month))
        self.state, self.district = state, district
        self.year, self.month = year, month


def parse_slices(text: str) -> list[tuple[str, str, str, str]]:
    out = []
    for item in filter(None, (t.strip() for t in text.split(","))):
        parts = item.split(":")
        if len(parts) != 4:
            raise ValueError(f"slice must be StateCD:DistrictCd:Year:Month: "
                             f"{item!r}")
        out.append(tuple(parts))
    return out


def _attempt(url: str, timeout: float, agent: str):
    request = urllib.request.Request(url, headers={"User-Agent": agent})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            status = getattr(resp, "status", None)
            return (200 if status is None else int(status)), body
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")
    except urllib.error.URLError as err:
        return (404 if isinstance(err.reason, FileNotFoundError) else None,
                None)
    except (OSError, http.client.HTTPException):
        # No answer, or one that broke off.
        return None, None


def _usable(status: int | None, body: str | None) -> bool:
    """Whether a reply is the API's envelope, so that it need not be asked
    for again."""
    try:
        return status == 200 and "Response" in dict(json.loads(body))
    except (TypeError, ValueError):
        return False


class HelplineApiReader(DataSourceReader):
    def __init__(self, options: dict):
        if "url_template" not in options:
            raise ValueError("option url_template is required")
        self.template = options["url_template"]
        self.slices = parse_slices(options.get("slices", ""))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "2"))
        self.agent = options.get("user_agent", "furrow-helpline-client")

    def partitions(self) -> Sequence[InputPartition]:
        return [SlicePartition(*s) for s in self.slices]

    def read(self, partition: SlicePartition) -> Iterator[tuple]:
        url = self.template.format(StateCD=partition.state,
                                   DistrictCd=partition.district,
                                   Year=partition.year, Month=partition.month)
        for attempt in range(self.retries + 1):
            fetched_at = dt.datetime.now(dt.timezone.utc)
            status, body = _attempt(url, self.timeout, self.agent)
            fetch_id = int.from_bytes(os.urandom(8), "big") >> 1
            yield (fetch_id, partition.state, partition.district,
                   partition.month, partition.year, url, status, fetched_at,
                   body)
            if attempt == self.retries or _usable(status, body):
                return
            time.sleep(min(2 ** attempt, 30) * 0.1)


class HelplineApiSource(DataSource):
    """``spark.read.format("helpline_api")``; see the module docstring."""

    @classmethod
    def name(cls) -> str:
        return "helpline_api"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return HelplineApiReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(HelplineApiSource)


def fetch_to_table(spark: SparkSession, slices: Sequence[tuple],
                   url_template: str, path: str, timeout: float = 30,
                   retries: int = 2) -> DataFrame:
    """Fetch the slices once and append every attempt to the fetch table at
    ``path``; returns the attempts of this run, read back from storage."""
    register(spark)
    text = ",".join(":".join(str(p) for p in s) for s in slices)
    fetched = (spark.read.format("helpline_api")
               .option("url_template", url_template).option("slices", text)
               .option("timeout", str(timeout))
               .option("retries", str(retries)).load())
    run = f"{path.rstrip('/')}/run={int(time.time() * 1000)}"
    fetched.write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)
