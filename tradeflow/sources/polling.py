"""Feed endpoints as a stream: each poll that falls due is a row, once."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tradeflow.sources.http import get

POLLS = "feed string, url string, fetched_at timestamp, status int, body string, error string"
MISSED = "not polled: the stream was stopped or busy"


@dataclass
class DuePolls(InputPartition):
    """The polls of one feed from number ``first`` up to, not including, ``end``."""

    feed: str
    url: str
    first: int
    end: int


class PollReader(DataSourceStreamReader):
    """Polls are numbered by the clock, so the offset in a query's checkpoint says
    which ones are done, whatever happens in between."""

    def __init__(self, options: Mapping[str, str]):
        self._feeds = json.loads(options["feeds"])
        self._every, self._timeout = int(options.get("everySeconds", "60")), float(options.get("timeoutSeconds", "10"))

    def initialOffset(self) -> dict:
        return {"poll": int(time.time()) // self._every}

    def latestOffset(self) -> dict:
        return {"poll": int(time.time()) // self._every + 1}

    def partitions(self, start: dict, end: dict) -> list[DuePolls]:
        return [DuePolls(feed, url, start["poll"], end["poll"]) for feed, url in self._feeds.items()] if start != end else []

    def read(self, due: DuePolls) -> Iterator[tuple]:
        # An endpoint tells only its latest trades, so one request serves all that are due.
        for poll in range(due.first, due.end):
            reply = get(due.url, self._timeout) if poll == due.end - 1 else (None, None, MISSED)
            yield due.feed, due.url, datetime.fromtimestamp(poll * self._every, timezone.utc), *reply


class PollSource(DataSource):
    """The format ``feed_polls``. Options: ``feeds``, a JSON object of names and
    addresses, ``everySeconds`` (60) and ``timeoutSeconds`` (10)."""

    @classmethod
    def name(cls) -> str:
        return "feed_polls"

    def schema(self) -> str:
        return POLLS

    def streamReader(self, schema) -> PollReader:
        return PollReader(self.options)


def poll_stream(spark: SparkSession, feeds: Mapping[str, str], every_seconds: int = 60, timeout: float = 10.0) -> DataFrame:
    """Poll each of ``feeds`` (name: address) at every full ``every_seconds``.

    A row has the time its poll was due. Polls that passed while the query was
    stopped, or took longer than the interval, are rows with an error, so none is
    skipped silently; with a checkpoint, none is repeated either.
    """
    spark.dataSource.register(PollSource)
    options = {"feeds": json.dumps(dict(feeds)), "everySeconds": str(every_seconds), "timeoutSeconds": str(timeout)}
    return spark.readStream.format("feed_polls").options(**options).load()
