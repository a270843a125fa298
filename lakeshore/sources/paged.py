"""Paged feeds read in parallel through the Python data source API.

A feed answers ``fetch(shard, offset, limit)`` with a page payload.  Pages
are requested from an offset that advances by the rows actually received,
until a page comes back empty (or without its data key).  Reading is split
into input partitions: one per shard, or, when the row count of a shard is
known, one per offset range, so many executors page through one feed at
once.  Rows come out raw (one JSON text per record) and are typed
downstream with ``from_json``.

Subclass ``PagedFeed`` and implement ``fetch`` for a remote service; the
bundled ``RecordedPagedFeed`` replays pages recorded on shared storage.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakeshore.executors import ship_by_value
from lakeshore.sources.storage import arrow_filesystem

RAW_SCHEMA = "shard string, offset bigint, position int, raw string"

ship_by_value(__name__)


@dataclass
class PageRange(InputPartition):
    shard: str
    start: int
    stop: int | None  # exclusive; None reads until an empty page


class FeedError(RuntimeError):
    pass


class PagedFeed(DataSource):
    """Options: ``shards`` (comma list, default one shard ''), ``page_size`` (default 10000),
    ``data_key`` (default 'result'), ``totals`` (comma list of row counts per shard, optional),
    ``pages_per_partition`` (default 10), ``on_missing_key`` and ``on_error`` ('error', the
    default, fails the read; 'stop' ends the shard at that page, as tracker feeds do)."""

    @classmethod
    def name(cls) -> str:
        return "lakeshore_paged_feed"

    def schema(self) -> str:
        return RAW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _PagedReader(self, dict(self.options))

    def fetch(self, shard: str, offset: int, limit: int) -> dict:
        raise NotImplementedError("subclasses fetch one page")


class _PagedReader(DataSourceReader):
    def __init__(self, feed: PagedFeed, options: dict):
        self.feed = feed
        self.shards = [s for s in options.get("shards", "").split(",")] or [""]
        self.page_size = int(options.get("page_size", "10000"))
        self.data_key = options.get("data_key", "result")
        totals = options.get("totals")
        self.totals = [int(t) for t in totals.split(",")] if totals else None
        self.pages_per_partition = int(options.get("pages_per_partition", "10"))
        self.on_missing = options.get("on_missing_key", "stop")
        self.on_error = options.get("on_error", "error")

    def partitions(self) -> list[PageRange]:
        if self.totals is None:
            return [PageRange(s, 0, None) for s in self.shards]
        span = self.page_size * self.pages_per_partition
        parts = []
        for shard, total in zip(self.shards, self.totals):
            parts.extend(PageRange(shard, start, min(start + span, total)) for start in range(0, max(total, 1), span))
        return parts

    def read(self, partition: PageRange) -> Iterator[tuple]:
        offset = partition.start
        while partition.stop is None or offset < partition.stop:
            limit = self.page_size if partition.stop is None else min(self.page_size, partition.stop - offset)
            payload = self.feed.fetch(partition.shard, offset, limit)
            if not isinstance(payload, dict):
                raise FeedError(f"page at {offset} of shard {partition.shard!r} is not an object")
            if "error" in payload:
                if self.on_error == "stop":
                    return
                raise FeedError(f"feed error at {offset}: {payload['error']}")
            if self.data_key not in payload:
                if self.on_missing == "stop":
                    return
                raise FeedError(f"page at {offset} lacks {self.data_key!r}")
            rows = payload[self.data_key]
            if not isinstance(rows, list):
                raise FeedError(f"{self.data_key!r} at {offset} is not a list")
            if not rows:
                if partition.stop:
                    raise FeedError(f"shard {partition.shard!r} ends at {offset}, before its total of rows")
                return
            for i, row in enumerate(rows):
                yield partition.shard, offset, i, json.dumps(row, ensure_ascii=False)
            offset += len(rows)


class RecordedPagedFeed(PagedFeed):
    """Replays pages recorded as JSON Lines under ``path``/shard=<shard>/offset=<offset>/.

    Each offset folder holds the records of the page that started there.
    Pages may be asked for from any offset and in any size: a recorded page is
    served in as many parts as needed, and an offset past it is an empty page.
    Option ``path`` is required.
    """

    @classmethod
    def name(cls) -> str:
        return "lakeshore_recorded_feed"

    def fetch(self, shard: str, offset: int, limit: int) -> dict:
        import pyarrow.fs as pafs

        fs, base = arrow_filesystem(self.options["path"])
        found = fs.get_file_info(pafs.FileSelector(f"{base.rstrip('/')}/shard={shard}", allow_not_found=True))
        starts = [int(e.base_name.split("=")[1]) for e in found if e.base_name.startswith("offset=")]
        start = max((s for s in starts if s <= offset), default=None)
        if start is None:
            return {self.options.get("data_key", "result"): []}
        folder = f"{base.rstrip('/')}/shard={shard}/offset={start}"
        rows = []
        selector = pafs.FileSelector(folder, recursive=False)
        for entry in sorted(fs.get_file_info(selector), key=lambda e: e.path):
            name = entry.path.rsplit("/", 1)[-1]
            if entry.type != pafs.FileType.File or name.startswith(("_", ".")):
                continue
            with fs.open_input_stream(entry.path) as handle:
                for line in handle.read().decode("utf-8").splitlines():
                    if line.strip():
                        rows.append(json.loads(line))
        return {self.options.get("data_key", "result"): rows[offset - start:offset - start + limit]}


def read_feed(spark: SparkSession, feed: type[PagedFeed], **options: str) -> DataFrame:
    """Register ``feed`` and read it with ``options``."""
    spark.dataSource.register(feed)
    reader = spark.read.format(feed.name())
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
