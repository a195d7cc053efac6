"""The paginated job feed: landed page envelopes, their records, and a parallel HTTP reader.

A page envelope is ``meta`` (paging fields) plus ``data``, an array of job records each kept as the
JSON text of one object. Landed pages are stored one row per fetch, partitioned by fetch cycle.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..schemas import FEED_PAGES, FEED_PAGES_DDL
from .compaction import merge_log, read_current_files
from .tables import read_table

# Arrival order of feed records: fetch time, then fetch id, then position inside the page.
ARRIVAL_ORDER = ["fetched_at", "fetch_id", "pos"]

MOST_PARTITIONS = 1000  # of a feed, unless the caller sets the pages in each

ANNOUNCED = StructType([StructField("fetch_id", LongType()), StructField("batch_id", LongType())])


def arrival_seq():
    """A struct that sorts feed records in arrival order."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def unnest_feed_pages(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every 200 response, kept even when repeated.

    Columns: fetch_id, batch_id, fetched_at, page (``meta.page``, else the requested page),
    pos (0-based), record (the element text unchanged).
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("data").isNotNull())
    return ok.select(
        "fetch_id",
        "batch_id",
        "fetched_at",
        F.coalesce(F.col("meta.page"), F.col("request_page")).alias("page"),
        F.posexplode("data").alias("pos", "record"),
    )


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages under their fixed schema, whether their files were merged or not; an absent landing folder reads as empty."""
    return read_current_files(spark, path)


def announced_path(landing: str) -> str:
    """Where a landing keeps the ids of its complete fetch cycles; readers of the pages never see that folder."""
    return f"{landing}/_cycles"


def land_pages(pages: DataFrame, path: str, mode: str = "append") -> None:
    """Store fetched pages, partitioned by fetch cycle; a large cycle gets several files, written in parallel."""
    pages.hint("rebalance", "batch_id").write.mode(mode).partitionBy("batch_id").parquet(path)


def read_cycles(spark: SparkSession, landing: str, batch_ids: list[int]) -> DataFrame:
    """Landed pages of some fetch cycles; only their own folders are listed, unless the landing's files were merged."""
    if batch_ids and merge_log(spark, landing).isEmpty():
        return spark.read.schema(FEED_PAGES).option("basePath", landing).parquet(*[f"{landing}/batch_id={b}" for b in batch_ids])
    return read_landed_pages(spark, landing).where(F.col("batch_id").isin(batch_ids))


def _announce(landed: DataFrame, known: DataFrame, landing: str, tasks: int = 1) -> None:
    new = landed.select("fetch_id", "batch_id").join(known, ["fetch_id", "batch_id"], "left_anti")
    new.repartition(tasks, "batch_id").write.mode("append").partitionBy("batch_id").parquet(announced_path(landing))


def announce_cycle(spark: SparkSession, landing: str, batch_id: int) -> None:
    """Tell streams that a fetch cycle has landed: one small file names its pages, however many files hold them.

    Only pages not announced before are named, so a repeated call adds nothing and late pages are told apart.
    """
    known = read_table(spark, f"{announced_path(landing)}/batch_id={batch_id}", ANNOUNCED)
    _announce(read_cycles(spark, landing, [batch_id]), known.withColumn("batch_id", F.lit(batch_id).cast("bigint")), landing)


def announce_landed(spark: SparkSession, landing: str) -> None:
    """Announce every fetch cycle that has landed, with one file each, in one job.

    Streams may find these cycles in any order. Where the order matters, announce them one by one.
    """
    landed = read_landed_pages(spark, landing).where(F.col("batch_id").isNotNull())
    _announce(landed, read_table(spark, announced_path(landing), ANNOUNCED), landing, spark.sparkContext.defaultParallelism)


def stream_cycles(spark: SparkSession, landing: str, checkpoint: str, apply: Callable[[DataFrame, int], None],
                  trigger: dict | None = None, cycles: int = 1) -> StreamingQuery:
    """Call ``apply(pages, epoch)`` for every fetch cycle as it is announced, with all its pages; default: look every 5 minutes.

    With ``cycles`` a micro-batch takes up to so many announced cycles, which lets a stream that lags behind catch up.
    """
    def run(announced: DataFrame, epoch: int) -> None:
        found = [r["batch_id"] for r in announced.select("batch_id").distinct().collect()]  # at most ``cycles``
        pages = read_cycles(announced.sparkSession, landing, found)
        apply(pages.join(F.broadcast(announced), ["fetch_id", "batch_id"], "left_semi").select(*FEED_PAGES.fieldNames()), epoch)

    announced = spark.readStream.schema(ANNOUNCED).option("maxFilesPerTrigger", cycles).parquet(announced_path(landing))
    writer = announced.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start()


# --- Parallel HTTP reader -------------------------------------------------------------------------
#
# Registered as a Python data source, ``paged_feed``. The driver asks for page 1 to learn
# ``meta.total_pages``; each input partition then fetches a range of pages on an executor. Throttled
# answers (429) are retried a bounded number of times after the server's hint. Either every page is
# read or the load fails.

try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:  # pragma: no cover - only on Spark builds without Python data sources
    DataSource = object
    DataSourceReader = object
    InputPartition = object


def _get(target: str, token: str, timeout: float) -> tuple[int, str]:
    """(HTTP status, body) of one request; other addresses than http(s) are files in any shared store."""
    import urllib.error
    import urllib.request

    if not target.startswith("http"):
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(target)
        try:
            with store.open_input_file(path) as file:
                return 200, file.read().decode("utf-8")
        except FileNotFoundError as err:
            return 404, str(err)
    request = urllib.request.Request(target, headers={"Authorization": f"Bearer {token}"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except urllib.error.URLError as err:
        return 0, str(err.reason)


def _pause(body: str, default: float) -> float:
    """Seconds a throttled answer asks to wait (``retry_after``), else ``default``."""
    try:
        return float(json.loads(body)["retry_after"])
    except (ValueError, KeyError, TypeError):
        return default


def fetch_page(url: str, token: str, page: int, limit: int, timeout: float, retries: int, wait: float, get=_get) -> str:
    """Body of one page. Throttling, server errors and lost connections are retried; a page that still
    has no 200 answer fails the load, since a feed with a missing page must not look complete."""
    # A URL with a {page} placeholder (a mirrored or file-backed feed) names each page itself.
    target = url.format(page=page, limit=limit) if "{page}" in url else f"{url}?page={page}&limit={limit}"
    for attempt in range(retries + 1):
        status, body = get(target, token, timeout)
        if status == 200:
            return body
        if attempt == retries or not (status in (0, 429) or status >= 500):
            break
        time.sleep(_pause(body, wait))
    raise RuntimeError(f"page {page} of the feed has no answer: status {status}, {body[:200]}")


def record_texts(body: str) -> list[str] | None:
    """The elements of the envelope's ``data``, each exactly as it was received; None if it is null or absent."""
    decoder, blanks = json.JSONDecoder(), " \t\r\n"

    def skip(i: int, more: str = "") -> int:
        while body[i] in blanks + more:
            i += 1
        return i

    i, found = skip(0, "{"), None
    while body[i] != "}":
        name, i = decoder.raw_decode(body, i)
        i = skip(i, ":")
        if name == "data" and body[i] == "[":
            found, i = [], skip(i + 1)
            while body[i] != "]":
                _, end = decoder.raw_decode(body, i)
                found.append(body[i:end])
                i = skip(end, ",")
            i += 1
        else:
            _, i = decoder.raw_decode(body, i)
        i = skip(i, ",")
    return found


def _envelope_row(fetch_id, batch_id, page, limit, body, fetched_at):
    m = json.loads(body).get("meta") or {}
    meta = tuple(m.get(k) for k in ("page", "limit", "total_items", "total_pages", "has_next", "has_previous"))
    return (fetch_id, batch_id, "workflow", fetched_at, page, limit, 200, meta, record_texts(body), None)


class _PageRange(InputPartition):
    def __init__(self, first: int, last: int, fetched_at):
        self.first, self.last, self.fetched_at = first, last, fetched_at


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.token = options.get("token", "")
        self.limit = int(options.get("limit", 100))
        self.max_pages = int(options["max_pages"]) if options.get("max_pages") else None
        self.batch_id = int(options.get("batch_id", 0))
        self.pages_per_partition = int(options["pages_per_partition"]) if options.get("pages_per_partition") else None
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))
        self.wait = float(options.get("retry_wait", 5))

    def _page(self, page: int) -> str:
        return fetch_page(self.url, self.token, page, self.limit, self.timeout, self.retries, self.wait)

    def partitions(self):
        import datetime

        # One arrival time for the whole fetch, so its records are ordered by page however tasks are timed.
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        total = (json.loads(self._page(1)).get("meta") or {}).get("total_pages") or 1
        if self.max_pages:
            total = min(total, self.max_pages)
        # A task for every few pages would cost more than the pages of a large feed, so its tasks take longer ranges.
        step = self.pages_per_partition or max(4, -(-total // MOST_PARTITIONS))
        return [_PageRange(p, min(p + step - 1, total), now) for p in range(1, total + 1, step)]

    def read(self, partition: _PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            yield _envelope_row(self.batch_id * 1_000_000 + page, self.batch_id, page, self.limit, self._page(page), partition.fetched_at)


class PagedFeedDataSource(DataSource):
    """``spark.read.format("paged_feed").option("url", ...).option("token", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return FEED_PAGES_DDL

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(self.options)


def read_paged_source(spark: SparkSession, url: str, token: str, limit: int = 100, max_pages: int | None = None,
                      batch_id: int = 0) -> DataFrame:
    """Fetch pages 1..total_pages of the feed in parallel; the polling script asks ``max_pages=1``."""
    # The reader runs in Python workers; ship it by value so they need no install of this package.
    from pyspark import cloudpickle
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedFeedDataSource)
    reader = (
        spark.read.format("paged_feed")
        .option("url", url)
        .option("token", token)
        .option("limit", str(limit))
        .option("batch_id", str(batch_id))
    )
    if max_pages:
        reader = reader.option("max_pages", str(max_pages))
    return reader.load()


def land_feed(spark: SparkSession, url: str, token: str, landing: str, limit: int = 100, max_pages: int | None = None,
              batch_id: int = 0) -> DataFrame:
    """Fetch the whole feed once, store its pages under ``landing`` and return the landed table.

    Streams and batch jobs then read ``landing``; nothing is stored unless every page was fetched.
    """
    land_pages(read_paged_source(spark, url, token, limit, max_pages, batch_id), landing)
    announce_cycle(spark, landing, batch_id)
    return read_landed_pages(spark, landing)
