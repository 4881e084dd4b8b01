"""Land a paged CSV feed in the raw zone.

The feed is served as CSV pages, each with its header, at a list of URLs
(`http(s)://` or `file://`). A Spark Python data source gives one input
partition per page, so pages are fetched in parallel on the executors, each
with its own timeout. A page that is missing, fails or times out fails its
task, and the job fails: nothing is marked complete.

Each page's text is written unchanged as one gzip-compressed file of a new
landing version folder. Only when every page is written is the version marked complete, by an
empty marker file under `_landed/`; readers take the version marked last,
so the previous landing stays readable and unchanged until the new one is
whole, and a failed landing leaves no marker. Nothing is overwritten or
deleted; old versions are left for the retention process of the raw zone.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DEFAULT_TIMEOUT_SECONDS = 120
MARKERS = "_landed"
_CHUNK = 1 << 20

PAGE_SCHEMA = T.StructType(
    [T.StructField("pagina", T.StringType(), False), T.StructField("contenido", T.StringType(), False)]
)


class PageFetchError(RuntimeError):
    """A feed page could not be fetched in full."""


def fetch_bytes(url: str, timeout: float) -> bytes:
    """One page as served; raises PageFetchError on any failure or timeout."""
    from urllib.request import urlopen

    deadline = time.monotonic() + timeout
    try:
        with urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None)
            if status is not None and status >= 400:
                raise PageFetchError(f"{url}: HTTP status {status}")
            parts = []
            # read1 returns what has arrived, so a slow server can't hold a read beyond the deadline.
            while chunk := response.read1(_CHUNK):
                parts.append(chunk)
                if time.monotonic() > deadline:
                    raise PageFetchError(f"{url}: timed out after {timeout} s")
            declared, received = response.headers.get("Content-Length"), sum(map(len, parts))
            if declared is not None and received != int(declared):
                raise PageFetchError(f"{url}: {received} of {declared} bytes arrived")
    except PageFetchError:
        raise
    except Exception as exc:  # any transport error fails the page
        raise PageFetchError(f"{url}: {exc}") from exc
    return b"".join(parts)


def fetch_page(url: str, timeout: float) -> str:
    """The whole text of one page, UTF-8; raises PageFetchError on any failure or timeout."""
    return fetch_bytes(url, timeout).decode("utf-8")


class _Page(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class _PagesReader(DataSourceReader):
    def __init__(self, urls: list[str], timeout: float):
        self.urls = urls
        self.timeout = timeout

    def partitions(self):
        return [_Page(u) for u in self.urls]

    def read(self, partition: _Page) -> Iterator[tuple[str, str]]:
        yield (partition.url, fetch_page(partition.url, self.timeout))


class FeedPagesSource(DataSource):
    """Spark data source `casoflow_feed_pages`: one row (url, text) per page.

    Options: `urls`, a JSON list of page URLs; `timeout`, seconds per page.
    """

    @classmethod
    def name(cls) -> str:
        return "casoflow_feed_pages"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        urls = json.loads(self.options["urls"])
        timeout = float(self.options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        return _PagesReader(urls, timeout)


def read_pages(spark: SparkSession, urls: list[str], timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """One row per page with its text, fetched on the executors."""
    spark.dataSource.register(FeedPagesSource)
    return (
        spark.read.format(FeedPagesSource.name())
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .load()
    )


def file_system(spark: SparkSession, path: str):
    """The file system that holds `path`, the path in its own form, and the JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def current_landing(spark: SparkSession, root: str) -> str | None:
    """The landing under `root` that was completed last, or None before the first one."""
    fs, markers, _ = file_system(spark, f"{root.rstrip('/')}/{MARKERS}")
    if not fs.exists(markers):
        return None
    names = sorted(str(st.getPath().getName()) for st in fs.listStatus(markers))
    return f"{root.rstrip('/')}/{names[-1].rpartition('~')[2]}" if names else None


def _stamp() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}"


def mark_complete(spark: SparkSession, root: str, version: str) -> None:
    """Make the landing `version` the current one; markers sort by the time at which they were set."""
    fs, marker, _ = file_system(spark, f"{root.rstrip('/')}/{MARKERS}/landing-{_stamp()}~{version}")
    fs.create(marker, False).close()


def land_pages(
    spark: SparkSession, urls: list[str], root: str, timeout: float = DEFAULT_TIMEOUT_SECONDS
) -> str:
    """Fetch every page and land them as a new version under `root`; returns its folder.

    The landing is marked complete only after all pages are written, so a
    failure leaves the previous landing current.
    """
    root = root.rstrip("/")
    version = f"landing-{_stamp()}-{uuid.uuid4().hex[:8]}"
    pages = read_pages(spark, urls, timeout)
    # One input partition per page, so each page becomes exactly one file.
    pages.select("contenido").write.mode("errorifexists").option("compression", "gzip").text(f"{root}/{version}")
    mark_complete(spark, root, version)
    return f"{root}/{version}"
