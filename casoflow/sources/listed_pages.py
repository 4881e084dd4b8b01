"""Land a paged feed that comes with a list of its pages, so that a failed landing can resume.

The list gives each page's size and SHA-256 as served, which may be gzip-compressed. Pages are fetched in parallel, small ones several to a task, and
those that agree with the list are written even if others fail. The landing then fails naming the missing pages, and
the previous landing stays current. The next try with the same list fetches only what is missing, and once
all pages are there the landing becomes the current one.

A landing's folder follows from the sizes and checksums in its list, not from the pages' addresses, which
may differ between tries. Each try writes under `intento=<number>`, one gzip-compressed file per page.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from casoflow.sources.csv import read_feed_csv
from casoflow.sources.feed_pages import (
    DEFAULT_TIMEOUT_SECONDS,
    PageFetchError,
    current_landing,
    fetch_bytes,
    file_system,
    mark_complete,
)

#: How gzip-compressed content begins; no UTF-8 text does.
_GZIP = b"\x1f\x8b"
#: Missing pages that an error names.
_NAMED = 20
#: A task fetches pages up to this many and up to this size together, or one larger page.
_TASK_PAGES, _TASK_BYTES = 32, 8 << 20


@dataclass(frozen=True)
class ListedPage:
    """A page's address, and the size in bytes and SHA-256 (hexadecimal) that it must have."""

    url: str
    size: int
    sha256: str


def fetch_listed(page: ListedPage, timeout: float) -> str:
    """The text of a page that agrees with its entry in the list; raises PageFetchError if it doesn't."""
    content = fetch_bytes(page.url, timeout)
    if len(content) != page.size:
        raise PageFetchError(f"{page.url}: {len(content)} of {page.size} bytes arrived")
    if hashlib.sha256(content).hexdigest() != page.sha256.lower():
        raise PageFetchError(f"{page.url}: the checksum differs from the listed one")
    try:
        return (gzip.decompress(content) if content.startswith(_GZIP) else content).decode("utf-8")
    except (OSError, EOFError, zlib.error) as problem:
        raise PageFetchError(f"{page.url}: {problem}") from problem


class _Pages(InputPartition):
    def __init__(self, pages: list[tuple[int, ListedPage]]):
        super().__init__(pages[0][0])
        self.pages = pages


class _ListedReader(DataSourceReader):
    def __init__(self, pages: list[list], timeout: float):
        self.pages = [(number, ListedPage(*page)) for number, *page in pages]
        self.timeout = timeout

    def partitions(self):
        tasks, size = [], 0
        for number, page in self.pages:
            if not tasks or len(tasks[-1]) == _TASK_PAGES or size + page.size > _TASK_BYTES:
                tasks.append([])
                size = 0
            tasks[-1].append((number, page))
            size += page.size
        return [_Pages(task) for task in tasks]

    def read(self, partition: _Pages) -> Iterator[tuple[int, str | None, str | None]]:
        for number, page in partition.pages:
            try:
                yield number, fetch_listed(page, self.timeout), None
            except (PageFetchError, UnicodeDecodeError) as problem:
                yield number, None, str(problem)


class ListedPagesSource(DataSource):
    """Spark data source `casoflow_listed_pages`: one row per page, with its text or else its problem.

    Options: `pages`, a JSON list of [number, url, size, sha256]; `timeout`, seconds per page.
    """

    @classmethod
    def name(cls) -> str:
        return "casoflow_listed_pages"

    def schema(self):
        return "pagina int, contenido string, problema string"

    def reader(self, schema):
        return _ListedReader(json.loads(self.options["pages"]), float(self.options["timeout"]))


def _pages_by_try(spark: SparkSession, landing: str) -> dict[int, set[int]]:
    """The numbers of the pages that each try has written."""
    fs, files, _ = file_system(spark, f"{landing}/intento=*/pagina=*/*")
    found: dict[int, set[int]] = {}
    for status in fs.globStatus(files) or []:
        attempt, page = map(int, re.search(r"/intento=(\d+)/pagina=(\d+)/", status.getPath().toString()).groups())
        found.setdefault(attempt, set()).add(page)
    return found


def land_listed_pages(
    spark: SparkSession, pages: list[ListedPage], root: str, timeout: float = DEFAULT_TIMEOUT_SECONDS
) -> str:
    """Fetch the listed pages that earlier tries haven't, and make the landing current; returns its folder.

    Raises PageFetchError if pages are still missing then. Once a landing is current, another try with the
    same list fetches and changes nothing.
    """
    root = root.rstrip("/")
    known_by = json.dumps([[page.size, page.sha256.lower()] for page in pages])
    version = f"listed-{hashlib.sha256(known_by.encode()).hexdigest()[:24]}"
    landing = f"{root}/{version}"
    tries = _pages_by_try(spark, landing)
    missing = set(range(len(pages))).difference(*tries.values())
    if missing:
        spark.dataSource.register(ListedPagesSource)
        asked = json.dumps([[k, pages[k].url, pages[k].size, pages[k].sha256] for k in sorted(missing)])
        problems = Observation()
        fetched = spark.read.format(ListedPagesSource.name()).option("pages", asked).option("timeout", str(timeout)).load()
        whole = fetched.observe(problems, F.max("problema").alias("one")).where("contenido is not null")
        numbered = whole.select(F.lit(max(tries, default=0) + 1).alias("intento"), "pagina", "contenido")
        numbered.write.mode("append").option("compression", "gzip").partitionBy("intento", "pagina").text(landing)
        missing -= set().union(*_pages_by_try(spark, landing).values())
        if missing:
            named = ", ".join(pages[k].url for k in sorted(missing)[:_NAMED])
            raise PageFetchError(f"{len(missing)} of {len(pages)} pages are missing: {named}; for instance, {problems.get['one']}")
    if current_landing(spark, root) != landing:
        mark_complete(spark, root, version)
    return landing


def read_feed_by_try(spark: SparkSession, landing: str) -> DataFrame:
    """A landed feed with its declared types, and `intento`, the try that fetched each row's page."""
    tries = [
        read_feed_csv(spark, f"{landing}/intento={attempt}").withColumn("intento", F.lit(attempt))
        for attempt in sorted(_pages_by_try(spark, landing))
    ]
    return reduce(DataFrame.unionByName, tries)
