"""Landing a feed from a list of pages, some of which arrive broken. All rows are made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from casoflow import schemas
from casoflow.sources import listed_pages
from casoflow.sources.csv import read_feed_csv
from casoflow.sources.feed_pages import PageFetchError, current_landing, land_pages
from casoflow.sources.listed_pages import ListedPage, land_listed_pages, read_feed_by_try


def page(path: str, ids: list[int], served: str | None = None) -> ListedPage:
    """The list's entry for a page with these cases; `served` is what the feed really sends."""
    text = ",".join(schemas.FEED_COLUMNS) + "\n" + "".join(f"{i}{',' * (len(schemas.FEED_COLUMNS) - 1)}\n" for i in ids)
    with open(path, "w") as file:
        file.write(text if served is None else served)
    return ListedPage(f"file://{path}", len(text.encode()), hashlib.sha256(text.encode()).hexdigest())


def test_a_second_try_fetches_only_missing_pages(spark, scratch):
    root, old = f"{scratch}/raw", page(f"{scratch}/old.csv", [9])
    before = land_pages(spark, [old.url], root)
    good = page(f"{scratch}/a.csv", [1, 2])
    short = page(f"{scratch}/b.csv", [3], served="id_de_caso\n")
    size = page(f"{scratch}/c.csv", [4]).size
    changed = page(f"{scratch}/c.csv", [4], served="x" * size)
    # Two pages may hold the same; each is a page of its own.
    twin, gone = page(f"{scratch}/d.csv", [1, 2]), ListedPage(f"file://{scratch}/e.csv", 1, "0")
    listed = [good, short, changed, twin]
    with pytest.raises(PageFetchError, match="2 of 4 pages are missing.*b.csv.*c.csv"):
        land_listed_pages(spark, listed, root)
    assert current_landing(spark, root) == before
    with pytest.raises(PageFetchError, match="1 of 1 pages"):
        land_listed_pages(spark, [gone], root)

    # Whole pages aren't needed again, and pages may move between tries.
    os.truncate(f"{scratch}/a.csv", 0)
    os.truncate(f"{scratch}/d.csv", 0)
    listed[1:3] = [page(f"{scratch}/b2.csv", [3]), page(f"{scratch}/c2.csv", [4])]
    landing = land_listed_pages(spark, listed, root)
    assert current_landing(spark, root) == landing
    rows = sorted((r["id_de_caso"], r["intento"]) for r in read_feed_by_try(spark, landing).collect())
    assert rows == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 2), (4, 2)]
    assert sorted(r["id_de_caso"] for r in read_feed_csv(spark, landing).collect()) == [1, 1, 2, 2, 3, 4]


def test_a_current_landing_is_left_alone(spark, scratch, monkeypatch):
    root = f"{scratch}/raw"
    first, second = [page(f"{scratch}/a.csv", [1])], [page(f"{scratch}/b.csv", [2])]
    landing = land_listed_pages(spark, first, root)
    files = sorted(os.walk(root))
    monkeypatch.setattr(listed_pages, "ListedPagesSource", None)  # nothing may be fetched from here on
    assert land_listed_pages(spark, first, root) == landing
    assert sorted(os.walk(root)) == files
    monkeypatch.undo()
    # An earlier list becomes current again without a fetch.
    assert land_listed_pages(spark, second, root) == current_landing(spark, root) != landing
    assert land_listed_pages(spark, first, root) == landing == current_landing(spark, root)


def test_compressed_pages_land_as_text(spark, scratch):
    plain = page(f"{scratch}/a.csv", [1, 2])
    with open(f"{scratch}/a.csv", "rb") as file:
        packed = gzip.compress(file.read())

    def served(name: str, content: bytes) -> ListedPage:
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(content)
        return ListedPage(f"file://{scratch}/{name}", len(content), hashlib.sha256(content).hexdigest())

    landing = land_listed_pages(spark, [plain, served("b.csv.gz", packed)], f"{scratch}/raw")
    assert sorted(r["id_de_caso"] for r in read_feed_csv(spark, landing).collect()) == [1, 1, 2, 2]
    # Cut by the server before it made its list: the checksum agrees, the content doesn't end.
    with pytest.raises(PageFetchError, match="1 of 1 pages"):
        land_listed_pages(spark, [served("c.csv.gz", packed[:-12])], f"{scratch}/raw")
