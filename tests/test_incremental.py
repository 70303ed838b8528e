"""Tests that merges and refreshes are idempotent and independent of update batching and order."""

import random

import pytest
from filmloom.plans.refresh import FilmStore
from tests.rows import ABSENT, catalogue_row, make_fetch_timestamp, page, make_raw_df
from tests.support import assert_same_rows


def test_refresh_applies_inserts_updates_and_deletes(spark, tmp_path, monkeypatch):
    def make_update_dfs(page_rows=(), metadata_rows=()):
        metadata_updates = [
            {**row, "update_id": n, "fetched_at": make_fetch_timestamp(9)}
            for n, row in enumerate(metadata_rows)
        ]
        return make_raw_df(spark, "wiki_updates", page_rows), make_raw_df(
            spark, "metadata_updates", metadata_updates
        )

    def read_url_slugs():
        return store.read().selectExpr(
            "kaggle_id", "substring_index(wikipedia_url, '/', -1)"
        )

    # Film 5 is initially missing: deduplication keeps its first page, which is a false match.
    pages = [page(number) for number in range(1, 6)]
    pages.append(
        page(5, {"url": "https://wiki.example/second", "Release date": "1960"})
    )
    rows = [
        *map(catalogue_row, range(1, 5)),
        catalogue_row(5, release_date="1960-05-05"),
    ]
    store = FilmStore(spark, str(tmp_path))
    store.initialize(
        make_raw_df(spark, "wiki_pages", enumerate(pages)),
        make_raw_df(spark, "film_metadata", rows),
    )
    assert_same_rows(
        read_url_slugs(), [(number, str(number)) for number in range(1, 5)]
    )

    updates = make_update_dfs(
        [
            (1, make_fetch_timestamp(9), page(5, {"imdb_link": ABSENT})),
            (2, make_fetch_timestamp(9), page(4)),
        ],
        [catalogue_row(1, title="Renamed"), catalogue_row(2, adult="True")],
    )
    expected = [(1, "1"), (3, "3"), (4, "4"), (5, "second")]

    def raise_interrupted(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.metadata, "merge_staged", raise_interrupted)
        store.refresh(*updates)
    assert store.films.latest().details == {"inserted": 1, "updated": 1, "deleted": 1}
    assert_same_rows(read_url_slugs(), expected)
    assert store.refresh(*updates) == {"inserted": 0, "updated": 0, "deleted": 0}

    stale_page = (3, make_fetch_timestamp(1), page(5))
    restore_updates = make_update_dfs(
        [stale_page], [catalogue_row(3), catalogue_row(3), catalogue_row(2)]
    )
    assert store.refresh(*restore_updates) == {
        "inserted": 1,
        "updated": 0,
        "deleted": 0,
    }
    assert_same_rows(read_url_slugs(), [*expected, (2, "2")])
