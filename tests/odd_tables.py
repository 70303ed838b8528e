"""Small synthetic raw tables covering edge cases, with intentionally malformed data."""

import datetime
import random

from tests.rows import (
    ABSENT,
    SECONDS_PER_DAY,
    catalogue_row,
    make_fetch_timestamp,
    page,
    make_rating,
)

MONEY_TEXTS = [
    "$3\N{NO-BREAK SPACE}million",
    "US$ 2 Millon",
    "$1,234 million",
    "$1,234,567 million",
    "$1.234",
    "$1.234.567",
    "$1.234,567",
    "$10–12 million",
    "$5 million (1999–2000)",
    "$5 million (home)\n$7 million (1999–2000)",
    "$6 [2] million",
    "$12. billion",
    "$0 million",
    "",
    [],
    ["$7", None, 3, "million"],
    7_000_000,
    None,
    {"gross": "$1 million"},
]
DATE_TEXTS = [
    "February 31, 2001",
    "July 4, 1996",
    "2001/03/15",
    "2001-13-15",
    "0000",
    "0999",
    "March\N{NO-BREAK SPACE}2001",
    "2001\n03\n15",
    ["15 March 2001", "(", "2001-03-15", ")"],
    "TBA",
    2001,
    True,
]
TIME_TEXTS = [
    "1h 30min",
    "90–95 minutes",
    "1.5 hours",
    "102 Minutes",
    "0 m",
    ["2 hours", "(cut)"],
]


def _make_pages() -> list[str]:
    pages = [
        page(
            i,
            {
                "Box office": MONEY_TEXTS[i % len(MONEY_TEXTS)],
                "Budget": MONEY_TEXTS[(i + 5) % len(MONEY_TEXTS)],
                "Release date": DATE_TEXTS[i % len(DATE_TEXTS)],
                "Running time": TIME_TEXTS[i % len(TIME_TEXTS)],
                "Language": ["English", ["English"], ["a|b"], ["a", "b"], [], 7][i % 6],
                "Starring": [
                    f"Actor {i % 4}",
                    f" Actor {i % 7}\t",
                    "(voice)",
                    "[1]",
                    "",
                ],
                "Story by": "Someone" if i % 2 else ABSENT,
                "Written by": None if i % 3 == 0 else ABSENT,
            },
        )
        for i in range(45)
    ]
    return pages + [
        page(3, {"title": "A later copy"}),
        page(50, {"Release date": "2006"}),
        page(
            51,
            {"imdb_link": "tt00000519", "title": "Cafe\N{COMBINING ACUTE ACCENT} Noir"},
        ),
        page(51, {"url": "https://wiki.example/other"}),
        page(52, {"imdb_link": None, "title": "CAFÉ, noir!", "year": 2002}),
        page(53, {"imdb_link": ["tt0000053"], "title": "Café Noir", "year": "2001"}),
        page(54, {"Director": ABSENT, "Directed by": None, "title": 7, "url": ABSENT}),
        page(55, {"No. of episodes": None}),
        page(56, {"Director": ABSENT}),
        page(57, {"imdb_link": ABSENT, "title": "Ab"}),
        page(
            58,
            {
                "McCune-Reischauer": None,
                "McCune–Reischauer": ["a", "b"],
                "Arabic": "[7]",
            },
        ),
        page(
            59,
            {
                "a.b": 1.5,
                "A.B": {"z": 1, "a": [True]},
                "a`b": "",
                "page_pos": [],
                "": "x",
            },
        ),
        page(60)[:-20],
        page(61) + " trailing",
        "{'single': 'quotes'}",
        "[1, 2]",
        "{}",
        "null",
        "",
    ]


def _make_metadata() -> list[dict]:
    genres = str(
        [{"name": name} for name in ("Rock 'n' roll, live", "", "Drama", "Drama")]
    )
    rows = [
        catalogue_row(
            i,
            budget=["0", "5000000", "-3"][i % 3],
            revenue=["0", "", "1e7", "2500000.5"][i % 4],
            runtime=["0.0", None, "95.0", "120", "-0"][i % 5],
            genres=[genres, "[]", None, "[{'name': 'Drama'}]"][i % 4],
            release_date=["2001-03-15", "2001-04-01", "", "1500-01-01", "2000-12-31"][
                i % 5
            ],
        )
        for i in range(44)
    ]
    rows += [
        catalogue_row(2),
        catalogue_row(2, title="", tagline=' "Quoted", with\na line feed\\ '),
        catalogue_row(2, id=1002, video="True"),
        catalogue_row(50, release_date="1960-01-01"),
        catalogue_row(51, title="Café Noir"),
        catalogue_row(54, title=None),
        catalogue_row(70, imdb_id=None),
        catalogue_row(
            70, imdb_id="tt0000001", genres="[{'name': 'Only in the later row'}]"
        ),
        catalogue_row(71, imdb_id=""),
        catalogue_row(72, budget="12\n", popularity="NaN", vote_count="1.0"),
        catalogue_row(73, release_date="2001-02-30", id=None, budget=""),
        catalogue_row(74, release_date="0000-01-01", runtime=" 90"),
        catalogue_row(75, adult="True"),
        catalogue_row(76, adult="False ", budget="n/a"),
        {"adult": "False", "id": 77, "budget": "5", "overview": "It was a dark"},
        {
            "adult": "and stormy night",
            "belongs_to_collection": "1.5",
            "popularity": "Storm",
        },
        {},
    ]
    return [{**row, "row_pos": 3 * i - 7} for i, row in enumerate(rows)]


def _make_ratings() -> list[tuple]:
    rng = random.Random(7)
    rows = [
        make_rating(
            rng.randrange(30),
            rng.choice([0, 2, 3, 4, 7, 8, 11, 50, 70, 71, 72, 999]),
            rng.choice([0.5, 2.0, 3.5, 4.0, 4.5, 5.0]),
            second=rng.randrange(-90 * SECONDS_PER_DAY, 300 * SECONDS_PER_DAY),
            delay=rng.choice([0, 1, 1, 8, 30, 31, -1]),
        )
        for _ in range(500)
    ]
    rows += rows[:20]
    rows += [
        make_rating(2**40, 2, rating)
        for rating in (None, 0.0, 4.2, 5.5, float("nan"), float("inf"))
    ]
    rows += [
        make_rating(None, 2, 4.0),
        make_rating(None, 12, 1.0),
        make_rating(1, None, 4.0),
    ]
    received_on = datetime.date(2020, 6, 30)
    return rows + [
        (1, 2, 3.0, timestamp, received_on)
        for timestamp in (None, 0, -1, 1, 4_102_444_800, 2**62)
    ]


def _make_page_updates() -> list[tuple]:
    versions = [
        (make_fetch_timestamp(5), page(1, {"Budget": "$12M", "Countries": ["A", "B"]})),
        (make_fetch_timestamp(2), page(1, {"title": "Late and stale"})),
        (None, page(2, {"imdb_link": "tt0000004", "Running time": "1:42:00"})),
        (make_fetch_timestamp(3), page(5, {"No. of episodes": 3})),
        (make_fetch_timestamp(3), page(6, {"title": "Loses the tie"})),
        (make_fetch_timestamp(3), page(6, {"title": "Wins the tie"})),
        (make_fetch_timestamp(4), page(51, {"imdb_link": ABSENT})),
        (make_fetch_timestamp(4), page(80)),
        (make_fetch_timestamp(4), page(81, {"url": ABSENT})),
        (make_fetch_timestamp(4), "{"),
    ]
    rows = [(update_id, *version) for update_id, version in enumerate(versions)]
    return rows + rows[:2]


def _make_metadata_updates() -> list[dict]:
    versions = [
        catalogue_row(
            1, fetched_at=make_fetch_timestamp(5), title="Newest", tagline=""
        ),
        catalogue_row(1, fetched_at=make_fetch_timestamp(2), title="Late and stale"),
        catalogue_row(1, fetched_at=None, title=None),
        catalogue_row(7, fetched_at=make_fetch_timestamp(1), adult="True"),
        catalogue_row(8, fetched_at=make_fetch_timestamp(1), imdb_id="tt0000009"),
        catalogue_row(80, fetched_at=make_fetch_timestamp(1)),
        catalogue_row(80, fetched_at=make_fetch_timestamp(1), budget="0"),
        catalogue_row(81, fetched_at=make_fetch_timestamp(1), id=None),
    ]
    rows = [
        {**version, "update_id": update_id}
        for update_id, version in enumerate(versions)
    ]
    return rows + rows[:2]


def make_edge_case_tables() -> dict[str, list]:
    """Return the edge-case rows of each raw table, keyed by table name."""
    complete_header = '\N{BYTE ORDER MARK}\n"userId",movieId,rating,timestamp\r\n1'
    headers = ["", "\r\n\n", complete_header, "b,,B,b"]
    files = [(i, f"{i}.csv", text) for i, text in enumerate(headers)]
    return {
        "wiki_pages": [(2 * i - 5, text) for i, text in enumerate(_make_pages())],
        "film_metadata": _make_metadata(),
        "ratings": _make_ratings(),
        "wiki_updates": _make_page_updates(),
        "metadata_updates": _make_metadata_updates(),
        "wiki_files": [
            (1, "a.json", "[]"),
            (2, "b.json", ""),
            (3, "c.jsonl", "{}\r\n \n"),
        ],
        "metadata_files": files,
        "ratings_files": files,
        "metadata_id_texts": [
            (row["row_pos"], "1999-12-31") for row in _make_metadata()[::2]
        ],
        "link_reviews": [
            (1, -5, None, "same", None),
            (2, -3, 1, None, make_fetch_timestamp(1).date()),
            (3, -1, 2, "same", None),
            (4, -1, 2, "different", None),
            (5, 1, 3, "same", None),
        ],
    }
