"""Small edge-case test tables. All titles, names and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelwise.sources.inputs import SCHEMAS

NAN, INF = float("nan"), float("inf")
MAX_INT64 = 2**63 - 1
START = datetime(2025, 1, 1)
START_SECONDS = 1_735_689_600

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_GENRES = ["Action", "Comedy", "Drama", "Sci-Fi", "Film-Noir", "Comédie"]

_EDGE_CASE_MOVIES = [
    (-7, "Below Zero (1990)", "Drama"),
    (1, "Paper Moonrise (1995)", "Action|Comedy"),
    (2, "Paper Moonrise 2 (1999)", "Comedy|Action"),
    (3, "Harbor, The (2001)", "DRAMA| drama |"),
    (4, "Star Orchard (1977)", "Action|Sci-Fi"),
    (5, 'Night "Shift", A \\ (1948)', "Drama|Film-Noir"),
    (6, "Blank Reel (2010)", "(no genres listed)"),
    (7, "Blank Reel (2010)", "(no genres listed)"),
    (8, "Café Zéro 🎬 (2015)", None),
    (9, None, "Comedy"),
    (10, "", ""),
    (11, "NA", "No|X"),
    (12, " Padded\nover two lines ", "Western"),
    (13, "Twin A (2000)", "Action"),
    (14, "Twin B (2000)", "Action"),
    (15, "Nobody Saw This (2020)", "Drama"),
    (MAX_INT64 - 1, "Second Last (2023)", "Sci-Fi"),
    (MAX_INT64, "The Very Last (2024)", "Sci-Fi|Sci-Fi"),
]

_QUERY_TEXTS = [
    "Paper Moonrise",
    "Paper Moonrise",
    "\t Star Orchid 　",
    "Blank Reel (2010)",
    "PAPER MOONRISE",
    "Harbor",
    "Twin C (2000)",
    "Café Zéro 🎬",
    "Nobody Saw This",
    "Padded over two lines",
    "The Very Last",
    "NA",
    "quit",
    "",
    " ",
    None,
    "moon " * 500,
]

_RATING_FILES = {
    "a.csv": [
        "userId,movieId,rating,timestamp",
        "1,2,3.5,4",
        "1,2,3.5,4",
        '"1","2","7","4"',
        ',"",,',
        "",
        "userId,movieId,rating,timestamp",
        f"{MAX_INT64},-{MAX_INT64 + 1},-1,007",
        f"{MAX_INT64 + 1},2,3,4",
        "1,2,3",
        "1,2,3,4,5",
        '1,2,"3,5",4',
        "1;2;3;4",
        "1, 2,3,4",
        "+1,2,3,4",
        "1.0,2,3,4",
        "1,2,3.,4",
        "1,2,.5,4",
        "1,2,NaN,4",
        "1,2,1e0,4",
        '"1,2,3,4',
        "١,2,3,4",
    ],
    "only header.csv": ["userId,movieId,rating,timestamp"],
    "wrong.csv": ["viewer,film,score,time", "1,2,3,4", ""],
    "late_header.csv": ["", "userId,movieId,rating,timestamp", "1,2,3,4"],
}

_MOVIE_FILES = {
    "a.csv": [
        "movieId,title,genres",
        "1,Plain (2000),Drama",
        '2,"Comma, and ""quotes"" \\",A|B',
        '"3","",',
        "4,NA, padded ",
        '5,Inner "quote,Drama',
        "1,Repeated,Drama",
        "",
        "movieId,title,genres",
        '6,"Unclosed, Th',
        '7,"Closed" late,Drama',
        "8,Too,many,fields",
        "m9,Bad id,Drama",
        ",No id,Drama",
        f"{MAX_INT64 + 1},Too large,Drama",
        "-0010,Negative,Drama",
    ],
    "b.csv": ["movieId,title,genres", "2,Again,Drama", "6,Now closed,Drama"],
    "wrong.csv": ["film,name,tags", "20,Lost,Drama"],
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each named input table to Parquet and return the directory path."""
    for name, rows in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=1)]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, NaN, duplicates, ties, extreme IDs, and movie and user hot keys."""
    rng = random.Random(7)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_genres() -> str:
        return "|".join(rng.sample(_GENRES, rng.randint(1, 3)))

    def random_time() -> datetime:
        return START + timedelta(hours=rng.randrange(240))

    def random_rating() -> float:
        return (
            rng.choice([NAN, INF, -1.0, 0.0, 7.0, 2.75])
            if rng.random() < 0.06
            else rng.randint(1, 10) / 2
        )

    movies = _EDGE_CASE_MOVIES + [
        (i, f"Feature No. {i}", random_genres()) for i in range(100, 150)
    ]
    rated_ids = [row[0] for row in movies if row[0] != 15] + [999]
    user_ids = [-3, *range(1, 70), MAX_INT64 - 1, MAX_INT64]

    def random_user_movie() -> tuple:
        return maybe_null(rng.choice(user_ids)), maybe_null(
            1 if rng.random() < 0.2 else rng.choice(rated_ids)
        )

    timestamps = [0, *range(10**9, 10**9 + 9_000_000, 10**6)]
    ratings = [
        (
            *random_user_movie(),
            maybe_null(random_rating()),
            maybe_null(rng.choice(timestamps)),
        )
        for _ in range(800)
    ]
    ratings += [(5, movie_id, random_rating(), 10**9) for movie_id in rated_ids]
    ratings += ratings[:20] + [
        (500, 888, 4.0, 1),
        (501, 888, 2.0, MAX_INT64),
        (502, None, None, None),
    ]

    viewings = []
    for view_id in range(300):
        event_time = random_time() + timedelta(microseconds=rng.choice([0, 0, 1]))
        delay = timedelta(hours=rng.choice([0, 0, 0, -2, 24, 25]))
        viewings.append(
            (
                view_id,
                *random_user_movie(),
                maybe_null(event_time),
                maybe_null(rng.choice([0, 2**31 - 1])),
                event_time + delay,
            )
        )

    rating_changes = [
        (
            change_id,
            *(
                rng.choice(viewings)[1:3]
                if change_id % 3
                else (600 + change_id % 11, random_user_movie()[1])
            ),
            maybe_null(random_rating()),
            maybe_null(rng.choice([10**9, START_SECONDS + 3600 * rng.randrange(240)])),
            rng.random() < 0.2,
            random_time(),
        )
        for change_id in range(500)
    ]
    changed_ids = [*rated_ids[:12], *range(200, 210)]
    movie_changes = [
        (
            i,
            rng.choice(changed_ids),
            maybe_null("Changed"),
            maybe_null(f"{random_genres()}|New"),
            rng.random() < 0.2,
            random_time(),
        )
        for i in range(40)
    ]
    movie_changes += [
        (50, *movies[-1], False, START),
        (51, 300, "Novel", "New", False, START),
    ]
    credits = [
        (
            rng.choice(rated_ids),
            maybe_null(rng.choice([1, rng.randrange(30)])),
            "Anon",
            1,
        )
        for _ in range(150)
    ]
    searches = [(i, None, text, START) for i, text in enumerate(_QUERY_TEXTS)]

    return {
        "movies": movies,
        "ratings": ratings,
        "credits": credits,
        "viewings": viewings + viewings[::9],
        "requests": [(i, text, random_time()) for i, text in enumerate(_QUERY_TEXTS)],
        "target_users": [
            (user_id, START) for user_id in (-3, 1, 1, 5, 500, 502, 777, MAX_INT64)
        ],
        "searches": searches + searches[:3],
        "rating_changes": rating_changes + rating_changes[::9],
        "movie_changes": movie_changes + movie_changes[::9],
        "rating_lines": _to_line_rows(_RATING_FILES),
        "movie_lines": _to_line_rows(_MOVIE_FILES),
    }


def skewed_tables() -> dict[str, list[tuple]]:
    """Generate the edge-case tables with a larger catalog in which one user has rated nearly every movie."""
    rng = random.Random(11)
    ratings = [
        (50, movie_id, rng.randint(6, 10) / 2, 1)
        for movie_id in range(1000)
        if rng.random() < 0.95
    ]
    for user_id in range(100, 500):
        ratings += [
            (user_id, int(1000 ** rng.random()), rng.randint(4, 10) / 2, 1)
            for _ in range(5)
        ]
    movies = [
        (movie_id, f"Feature No. {movie_id}", "Drama") for movie_id in range(1000)
    ]
    return {**edge_case_tables(), "movies": movies, "ratings": ratings}
