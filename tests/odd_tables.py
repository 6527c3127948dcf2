"""Small edge-case tables for tests. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyreel.sources.catalog import SCHEMAS
from tests.support import INF, MAX_LONG, MIN_LONG, NAN

GUEST, BUSY_MOVIE = 0, 4127

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def edge_case_ratings() -> list[tuple]:
    """Return (user, movie, rating) rows.

    Covers two preference clusters, extreme IDs, user and movie skew, duplicates and invalid values.
    """
    rng = random.Random(5)
    users = [*range(1, 38), MIN_LONG, MAX_LONG, 2**32 + 1]
    movies = [*range(100, 120), BUSY_MOVIE, -7, MAX_LONG, 2**32 + 100]
    rows = [
        (
            user,
            movie,
            (4.5 if (user + movie) % 2 else 1.5) + rng.choice([-0.5, 0.0, 0.5]),
        )
        for user in users
        for movie in {BUSY_MOVIE, *rng.sample(movies, rng.choice([1, 2, 9, 14]))}
    ]
    rows += [(GUEST, rng.choice(movies), float(rng.randint(1, 5))) for _ in range(90)]
    rows += [(GUEST, 101, 3.0)] * 150 + rng.sample(rows, 25)
    rows += [(50 + number, 200 + number, 6.0 * (number % 2)) for number in range(8)]
    rows += [(3, 300 + number, 4.0) for number in range(8)]
    rows += [(None, 100, 3.0), (1, None, 3.0), (1, 100, None), (None, None, None)] * 2
    rows += [(90, 900, NAN), (2, 100, INF), (2, 101, -INF)]
    rng.shuffle(rows)
    return rows


def edge_case_events() -> list[tuple]:
    """Return late, early, duplicate and incomplete events, some with null or tied timestamps."""
    rng = random.Random(6)
    start = datetime(2024, 3, 9, 22)
    rows = []
    for event_id in range(1, 161):
        received_at = start + timedelta(
            hours=rng.randrange(72), microseconds=event_id % 2
        )
        delay = rng.choice([0, 0, 1, 24, 25, 400, -30, None])
        rated_at = None if delay is None else received_at - timedelta(hours=delay)
        user = rng.choice([GUEST, GUEST, 1, 2, 70, 71, 2**40, None])
        movie = rng.choice([BUSY_MOVIE, BUSY_MOVIE, 100, 101, 102, 999, None])
        rating = rng.choice([1.0, 2.5, 3.0, 3.0, 4.0, 5.0, NAN, None])
        truncated_rated_at = rated_at and rated_at.replace(microsecond=0)
        rows.append((event_id, movie, rating, user, truncated_rated_at, received_at))
    rows += [(200 + stars, 103, float(stars), 5, start, start) for stars in (1, 3, 2)]
    rows += rng.sample(rows, 30) + [rows[-1]] * 40
    rng.shuffle(rows)
    return rows


def edge_case_salaries() -> list[tuple]:
    rng = random.Random(7)
    rows = [("Sales", rng.randrange(20, 60) * 1000) for _ in range(150)]
    rows += [
        ("Sales", 900_000),
        ("Sales", -50_000),
        ("Sales", -50_000),
        ("sales", 0),
        ("", 7),
    ]
    rows += [("Flat", 100)] * 60 + [
        ("Flat", 99),
        ("Flat", 101),
        (" Sales", 1),
        (" Sales", 2),
    ]
    rows += [(None, rng.randrange(1000)) for _ in range(30)]
    return rows + [
        ("Unpaid", None),
        (None, None),
        ("物流", 5),
        ("物流", 5),
        ("物流", 8),
    ]


INTEGER_LINES = [
    *["7", "7", "+7", "007", " -8\t", "-0", "\x0b4\x0c", "0" * 40 + "3"],
    *[str(MIN_LONG), str(MAX_LONG)],
    *[
        "",
        " \t",
        "7.0",
        "1e3",
        "1,000",
        "1 2",
        "0x1F",
        "5L",
        "--5",
        "+",
        "−5",
        "٤٢",
        "5\x01",
    ],
    *["5\u00a0", "5\u2028", "\u00a0", str(MAX_LONG + 1), str(MIN_LONG - 1), "9" * 3000],
]

SALARY_LINES = [
    *[
        "Sales 10",
        "Sales 10",
        "Sales +30 yearly",
        "Sales 040\t",
        "sales -5",
        " 7",
        '"QA" 0',
    ],
    *[
        "物流 9 ",
        "a\tb 3",
        "",
        " ",
        "Sales",
        "Sales ",
        "Sales  10",
        "Sales\t10",
        " Sales 10",
    ],
    *[
        "Sales $10",
        "Sales 1.5",
        "Sales North 10",
        "Department Salary",
        f"Sales {MAX_LONG + 1}",
    ],
]

RATING_LINES = [
    *["movieId,rating,userId\r", "1,4,11\r", "1,4,11", "2,3.5,11"],
    *[" 03 , +2 , -21 ", "4,,21", "4, ,5"],
    *[
        "5,-1.25,21,tv,x",
        f"{MAX_LONG},9,{MIN_LONG},",
        "movieId,rating,userId",
        "",
        "\r",
        " ",
    ],
    *[
        " movieId,rating,userId ",
        "MOVIEID,RATING,USERID",
        ",,",
        "1,4",
        "1,4,",
        ",4,1",
        "1;4;2",
    ],
    *[
        '"1","4","2"',
        "1,NaN,2",
        "1,4.,2",
        "1,.5,2",
        "1,1e0,2",
        "1.0,4,2",
        f"1,4,{MAX_LONG + 1}",
    ],
]

CORPUS_LINES = [
    *["The Lord, the lord; THE  Lord", " Don't well-met ÉTÉ été e\u0301te\u0301 "],
    *["", "", "--", " "],
    *[
        "a_b 42 ٤٢ x² ½ 🙂 𠮷野 ｆｉｎ",
        "tab\there\u00a0no-break\u3000wide\u2003em",
        '"Мир" Straße',
    ],
    *["the refrain and the end"] * 30,
    " ".join(f"w{number % 70}" for number in range(3000)),
]

SEARCH_TERMS = [
    *["The", "The", "Lord", "Lord,", " Lord", "ÉTÉ", "well-met"],
    *["the end", "--", "", None, "zz"],
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of table ``name``."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def to_line_rows(lines: list[str]) -> list[tuple]:
    """Convert lines to line-table rows with non-contiguous IDs, in reverse order."""
    return [(3 * index + 5, index // 8, line) for index, line in enumerate(lines)][::-1]


def edge_case_tables() -> dict[str, list[tuple]]:
    fractions = [0.5, 1.0, 0.0, None, 80.0, -0.1, NAN, 0.9]
    return {
        "integer_lines": to_line_rows(INTEGER_LINES),
        "salary_lines": to_line_rows(SALARY_LINES),
        "rating_lines": to_line_rows(RATING_LINES),
        "corpus_lines": to_line_rows(CORPUS_LINES),
        "ratings": [
            (movie, rating, user) for user, movie, rating in edge_case_ratings()
        ],
        "rating_events": edge_case_events(),
        "salaries": edge_case_salaries(),
        "chosen_users": [
            (user,) for user in (11, 21, 11, GUEST, None, 777, MIN_LONG, 3, 4, 5)
        ],
        "user_fractions": [(user, fractions[user % 8]) for user in range(30)],
        "search_terms": [(term,) for term in SEARCH_TERMS],
    }


def write_edge_case_tables(folder: Path) -> str:
    for name, rows in edge_case_tables().items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, [])
    return str(folder)
