"""A small data folder in which nearly every value is an edge case. All data, including corrupt lines, is synthetic."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql.types import StructType

from reelmart import schemas
from tests.support import Record, file_lines, write_data_folder

SIZES = {
    "movies": 400,
    "people": 70,
    "ratings": 90,
    "title_principals": 400,
    "gdp_long": 160,
    "population_long": 90,
}

TITLES = [f"t{number}" for number in range(40)] + ["T1", "t1 ", "", "é"]
PERSONS = [f"p{number}" for number in range(25)] + ["P1", "", "😀", "￮"]
NAMES = ["Ann Lee", "ann lee", "Ann Lee ", "Zoë", "Zoë", "Bo, Jr.", "😀", "￮", ""]
DATES = [
    *["1950-02-03", "2000-02-29", "0001-01-01", "9999-12-31", "1582-10-10"],
    *[
        "1900-02-29",
        "0000-01-01",
        "1950",
        "1950-02",
        "1950-2-3",
        "1950-02-03 ",
        "1950-02-03\n",
        "1950-02-03T00",
    ],
    *["١٩٥٠-٠٢-٠٣", "illness", "flu of 1918", ""],
]
MONEY = [
    *(f"$ {amount}" for amount in range(0, 9_000_000, 234_567)),
    *[
        "GBP 70",
        "INR 3000000000",
        "$ -5",
        "$ +5",
        "$ 007",
        " 5",
        "EUR 999999999999999999",
        "$ 1234567890123456789",
    ],
    *[
        "$900",
        "$ 9,000",
        "$ 9.5",
        "$  9",
        "$ 70 est",
        "$ 70 ",
        "$ 70\n",
        "$ ٧",
        "",
        " ",
        "42",
        "-9223372036854775808",
    ],
    *["9223372036854775808", "000000000000000000000042", "42 "],
]
COUNTRY_LISTS = [
    *[
        "USA",
        "USA",
        "Mexico",
        "Mexico, USA",
        "United States",
        "UK, USA, UK",
        "Peru, UK, USA",
        "Atlantis, Atlantis",
    ],
    *["USA,UK", "usa", "USA, ", ", USA", "USA, , ", "Ukraine", ""],
]
INDICATOR_COUNTRIES = [
    "United States",
    "United States",
    "Mexico",
    "United Kingdom",
    "Peru",
    "mexico",
]
YEARS = [1964, 1965, 1965, 1966, 1967, 2009, 2010, 2015, 2016, 2017]
LIFE_YEARS = [1901.0, 1901.7, 1950.0, 1999.0, -0.5, 2.0**63, -(2.0**63), 1e300]
VOTES = [1.0, 4.0, 4.1, 5.0, 5.1, 5.9, 6.0, 7.3, 8.0, 8.1, 9.9]

CHOICES: Mapping[str, Sequence[Any]] = {
    "title_id": TITLES,
    "name_id": PERSONS,
    **dict.fromkeys(["title", "name", "director"], NAMES),
    "birth_name": NAMES[:4],
    **dict.fromkeys(["date_published", "date_of_birth", "date_of_death"], DATES),
    **dict.fromkeys(["budget", "usa_gross_income", "worlwide_gross_income"], MONEY),
    **dict.fromkeys(["birth_year", "death_year"], LIFE_YEARS),
    **dict.fromkeys(
        ["avg_vote", "mean_vote", "us_voters_rating", "non_us_voters_rating"], VOTES
    ),
    "year": [*YEARS, *YEARS, -5, 1959, 2019],
    "duration": [-1, 0, 70, 71, 80, 81, 95, 119, 120, 500],
    "genre": [
        "Horror",
        "Horror",
        "horror",
        "Horror ",
        "Drama, Horror",
        "Drama",
        "",
        *(f"Rare {n}" for n in range(9)),
    ],
    "language": ["None", "none", "Danish", "Danish, Dutch", ""],
    "country": COUNTRY_LISTS,
    "divorces": [-1, 0, 1, 3, 4],
    "known_for_titles": ["t1", "t1,t2", "t1,,t1,", " t1, t2", ",", ""],
    "total_votes": [0, 3000, 3001, 10**12],
    "non_us_voters_votes": [0.0, 1000.0, 1000.5, 5000.0],
    "category": [
        "actor",
        "actor",
        "actress",
        "director",
        "writer",
        "writer",
        "Actor",
        "writer ",
        "editor",
        "",
    ],
    "job": ["dialogue", "Dialogue", "dialogue ", "story"],
    "country_name": INDICATOR_COUNTRIES,
    "country_code": ["USA", "MEX", "GBR", ""],
    "gdp": [0.0, -3.5, *(1e12 + 7.77e9 * step**2 for step in range(30))],
    "population": [0, 0, 1, 3 * 10**9],
}
DEFAULT_CHOICES: Mapping[str, Sequence[Any]] = {
    "string": ["x", 'a "b", c\\', " padded ", '"', "#", ""],
    "bigint": [0, 1, -7, 12],
    "double": [0.0, 1.5, 30.0, 90.0],
}
NUMBER_TEXTS = [
    *[
        "+7",
        "007",
        '"7"',
        '""',
        "7.0",
        "7e2",
        "1E-400",
        "1e308",
        "999999999999999999",
        "1234567890123456789",
    ],
    *[
        "1e999",
        "-1e999",
        "9" * 400,
        "7.",
        ".7",
        " 7",
        "7 ",
        "NaN",
        "Infinity",
        "0x1F",
        "7d",
        "٧",
        "-",
        "seven",
    ],
]


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    staged = {
        table: _rows(rng, schemas.STAGED[table], size, table)
        for table, size in SIZES.items()
    }
    deliveries = {
        "movies_csv": _delivery(
            rng, {"b.csv": schemas.MOVIES, "a.csv": schemas.MOVIES}
        ),
        "people_csv": _delivery(
            rng, {"b.csv": schemas.PEOPLE, "a.csv": schemas.PEOPLE}
        ),
        "ratings_csv": _delivery(
            rng, {"b.csv": schemas.RATINGS, "a.csv": schemas.RATINGS}
        ),
        "principals_csv": _delivery(
            rng, dict.fromkeys(["c.csv", "b.csv", "a.csv"], schemas.TITLE_PRINCIPALS)
        ),
        "indicators_csv": _delivery(
            rng,
            {
                "gdp_long.csv": schemas.GDP_LONG,
                "population_long.csv": schemas.POPULATION_LONG,
                "gdp_wide.csv": schemas.INDICATOR_WIDE,
                "population_wide.csv": schemas.INDICATOR_WIDE,
                "unrelated.csv": schemas.GDP_LONG,
            },
        ),
    }
    return write_data_folder(folder, **staged, **deliveries)


def _rows(
    rng: random.Random, schema: StructType, count: int, table: str = ""
) -> list[Record]:
    """Generate random rows with some exact duplicates. Only the IDs of the three keyed tables are never null."""
    non_null_column = (
        schema.names[0] if table in ("movies", "people", "ratings") else None
    )

    def generate_value(name: str, data_type: str) -> Any:
        choices = CHOICES.get(name) or DEFAULT_CHOICES[data_type]
        if name == non_null_column:
            return rng.choice(choices[3:])
        return None if rng.random() < 0.1 else rng.choice(choices)

    rows = [
        {
            field.name: generate_value(field.name, field.dataType.simpleString())
            for field in schema
        }
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 5)


def _delivery(rng: random.Random, files: Mapping[str, StructType]) -> list[Record]:
    """Generate the lines of a delivery whose files arrive in reverse order of export time."""
    lines: list[Record] = []
    for position, (name, schema) in enumerate(files.items()):
        suffix = "," if schema is schemas.INDICATOR_WIDE else ""
        csv_lines = [
            _maybe_corrupt_line(rng, schema, row, suffix)
            for row in _rows(rng, schema, 45)
        ]
        lines += file_lines(
            name,
            [_header(schema) + suffix, *csv_lines],
            week=-position,
            first_id=len(lines),
        )
    return lines


def _header(schema: StructType) -> str:
    """Build a CSV header. Indicator files use column names such as `Country Name`, `Year` and `1960`."""
    header = ",".join(schema.names)
    return (
        header.replace("year_", "").replace("_", " ").title()
        if "country_code" in schema.names
        else header
    )


def _maybe_corrupt_line(
    rng: random.Random, schema: StructType, row: Record, suffix: str
) -> str:
    """Format a row as a CSV line, corrupting it about a third of the time."""
    fields = [_format_field(rng, value) for value in row.values()]
    if rng.random() < 0.25:
        numeric_indices = [
            index
            for index, field in enumerate(schema)
            if field.dataType.simpleString() != "string"
        ]
        fields[rng.choice(numeric_indices)] = rng.choice(NUMBER_TEXTS)
    line = ",".join(fields) + suffix
    offset = rng.randrange(len(line))
    return rng.choice(
        [
            *[line] * 24,
            line[:offset],
            line + ",",
            f'{line[:offset]}"{line[offset:]}',
            f" {line}",
            "",
            " ",
        ]
    )


def _format_field(rng: random.Random, value: Any) -> str:
    text = "" if value is None else str(value).replace("\n", "")
    should_quote = '"' in text or "," in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if should_quote else text
