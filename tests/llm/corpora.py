"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reelmart.llm.tokens.pieces import tokenizer_path
from tests.support import arrow_table, collect_tuples

TEXTS = "doc_id long, text string"
ITEMS = "item_id long, text string"
SCHEMAS = {
    "documents": f"{TEXTS}, lang string, source string, n_chars long",
    "benchmark": ITEMS,
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string, html string",
}
EDGE_CASE_CHARACTERS = (
    "ΟΔΟΣ İstanbul e\u0301 ẞ ǅ\u00a0\u00a0 a\u2003 b\x85c\x1cd\0e "
    "😀👩\u200d👩\u200d👧 ½ 中文。 it's <|endoftext|> <|ENDOFTEXT|>"
)


def random_text(seed: int, word_count: int) -> str:
    """Generate a text of random pseudo-words. Texts with different seeds share almost no words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pé ra sö ti wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty, blank, huge and duplicate texts, null and duplicate IDs, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, random_text(1, 60)),
        (4, random_text(1, 60)),
        (4, random_text(2, 40)),
        (5, random_text(1, 60)),
        (None, random_text(1, 60)),
        (None, random_text(3, 30)),
        (None, None),
        (-6, f"{random_text(4, 30)}\n{random_text(2, 40)}"),
        (
            7,
            f"{random_text(5, 30_000)} {random_text(4, 30)} All Rights\nReserved. CC-BY cc by",
        ),
        (8, "x" * 20_000),
        (9, EDGE_CASE_CHARACTERS),
        (10, "one two three four five " * 4 + "\nsix\nsix\n \n \n#$%"),
        (11, "Short answer!"),
        (2**63 - 1, random_text(4, 30)),
    ]


def edge_case_items() -> list[tuple[int | None, str | None]]:
    return [
        (10, random_text(1, 20)),
        (10, random_text(1, 20)),
        (9, random_text(1, 14)),
        (None, random_text(4, 13)),
        (3, None),
        (4, "?!"),
    ] + [(5, "short, ANSWER")]


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows to a data folder. Rows may omit trailing columns, and omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def read_corpus_documents(folder: str) -> list[tuple[int | None, str | None]]:
    return collect_tuples(
        pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    )


def query_corpus(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as db:
        for name in SCHEMAS:
            db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return db.sql(sql).to_arrow_table()


def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = [
    "fields",
    "SPANS",
    "further",
    "document",
    "finding",
    "text_key",
    "count",
    "trials",
    "a.b",
]


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns and with `output_columns`."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in [*INTERNAL_COLUMN_NAMES, *output_columns]
        ),
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert set(
        collect_tuples(df.select(*(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)))
    ) == {("mine",) * len(INTERNAL_COLUMN_NAMES)}
