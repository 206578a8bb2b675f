"""Small sample corpora. All texts, addresses and credentials in these tests are synthetic."""

import os
import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.helpers import make_df
from tests.samples import write_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
_SYLLABLES = "ka lo mi ren tu sa vor ni pel da qui zo ber an ex ul".split()


def make_prose(seed: int, n_words: int = 60) -> str:
    """Generate a single line of synthetic text with ten words per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "Two words",
    "a\x00b c d\x1ce\x85f",
    "İstanbul ΣΑΣ Straße é ﬁn 😀🫠 漢字。かな！",
    "it's <|endoftext|> 12ab,.; ▁marked▁▁ <s>",
    "same line here again\n" * 30,
    "x" * 30_001,
    " " * 3_000 + "indented",
    make_prose(1),
    make_prose(1),
    make_prose(2, 70_000),
]
# Also covers a duplicate row, an ID shared by two different texts, and null IDs.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, make_prose(3)),
    (50, make_prose(3)),
    (50, make_prose(4)),
    (None, make_prose(5)),
    (None, make_prose(1)),
]


def table(spark, name: str, rows):
    return make_df(spark, _pad_rows(name, rows), SCHEMAS[name])


def make_documents(spark, rows):
    return table(spark, "documents", rows)


def with_conflicting_columns(df, *column_names: str):
    """Add columns set to the literal "mine" to test for name collisions with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("mine")))


def write_data_folder(folder, **tables) -> str:
    """Write every table in SCHEMAS as Parquet, leaving those missing from `tables` empty."""
    for name, schema in SCHEMAS.items():
        write_rows(
            folder / f"{name}.parquet",
            StructType.fromDDL(schema),
            _pad_rows(name, tables.get(name, ())),
        )
    return str(folder)


def get_test_data_folder(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_parquet_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(folder: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return conn.sql(query).fetchall()


def _pad_rows(name: str, rows) -> list[tuple]:
    n_columns = len(SCHEMAS[name].split(","))
    return [(*row, *[None] * (n_columns - len(row))) for row in rows]
