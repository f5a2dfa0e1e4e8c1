"""Small synthetic corpora for tests."""

import random
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "text_hash length prefix_hash digest group_size salt kept keep_id fingerprint component_id words word spans "
    "item_id window score quality statistics topic cell probability sampled line lines gone count site page_key a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 40_000)

# Covers null IDs and texts, blank and very long texts, a fully duplicated row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(4, 30)),
    (4, generate_text(4, 30)),
    (5, generate_text(5, 30)),
    (5, generate_text(6, 30)),
    (None, generate_text(7, 30)),
    (None, generate_text(4, 30)),
    (-8, "Ünï \U0001f600 CÖDÉ ſ K"),
    (9, LONG_TEXT),
    (10, LONG_TEXT[:100_000] + "#" + LONG_TEXT[100_000:]),
]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of ``(doc_id, text)``, optionally followed by ``lang`` and ``source``."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_ids_and_texts(docs: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs, asserting that the conflicting columns were passed through unchanged."""
    assert docs.columns == DOCUMENTS_SCHEMA.names + CONFLICTING_COLUMNS
    rows = docs.collect()
    assert all(set(row[len(DOCUMENTS_SCHEMA) :]) == {"extra"} for row in rows)
    return [row[:2] for row in rows]


def read_table_rows(archive_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{archive_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def fetch_sql_rows(archive_dir: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(table, pq.read_table(f"{archive_dir}/{table}.parquet"))
    return connection.execute(query).fetchall()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
