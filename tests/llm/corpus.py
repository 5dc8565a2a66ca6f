"""Small synthetic test corpora: random text in artificial languages, and edge-case rows."""

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.definitions import build_definition_sql
from tests.made_up import frame

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu mo",
    "ru": "жа ло ви ше ду ры пе мя",
    "zh": "山 水 火 木 金 土 日 月",
}

# Output and intermediate column names used by the operators, which may collide with a caller's input columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "fingerprint",
        "component_id",
        "identity",
        "copies",
        "count",
        "score",
        "guess",
        "lang_pred",
        "predicted",
    ),
    *(
        "toxic",
        "draw",
        "key",
        "size",
        "target",
        "document",
        "shard",
        "bin_id",
        "cluster",
        "digest",
        "license",
    ),
    *(
        "sketch",
        "host",
        "path",
        "rule",
        "verdict",
        "rank",
        "query_id",
        "tile",
        "_piece",
    ),
)


def generate_text(seed: int, num_words: int = 60, language: str = "ka") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (1, None, "ka", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n", "ka", None),
    (4, "12 + 34 = 46", "ka", "b"),
    (5, generate_text(5, 70_000), "ka", "b"),
    (6, generate_text(6), "ka", "a"),
    (6, generate_text(6), "ka", "a"),
    (7, generate_text(6), None, None),
    (8, generate_text(8), "ka", "a"),
    (8, generate_text(80), "ka", "b"),
    (None, generate_text(9), "ka", "a"),
    (None, None, None, None),
    (10, "Ka KI\u00a0tu É 😀", "ka", "b"),
]


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, padding short rows with nulls."""
    return frame(spark, DOCUMENT_COLUMNS, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("the caller's") for name in CONFLICTING_COLUMN_NAMES}
    )


def run_reference_query(query_name: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(build_definition_sql(query_name)).to_arrow_table()
