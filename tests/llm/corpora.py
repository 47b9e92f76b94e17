"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row",
        "row_key",
        "key",
        "id",
        "kept",
        "keep_id",
        "salt",
        "size",
        "digest",
        "count",
        "group",
    ),
    *(
        "content",
        "page",
        "rank",
        "rate",
        "copies",
        "start",
        "offset",
        "tree",
        "edits",
        "block",
    ),
    *(
        "host",
        "rule",
        "verdict",
        "score",
        "quality_score",
        "target",
        "a.b",
        "with space",
    ),
)
EDGE_CASE_TEXTS = [None, "", " \n\t", "one", "École 東京 \U0001f3b2 é", "a\x00b"]


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to test name collisions."""
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))
    df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, row_type)), schema
    )
    extra_cols = {
        name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_cols).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    sentences = (
        words(rng, min(9, n_words - offset)) for offset in range(0, n_words, 9)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
