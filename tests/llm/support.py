"""Test helpers for generating text in synthetic languages and building small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ki ko ta ti to na ni mu ru se yo".split(),
    "south": "bla fle gro pri stu dra ven mor lis qué zan ció".split(),
    "west": "wh ough th ee sch ck ght wy dd ff ph xz".split(),
    "east": "жи ва но ст ру ще ль бы ко да пе мя".split(),
}


def random_words(seed: object, count: int, language: str = "north") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = Random(f"{language} {seed}")
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 80, language: str = "north") -> str:
    """Generate random text with 10 words per sentence and 40 words per line."""
    separators = {9: ". ", 19: ". ", 29: ". ", 39: ".\n"}
    text = "".join(
        w + separators.get(n % 40, " ")
        for n, w in enumerate(random_words(seed, count, language))
    )
    return text.rstrip(". \n") + "."


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that evaluating it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus one whose name requires quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))
