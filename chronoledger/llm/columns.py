"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def valid_utf8(name: str) -> Column:
    """Sanitize a text column for Python UDFs: nulls become empty, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(or_empty(name))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex pattern in a text column."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def word_count(name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return count_matches(or_empty(name), WORD)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row.

    Exploding a single-element array stops the optimizer from inlining the expression into later
    filters and projections, each of which would otherwise re-evaluate it.
    """
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
