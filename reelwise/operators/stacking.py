"""Helpers for unioning multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the key of each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def count_rows(**dfs: DataFrame) -> dict[str, int]:
    """Count the rows of each DataFrame in a single query."""
    labels_df = union_with_label(
        {name: df.select() for name, df in dfs.items()}, "name"
    )
    return dict.fromkeys(dfs, 0) | dict(labels_df.groupBy("name").count().collect())
