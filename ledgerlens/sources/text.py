"""CSV input and output for tables exported as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   infer: bool = False) -> DataFrame:
    """Read a headered CSV export (quoted fields may hold commas and newlines).

    With a declared ``schema`` no inference pass runs; ``infer=True`` is the
    convenience path for ad-hoc files.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", True).option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a DataFrame as headered CSV part files under ``path``.

    Text is written whole: Spark's CSV writer trims leading and trailing
    blanks unless told otherwise, which would change padded values.  A
    missing value is written as an empty field and an empty text as ``""``,
    so ``read_csv_table`` tells them apart again.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_in_order(spark: SparkSession, path: str, schema: T.StructType,
                      order: tuple[str, str] | list[str] = ("_file", "_row")) -> DataFrame:
    """Read a CSV export with two extra columns that give each row's input position.

    ``order[0]`` is the file path and ``order[1]`` a position within the
    file: the start offset of the split the row was read from, then an id
    that grows along the rows of that split.  A split is a contiguous byte
    range and its rows are read in order, so sorting on both columns
    reproduces file order exactly on any number of partitions; the
    positions are ordered, not consecutive.
    """
    file_col, row_col = order
    df = read_csv_table(spark, path, schema=schema)
    return df.select("*", F.col("_metadata.file_path").alias(file_col),
                     F.struct(F.col("_metadata.file_block_start").alias("split"),
                              F.monotonically_increasing_id().alias("id")).alias(row_col))
