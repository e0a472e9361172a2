"""CSV and plain-text sources and sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def _nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a comma-separated file with a header row; an empty field is missing.

    Quoted fields may hold line breaks, for which each file is read by one task; with
    ``line_breaks=False`` large files are split, but every line must be a record.

    Without a schema the types are inferred (one extra pass over the file);
    production jobs should pass one. NaN readings become NULL so that
    statistics skip them.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return _nan_to_null(reader.csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV part files with a header; quotes in text are doubled, as ``read_csv`` expects."""
    (df.write.mode(mode)
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or of every file in a folder, column ``value``."""
    return spark.read.text(path)


def write_key_values(df: DataFrame, key: str, value: str | Column, path: str) -> str:
    """Write ``key<TAB>value`` lines, sorted by key across the part files.

    Range partitioning on the key makes part ``i`` hold only keys below those
    of part ``i+1``, so the files read in order form one sorted listing, as a
    sorted reduce output would. Fails if ``path`` already exists.
    """
    val = F.col(value) if isinstance(value, str) else value
    line = F.concat_ws("\t", F.col(key).cast("string"), val.cast("string")).alias("value")
    (df.repartitionByRange(F.col(key))
       .sortWithinPartitions(F.col(key))
       .select(line)
       .write.mode("errorifexists").text(path))
    return path


def read_key_values(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    """Read back ``key<TAB>value`` lines written by :func:`write_key_values`."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        parts.getItem(0).alias(key), parts.getItem(1).cast(value_type).alias(value)
    )
