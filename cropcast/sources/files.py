"""Delimited-text sources, for inputs delivered as CSV exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcast.functions import parse_decimal
from cropcast.operators.cleaning import conform

#: Column that holds the text of a record with too few or too many fields.
BAD_RECORD = "_bad_record"


def scan_csv(spark: SparkSession, path: str, columns: dict[str, str] | None = None,
             numbers: Iterable[str] = (), sep: str = ",") -> DataFrame:
    """UTF-8 text with a header; quoted fields may hold separators, quotes and line breaks.

    The header names the columns, in any order. `columns` maps headers to column
    names; a header that is missing raises MissingColumnsError, others are left
    out. `numbers` are read as doubles, where unreadable text and NaN become null; all
    other columns stay text. Empty fields are null. A record whose fields
    don't match the header comes with BAD_RECORD filled, which is null otherwise.

    Files with line breaks inside fields can't be split, so large exports should
    come as many files; each is read by one task.
    """
    reader = spark.read.options(header=True, sep=sep, escape='"', encoding="UTF-8", multiLine=True)
    headers = reader.csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*headers, BAD_RECORD)])
    # With enforceSchema off, a file whose header differs from the first file's is an error, not a mix-up.
    rows = reader.options(columnNameOfCorruptRecord=BAD_RECORD, enforceSchema=False).schema(schema).csv(path)
    columns = columns or {c: c for c in headers}
    rows = conform(rows, rename=columns, keep=[*columns.values(), BAD_RECORD], required=columns)
    numbers = set(numbers)
    texts = {c: F.when(F.col(c) != "", F.col(c)) for c in columns.values() if c not in numbers}
    values = {c: F.col(c).try_cast("double") for c in numbers}
    return rows.withColumns(texts | {c: F.when(~F.isnan(v), v) for c, v in values.items()})


def scan_csv_locale(spark: SparkSession, path: str, columns: dict[str, str] | None = None,
                    numbers: Iterable[str] = (), sep: str = ";") -> DataFrame:
    """The same for semicolon text with decimal commas: `numbers` read 12,5."""
    rows = scan_csv(spark, path, columns, sep=sep)
    return rows.withColumns({c: parse_decimal(c) for c in numbers})
