"""The CSV dialect for all reads and writes: RFC 4180 quoting, with values preserved verbatim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMON_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, the parser treats a NUL next to a quote as a second escape character and drops it.
READ_OPTIONS = {**_COMMON_OPTIONS, "multiLine": True, "charToEscapeQuoteEscaping": '"'}
WRITE_OPTIONS = {**_COMMON_OPTIONS, "quoteAll": True}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns. All must share a header and line ending (LF or CRLF)."""
    reader = spark.read.options(header=True, enforceSchema=False, **READ_OPTIONS)
    records = reader.csv(path, inferSchema=False)
    header = spark.read.text(path, lineSep="\n").first()
    if not (header and header.value.endswith("\r")):
        return records
    # Strip the CR manually: setting lineSep to CRLF would also convert CRLF inside values to LF.
    columns = [f"cell_{i}" for i in range(len(records.columns))]
    return (
        records.toDF(*columns)
        .filter(~F.col(columns[0]).eqNullSafe("\r"))
        .withColumn(
            columns[-1], F.nullif(F.regexp_replace(columns[-1], r"\r\z", ""), F.lit(""))
        )
        .toDF(*[name.removesuffix("\r") for name in records.columns])
    )
