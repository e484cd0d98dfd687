"""Tables as delimited text files that read back without loss.

Every file starts with a line of column names, and every row is one line, so large files can be split. Text keeps all
its characters: backslash, line feed and carriage return are written as ``\\\\``, ``\\n`` and ``\\r``, and a missing value
as ``\\N``, so that null, empty and blank text differ. UTF-16 and UTF-32 are written with the low byte first and no mark. Timestamps are written in UTC with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

MISSING = "\\N"
ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"))


def _options(sep: str, encoding: str) -> dict[str, str]:
    # a byte-order mark would come before every line, so one order is fixed; a lone backslash would begin an escape
    encoding = {"UTF16": "UTF-16LE", "UTF32": "UTF-32LE"}.get(encoding.upper().replace("-", "").replace("_", ""), encoding)
    return {"sep": "\\\\" if sep == "\\" else sep, "encoding": encoding, "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _to_text(c: Column, kind) -> Column:
    if isinstance(kind, StringType):
        for plain, escaped in ESCAPES:
            c = F.replace(c, F.lit(plain), F.lit(escaped))
    elif isinstance(kind, TimestampType):
        seconds = (F.unix_micros(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        c = F.concat((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string"), F.lit("Z"))
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def _from_text(c: Column, kind) -> Column:
    text = F.coalesce(c, F.lit(""))
    value = F.when(text != MISSING, text)
    if not isinstance(kind, StringType):
        return value.cast(kind)
    # a doubled backslash first becomes one character that the text can't hold at this point, a line feed
    for escaped, plain in (("\\\\", "\n"), ("\\r", "\r")):
        value = F.replace(value, F.lit(escaped), F.lit(plain))
    return F.array_join(F.transform(F.split(value, r"\\n"), lambda part: F.replace(part, F.lit("\n"), F.lit("\\"))), "\n")


def write_delimited(df: DataFrame, path: str, sep: str = ";", encoding: str = "UTF-8") -> None:
    """Write ``df`` (columns of simple types) as delimited files under ``path``, a new folder."""
    rows = df.select(*[_to_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])
    rows.write.options(quoteAll="true", **_options(sep, encoding)).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """The rows of files that ``write_delimited`` made, with the types of ``schema``."""
    text = StructType()
    for f in schema.fields:
        text.add(f.name, "string")
    rows = spark.read.schema(text).options(**_options(sep, encoding)).csv(path)
    return rows.select(*[_from_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])
