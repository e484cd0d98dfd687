"""Delimited text files of other tools, read without changing a character.

A quoted field may hold line breaks, so where a record begins depends on all quotes before it. Large files are still read in
parallel: every piece of a file is scanned for both cases, that it begins inside a quoted field and that it doesn't. How the
pieces of a file follow each other then tells which case holds. Only records of several lines are gathered by a shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.session import run_dir

QUOTE, MARK = '"', "\ufeff"
BLANKS = " \t\r\f\v"
LINES = ("file string, start bigint, line bigint, text string, record_out bigint, whole_out boolean, open_out boolean, "
         "record_in bigint, whole_in boolean, open_in boolean")


def quote_end(text: str, at: int) -> int:
    """The place after the quote that closes a field whose text begins at ``at``; -1 if none does."""
    while (at := text.find(QUOTE, at)) >= 0:
        if not text.startswith(QUOTE, at + 1):
            return at + 1
        at += 2
    return -1


def ends_inside(text: str, sep: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field, given whether it begins in one."""
    if QUOTE not in text:
        return inside
    at = 0
    while True:
        if inside or text.startswith(QUOTE, at):
            at = quote_end(text, at if inside else at + 1)
            if at < 0:
                return True
            inside = False
        at = text.find(sep, at)
        if at < 0:
            return False
        at += len(sep)


def split_record(text: str, sep: str) -> list[str | None]:
    """The fields of a record, empty ones as None. What follows a closing quote before the separator is kept."""
    if QUOTE not in text:
        return [field or None for field in text.split(sep)]
    fields, at = [], 0
    while True:
        value = ""
        if text.startswith(QUOTE, at):
            end = quote_end(text, at + 1)
            end = end if end >= 0 else len(text) + 1
            value, at = text[at + 1:end - 1].replace(QUOTE * 2, QUOTE), end
        end = text.find(sep, at)
        fields.append(value + (text[at:end] if end >= 0 else text[at:]) or None)
        if end < 0:
            return fields
        at = end + len(sep)


def raw_lines(spark: SparkSession, path: str | list[str], line_break: bytes) -> DataFrame:
    """``file, start, line``: the bytes between line breaks, with the file and the place where its piece starts."""
    # every byte is a character of Latin-1, so this names the bytes of a line break in any encoding
    rows = spark.read.options(lineSep=line_break.decode("latin-1"), encoding="ISO-8859-1").text(path)
    return rows.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))


def byte_order(spark: SparkSession, path: str | list[str], encoding: str) -> str:
    """``encoding`` with its byte order, which the first bytes of a file tell if the name doesn't."""
    name = codecs.lookup(encoding).name
    if name not in ("utf-16", "utf-32"):
        return name
    first = raw_lines(spark, path, b"\n").where("start = 0").first()
    begin = bytes(first.line[:4]) if first else b""
    return name + ("-be" if begin[:1] in (b"\x00", b"\xfe") else "-le")


def scan_lines(lines: DataFrame, sep: str, encoding: str) -> DataFrame:
    """Each line decoded, with the number of its record in the piece for a piece that begins outside a quoted field and for one that
    begins inside. The number is null for skipped lines, and 0 where a record of an earlier piece goes on."""
    unit = len("\n".encode(encoding))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece, number, inside, count = None, 0, [False, True], [0, 0]
        for batch in batches:
            out = []
            for file, start, raw in zip(batch["file"], batch["start"], batch["line"]):
                if (file, start) != piece:
                    piece, number, inside, count = (file, start), 0, [False, True], [0, 0]
                if len(raw) % unit:
                    raise ValueError(f"{file}: a character of {encoding} holds the bytes of a line break; convert the file to UTF-8")
                text = bytes(raw).decode(encoding)
                if start == 0 and number == 0:
                    text = text.removeprefix(MARK)
                row = [file, start, number, text]
                for case in (0, 1):
                    began = inside[case]
                    if not began and not text.strip(BLANKS):
                        row += [None, False, False]
                        continue
                    count[case] += not began
                    inside[case] = ends_inside(text, sep, began)
                    row += [count[case], not began and not inside[case], inside[case]]
                out.append(row)
                number += 1
            frame = pd.DataFrame(out, columns=["file", "start", "line", "text", "record_out", "whole_out", "open_out", "record_in", "whole_in", "open_in"])
            yield frame.astype({"record_out": "Int64", "record_in": "Int64"})

    return lines.mapInPandas(run, LINES)


def follow_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """For the pieces of one file, whether each begins inside a quoted field, and how many records begin before it."""
    inside, before, out = False, 0, []
    for row in pieces.sort_values("start").itertuples():
        out.append((row.file, row.start, inside, before))
        before += row.records_in if inside else row.records_out
        inside = row.ends_in if inside else row.ends_out
    return pd.DataFrame(out, columns=["file", "start", "inside", "before"])


def read_records(spark: SparkSession, path: str | list[str], sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """``file, record, position, field, value`` for every field of the delimited files under ``path``.

    The first line that isn't blank is the header, and ``record`` numbers the records after it from 1; blank lines outside quotes are
    skipped. ``position`` runs from 0 to the end of the header or of the record, whichever is longer. ``field`` is the header's
    name there. Values stay as typed, outer spaces and backslashes too; empty and missing ones are null. Only a double quote
    at the start of a field quotes it. Lines end with a line feed, or a carriage return and one.

    ``encoding`` is any that Python knows, with or without a byte-order mark. A record must fit in memory, so a quote that is never
    closed in a very large file fails.
    """
    encoding = byte_order(spark, path, encoding)
    stored = f"{run_dir(spark, 'text-files')}/lines"
    scan_lines(raw_lines(spark, path, "\n".encode(encoding)), sep, encoding).write.parquet(stored)
    lines = spark.read.parquet(stored)

    pieces = lines.groupBy("file", "start").agg(
        F.coalesce(F.max("record_out"), F.lit(0)).alias("records_out"), F.coalesce(F.max("record_in"), F.lit(0)).alias("records_in"),
        F.max_by("open_out", "line").alias("ends_out"), F.max_by("open_in", "line").alias("ends_in"))
    begins = pieces.groupBy("file").applyInPandas(follow_pieces, "file string, start bigint, inside boolean, before bigint")
    placed = lines.join(begins, ["file", "start"]).select(
        "file", "start", "line", "text", (F.col("before") + F.when(F.col("inside"), F.col("record_in")).otherwise(F.col("record_out")) - 1).alias("record"),
        F.when(F.col("inside"), F.col("whole_in")).otherwise(F.col("whole_out")).alias("whole")).where("record IS NOT NULL")
    several = placed.where("NOT whole").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "line", "text"))).alias("parts"))
    records = placed.where("whole").select("file", "record", "text").unionByName(
        several.select("file", "record", F.array_join(F.col("parts.text"), "\n").alias("text")))

    @F.pandas_udf("array<string>")
    def fields(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: split_record(text.removesuffix("\r"), sep))

    records = records.select("file", "record", fields("text").alias("value"))
    headers = records.where("record = 0").select("file", F.col("value").alias("field"))
    cells = records.where("record > 0").join(headers, "file").select("file", "record", F.posexplode(F.arrays_zip("field", "value")).alias("position", "cell"))
    return cells.select("file", "record", "position", "cell.field", "cell.value")
