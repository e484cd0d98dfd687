"""Delimited files of other tools against Python's own csv module, in several encodings and cut into small pieces."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tesoro.sources import text_files


def made_up_rows(seed: int, n: int) -> list[list[str]]:
    """Invented cells with separators, quotes, line breaks, backslashes and outer spaces."""
    pick = random.Random(seed)
    cells = ["", "x", " a ", "ñandú", 'say "hi"', "1;2", "two\nlines", "odd\r\nbreak", "\\N", "\\", "a\\;b", '"', "\n\n", "  ", '";"', "plain text"]
    return [["id", "name", "", "ñ"]] + [[str(i), *pick.choices(cells, k=pick.choice([0, 2, 3, 3, 3, 5]))] for i in range(1, n)]


def expected(rows: list[list[str]]) -> set[tuple]:
    head, out = rows[0], set()
    for number, row in enumerate(rows[1:], 1):
        for at in range(max(len(head), len(row))):
            out.add((number, at, (head[at] if at < len(head) else "") or None, (row[at] if at < len(row) else "") or None))
    return out


def read(spark, path, **how) -> set[tuple]:
    rows = [tuple(r)[1:] for r in text_files.read_records(spark, str(path), **how).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("encoding,mark", [("utf-8", ""), ("utf-8", "\ufeff"), ("cp1252", ""), ("utf-16", ""), ("utf-16-le", ""), ("UTF-16BE", "\ufeff"), ("utf-32", "")])
def test_any_encoding_gives_the_same_rows(spark, tmp_path, encoding, mark):
    rows, out = made_up_rows(1, 60), io.StringIO()
    csv.writer(out, delimiter=";", lineterminator="\r\n").writerows(rows)
    (tmp_path / "orders.csv").write_bytes((mark + out.getvalue()).encode(encoding))
    assert read(spark, tmp_path, encoding=encoding) == expected(rows)


@pytest.mark.parametrize("sep", [";", "\t", "|", "\\", "::"])
def test_pieces_of_a_file_fit_together(spark, tmp_path, sep):
    rows = made_up_rows(2, 400)
    text = "\n".join(sep.join('"' + c.replace('"', '""') + '"' if set(c) & set(sep + '"\n\r') else c for c in row) for row in rows)
    (tmp_path / "orders.txt").write_text(text, encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        assert text_files.raw_lines(spark, str(tmp_path), b"\n").select("start").distinct().count() > 10
        assert read(spark, tmp_path, sep=sep) == expected(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_blank_lines_stray_quotes_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\n  \na;b\n\n5" pipe; "x"\n \t\n"\n\n";\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("", encoding="utf-8")
    (tmp_path / "c.csv").write_text("only;header\n", encoding="utf-8")
    assert read(spark, tmp_path) == {(1, 0, "a", '5" pipe'), (1, 1, "b", ' "x"'), (2, 0, "a", "\n\n"), (2, 1, "b", None)}
