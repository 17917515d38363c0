"""Delivered CSV files: records across line breaks and file blocks, and malformed ones."""

import csv
import io
import logging
import random

import pytest

from placemart.sources import delivery
from placemart.sources.tables import MissingInputError, SourceTables


def write(path, rows, header=None, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(([header] if header else []) + rows)
    path.write_bytes(out.getvalue().encode())


@pytest.mark.parametrize("split", ["134217728", "700"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_no_record_is_lost_between_file_blocks(spark, tmp_path, split, end, caplog):
    random.seed(4)
    field = lambda: random.choice(["plain", "", "a, b", 'say "so"', "two\nlines", "\n\n\n" * random.randrange(80), "é" * 9, '"\n"'])
    rows = [[str(i), field(), field()] for i in range(700)]
    write(tmp_path / "x.csv" / "deep" / "one.csv", rows[:600] + [["short"], ["1", "2", "3", "4"]], end=end)
    write(tmp_path / "x.csv" / "two.csv", rows[600:], end=end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        with caplog.at_level(logging.INFO):
            found = delivery.read_delivered_csv(spark, str(tmp_path / "x.csv"), ["id", "a", "b"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found.collect())) == sorted(
        (tuple(v or None for v in row) for row in rows), key=lambda r: r[0])
    assert "2 malformed records were skipped" in caplog.text


def test_columns_go_by_name(spark, tmp_path):
    write(tmp_path / "a" / "certificates.csv", [["1", "x\ny"], ["2"]], ["A", "B"])
    write(tmp_path / "b" / "c" / "certificates.csv", [["z", "3", "w"], ["", "4", ""]], ["B", "A", "C"])
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "only_header.csv").write_text("A,B\n")
    (tmp_path / "LICENCE.txt").write_text("none of these\n")
    found = delivery.read_delivered_csv(spark, str(tmp_path), pattern="*.csv").select("A", "B", "C")
    assert sorted(map(tuple, found.collect())) == [("1", "x\ny", None), ("3", "z", "w"), ("4", None, None)]


def test_an_open_quote_and_missing_files_fail(spark, tmp_path):
    (tmp_path / "x.csv").write_text('1,"never closed\n2,b\n3,c\n')
    with pytest.raises(Exception, match="a quote is never closed"):
        delivery.read_delivered_csv(spark, str(tmp_path), ["id", "a"]).count()
    (tmp_path / "energy_certs.csv").mkdir()
    with pytest.raises(MissingInputError, match="energy_certs"):
        SourceTables(spark, str(tmp_path)).energy_certs
