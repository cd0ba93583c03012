"""Delivered text files: values survive, bad records and files are set aside, and no file is loaded twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ordermart.sources import delivered
from ordermart.sources.delivered import DeliveredTable
from ordermart.sources.schemas import SourceColumn, SourceTable

TABLE = SourceTable(
    "notes",
    (
        SourceColumn("id", T.LongType(), "id"),
        SourceColumn("price", T.DecimalType(12, 2), "price"),
        SourceColumn("day", T.DateType(), "day"),
        SourceColumn("at", T.TimestampNTZType(), "at"),
        SourceColumn("note", T.StringType(), "note"),
    ),
)
DAY, AT = dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59, 59, 123456)


@pytest.fixture
def inbox(tmp_path):
    """Files made up for the test."""
    folder = tmp_path / "inbox"
    folder.mkdir()
    odd = 'a "quoted", \\ back\r\nslash\rand\n\n, ünï '
    good = 'id,price,day,at,note\n1,2.50,2024-02-29,2024-02-29 23:59:59.123456,"{}"\n2,,,,""\n3,-7,2024-02-29,2024-02-29T23:59:59.123456,\n'
    (folder / "a+1% é.csv").write_bytes(good.format(odd.replace('"', '""')).encode())
    other = "﻿note,extra,at,day,price,id\n" + "x" * 200_000 + ",?,,,.5,4\n"
    bad = ["n,,,unknown,1,5", "n,,,2024,1,6", "n,,,,1.005,7", 'n,,,,"1,5",8', "n,,,,99999999999,9", "n,,,,1,99999999999999999999", "n,,,2023-02-29,1,10", "n,,,", "n,,,,1,11,12", 'n,,,,1,11,"true",', 'n,,,,1,""']
    (folder / "b.csv").write_text(other + "\n".join(bad))
    (folder / "c.csv").write_text("id,price,day,note\n1,1,2024-01-01,n\n")
    (folder / "d.csv").write_text("id,id,price,day,at,note\n")
    (folder / "e.csv").write_text("")
    (folder / "_SUCCESS").write_text("")
    rows = {(1, Decimal("2.50"), DAY, AT, odd), (2, None, None, None, ""), (3, Decimal(-7), DAY, AT, None), (4, Decimal("0.50"), None, None, "x" * 200_000)}
    return folder, rows, bad


def test_files_are_loaded_once(spark, tmp_path, inbox):
    folder, want, bad = inbox
    table = DeliveredTable(spark, str(tmp_path / "table"), TABLE)
    assert table.rows().count() == table.files().count() == 0
    for _ in range(2):
        got = table.load(str(folder)).collect()
        assert len(got) == 4 and {tuple(r) for r in got} == want
        assert sorted(r.record for r in table.quarantine().collect()) == sorted(bad)
        files = {r.file_name: (r.status, r.reason, r.row_count, r.quarantined) for r in table.files().collect()}
        assert table.files().count() == len(files) == 5
    assert files["a+1% é.csv"] == ("loaded", None, 3, 0) and files["b.csv"] == ("loaded", None, 1, len(bad))
    assert files["c.csv"][:2] == ("rejected", "missing columns: at")
    assert files["d.csv"][:2] == ("rejected", "repeated columns: id")
    assert files["e.csv"][0] == "rejected"
    problems = {r.record: r.problem for r in table.quarantine().collect()}
    assert problems[bad[0]] == "day is not date" and problems[bad[7]] == "too few values"
    (folder / "a+1% é.csv").write_text("id,price,day,at,note\n")
    assert table.load(str(folder)).count() == 4
    assert table.files().where("reason = 'was delivered before with other contents'").count() == 1


def test_a_stop_before_the_log_repeats_the_files(spark, tmp_path, inbox, monkeypatch):
    folder, want, _ = inbox
    table = DeliveredTable(spark, str(tmp_path / "table"), TABLE)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(delivered, "append_rows", stop)
        with pytest.raises(KeyboardInterrupt):
            table.load(str(folder))
    assert table.files().count() == 0
    got = table.load(str(folder)).collect()
    assert len(got) == 4 and {tuple(r) for r in got} == want
