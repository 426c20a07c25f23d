"""The raw table: appends beside a rewrite, compaction, interrupted rewrites; readings are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from plantpulse.plans import raw
from plantpulse.schemas import READING
from plantpulse.sinks import raw_table as rt

FIELDS = [("id", "STRING", "NULLABLE"), ("time", "STRING", "NULLABLE"), *[(m, "NUMERIC", "NULLABLE") for m in ("motor_power", "pressure", "temperature")]]


def readings(spark, *ids, day=1):
    at = dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"m-{i}", at, i, "t", 1.0, None, 3.0) for i in ids], READING)


def ids(df):
    return Counter(r["id"] for r in df.collect())


def test_no_append_is_lost_beside_a_rewrite(spark, tmp_path):
    table = str(tmp_path / "raw")
    rt.append_readings(spark, readings(spark, "a", "b"), table, FIELDS, "one")

    def change(rows):
        rt.append_readings(spark, readings(spark, "c"), table, FIELDS, "meanwhile")
        return rows

    assert ids(rt.rewrite(spark, table, change)) == Counter("abc")
    for label in ("one", "meanwhile", "again"):
        rt.append_readings(spark, readings(spark, "a", "b", "c"), table, FIELDS, label)
        assert ids(rt.read_raw_table(spark, table)) == Counter("abc")


def test_an_append_that_meets_the_switch_is_written_to_the_new_folder(spark, tmp_path, monkeypatch):
    table, real, calls = str(tmp_path / "raw"), rt.location, []
    rt.append_readings(spark, readings(spark, "a"), table, FIELDS, "one")
    old = real(spark, table)
    rt.rewrite(spark, table, lambda rows: rows)

    def late(*args):
        calls.append(args)
        return old if len(calls) == 1 else real(*args)

    monkeypatch.setattr(rt, "location", late)
    rt.append_readings(spark, readings(spark, "b"), table, FIELDS, "two")
    monkeypatch.undo()
    assert ids(rt.read_raw_table(spark, table)) == Counter("ab")


def test_compaction_changes_no_row(spark, tmp_path):
    table = str(tmp_path / "raw")
    for k in range(6):
        rt.append_readings(spark, readings(spark, f"r{k}", f"s{k}", day=1 + k % 2), table, FIELDS, f"b{k}")
    seed = spark.createDataFrame([("r0", None, None, None, None)] * 2, rt.RAW_TABLE)
    rt.seed_table(spark, seed, table)
    before = Counter(map(tuple, rt.read_raw_table(spark, table).collect()))
    for _ in range(2):
        out = raw.compact_raw_table(spark, table)
        assert out.columns == ["day", *rt.RAW_TABLE.names]
        assert Counter(tuple(r)[1:] for r in out.collect()) == before
        assert {str(r["day"]) for r in out.collect()} == {"2024-01-01", "2024-01-02", "None"}
        assert len(out.inputFiles()) == 3
    assert spark.table(rt.table_name(table)).count() == 14


def test_a_rewrite_that_breaks_off_leaves_the_table_whole(spark, tmp_path):
    table = str(tmp_path / "raw")
    rt.append_readings(spark, readings(spark, "a", "b"), table, FIELDS, "one")
    try:
        rt.rewrite(spark, table, lambda rows: rows.selectExpr("day", "raise_error('broken') AS id", "time", "motor_power", "pressure", "temperature"))
    except Exception as error:
        assert "broken" in str(error)
    assert ids(rt.read_raw_table(spark, table)) == Counter("ab")
    assert ids(raw.dedupe_raw_table(spark, table)) == Counter("ab")


def test_a_session_that_does_not_know_the_table_finds_the_last_complete_rewrite(spark, tmp_path):
    table = str(tmp_path / "raw")
    rt.seed_table(spark, spark.createDataFrame([("a", None, None, None, None)] * 3, rt.RAW_TABLE), table)
    raw.dedupe_raw_table(spark, table)
    spark.sql(f"DROP TABLE {rt.table_name(table)}")
    (tmp_path / "raw" / "data-9").mkdir()
    assert ids(rt.read_raw_table(spark, table)) == Counter("a")
