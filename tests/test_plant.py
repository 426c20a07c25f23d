"""Plant CSV exports: line classification, typing, validation, long form and alerts."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from plantpulse.plans import plant
from plantpulse.sources.plant_csv import PLANT_COLUMNS
from tests import reference_impl as ref

NUM = re.compile(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$")
FECHA = re.compile(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$")


def py_lines(body: str):
    """(line_no, kind, fields, header, sep) per physical line."""
    pieces = body.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]

    def clean(s):
        if s.startswith("\ufeff"):
            s = s[1:]
        return s[:-1] if s.endswith("\r") else s

    header = clean(pieces[0])
    sep = ";" if ";" in header else ","
    out = []
    for i, p in enumerate(pieces, 1):
        t = clean(p)
        kind = "header" if t == header else ("empty" if t == "" else "data")
        out.append((i, kind, t.split(sep), header.split(sep), sep))
    return out


def py_num(s):
    return float(s) if s is not None and NUM.match(s) else None


def py_time(s):
    if not FECHA.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%d/%m/%Y %H:%M").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def py_readings(files):
    out = []
    for f in files:
        for line_no, kind, fields, header, _ in py_lines(f["body"]):
            if kind != "data":
                continue
            vals = {}
            for m, src in (("motor_power", "Par agitador"), ("pressure", "P abs SW mb"), ("temperature", "Tª SW")):
                pos = header.index(src) if src in header else None
                vals[m] = py_num(fields[pos]) if pos is not None and pos < len(fields) else None
            out.append({"path": f["path"], "line_no": line_no, "time": fields[0], "event_ts": py_time(fields[0]), **vals})
    return out


# A made-up export with every kind of dirt: BOM, ';', CRLF, repeated header,
# short line, '--', empty cells, a repeated minute, an empty line and no final
# line break.
HEADER = ";".join(PLANT_COLUMNS)
DIRTY = (
    "\ufeff" + HEADER + "\r\n"
    "02/07/2031 6:10;;3.5;17.25;1.0;4100.0;2.5;610.0;58.5;301.75;640.0;41.0;41.5;43\r\n"
    "02/07/2031 6:11;;3.5;88.0;1.0;4150.5;2.0;612.25;590.0;302.0;640.0;41.0;42.0;--\r\n"
    + HEADER + "\r\n"
    "02/07/2031 6:11;;4.0;9.5;1.0;4200.0;2.0;615.0;63;303.5;641.0;41.5;42.0;48\r\n"
    "02/07/2031 6:12;;4.0\r\n"
    "\r\n"
    "77/07/2031 6:13;;x;;1.5;4180.0;2.25;611.5;;300.0;639.0;40.5;41.0;51.5"
)
CLEAN = HEADER.replace(";", ",") + "\n02/07/2031 6:20,,2.0,13,1.0,7,3.0,8,57,9,6,44.0,44.5,49\n"


@pytest.fixture(scope="module")
def built_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("plant-tables")
    spark.createDataFrame([("a.csv", DIRTY), ("b.csv", CLEAN)], "path string, body string").write.parquet(
        str(folder / "plant_files.parquet")
    )
    return str(folder)


def test_built_file_readings(spark, built_dir):
    files = [{"path": "a.csv", "body": DIRTY}, {"path": "b.csv", "body": CLEAN}]
    exp = {(r["path"], r["line_no"]): r for r in py_readings(files)}
    got = {(r.path, r.line_no): r for r in plant.plant_history_load(spark, built_dir).collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert (g.time, g.motor_power, g.pressure, g.temperature) == (e["time"], e["motor_power"], e["pressure"], e["temperature"])
        assert (g.event_ts is None) == (e["event_ts"] is None)
    assert len({g.id for g in got.values()}) == len(got)


def test_built_file_validation(spark, built_dir):
    v = {r.path: r for r in plant.plant_csv_validation(spark, built_dir).collect()}
    a = v["a.csv"]
    assert (a.separator, a.has_bom, a.n_data_lines, a.n_header_repeats) == (";", True, 5, 1)
    assert (a.n_short_lines, a.n_bad_cells, a.n_bad_fecha, a.n_repeated_minutes) == (1, 2, 1, 1)
    b = v["b.csv"]
    assert (b.separator, b.has_bom, b.n_data_lines, b.n_header_repeats, b.n_short_lines) == (",", False, 1, 0, 0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_table_files(spark, name):
    from tests.conftest import data_dir

    folder = data_dir(name)
    files = pq.read_table(f"{folder}/plant_files.parquet").to_pylist()
    exp = py_readings(files)
    got = plant.plant_history_load(spark, folder).collect()
    assert len(got) == len(exp)
    gk = {(r.path, r.line_no): (r.time, r.motor_power, r.pressure, r.temperature) for r in got}
    ek = {(r["path"], r["line_no"]): (r["time"], r["motor_power"], r["pressure"], r["temperature"]) for r in exp}
    assert gk == ek

    counts = Counter()
    for r in exp:
        for m in ref.METRICS:
            if r[m] is not None:
                counts[(r["path"], m, ref.colour(m, r[m]))] += 1
    got_counts = {(r.path, r.metric, r.colour): r.n_lines for r in plant.plant_band_counts(spark, folder).collect()}
    assert got_counts == dict(counts)

    alerts = ref.window_alerts([r for r in exp if r["event_ts"] is not None], ts_key="event_ts")
    got_alerts = {(None, ref.micros(r.window_start), r.metric): r for r in plant.plant_history_alerts(spark, folder).collect()}
    assert got_alerts.keys() == alerts.keys()
    assert all(got_alerts[k].status.endswith("_" + c) and ref.same_float(got_alerts[k].mean, m) for k, (m, c, _) in alerts.items())

    n_data = defaultdict(int)
    for r in exp:
        n_data[r["path"]] += 1
    long = plant.plant_wide_to_long(spark, folder)
    assert long.count() == 13 * len(exp)


def test_direct_producer_publish_round_trip(spark, built_dir):
    import json

    out = plant.direct_producer_publish(spark, built_dir).collect()
    assert len(out) == 6
    for r in out:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == ["id", "time", "motor_power", "pressure", "temperature"]
        assert (obj["id"], obj["time"], obj["motor_power"], obj["pressure"], obj["temperature"]) == (
            r.id, r.time, r.motor_power, r.pressure, r.temperature,
        )


def test_csv_files_on_disk_read_like_table_rows(spark, tmp_path):
    from plantpulse.sources.plant_csv import plant_readings, read_plant_files

    folder = tmp_path / "exports" / "unit00"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_bytes(DIRTY.encode("utf-8"))
    (folder / "b.csv").write_bytes(CLEAN.encode("utf-8"))
    (folder / "notes.txt").write_text("not an export")
    files = read_plant_files(spark, str(tmp_path / "exports"))
    got = plant_readings(files).collect()
    exp = py_readings([{"path": "a.csv", "body": DIRTY}, {"path": "b.csv", "body": CLEAN}])
    def key(r):
        return (r["time"], r["motor_power"], r["pressure"], r["temperature"])

    assert sorted(map(key, (r.asDict() for r in got)), key=repr) == sorted(map(key, exp), key=repr)
    assert {r.path.rsplit("/", 1)[-1] for r in got} == {"a.csv", "b.csv"}


def test_export_lines_as_readings_with_either_clock(spark, built_dir):
    import datetime as dt

    lines = plant.plant_history_load(spark, built_dir).collect()
    metrics = lambda r: (r.motor_power, r.pressure, r.temperature)
    source = plant.readings_source_time(spark, built_dir).collect()
    assert sorted(map(repr, ((r.time, *metrics(r)) for r in source))) == sorted(map(repr, ((r.time, *metrics(r)) for r in lines)))
    ingest = plant.readings_ingest_time(spark, built_dir).collect()
    assert sorted(map(repr, map(metrics, ingest))) == sorted(map(repr, map(metrics, lines)))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert all(abs(now - dt.datetime.fromisoformat(r.time)) < dt.timedelta(minutes=5) for r in ingest)
    for rows in (source, ingest):
        assert len({r.id for r in rows}) == len(rows) > 0


def test_empty_export_is_reported(spark, tmp_path):
    spark.createDataFrame([("empty.csv", "")], "path string, body string").write.parquet(f"{tmp_path}/plant_files.parquet")
    (row,) = plant.plant_csv_validation(spark, str(tmp_path)).collect()
    assert (row.path, row.n_data_lines, row.n_header_repeats, row.n_repeated_minutes) == ("empty.csv", 0, 0, 0)


def test_export_read_in_blocks_keeps_its_lines(spark, tmp_path):
    from plantpulse.sources.plant_csv import export_lines, plant_lines, read_plant_files

    folder = tmp_path / "years"
    folder.mkdir()
    rows = DIRTY.split("\n", 1)[1] + "\n"
    (folder / "long.csv").write_bytes((DIRTY + "\n" + rows * 40).encode("utf-8"))
    (folder / "dirty.csv").write_bytes(DIRTY.encode("utf-8"))
    (folder / "clean.csv").write_bytes(CLEAN.encode("utf-8"))
    (folder / "empty.csv").write_bytes(b"")
    whole = plant_lines(read_plant_files(spark, str(folder))).where("path NOT LIKE '%/empty.csv'")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "700")
    try:
        lines = export_lines(spark, str(folder), str(tmp_path / "staging"))
        got = lines.collect()
    finally:
        spark.conf.set(name, before)
    assert spark.read.parquet(str(tmp_path / "staging" / "blocks")).count() > 20
    order = lambda r: (r.path, r.line_no)
    assert sorted(got, key=order) == sorted(whole.collect(), key=order)


def test_folder_of_exports_loads_like_the_table(spark, built_dir, tmp_path):
    (tmp_path / "a.csv").write_bytes(DIRTY.encode("utf-8"))
    (tmp_path / "b.csv").write_bytes(CLEAN.encode("utf-8"))
    rows = lambda df: sorted(repr((r.path.rsplit("/", 1)[-1], r.line_no, r.time, r.event_ts, r.motor_power, r.pressure, r.temperature)) for r in df.collect())
    assert rows(plant.load_export_folder(spark, str(tmp_path))) == rows(plant.plant_history_load(spark, built_dir)) != []
