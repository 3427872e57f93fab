"""CSV track files: positional columns, line numbers across file splits, and
exactly-once ingest across restarts. All rows below are made up for the test."""

import csv
import io
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from wakeline.sources.sinks import read_predictions, write_predictions
from wakeline.sources.track_csv import read_track_csv
from wakeline.streaming.ingest import IngestPaths, ingest_once

# Made-up track files: a header whose names are ignored, an empty speed, a
# NaN heading, Chinese labels, an empty file, and junk beside them.
FILES = {
    "landing/d0/train/11.csv": "id,a,b,c,d,e,f\n11,22.0,115.0,1.5,0,1110 23:40:00,拖网\n"
                               "11,22.5,115.25,,NaN,1110 23:50:00,拖网\n11,22.75,115.5,2.0,90,bad,拖网\n",
    "landing/d0/train/12.csv": "x\n" + "".join(f"12,{30 + i / 100},{120 + i / 100},{i % 7}.0,{i},1105 08:{i % 60:02d}:00,围网\n"
                                               for i in range(40)),
    "landing/d0/test/21.csv": "h,e,a,d,e,r,s\n21,25.0,121.0,3.0,45,1106 09:00:00,\n",
    "landing/d0/test/22.csv": "only,a,header\n",
    "landing/d0/test/sub/.DS_Store": "junk",
    "landing/d0/test/readme.txt": "not a track",
}


def _land(root, files):
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="wakeline-landing-")
    _land(root, FILES)
    return root


def _expected():
    out = []
    for rel, text in FILES.items():
        if not rel.endswith(".csv"):
            continue
        for i, line in enumerate(text.splitlines()[1:], start=1):
            out.append((rel, i, line.split(",")))
    return out


def _check(df):
    rows = {(r.src_file, r.line_no): r for r in df.collect()}
    want = _expected()
    assert len(rows) == len(want)
    for rel, i, fields in want:
        r = rows[(rel, i)]
        assert r.ship == int(fields[0]) and r.lat == float(fields[1]) and r.lon == float(fields[2])
        assert r.v == (float(fields[3]) if fields[3] else None)
        assert r.time == (fields[5] or None) and r.type == (fields[6] or None)
    assert str(rows[("landing/d0/train/11.csv", 2)].d) == "nan"
    assert rows[("landing/d0/train/11.csv", 1)].type == "拖网"


def test_read_track_csv_numbers_lines_across_splits(spark, landing):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        df = read_track_csv(spark, landing)
        assert df.columns == ["ship", "lat", "lon", "v", "d", "time", "type", "src_file", "line_no"]
        _check(df)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_read_chosen_files_only(spark, landing):
    df = read_track_csv(spark, landing, ["landing/d0/train/12.csv"])
    assert df.select("src_file").distinct().collect()[0].src_file == "landing/d0/train/12.csv"
    assert df.count() == 40 and df.agg(F.max("line_no")).first()[0] == 40


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark, landing, monkeypatch):
    from wakeline.streaming import ingest
    setting, seen, write = "spark.sql.sources.parallelPartitionDiscovery.parallelism", [], ingest._write_batch
    monkeypatch.setattr(ingest, "_write_batch", lambda *a: (seen.append(int(spark.conf.get(setting))), write(*a)))
    base, before = tempfile.mkdtemp(prefix="wakeline-ingest-"), spark.conf.get(setting)
    ingest_once(spark, IngestPaths(str(landing), f"{base}/points", f"{base}/quarantine", f"{base}/_checkpoint"))
    assert seen and max(seen) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(setting) == before


def test_ingest_is_exactly_once_across_restarts_and_relanding(spark, landing):
    watched = tempfile.mkdtemp(prefix="wakeline-watched-")
    base = tempfile.mkdtemp(prefix="wakeline-ingest-")
    paths = IngestPaths(watched, f"{base}/t", f"{base}/q", f"{base}/ck")
    rels = sorted(r for r in FILES)
    for part in (rels[:2], rels[2:]):
        for rel in part:
            os.makedirs(os.path.dirname(os.path.join(watched, rel)), exist_ok=True)
            shutil.copyfile(os.path.join(landing, rel), os.path.join(watched, rel))
        ingest_once(spark, paths, max_files_per_trigger=1)
    first = ingest_once(spark, paths)
    _check(first)
    shutil.copyfile(os.path.join(landing, rels[0]), os.path.join(watched, rels[0]))
    again = ingest_once(spark, paths)
    assert again.count() == first.count()
    quarantined = spark.read.parquet(paths.quarantine).collect()
    assert [(r.src_file, r.line_no, r.reason) for r in quarantined] == [("landing/d0/train/11.csv", 3, "bad_time")]


def test_prediction_sink_round_trip(spark):
    preds = spark.createDataFrame([(1, "拖网"), (2, "围网"), (3, "刺网")], "ship bigint, pred string")
    path = write_predictions(preds, tempfile.mkdtemp(prefix="wakeline-sub-") + "/out")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert sorted(fh.read().splitlines()) == ["1,拖网", "2,围网", "3,刺网"]
    assert sorted(read_predictions(spark, path).collect()) == sorted(preds.collect())


def test_replayed_batch_keeps_its_own_rows(spark, landing):
    from wakeline.streaming.ingest import _write_batch
    from wakeline.sources.track_csv import csv_reader
    base = tempfile.mkdtemp(prefix="wakeline-replay-")
    paths = IngestPaths(landing, f"{base}/t", f"{base}/q", f"{base}/ck")
    batch = csv_reader(spark).load(landing).select("*", "_metadata")
    _write_batch(batch, 0, paths)
    first = spark.read.parquet(paths.table).count()
    _write_batch(batch, 0, paths)
    assert spark.read.parquet(paths.table).count() == first == len(_expected())
    _write_batch(batch, 1, paths)
    assert spark.read.parquet(paths.table).count() == first


def test_quotes_and_commas_survive_writing_and_reading(spark):
    names = ['a "b" c', "a,b", '"', "back\\slash", ' " , "']
    path = tempfile.mkdtemp(prefix="wakeline-quotes-") + "/out"
    write_predictions(spark.createDataFrame(list(enumerate(names)), "ship long, pred string"), path)
    assert [r.pred for r in read_predictions(spark, path).orderBy("ship").collect()] == names
    written = "\n".join(r.value for r in spark.read.text(path).collect())
    assert [row[1] for row in csv.reader(written.splitlines())] == names
    root = tempfile.mkdtemp(prefix="wakeline-landing-")
    lines = io.StringIO()
    csv.writer(lines).writerows([["h"] * 7] + [[1, 2.0, 3.0, 4.0, 5.0, "1001 00:00:00", name] for name in names])
    _land(root, {"x.csv": lines.getvalue()})
    assert [r.type for r in read_track_csv(spark, root).orderBy("line_no").collect()] == names
