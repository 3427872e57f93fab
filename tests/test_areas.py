"""Reports stored by place: equal results from few files. All positions are made up for the test."""

import random
import tempfile

from wakeline.operators import areas


def test_area_is_read_from_few_files(spark):
    rng = random.Random(9)
    rows = [(rng.uniform(-90, 90), rng.uniform(-180, 180), "a", n) for n in range(4000)]
    rows += [(10.0, 20.0, "b", n) for n in range(2000)] + [(90.0, 180.0, "c", 1), (-90.0, -180.0, "c", 2)]
    path = tempfile.mkdtemp(prefix="wakeline-areas-") + "/stored"
    df = spark.createDataFrame(rows, "lat double, lon double, src_file string, line_no long")
    areas.by_place(df, 100).write.parquet(path)
    stored = spark.read.parquet(path)
    files = areas.file_extents(stored).cache()
    count = files.count()
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert count > 40 and max(sizes) < 400  # the crowded place is dealt to many files
    for south, west, north, east in [(-20, 30, 5, 60), (80, 170, 90, 180), (9, 19, 11, 21), (5, 5, 5, 5)]:
        box = {"lat_min": south, "lat_max": north, "lon_min": west, "lon_max": east}
        found = areas.reports_within(stored, files, box)
        want = sorted(r for r in rows if south <= r[0] <= north and west <= r[1] <= east)
        assert sorted(map(tuple, found.collect())) == want
        if len(want) < 1000:
            assert len(found.inputFiles()) < count / 4
