"""Change-feed loads: incremental upsert, streaming restarts and retention.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sitescope.plans import maintenance
from sitescope.sources.schemas import DEMOGRAPHIC_UPDATES
from sitescope.streaming import feed

T0 = dt.datetime(2024, 1, 1)


def make_feed(seed=3, n=400):
    rnd = random.Random(seed)
    keys = ["060750000001", "060750000002", " 060750000003", "60750000004", "060750000005"]
    rows = []
    for i in range(n):
        upd = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        late = rnd.random() < 0.15
        ing = upd + dt.timedelta(days=rnd.randint(2, 20) if late else 0, minutes=rnd.randint(1, 50))
        row = (i, keys[rnd.randrange(len(keys))], rnd.choice([None, rnd.randint(0, 3000)]), rnd.randint(0, 900),
               rnd.randint(-1, 200000), rnd.randint(0, 800), upd, ing,
               f"updates/{ing:%Y/%m/%d}/batch-{ing:%H}.parquet")
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)  # delivered twice
    # a tie on updated_at broken by change_id
    rows.append((10_000, keys[0], 1, 1, 1, 1, T0 + dt.timedelta(days=50), T0 + dt.timedelta(days=50, minutes=5),
                 f"updates/{T0 + dt.timedelta(days=50):%Y/%m/%d}/batch-00.parquet"))
    rows.append((10_001, keys[0], 2, 2, 2, 2, T0 + dt.timedelta(days=50), T0 + dt.timedelta(days=50, minutes=5),
                 f"updates/{T0 + dt.timedelta(days=50):%Y/%m/%d}/batch-00.parquet"))
    return rows


def naive_upsert(rows):
    """The load as written: batch after batch, only rows newer than the target's latest."""
    target = {}
    for name in sorted({r[8] for r in rows}):
        bound = max((v[6] for v in target.values()), default=None)
        taken = sorted({r for r in rows if r[8] == name and (bound is None or r[6] > bound)}, key=lambda r: (r[6], r[0]))
        for r in taken:
            target[r[1]] = r
    return {k: (v[0], v[6]) for k, v in target.items()}


@pytest.fixture()
def feed_df(spark):
    return spark.createDataFrame(make_feed(), DEMOGRAPHIC_UPDATES)


def test_upsert_equals_batch_loop_and_replays(spark, feed_df):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "target")
    want = naive_upsert(make_feed())
    got = {r["census_block_group"]: (r["change_id"], r["updated_at"]) for r in maintenance.incremental_upsert(spark, feed_df, path).collect()}
    assert got == want
    again = {r["census_block_group"]: (r["change_id"], r["updated_at"]) for r in maintenance.incremental_upsert(spark, feed_df, path).collect()}
    assert again == want


def test_upsert_in_two_loads_equals_one(spark, feed_df):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "target")
    files = sorted(r["source_file"] for r in feed_df.select("source_file").distinct().collect())
    cut = files[len(files) // 2]
    maintenance.incremental_upsert(spark, feed_df.filter(F.col("source_file") < cut), path)
    got = {r["census_block_group"]: (r["change_id"], r["updated_at"]) for r in maintenance.incremental_upsert(spark, feed_df, path).collect()}
    assert got == naive_upsert(make_feed())


def test_stopped_load_loses_nothing(spark, feed_df, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "target")
    files = sorted(r["source_file"] for r in feed_df.select("source_file").distinct().collect())
    first = feed_df.filter(F.col("source_file") < files[len(files) // 3])
    maintenance.incremental_upsert(spark, first, path)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(maintenance.store, "write_table", stop)
        maintenance.incremental_upsert(spark, feed_df, path)
    got = {r["census_block_group"]: (r["change_id"], r["updated_at"]) for r in maintenance.incremental_upsert(spark, feed_df, path).collect()}
    assert got == naive_upsert(make_feed())
    middle = files[len(files) // 2]
    then = {r["census_block_group"]: (r["change_id"], r["updated_at"]) for r in maintenance.target_after(spark, path, middle).collect()}
    assert then == naive_upsert([r for r in make_feed() if r[8] <= middle])


def _week(name):
    """Arrival week of a feed file name, the unit the tests deliver files in."""
    day = dt.datetime.strptime(name[8:18], "%Y/%m/%d")
    return f"{day.isocalendar()[0]}-{day.isocalendar()[1]:02d}"


def _write_files(spark, rows, folder, names):
    df = spark.createDataFrame(rows, DEMOGRAPHIC_UPDATES)
    for week in sorted({_week(n) for n in names}):
        members = [n for n in names if _week(n) == week]
        df.filter(F.col("source_file").isin(members)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"arrival={week}")
        )


def test_hourly_stream_counts_each_change_once(spark, feed_df):
    base = tempfile.mkdtemp(prefix="stream-")
    src, ck, out = (os.path.join(base, d) for d in ("src", "ck", "out"))
    rows = make_feed()
    names = sorted({r[8] for r in rows})
    weeks = sorted({_week(n) for n in names})
    first = [n for n in names if _week(n) in weeks[: len(weeks) // 3]]
    _write_files(spark, rows, src, first)
    feed.hourly_change_counts(spark, src, ck, out, max_files_per_trigger=2)
    _write_files(spark, rows, src, [n for n in names if n not in first])
    got = {r["hour_start"]: (r["changes"], r["late_changes"]) for r in feed.hourly_change_counts(spark, src, ck, out, max_files_per_trigger=2).collect()}
    want = {}
    for r in {r[0]: r for r in rows}.values():
        hour = r[6].replace(minute=0, second=0, microsecond=0)
        c, late = want.get(hour, (0, 0))
        want[hour] = (c + 1, late + ((r[7] - r[6]).total_seconds() > 24 * 3600))
    assert got == want


def test_hourly_stream_counts_late_files(spark):
    """Newest file first, one file a batch, a restart between them and a repeat in the last file."""
    base = tempfile.mkdtemp(prefix="stream-")
    src, ck, out = (os.path.join(base, d) for d in ("src", "ck", "out"))
    for n, day in enumerate((20, 9, 2, 20)):
        at = dt.datetime(2024, 5, day, 7, 30)
        rows = [(day, "k", 1, 1, 1, 1, at, at + dt.timedelta(hours=30), f"f{day}")]
        spark.createDataFrame(rows, DEMOGRAPHIC_UPDATES).write.parquet(f"{src}/part={n}")
        counts = feed.hourly_change_counts(spark, src, ck, out, max_files_per_trigger=1)
    assert sorted((r["hour_start"].day, r["changes"], r["late_changes"]) for r in counts.collect()) == [(2, 1, 1), (9, 1, 1), (20, 1, 1)]


def test_retention_drops_whole_days_and_cuts_only_the_boundary_day(spark, tmp_path):
    at = [dt.datetime(2024, 6, 29, 5), dt.datetime(2024, 6, 30, 23, 59), dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 1, 18), dt.datetime(2024, 7, 2, 1)]
    df = spark.createDataFrame([(i, "k", 1, 1, 1, 1, t, dt.datetime(2025, 1, 1), "f") for i, t in enumerate(at)], DEMOGRAPHIC_UPDATES)
    root = str(tmp_path)
    ids = lambda frame: sorted(r["change_id"] for r in frame.collect())
    keep = lambda as_of, inputs="a": maintenance.apply_retention(df, "updated_at", as_of.replace(tzinfo=dt.timezone.utc), 365, root, "feed", inputs)
    files = lambda: {p for p in glob.glob(f"{root}/feed/days/**/*.parquet", recursive=True)}

    before = keep(dt.datetime(2025, 7, 1))
    assert before.columns == df.columns and ids(before) == [2, 3, 4]
    written = files()
    later = keep(dt.datetime(2025, 7, 1, 12))  # half of one day goes
    assert ids(later) == [3, 4]
    new = files() - written
    assert new and all("_day=19905" in p for p in new) and written <= files()
    assert ids(before) == [2, 3, 4]  # readers of the previous version go on
    assert ids(keep(dt.datetime(2025, 7, 9))) == [] and ids(keep(dt.datetime(2025, 6, 30), "b")) == [1, 2, 3, 4]
