"""Stream jobs over small hand-built arriving files (all rows are made up)."""

import glob
import os

import pytest

from tests.fixtures import at, fare_rows, fares_df, ride_rows, rides_df
from tripstack.operators import rides as R
from tripstack.schemas import FARES, RIDES
from tripstack.streaming import jobs as J
from tripstack.streaming import pairing
from tripstack.streaming.leaders import tip_leader_corrections
from tripstack.streaming.runner import LateRowsError

SENTINEL_TIME = "09:00"


class Folder:
    """A source folder receiving one Parquet file per delivery, in order."""

    def __init__(self, spark, path, schema):
        self.spark, self.path, self.schema, self.tick = spark, path, schema, 1_000_000

    def deliver(self, rows):
        before = set(glob.glob(f"{self.path}/*.parquet"))
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)
        for f in sorted(set(glob.glob(f"{self.path}/*.parquet")) - before):
            self.tick += 10
            os.utime(f, (self.tick, self.tick))


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


TIP_FARES = [(1, 1, "00:00", 1), (2, 1, "00:15", 5), (3, 2, "00:59:59", 4), (4, 2, "01:00", 7), (5, 3, "01:30", 7)]


def test_hourly_tips_and_top_tipper(spark, scratch):
    src = Folder(spark, f"{scratch}/fares", FARES)
    src.deliver(fare_rows(TIP_FARES[:3]))
    src.deliver(fare_rows(TIP_FARES[3:]))
    src.deliver(fare_rows([(-1, -1, SENTINEL_TIME, 0)]))
    tips = J.hourly_driver_tips(spark, src.path, f"{scratch}/tips", max_delay="1 minute")
    got = [t for t in collect(tips, "window_end_ms", "driver_id", "tips") if t[1] != -1]
    assert len(got) == 4
    top = J.hourly_top_tipper(spark, src.path, f"{scratch}/top", max_delay="1 minute")
    got = [(t[1], float(t[2])) for t in collect(top, "window_end_ms", "driver_id", "tips") if t[1] != -1]
    assert got == [(1, 6.0), (2, 7.0)]


def test_top_tipper_withholds_open_hour(spark, scratch):
    src = Folder(spark, f"{scratch}/fares", FARES)
    src.deliver(fare_rows(TIP_FARES))
    top = J.hourly_top_tipper(spark, src.path, f"{scratch}/top", max_delay="1 minute")
    # The watermark (01:29) has closed the first hour only.
    assert collect(top, "driver_id") == [(1,)]
    src.deliver(fare_rows([(9, 9, "01:45", 0)]))
    top = J.hourly_top_tipper(spark, src.path, f"{scratch}/top", max_delay="1 minute")
    assert collect(top, "driver_id") == [(1,)]
    src.deliver(fare_rows([(10, 9, "02:30", 0)]))
    top = J.hourly_top_tipper(spark, src.path, f"{scratch}/top", max_delay="1 minute")
    assert collect(top, "driver_id") == [(1,), (2,)]


RIDES_IN = [(1, True, "00:00", -73.9, 40.7, -73.9, 40.7), (2, True, "00:01", -73.9, 40.7, -73.9, 40.7),
            (4, True, "00:03", -73.9, 40.7, -73.9, 40.7)]
FARES_IN = [(1, 1, "00:00:30", 1), (3, 1, "00:02", 1), (4, 1, "00:10", 1)]


def test_rides_with_fares_pairs_whatever_the_times(spark, scratch):
    rides = Folder(spark, f"{scratch}/rides", RIDES)
    fares = Folder(spark, f"{scratch}/fares", FARES)
    rides.deliver(ride_rows(RIDES_IN))
    fares.deliver(fare_rows(FARES_IN))
    out = J.rides_with_fares(spark, rides.path, fares.path, f"{scratch}/out")
    assert collect(out, "ride_id") == [(1,), (4,)]


def test_reconcile_three_outputs(spark, scratch):
    rides = Folder(spark, f"{scratch}/rides", RIDES)
    fares = Folder(spark, f"{scratch}/fares", FARES)
    rides.deliver(ride_rows(RIDES_IN))
    fares.deliver(fare_rows(FARES_IN))
    rides.deliver(ride_rows([(-1, True, SENTINEL_TIME, -73.9, 40.7, -73.9, 40.7)]))
    fares.deliver(fare_rows([(-1, -1, SENTINEL_TIME, 0)]))
    out = J.reconcile_rides_fares(spark, rides.path, fares.path, f"{scratch}/out", max_delay="1 minute")
    got = [t for t in collect(out, "status", "ride_id") if t[1] != -1]
    assert got == [("matched", 1), ("unmatched_fare", 3), ("unmatched_fare", 4), ("unmatched_ride", 2),
                   ("unmatched_ride", 4)]


def test_cleansing_and_withholding(spark, scratch):
    box_edge = (-74.05, 40.50, -73.70, 41.00)
    rows = [
        (1, True, "00:00", -73.9, 40.7, -73.8, 40.8),
        (2, True, "00:00", -73.9, 40.7, -74.2, 40.8),
        (3, True, "00:00", -74.2, 40.7, -73.9, 40.7),
        (4, True, "00:00", *box_edge),
        (999, True, "00:00", 0.0, 0.0, 0.0, 0.0),
        (1000, True, "00:00", 0.0, 0.0, 0.0, 0.0),
        (1001, True, "00:00", 0.0, 0.0, 0.0, 0.0),
        (999, False, "00:10", 0.0, 0.0, 0.0, 0.0),
    ]
    src = Folder(spark, f"{scratch}/rides", RIDES)
    src.deliver(ride_rows(rows))
    assert collect(J.ride_cleansing(spark, src.path, f"{scratch}/c"), "ride_id") == [(1,), (4,)]
    kept = collect(J.withheld_ride_starts(spark, src.path, f"{scratch}/w"), "ride_id")
    assert kept == [(1,), (2,), (3,), (4,), (999,), (1001,)]


def test_archive_resumes_without_loss_or_repeats(spark, scratch):
    src = Folder(spark, f"{scratch}/fares", FARES)
    src.deliver(fare_rows(TIP_FARES[:2]))
    J.archive_fare_stream(spark, src.path, f"{scratch}/a")
    src.deliver(fare_rows(TIP_FARES[2:] + TIP_FARES[2:3]))  # the last row repeats one already sent
    out = J.archive_fare_stream(spark, src.path, f"{scratch}/a")
    assert collect(out, "ride_id") == [(1,), (2,), (3,), (3,), (4,), (5,)]


def test_late_row_within_delay_counts_and_beyond_fails(spark, scratch):
    src = Folder(spark, f"{scratch}/fares", FARES)
    src.deliver(fare_rows([(1, 1, "03:00", 2), (2, 2, "05:00", 2)]))
    src.deliver(fare_rows([(3, 2, "04:40", 2)]))  # in time
    src.deliver(fare_rows([(-1, -1, SENTINEL_TIME, 0)]))
    tips = J.hourly_driver_tips(spark, src.path, f"{scratch}/t", max_delay="1 hour", max_files_per_trigger=1)
    assert len(collect(tips.where("driver_id > 0"), "driver_id")) == 3
    src.deliver(fare_rows([(4, 3, "01:00", 3)]))  # too late
    with pytest.raises(LateRowsError, match="1 rows"):
        J.hourly_driver_tips(spark, src.path, f"{scratch}/t", max_delay="1 hour", max_files_per_trigger=1)


@pytest.mark.parametrize("after", [0, 6])
def test_late_row_fails_every_later_call(spark, scratch, after):
    """Also when more batches follow than Spark keeps progress for."""
    src = Folder(spark, f"{scratch}/fares", FARES)
    src.deliver(fare_rows([(1, 1, "03:00", 2)]))
    src.deliver(fare_rows([(2, 2, "08:00", 2)]))
    run = lambda: J.hourly_driver_tips(spark, src.path, f"{scratch}/t", max_delay="1 hour", max_files_per_trigger=1)
    assert collect(run(), "driver_id") == [(1,)]
    src.deliver(fare_rows([(3, 3, "01:00", 3)]))  # too late
    for k in range(after):
        src.deliver(fare_rows([(10 + k, 4, "08:30", 1)]))
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 3)
    try:
        for _ in range(3):
            with pytest.raises(LateRowsError, match="1 rows"):
                run()
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)


def test_batch_without_a_count_of_late_rows_fails(spark, scratch):
    """As after a stop between the end of a batch and its count."""
    src = Folder(spark, f"{scratch}/fares", FARES)
    run = lambda: J.hourly_driver_tips(spark, src.path, f"{scratch}/t", max_delay="1 hour", max_files_per_trigger=1)
    src.deliver(fare_rows([(1, 1, "03:00", 2)]))
    run()
    kept = set(os.listdir(f"{scratch}/t/checkpoint-late-rows"))
    src.deliver(fare_rows([(2, 2, "08:00", 2)]))
    run()
    record = f"{scratch}/t/checkpoint-late-rows"
    for name in kept:
        open(f"{record}/{name}", "w").close()
    for name in set(os.listdir(record)) - kept:
        os.remove(f"{record}/{name}")
    src.deliver(fare_rows([(3, 2, "08:10", 2)]))
    with pytest.raises(LateRowsError):
        run()


def test_paired_rows_leave_the_state(spark, scratch):
    rides, fares = Folder(spark, f"{scratch}/rides", RIDES), Folder(spark, f"{scratch}/fares", FARES)
    place = (-73.9, 40.7, -73.8, 40.8)
    run = lambda: J.rides_with_fares(spark, rides.path, fares.path, f"{scratch}/out")
    rides.deliver(ride_rows([(1, True, "08:00", *place), (2, True, "08:01", *place)]))
    fares.deliver(fare_rows([(3, 1, "08:00", 1)]))
    assert run().count() == 0
    rides.deliver(ride_rows([(1, True, "08:00", *place), (3, True, "00:00", *place)]))  # a copy, and a late ride
    fares.deliver(fare_rows([(1, 1, "08:02", 0.1), (1, 1, "08:02", 0.1)]))
    run()
    fares.deliver(fare_rows([(1, 1, "08:02", 0.1)]))  # a copy after the match
    found = {r.ride_id: r for r in run().collect()}
    assert found.keys() == {1, 3} and run().count() == 2
    fare, ride = fares_df(spark, [(1, 1, "08:02", 0.1)]).first(), rides_df(spark, [(1, True, "08:00", *place)]).first()
    assert (found[1].tip, found[1].fare_event_time, found[1].ride_event_time, found[1].end_lat) == (fare.tip, fare.event_time, ride.event_time, ride.end_lat)
    state = spark.read.format("statestore").load(f"{scratch}/out/checkpoint").selectExpr("key.*", "value.*").collect()
    rows = {r[0]: str(r[1:]) for r in state}
    assert rows.keys() == {1, 2, 3} and "passenger_cnt" in rows[2] and all("_" not in rows[k] for k in (1, 3))


def test_jobs_without_a_delay_count_rows_of_any_age(spark, scratch):
    src = Folder(spark, f"{scratch}/rides", RIDES)
    place = (-73.9, 40.7, -73.9, 40.7)
    src.deliver(ride_rows([(1, True, "08:00", *place)]))
    src.deliver(ride_rows([(2, True, "00:01", *place), (1, True, "08:00", *place)]))
    out = J.dedupe_ride_events(spark, src.path, f"{scratch}/d", max_files_per_trigger=1)
    assert collect(out, "ride_id") == [(1,), (2,)]


def test_dedupe_and_durations(spark, scratch):
    src = Folder(spark, f"{scratch}/rides", RIDES)
    start = (7, True, "00:00", -73.9, 40.7, -73.9, 40.7)
    end = (7, False, "00:20", -73.9, 40.7, -73.9, 40.7)
    src.deliver(ride_rows([start, (8, True, "00:05", -73.9, 40.7, -73.9, 40.7)]))
    src.deliver(ride_rows([start, end]))
    assert collect(J.dedupe_ride_events(spark, src.path, f"{scratch}/d"), "ride_id", "is_start") == [
        (7, False), (7, True), (8, True)]
    d = J.ride_durations(spark, src.path, f"{scratch}/r")
    assert collect(d, "ride_id", "seconds") == [(7, 1200.0)]


def test_tip_leaders_are_announced_and_corrected(spark, scratch):
    """Driver 1 leads the first hour until a fare of driver 2 arrives an hour late."""
    src = Folder(spark, f"{scratch}/fares", FARES)
    late = [("fare", 3, at("01:50")), ("fare", 3, at("01:55")), ("ride", 1, at("05:00")), ("fare", 1, at("01:01"))]
    arrivals = spark.createDataFrame(late, "feed string, ride_id long, arrived_at timestamp")
    run = lambda: tip_leader_corrections(spark, src.path, arrivals, f"{scratch}/o", max_files_per_trigger=1)
    row = lambda r: (r.window_end_ms // 3_600_000 % 24, r.announced_driver_id, r.announced_tips and float(r.announced_tips), r.driver_id, float(r.tips), r.late_fares)
    src.deliver(fare_rows([(1, 1, "00:50", 5), (2, 2, "00:55", 3)]))
    assert run().count() == 0  # the hour may not be over
    src.deliver(fare_rows([(4, 7, "01:10", 1), (1, 1, "00:50", 5)]))
    assert [row(r) for r in run().collect()] == [(1, 1, 5.0, 1, 5.0, 0)]
    src.deliver(fare_rows([(3, 2, "00:20", 4)]))
    src.deliver(fare_rows([(5, 6, "04:00", 2)]))
    expected = [(1, 1, 5.0, 2, 7.0, 1), (2, 7, 1.0, 7, 1.0, 0)]
    assert sorted(row(r) for r in run().collect()) == expected == sorted(row(r) for r in run().collect())
    told = spark.read.parquet(f"{scratch}/o/news").groupBy("window_end_ms").count().orderBy("window_end_ms").collect()
    assert [r["count"] for r in told] == [2, 1]


def test_shortages(spark, scratch):
    a, b, out = (-73.99, 40.75), (-73.91, 40.71), (-75.0, 40.7)
    src = Folder(spark, f"{scratch}/rides", RIDES)
    src.deliver(ride_rows([(1, True, "00:14", *a, *b), (2, True, "00:15", *a, *b), (3, True, "00:20", *b, *a), (4, True, "00:20", *out, *a)]))
    src.deliver(ride_rows([(1, True, "00:14", *a, *b), (1, False, "00:40", *a, *b), (3, False, "01:10", *b, *a), (-1, True, SENTINEL_TIME, *a, *b)]))
    found = J.taxi_shortages(spark, src.path, f"{scratch}/s", max_delay="1 hour")
    cells = {(-3700, 2037): "a", (-3696, 2035): "b"}
    at = lambda r: (r.window_end.hour * 60 + r.window_end.minute, r.rank, cells[r.cell_x, r.cell_y], r.pickups, r.dropoffs)
    got = sorted(at(r) for r in found.where("window_end < '2024-01-01 08:00'").collect())
    assert got == [(15, 1, "a", 1, 0), (30, 1, "a", 2, 0), (30, 2, "b", 1, 0), (45, 1, "a", 2, 0), (60, 1, "a", 2, 0)]


def test_shifts_split_after_more_than_gap(spark, scratch):
    src = Folder(spark, f"{scratch}/rides", RIDES)
    times = ["00:00", "00:30", "01:00", "01:30:01", "02:00"]
    src.deliver(ride_rows([(i, True, t, -73.9, 40.7, -73.9, 40.7) for i, t in enumerate(times)]))
    src.deliver(ride_rows([(-1, True, SENTINEL_TIME, -73.9, 40.7, -73.9, 40.7)]))
    out = J.driver_shifts(spark, src.path, f"{scratch}/s", max_delay="1 minute")
    got = [r["rides"] for r in out.orderBy("shift_start").collect()]
    assert got[:2] == [3, 2]


def test_stream_tag_counts_count_repeats_once(spark, scratch):
    from tripstack.schemas import POST_LINES

    src = Folder(spark, f"{scratch}/lines", POST_LINES)
    row = '<row Id="1" PostTypeId="1" CreationDate="2012-01-01T00:00:00.000" Tags="&lt;a&gt;&lt;a&gt;" />'
    src.deliver([(0, "f", 0, row)])
    J.stream_tag_counts(spark, src.path, f"{scratch}/o")
    src.deliver([(1, "f", 1, row), (2, "f", 2, row.replace('Id="1"', 'Id="2"'))])
    out = J.stream_tag_counts(spark, src.path, f"{scratch}/o")
    assert collect(out, "year", "tag", "count") == [(2012, "a", 4)]


def test_batch_operators_agree_with_fixture(spark):
    fares = fares_df(spark, TIP_FARES)
    assert R.hourly_tips(fares).count() == 4
    top = collect(R.hourly_top_tipper(fares), "driver_id", "tips")
    # Drivers 2 and 3 tie in the second hour; the smaller id wins.
    assert [(d, float(t)) for d, t in top] == [(1, 6.0), (2, 7.0)]
    rec = R.reconcile(R.withhold_rides(rides_df(spark, RIDES_IN)), fares_df(spark, FARES_IN))
    assert collect(rec, "status", "ride_id") == [("matched", 1), ("unmatched_fare", 3), ("unmatched_fare", 4),
                                                 ("unmatched_ride", 2), ("unmatched_ride", 4)]


def test_many_rides_share_a_pairing_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(pairing, "BUCKETS", 7, raising=False)
    rides, fares = Folder(spark, f"{scratch}/rides", RIDES), Folder(spark, f"{scratch}/fares", FARES)
    rides.deliver(ride_rows([(k, True, "08:00", -73.9, 40.7, -73.8, 40.8) for k in range(1, 41)]))
    fares.deliver(fare_rows([(k, 1, "08:02", 1) for k in range(21, 61)]))
    out = J.rides_with_fares(spark, rides.path, fares.path, f"{scratch}/out")
    assert collect(out, "ride_id") == [(k,) for k in range(21, 41)]
    assert spark.read.format("statestore").load(f"{scratch}/out/checkpoint").count() == 7


def test_reconcile_keeps_no_state_for_ride_ends(spark, scratch):
    rides, fares = Folder(spark, f"{scratch}/rides", RIDES), Folder(spark, f"{scratch}/fares", FARES)
    place = (-73.9, 40.7, -73.8, 40.8)
    rides.deliver(ride_rows([(1, True, "08:00", *place), (2, False, "08:01", *place)]))
    fares.deliver(fare_rows([(1, 1, "08:00", 1), (3, 1, "08:00", 1)]))
    J.reconcile_rides_fares(spark, rides.path, fares.path, f"{scratch}/out", max_delay="2 hours")
    found = set()
    for op in spark.read.format("state-metadata").load(f"{scratch}/out/checkpoint").where("operatorName = 'dedupe'").select("operatorId").distinct().collect():
        found |= {r[0] for r in spark.read.format("statestore").option("operatorId", op[0]).load(f"{scratch}/out/checkpoint").select("key.ride_id").collect()}
    assert found == {1, 3}
