"""Jobs whose output is not fixed by SQL, checked against brute-force versions."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tripstack.operators.quality import KeyedParquetTable
from tripstack.plans import bikes, posts
from tripstack.tables import read_table


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_approx_bike_count(spark, sf001, con):
    exact = con.execute("SELECT count(DISTINCT bike_id) FROM bike_trips").fetchone()[0]
    got = bikes.approx_bike_count(spark, sf001).first()["bikes"]
    assert abs(got - exact) <= 0.05 * exact


def test_duration_quantiles_rank_error(spark, sf001, con):
    trips = con.execute("SELECT DISTINCT trip_id, start_terminal, duration FROM bike_trips").df()
    got = bikes.duration_quantiles_by_station(spark, sf001).toPandas().set_index("start_terminal")
    for terminal, g in trips.groupby("start_terminal"):
        d = np.sort(g["duration"].to_numpy())
        n = len(d)
        row = got.loc[terminal]
        assert row["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = np.searchsorted(d, row[col], "left") + 1
            hi = np.searchsorted(d, row[col], "right")
            assert hi >= lo, "the estimate must be one of the durations"
            tol = max(0.01 * n, 1)
            assert lo - tol <= q * n <= hi + tol


def test_station_rank_matches_power_iteration(spark, sf001, con):
    edges = con.execute(
        "SELECT start_terminal, end_terminal, count(*) FROM (SELECT DISTINCT * FROM bike_trips) GROUP BY ALL"
    ).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    got = {row["terminal"]: row["rank"] for row in bikes.station_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], rel=1e-7)


def _demand_errors(trips, out):
    """The forecast's error and that of each terminal's daily mean, over August 2015."""
    found = bikes._forecast(trips, "2015-08-01", out).toPandas()
    rows = trips.select("start_terminal", F.to_date("start_date").alias("day")).toPandas()
    known = rows[rows["day"] < dt.date(2015, 8, 1)]
    mean = known["start_terminal"].value_counts() / (dt.date(2015, 8, 1) - known["day"].min()).days
    assert len(found) == 31 * len(mean) and (found["predicted_trips"] >= 0).all()
    demand = rows.groupby(["start_terminal", "day"]).size()
    actual = np.array([demand.get(cell, 0) for cell in zip(found["terminal"], found["day"])])
    rmse = lambda guess: float(np.sqrt(np.mean((actual - np.asarray(guess)) ** 2)))
    return rmse(found["predicted_trips"]), rmse(mean.loc[found["terminal"]])


def test_demand_forecast_learns_the_week(spark, sf001, scratch):
    trips = read_table(spark, sf001, "bike_trips").dropDuplicates(["trip_id"]).select("trip_id", "start_terminal", "start_date")
    error, plain = _demand_errors(trips, f"{scratch}/a")
    assert error <= 1.02 * plain
    saved = spark.read.parquet(f"{scratch}/a/metrics").first()
    assert (saved.rmse, saved.mean_rmse) == (pytest.approx(error), pytest.approx(plain))
    working_days = trips.where(F.weekday("start_date") < 5).withColumn("start_terminal", F.lit(1).cast("long"))
    error, plain = _demand_errors(working_days, f"{scratch}/b")
    assert error <= 0.85 * plain


def test_trip_duration_model_outputs(spark, sf001, scratch, con):
    pred = bikes.trip_duration_model(spark, sf001, scratch)
    want = con.execute("SELECT count(DISTINCT trip_id) FROM bike_trips WHERE trip_id % 10 = 0").fetchone()[0]
    assert pred.count() == want
    assert pred.where(F.col("predicted_seconds") < 0).count() == 0
    m = spark.read.parquet(f"{scratch}/metrics").first()
    assert m["test_median_ae"] > 0
    assert spark.read.parquet(f"{scratch}/model/level=3").count() == 1


def test_bike_share_report_writes_the_route_and_the_long_trips(spark, sf001, scratch, con):
    answers = bikes.bike_share_answers(spark, sf001, scratch).first()
    route = [r["trip_id"] for r in spark.read.parquet(f"{scratch}/route").orderBy("seq").collect()]
    want = con.execute(
        f"SELECT DISTINCT start_date, trip_id FROM bike_trips WHERE bike_id = {answers['top_bike_id']} ORDER BY 1, 2 LIMIT 5"
    ).fetchall()
    assert route == [r[1] for r in want]
    assert spark.read.parquet(f"{scratch}/long_trips").count() == answers["long_trip_count"] > 0


def test_keyed_merge_is_idempotent(spark, scratch):
    schema = "trip_id bigint, v string"
    table = KeyedParquetTable(spark, f"{scratch}/t", "trip_id")
    table.merge(spark.createDataFrame([(1, "a"), (2, "b")], schema))
    table.merge(spark.createDataFrame([(2, "c"), (3, "d")], schema))
    once = sorted(tuple(r) for r in table.read().collect())
    table.merge(spark.createDataFrame([(2, "c"), (3, "d")], schema))
    assert sorted(tuple(r) for r in table.read().collect()) == once == [(1, "a"), (2, "c"), (3, "d")]


def test_validate_trips_writes_clean_and_quarantine(spark, sf001, scratch):
    status = bikes.validate_trips(spark, sf001, scratch)
    clean = spark.read.parquet(f"{scratch}/clean")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert clean.count() + quarantine.count() == status.count()
    assert clean.count() == clean.select("trip_id").distinct().count()
    assert quarantine.where(F.col("problem").isNull()).count() == 0


def test_language_report_refuses_existing_target(spark, sf001, scratch):
    posts.language_report(spark, sf001, f"{scratch}/report")
    with pytest.raises(Exception):
        posts.language_report(spark, sf001, f"{scratch}/report")


def _rows(table):
    return sorted(tuple(r) for r in table.read().select("trip_id", "v").collect())


def test_keyed_merge_matches_a_dictionary(spark, scratch):
    import random

    rng = random.Random(7)
    schema = "trip_id bigint, v string"
    table = KeyedParquetTable(spark, f"{scratch}/t", "trip_id", buckets=4, max_parts=2)
    model: dict[int, str] = {}
    for step in range(6):
        ids = [rng.randrange(40) for _ in range(rng.randrange(1, 15))]
        # Repeated ids inside a batch carry the same value: they are copies of one row.
        batch = [(i, f"{i}-{step}") for i in ids]
        table.merge(spark.createDataFrame(batch, schema))
        model.update(dict(batch))
        assert _rows(table) == sorted(model.items())


def test_inserts_leave_stored_folders_alone(spark, scratch):
    schema = "trip_id bigint, v string"
    table = KeyedParquetTable(spark, f"{scratch}/t", "trip_id", buckets=4, max_parts=8)
    table.merge(spark.createDataFrame([(i, "a") for i in range(20)], schema))
    _, first = table._live()
    table.merge(spark.createDataFrame([(i, "b") for i in range(20, 40)], schema))
    _, second = table._live()
    assert set(first) <= set(second)
    assert len(second) == len(first) + 4


def test_uncommitted_files_are_not_read(spark, scratch):
    schema = "trip_id bigint, v string"
    table = KeyedParquetTable(spark, f"{scratch}/t", "trip_id", buckets=4)
    table.merge(spark.createDataFrame([(1, "a"), (2, "b")], schema))
    # Files of a merge that stopped before its commit record was written.
    spark.createDataFrame([(1, "lost")], schema).write.parquet(f"{scratch}/t/bucket=0/write=wfailed")
    assert _rows(table) == [(1, "a"), (2, "b")]
    table.merge(spark.createDataFrame([(2, "c")], schema))
    assert _rows(table) == [(1, "a"), (2, "c")]


def test_merge_after_a_stopped_commit_record(spark, scratch):
    schema = "trip_id bigint, v string"
    table = KeyedParquetTable(spark, f"{scratch}/t", "trip_id", buckets=4)
    table.merge(spark.createDataFrame([(1, "a")], schema))
    # The folder a record write leaves behind when it stops before its file is in place.
    os.makedirs(f"{scratch}/t/_commits/version=2/attempt=wstopped/_temporary")
    assert table.merge(spark.createDataFrame([(2, "b")], schema)) == 2
    assert _rows(table) == [(1, "a"), (2, "b")]


def test_reloading_a_table_moves_no_stored_row(spark, scratch, monkeypatch):
    writes, write = [], getattr(KeyedParquetTable, "_write", None)
    monkeypatch.setattr(KeyedParquetTable, "_write", lambda self, rows, name: (writes.append(name), write(self, rows, name)), raising=False)
    table = KeyedParquetTable(spark, f"{scratch}/t", "trip_id", buckets=4)
    for v in ("a", "b"):
        table.merge(spark.createDataFrame([(k, v) for k in range(20)], "trip_id bigint, v string"))
    assert _rows(table) == [(k, "b") for k in range(20)] and len(writes) == 2
