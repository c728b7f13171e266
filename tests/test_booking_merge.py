"""Merging a batch into the stored bookings reads only keys and times of the
rows that stay."""

import datetime as dt

from oeeforge.plans import loads

# made-up bookings of one station
LANDING = (
    "id long, station_id long, workorder_id long, failed_id string, serial_number_id string, date_of_booking timestamp, "
    "state string, mesure_id string, real_cycle_time string, type string, loaded_at timestamp"
)


def _rows(spark, *rows):
    day = dt.datetime(2026, 1, 5, 12)
    return spark.createDataFrame(
        [(i, 1, None, None, f"S{i}", day, state, None, None, "AUTO", day + dt.timedelta(hours=h)) for i, state, h in rows],
        LANDING,
    )


def test_a_merge_moves_no_whole_stored_rows(spark, tmp_path, monkeypatch):
    plans = []

    def recorded(df, name, write=loads.written):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(loads, "written", recorded)
    stations, orders = spark.createDataFrame([(1,)], "id long"), spark.createDataFrame([], "id long")
    fact = str(tmp_path / "bookings")

    def merge(n, *rows):
        return loads.merge_bookings(spark, _rows(spark, *rows), fact, str(tmp_path / f"noted{n}"), stations, orders)

    merge(1, (1, "pass", 5), (2, "fail", 5))
    plans.clear()
    merge(2, (2, "scrap", 6), (3, "pass", 6))
    scans = [line for line in plans[0].splitlines() if "FileScan" in line]  # the batch itself is in no file
    assert scans and all("serial_number_id" not in line for line in scans)
    merge(3, (1, "scrap", 4), (3, "fail", 7))  # the first was loaded before the stored copy
    stored = spark.read.parquet(fact)
    assert {(r["booking_id"], r["state"]) for r in stored.collect()} == {(1, "scrap"), (2, "fail"), (3, "pass")}
    assert stored.count() == 3
