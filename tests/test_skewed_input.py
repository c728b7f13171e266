"""Closing intervals on skewed input: one station holding a third of the
rows inside one hour, one key copied hundreds of times.  The result must
not depend on the bucket width of the next-start lookup and must equal a
brute-force closing."""

import datetime as dt

import pandas as pd

from builders import EVENT_SCHEMA, conditions, stations
from oeeforge.operators import ingest

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _rows():
    rows, n = [], 0

    def fmt(t):
        return None if t is None else t.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]

    def add(st, cond, start, end, loaded):
        nonlocal n
        n += 1
        rows.append((n, st, cond, "Running" if cond == 17 else "Setup", fmt(start), fmt(end) or "NULL", loaded))

    # made-up events: station 1 sends 1,000 open states within one hour
    for i in range(1000):
        add(1, 17 if i % 2 else 8, T0 + dt.timedelta(seconds=3 * i), None, T0 + dt.timedelta(hours=1, seconds=i))
    # one key copied 500 times, arriving at the same moment
    for _ in range(500):
        add(2, 17, T0, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=3))
    # other stations: sparse states across several days, some with ends
    for i in range(500):
        st = 3 if i % 2 else 2
        start = T0 + dt.timedelta(hours=5 * i + 1)
        end = start + dt.timedelta(minutes=30) if i % 3 == 0 else None
        add(st, 17 if i % 4 else 10, start, end, T0 + dt.timedelta(days=30, seconds=i))
    return rows


def _brute(rows) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=["id", "station_id", "condition_id", "condition_type", "date_from", "date_to", "loaded_at"])
    df["st"] = pd.to_datetime(df["date_from"], utc=True)
    df["en"] = pd.to_datetime(df["date_to"].where(df["date_to"] != "NULL"), utc=True)
    starts = df[["station_id", "st"]].drop_duplicates().sort_values(["station_id", "st"])
    starts["nxt"] = starts.groupby("station_id")["st"].shift(-1)
    first = df.sort_values(["loaded_at", "id"]).groupby(["st", "station_id", "condition_id"], as_index=False).first()
    first = first.merge(starts, on=["station_id", "st"], how="left")
    end = first["en"].fillna(first["nxt"]).fillna(first["st"])
    secs = (end - first["st"]).dt.total_seconds()
    first["duration_seconds"] = secs.clip(lower=0).round().astype(int)
    first["source_event_id"] = first["id"]
    return first[["station_id", "condition_id", "st", "duration_seconds", "source_event_id"]]


def test_closing_on_skewed_input_matches_brute_force(spark):
    rows = _rows()
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    exp = _brute(rows)
    exp = sorted(zip(exp["station_id"], exp["condition_id"], exp["st"].dt.tz_localize(None), exp["duration_seconds"], exp["source_event_id"]))
    for bucket in (86400, 3600, 600, 60, 7):
        got = ingest.close_condition_events(
            ev, stations(spark), conditions(spark), bucket_seconds=bucket
        ).collect()
        got = sorted((r.station_id, r.condition_id, pd.Timestamp(r.event_time), r.duration_seconds, r.source_event_id) for r in got)
        assert got == exp, bucket
