"""Small landing tables built inside tests.  All rows are made up for the
tests; station, condition and order ids mimic the landing layout."""

from __future__ import annotations

import datetime as dt

EVENT_SCHEMA = (
    "id long, station_id long, condition_id long, condition_type string, date_from string, date_to string, "
    "loaded_at timestamp"
)
BOOKING_SCHEMA = (
    "id long, workorder_id long, station_id long, failed_id string, serial_number_id string, "
    "date_of_booking timestamp, state string, mesure_id string, real_cycle_time string, type string, "
    "loaded_at timestamp"
)
LABELS = {
    5: "Micro Stop", 6: "Cleaning", 7: "Rate Deviation & Others", 8: "Setup", 9: "Part Shortage",
    10: "Breakdown", 11: "Preventive Maintenance", 12: "Waiting", 13: "Meeting", 14: "Calibration",
    15: "Cooling phase during molding", 16: "No Production & Break", 17: "Running", 18: "Idle",
}
T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def utc(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def stations(spark, ids=(1, 2, 3)):
    return spark.createDataFrame(
        [(i, 1, f"Station name {i}", True) for i in ids], "id long, machine_group_id long, name string, is_active boolean"
    )


def conditions(spark):
    return spark.createDataFrame(
        [(i, 1, str(1000 + i), LABELS[i]) for i in LABELS],
        "id long, group_id long, condition_name string, condition_description string",
    )


def events(spark, rows):
    """rows: (station, condition, start text, end text or None[, label])."""
    out = []
    for n, r in enumerate(rows):
        st, cond, start, end = r[:4]
        label = r[4] if len(r) > 4 else LABELS.get(cond)
        out.append((n + 1, st, cond, label, start, end if end is not None else "NULL", T0 + dt.timedelta(seconds=n)))
    return spark.createDataFrame(out, EVENT_SCHEMA)


def bookings(spark, rows):
    """rows: (station, state, booking time text[, failed_id[, cycle text]])."""
    out = []
    for n, r in enumerate(rows):
        st, state, when = r[:3]
        failed = r[3] if len(r) > 3 else None
        cycle = r[4] if len(r) > 4 else "30.0"
        out.append((n + 1, None, st, failed, f"SN{n}", utc(when), state, None, cycle, "AUTO", T0 + dt.timedelta(seconds=n)))
    return spark.createDataFrame(out, BOOKING_SCHEMA)


def work_orders(spark, rows=()):
    return spark.createDataFrame(
        list(rows),
        "id long, workorder_no string, workorder_type string, part_number string, workorder_qty decimal(14,3), "
        "startdate string, deliverydate string, status string, workorder_state string, site_id string, "
        "workorder_desc string",
    )
