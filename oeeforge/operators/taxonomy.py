"""Condition and label taxonomies.

The same condition id means different things in different KPI families,
so every operator takes its taxonomy as a parameter and defaults to the
preset below that matches its KPI definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lifetime KPI classes by condition id.
LIFETIME_CLASSES = {
    5: "BREAKDOWN",
    6: "BREAKDOWN",
    7: "BREAKDOWN",
    8: "SETUP",
    9: "WAITING",
    10: "MICRO_STOP",
    12: "MICRO_STOP",
    11: "PLANNED_STOP",
    13: "PLANNED_STOP",
    14: "PLANNED_STOP",
    15: "PLANNED_STOP",
    16: "PLANNED_STOP",
    17: "RUN",
}

#: Downtime types by condition id; condition 17 (running) is not downtime
#: and any other id is OTHER_STOP.
DOWNTIME_TYPES = {
    5: "MICRO_STOP",
    6: "CLEANING",
    7: "RATE_DEVIATION",
    8: "SETUP",
    9: "PART_SHORTAGE",
    10: "BREAKDOWN",
    11: "PLANNED_MAINTENANCE",
    16: "NO_PRODUCTION_BREAK",
}
DOWNTIME_OTHER = "OTHER_STOP"
RUN_CONDITION = 17
BREAKDOWN_CONDITION = 10

#: Midnight-split daily OEE: condition ids of each measure.
DAILY_RUN = (17,)
DAILY_MICRO = (5,)
DAILY_PLANNED = (8, 11, 16)
DAILY_BREAKDOWN = (10,)

#: Daily availability: conditions that are not operating time.
NON_OPERATING = (8, 12, 16)

#: Mixed daily Pareto: condition ids of the two time losses.
MIXED_BREAKDOWN = (8, 12, 16)
MIXED_MICRO = (5, 6)

#: Label taxonomy of the daily KPI tables.
PRODUCTIVE_LABELS = ("Running", "Micro Stop")
PLANNED_LABELS = (
    "Cleaning",
    "Setup",
    "Preventive Maintenance",
    "Inventory Check",
    "Meeting",
    "Material Check",
    "Trial & Pilot Run",
    "Calibration",
    "Fire Drills",
    "No Production & Break",
)
NOT_DOWNTIME_LABELS = (
    "Running",
    "Micro Stop",
    "Waiting",
    "Cooling phase during molding",
    "Rate Deviation & Others",
)

#: Stations with a nominal rate of 100 pieces per hour (plant-wide Pareto).
NOMINAL_RATE_STATIONS = (1, 2, 3, 4, 5, 6, 7, 8, 12, 17, 19, 20, 26)
NOMINAL_RATE_PPH = 100


def classify(col: Column | str, mapping: dict, default: str | None = None) -> Column:
    """``CASE col WHEN k THEN v ... ELSE default END`` from a dict."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def seed_lookups(spark) -> tuple:
    """The two literal lookup tables as DataFrames: condition classes with
    their six flags, and the stations with a nominal rate."""
    classes = spark.createDataFrame(
        [
            (cid, cls, cls == "RUN", cls == "BREAKDOWN", cls == "PLANNED_STOP", cls == "SETUP", cls == "MICRO_STOP", cls == "WAITING")
            for cid, cls in sorted(LIFETIME_CLASSES.items())
        ],
        "condition_id long, condition_class string, is_run boolean, is_failure boolean, "
        "is_planned_stop boolean, is_setup boolean, is_micro_stop boolean, is_waiting boolean",
    )
    rates = spark.createDataFrame(
        [(sid, float(NOMINAL_RATE_PPH)) for sid in NOMINAL_RATE_STATIONS], "station_id long, nominal_rate_pph double"
    )
    return classes, rates
