"""Report entry points: each takes ``(spark, root)``, reads the landing
tables stored under ``root`` and returns the report as a DataFrame.

These are the functions a scheduler or a notebook calls; the operators
they compose live in :mod:`oeeforge.operators`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeeforge.operators import anomaly, audit, iforest, ingest, losses, machine_time, oee, planning, quality, repair
from oeeforge.plans.context import Landing
from oeeforge.sources import LANDING_TABLES, materialize


def _today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


# ------------------------------------------------------------- ingestion


def ingest_condition_events(spark: SparkSession, root: str) -> DataFrame:
    """Closed, typed state intervals."""
    return Landing(spark, root).intervals


def ingest_unit_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Validated, typed booking fact."""
    return Landing(spark, root).bookings


def ingest_bookings_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Lenient booking load without reference checks."""
    return ingest.load_bookings_lenient(Landing(spark, root).raw("unit_bookings"))


def ingest_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed work orders, one per id."""
    return Landing(spark, root).work_orders


def ingest_order_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Assignments with a known order and station."""
    return Landing(spark, root).assignments


def ingest_failure_types(spark: SparkSession, root: str) -> DataFrame:
    """Failure types with a known group and a NULL or known site."""
    t = Landing(spark, root)
    return ingest.load_failure_types(t.raw("failure_types"), t.raw("failure_groups"))


def load_station_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Typed station dimension with display names."""
    return ingest.load_station_dimension(Landing(spark, root).raw("stations"))


def split_intervals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """State intervals cut at UTC midnights."""
    return oee.split_slices(Landing(spark, root).intervals_by_id)


# ------------------------------------------------------------------ OEE


def oee_daily_split(spark: SparkSession, root: str) -> DataFrame:
    """Daily OEE per UTC day and station from midnight-split state time and bookings."""
    return Landing(spark, root).oee_split


def oee_daily_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Daily OEE per production line, stations weighted by planned production time."""
    t = Landing(spark, root)
    return oee.oee_daily_by_line(t.intervals_by_id, t.daily_bookings, t.raw("line_stations"))


def availability_kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Availability KPI table rows: run, micro-stop, breakdown and planned hours with availability."""
    return oee.availability_kpi_daily(Landing(spark, root).oee_split)


def performance_kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Performance KPI table rows: run and micro-stop hours with performance."""
    return oee.performance_kpi_daily(Landing(spark, root).oee_split)


def oee_quality_missing(spark: SparkSession, root: str) -> DataFrame:
    """Split daily OEE flagged where the day has no booking."""
    return oee.oee_quality_missing(Landing(spark, root).oee_split)


def availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Operating over recorded hours per start day and station."""
    return oee.availability_daily(Landing(spark, root).intervals_by_id)


def oee_daily_ideal_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Daily OEE from state labels and bookings against a 30-second ideal cycle."""
    return Landing(spark, root).oee_ideal


def downtime_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Downtime per station, start day and condition-derived type."""
    return oee.downtime_by_code(Landing(spark, root).intervals_by_id)


def downtime_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Downtime per day, station and state label, for the downtime KPI table."""
    return Landing(spark, root).downtime_label


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    """Daily OEE and its factors with each station's lifetime MTBF and MTTR."""
    return Landing(spark, root).overview


def availability_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime time by class, failures, MTBF, MTTR and both availabilities per station."""
    return Landing(spark, root).reliability


def state_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime hours per station and condition class."""
    return oee.state_distribution(Landing(spark, root).raw("condition_events"))


def performance_rate(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime running against running plus micro-stop hours per station."""
    return oee.performance_rate(Landing(spark, root).raw("condition_events"))


def oee_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime OEE per station from state classes and quantity reports."""
    t = Landing(spark, root)
    return oee.oee_lifetime(t.raw("condition_events"), t.raw("quantity_reports"))


def machine_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime hours by class and run share of planned production, from rounded hours."""
    return oee.machine_efficiency(Landing(spark, root).reliability)


def mtbf_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Mean time between failures per station."""
    return oee.mtbf_by_station(Landing(spark, root).intervals_by_id)


def mttr_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Mean time to repair per station."""
    return oee.mttr_by_station(Landing(spark, root).intervals_by_id)


def day_duration_audit(
    spark: SparkSession, root: str, station_id: int = 1, day: _dt.date = _dt.date(2026, 2, 10)
) -> DataFrame:
    """Spot check of one station-day (parameters ``station_id`` and ``day``)."""
    return oee.day_duration_audit(Landing(spark, root).intervals_by_id, station_id, day)


# -------------------------------------------------------------- quality


def quality_kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality KPI table rows from bookings (exact states)."""
    return Landing(spark, root).quality_daily


def defect_rate_kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily defect-rate KPI table rows from bookings (exact states)."""
    t = Landing(spark, root)
    return quality.defect_rate_kpi_daily(t.daily_bookings, t.raw("stations"))


def scrap_kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily scrap KPI table rows from bookings (exact state)."""
    t = Landing(spark, root)
    return quality.scrap_kpi_daily(t.daily_bookings, t.raw("stations"))


def cycle_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-station bookings and positive cycle-time statistics."""
    return quality.cycle_time_stats(Landing(spark, root).bookings_with("real_cycle_time"))


def cycle_time_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per-station approximate cycle-time quartiles, fences and outlier share."""
    return quality.cycle_time_outliers_approx(Landing(spark, root).bookings_with("real_cycle_time"))


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-station booking outcomes, unknown states, defect rate, yield and cycle-time coverage."""
    return quality.station_summary(Landing(spark, root).bookings_with("real_cycle_time"))


def defect_rate_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime defect rate per station (states lower-cased, not trimmed)."""
    return quality.defect_rate_by_station(Landing(spark, root).daily_bookings)


def line_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality per production line from bookings of its stations."""
    t = Landing(spark, root)
    return quality.line_quality_daily(t.daily_bookings, t.raw("line_stations"))


def scrap_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily scrap rate per station (state lower-cased)."""
    return quality.scrap_by_day(Landing(spark, root).daily_bookings)


def yield_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily first-pass yield per station with a low-volume flag."""
    return quality.yield_by_day(Landing(spark, root).daily_bookings)


def failure_usage(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per failure id with the failure type's code and description."""
    t = Landing(spark, root)
    return quality.failure_usage(t.bookings_with("failed_id"), t.raw("failure_types"))


def measurement_limit_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per day and station, process measurements outside their limits."""
    return quality.measurement_limit_violations(Landing(spark, root).raw("measurements"))


def reconcile_output_counts(spark: SparkSession, root: str) -> DataFrame:
    """Where quantity reports and unit bookings disagree, per day and station."""
    t = Landing(spark, root)
    return machine_time.reconcile_output_counts(t.raw("quantity_reports"), t.daily_bookings)


def defects_by_machine_state(spark: SparkSession, root: str) -> DataFrame:
    """Units booked and their defect rate per station and machine condition."""
    t = Landing(spark, root)
    return machine_time.defects_by_machine_state(t.intervals_by_id, t.daily_bookings)


def state_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Recorded, covered, doubly recorded and missing state time per day and station."""
    return machine_time.state_coverage_daily(Landing(spark, root).intervals_by_id)


def quality_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime quality per station from quantity reports."""
    return quality.quality_by_station(Landing(spark, root).raw("quantity_reports"))


def quality_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime quality per production line from quantity reports."""
    t = Landing(spark, root)
    return quality.quality_by_line(t.raw("quantity_reports"), t.raw("line_stations"))


def production_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Plant-wide production per calendar day."""
    return Landing(spark, root).production_day


def production_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Plant-wide production per week starting Monday."""
    return quality.production_by_week(Landing(spark, root).raw("quantity_reports"))


def production_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Plant-wide production per calendar month."""
    return quality.production_by_month(Landing(spark, root).raw("quantity_reports"))


def daily_production_rate(spark: SparkSession, root: str) -> DataFrame:
    """Plant-wide daily output and units per hour."""
    return quality.daily_production_rate(Landing(spark, root).raw("quantity_reports"))


def daily_scrap_rate(spark: SparkSession, root: str) -> DataFrame:
    """Plant-wide daily scrap rate."""
    return quality.daily_scrap_rate(Landing(spark, root).raw("quantity_reports"))


# ------------------------------------------------------------- anomalies


def anomaly_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Days whose production lies beyond three sample deviations of the mean."""
    return anomaly.anomaly_zscore(Landing(spark, root).production_day)


def anomaly_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Days whose production lies outside the interquartile fences."""
    return anomaly.anomaly_iqr(Landing(spark, root).production_day)


def anomaly_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Days whose production deviates from the trailing eight-row mean by more than 10,000."""
    return anomaly.anomaly_moving_avg(Landing(spark, root).production_day)


def scrap_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Next-day scrap-rate forecast with an alert above 1.2 times the forecast."""
    return anomaly.scrap_prediction(quality.daily_scrap_rate(Landing(spark, root).raw("quantity_reports")))


def _kpi_values(t: Landing) -> DataFrame:
    return anomaly.station_kpi_values(t.overview, t.quality_daily, t.downtime_label)


def kpi_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Per station and KPI, z-score of each day against the station's history."""
    return anomaly.kpi_zscore(_kpi_values(Landing(spark, root)))


def kpi_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Per station and KPI, interquartile fences and outlier severity."""
    return anomaly.kpi_iqr(_kpi_values(Landing(spark, root)))


def kpi_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per station and KPI, deviation from the trailing moving average."""
    return anomaly.kpi_moving_avg(_kpi_values(Landing(spark, root)))


def kpi_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One-step-ahead backtest of daily OEE per station with three simple models."""
    return anomaly.kpi_forecast(Landing(spark, root).oee_ideal)


def station_day_features(spark: SparkSession, root: str) -> DataFrame:
    """Station-day KPI vectors (OEE, defect rate, downtime minutes, MTBF,
    MTTR) that multivariate anomaly methods consume."""
    t = Landing(spark, root)
    return iforest.station_day_features(t.overview, t.quality_daily, t.downtime_label)


def isolation_forest(spark: SparkSession, root: str, n_trees: int = 100, seed: int = 42) -> DataFrame:
    """Isolation-forest score of every station-day."""
    t = Landing(spark, root)
    # The forest reads them four times: means, count, samples and scores.
    feats = materialize(iforest.station_day_features(t.overview, t.quality_daily, t.downtime_label))
    return iforest.isolation_forest(
        feats, iforest.IFOREST_FEATURES, ["station_id", "production_day"], n_trees=n_trees, seed=seed
    )


# ---------------------------------------------------------------- losses


def pareto_global(spark: SparkSession, root: str) -> DataFrame:
    """Plant-wide Pareto of time losses and of scrap and rework at nominal rates."""
    t = Landing(spark, root)
    return losses.pareto_global(t.raw("condition_events"), t.raw("quantity_reports"))


def pareto_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per-station split of five losses at a constant rate."""
    t = Landing(spark, root)
    return losses.pareto_by_station(t.raw("condition_events"), t.raw("quantity_reports"))


def pareto_daily_mixed(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-station Pareto of stop hours and scrapped and failed units."""
    t = Landing(spark, root)
    return losses.pareto_daily_mixed(t.intervals_by_id, t.daily_bookings)


def pareto_daily_states(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-station Pareto of time by state label, for the Pareto KPI table."""
    t = Landing(spark, root)
    return losses.pareto_daily_states(t.intervals, t.raw("stations"))


def failure_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Per-station ranking of booked failure ids with the matching failure group."""
    t = Landing(spark, root)
    return losses.failure_ranking(t.bookings_with("failed_id"), t.raw("failure_groups"))


def top_failure_group(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the failure group most often behind failed or scrapped units."""
    return Landing(spark, root).top_failure


def top_loss_type(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the non-productive label with most hours."""
    return Landing(spark, root).top_loss


def failure_loss_diagnostic(spark: SparkSession, root: str) -> DataFrame:
    """Per-station diagnosis: criticality from mean daily OEE and a sentence."""
    t = Landing(spark, root)
    return losses.failure_loss_diagnostic(t.top_failure, t.top_loss, t.oee_ideal, t.raw("stations"))


def reclassify_criticality(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the criticality after the reclassification rule."""
    return Landing(spark, root).diagnosis.select("station_id", "criticality_level")


def recommend_action(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the recommended action of the diagnosis."""
    return Landing(spark, root).diagnosis.select(
        "station_id", "station_name", "criticality_level", "top_failure_group", "top_loss_type", "recommended_action"
    )


def triage_stations(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosed stations from most to least urgent."""
    return losses.triage_stations(Landing(spark, root).diagnosis)


def criticality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosed stations per criticality level."""
    return losses.criticality_counts(Landing(spark, root).diagnosis)


def diagnostic_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One-row dashboard tile of the most urgent station and the level counts."""
    return losses.diagnostic_snapshot(Landing(spark, root).diagnosis)


def main_issue_alert(spark: SparkSession, root: str) -> DataFrame:
    """One alert line naming the downtime type with most time."""
    return losses.main_issue_alert(Landing(spark, root).downtime_label)


def reliability_diagnostic(spark: SparkSession, root: str) -> DataFrame:
    """Per-station MTBF with the dominant mixed loss and a criticality level."""
    t = Landing(spark, root)
    mtbf = oee.mtbf_by_station(t.intervals_by_id)
    return losses.reliability_diagnostic(mtbf, losses.pareto_daily_mixed(t.intervals_by_id, t.daily_bookings))


# -------------------------------------------------------------- planning


def workorder_station(spark: SparkSession, root: str) -> DataFrame:
    """One row per assignment of a work order to a station."""
    return Landing(spark, root).wo_station


def planning_respect(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Schedule adherence per station on ``as_of`` (default: today, UTC)."""
    return planning.planning_respect(Landing(spark, root).wo_station, as_of or _today())


def planning_respect_global(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Plant-wide on-time and delayed totals on ``as_of`` (default: today, UTC)."""
    return planning.planning_respect_global(planning_respect(spark, root, as_of))


def planning_status(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Per assignment, on time or delayed on ``as_of`` (default: today, UTC), and days late."""
    return planning.planning_status(Landing(spark, root).wo_station, as_of or _today())


def workorder_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Per assigned order, output, quality and attainment from its latest report."""
    t = Landing(spark, root)
    return planning.workorder_attainment(t.work_orders, t.assignments, t.raw("quantity_reports"))


def routing_overview(spark: SparkSession, root: str) -> DataFrame:
    """Each work order with every step of its part's current workplan."""
    t = Landing(spark, root)
    return planning.routing_overview(t.work_orders, t.raw("routing_steps"))


def kpi_preview(spark: SparkSession, root: str, n: int = 20, station_id: int | None = None) -> DataFrame:
    """The ``n`` latest daily OEE rows, optionally of one station."""
    return planning.latest_first(Landing(spark, root).oee_ideal, n, station_id)


# ---------------------------------------------------------------- audits


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every landing table."""
    t = Landing(spark, root)
    return audit.table_row_counts({n: t.raw(n) for n in LANDING_TABLES})


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One row: state, booking and measurement rows and the stations covered."""
    t = Landing(spark, root)
    return audit.source_coverage(t.intervals_by_id, t.daily_bookings, t.raw("measurements"))


def uncovered_stations(spark: SparkSession, root: str) -> DataFrame:
    """Number of stations with bookings but no state data."""
    t = Landing(spark, root)
    return audit.uncovered_stations(t.daily_bookings, t.intervals_by_id)


def stagger_timestamps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """MTBF rows with display times stepping back ten minutes per station
    from ``as_of`` (default: the latest arrival of a condition event)."""
    t = Landing(spark, root)
    if as_of is None:
        as_of = t.raw("condition_events").agg(F.max("loaded_at")).first()[0]
    return audit.stagger_timestamps(oee.mtbf_by_station(t.intervals_by_id), as_of)


def oee_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of the daily OEE table."""
    return audit.oee_completeness(Landing(spark, root).oee_ideal)


def oee_bands(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard OEE values per band (bounds inclusive)."""
    return audit.oee_bands(Landing(spark, root).overview)


def oee_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Rows and min, max and mean daily OEE per station name."""
    return audit.oee_by_station(Landing(spark, root).overview)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared keys and references of the landing tables."""
    t = Landing(spark, root)
    names = [
        "stations",
        "unit_bookings",
        "condition_events",
        "work_orders",
        "order_assignments",
        "failure_types",
        "failure_groups",
        "machine_conditions",
    ]
    return audit.check_constraints({n: t.raw(n) for n in names})


# ---------------------------------------------------------------- repair


def normalize_condition_labels(spark: SparkSession, root: str) -> DataFrame:
    """Condition master with standard English descriptions of known codes."""
    return repair.normalize_condition_labels(Landing(spark, root).raw("machine_conditions"))


def assign_condition_groups(spark: SparkSession, root: str) -> DataFrame:
    """Condition master regrouped by code."""
    return repair.assign_condition_groups(Landing(spark, root).raw("machine_conditions")).drop("updated_at")


def rename_condition_groups(spark: SparkSession, root: str) -> DataFrame:
    """Names, descriptions and sizes of the condition groups after regrouping."""
    return repair.rename_condition_groups(repair.assign_condition_groups(Landing(spark, root).raw("machine_conditions")))


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Failure types without an existing group, with a verdict."""
    t = Landing(spark, root)
    return repair.find_orphans(t.raw("failure_types"), t.raw("failure_groups"))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned failure types per verdict and those left after the purge."""
    t = Landing(spark, root)
    return repair.orphan_counts(t.raw("failure_types"), t.raw("failure_groups"))


def purge_generated_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Failure types without the generated orphans."""
    t = Landing(spark, root)
    return repair.purge_generated_orphans(t.raw("failure_types"), t.raw("failure_groups"))


def reassign_failure_groups(spark: SparkSession, root: str) -> DataFrame:
    """Failure types with listed codes moved to their proper group."""
    return repair.reassign_failure_groups(Landing(spark, root).raw("failure_types"))


def verify_clones(spark: SparkSession, root: str) -> DataFrame:
    """Generated failure types with their base name and whether a real original exists."""
    return repair.verify_clones(Landing(spark, root).raw("failure_types"))


def clone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Generated failure types with and without a real original."""
    return repair.clone_counts(Landing(spark, root).raw("failure_types"))


def canonicalize_failure_types(spark: SparkSession, root: str) -> DataFrame:
    """Failure types with generated codes rewritten to canonical ones."""
    return repair.canonicalize_failure_types(Landing(spark, root).raw("failure_types"))


def canonicalize_failure_groups(spark: SparkSession, root: str) -> DataFrame:
    """Failure groups with generated names and descriptions rewritten."""
    return repair.canonicalize_failure_groups(Landing(spark, root).raw("failure_groups"))


def inspect_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Generated failure types and groups still present."""
    t = Landing(spark, root)
    return repair.inspect_taxonomy(t.raw("failure_types"), t.raw("failure_groups"))


def remap_failure_ids(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with retired failure ids pointed at their replacement."""
    return repair.remap_failure_ids(Landing(spark, root).bookings_with("failed_id"))


def backfill_station_names(spark: SparkSession, root: str) -> DataFrame:
    """Daily Pareto rows with station names refreshed from the station master."""
    t = Landing(spark, root)
    p = losses.pareto_daily_states(t.intervals, t.raw("stations"))
    return repair.backfill_station_names(p, t.raw("stations")).select(
        "station_id", "production_day", "loss_type", "station_name"
    )


# ------------------------------------------------------------ publishing


def report_names() -> list[str]:
    """Names of every report of this module."""
    import inspect
    import sys

    mod = sys.modules[__name__]
    return sorted(
        n
        for n, f in inspect.getmembers(mod, inspect.isfunction)
        if f.__module__ == __name__ and not n.startswith("_") and n not in ("report_names", "publish_views")
    )


def publish_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register reports as temporary views (``CREATE OR REPLACE``) for SQL
    users; views stay lazy and are recomputed on each read."""
    names = names or report_names()
    for n in names:
        globals()[n](spark, root).createOrReplaceTempView(n)
    return names
