"""Lazily built, shared inputs of the reports.

:class:`Landing` reads each landing table of a folder once and builds the
ingested facts and shared KPI frames on first use, so a report that needs
the closed intervals twice plans them once (Spark then reuses the
exchange).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from oeeforge.operators import ingest, losses, oee, quality
from oeeforge.sources import read_table


class Landing:
    """Landing tables of ``root`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._raw: dict[str, DataFrame] = {}
        self._bookings: dict[tuple, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    # ingested facts and dimensions
    @cached_property
    def intervals(self) -> DataFrame:
        return ingest.close_condition_events(
            self.raw("condition_events"), self.raw("stations"), self.raw("machine_conditions")
        )

    @cached_property
    def intervals_by_id(self) -> DataFrame:
        """Closed intervals without the label column, for KPIs keyed on
        condition ids."""
        return ingest.close_condition_events(
            self.raw("condition_events"), self.raw("stations"), self.raw("machine_conditions"), labels=False
        )

    @cached_property
    def bookings(self) -> DataFrame:
        """The full typed booking fact."""
        return ingest.load_unit_bookings(self.raw("unit_bookings"), self.raw("stations"), self.raw("work_orders"))

    def bookings_with(self, *columns: str) -> DataFrame:
        """The booking fact narrowed to the key, the state and ``columns``
        (plus the columns before them in tie-break order), so the scan
        reads only what the report needs."""
        key = tuple(sorted(columns))
        if key not in self._bookings:
            self._bookings[key] = ingest.load_unit_bookings(
                self.raw("unit_bookings"), self.raw("stations"), self.raw("work_orders"), list(columns)
            )
        return self._bookings[key]

    @property
    def daily_bookings(self) -> DataFrame:
        """Bookings with state and booking time: all the daily KPIs need."""
        return self.bookings_with("date_of_booking")

    @cached_property
    def work_orders(self) -> DataFrame:
        return ingest.load_work_orders(self.raw("work_orders"))

    @cached_property
    def assignments(self) -> DataFrame:
        return ingest.load_order_assignments(
            self.raw("order_assignments"), self.raw("work_orders"), self.raw("stations")
        )

    # shared KPI frames
    @cached_property
    def oee_split(self) -> DataFrame:
        return oee.oee_daily_split(self.intervals_by_id, self.daily_bookings)

    @cached_property
    def oee_ideal(self) -> DataFrame:
        return oee.oee_daily_ideal_cycle(self.intervals, self.daily_bookings, self.raw("stations"))

    @cached_property
    def mtbf(self) -> DataFrame:
        """MTBF per station from the labelled intervals, which the reports
        combining it with label-based KPIs already read."""
        return oee.mtbf_by_station(self.intervals)

    @cached_property
    def mttr(self) -> DataFrame:
        return oee.mttr_by_station(self.intervals)

    @cached_property
    def overview(self) -> DataFrame:
        return oee.dashboard_overview(self.oee_ideal, self.mtbf, self.mttr)

    @cached_property
    def quality_daily(self) -> DataFrame:
        return quality.quality_kpi_daily(self.daily_bookings, self.raw("stations"))

    @cached_property
    def downtime_label(self) -> DataFrame:
        return oee.downtime_by_label(self.intervals, self.raw("stations"))

    @cached_property
    def reliability(self) -> DataFrame:
        return oee.availability_reliability(self.raw("condition_events"))

    @cached_property
    def production_day(self) -> DataFrame:
        return quality.production_by_day(self.raw("quantity_reports"))

    @cached_property
    def top_failure(self) -> DataFrame:
        return losses.top_failure_group(
            self.bookings_with("failed_id"), self.raw("failure_types"), self.raw("failure_groups")
        )

    @cached_property
    def top_loss(self) -> DataFrame:
        return losses.top_loss_type(self.intervals)

    @cached_property
    def diagnosis(self) -> DataFrame:
        """Diagnosis with the reclassified level and the recommended action."""
        # the daily OEE here reads the same booking columns as the top
        # failure group, so the booking fact is scanned once for both
        oee_ideal = oee.oee_daily_ideal_cycle(
            self.intervals, self.bookings_with("failed_id"), self.raw("stations")
        )
        return losses.diagnosis_table(self.top_failure, self.top_loss, oee_ideal, self.raw("stations"))

    @cached_property
    def wo_station(self) -> DataFrame:
        from oeeforge.operators import planning

        return planning.workorder_station(self.work_orders, self.assignments)
