"""Continuous ingestion with Structured Streaming.

Landing tables are read with ``readStream`` and every micro-batch is
applied with ``foreachBatch`` to stored tables through the idempotent
writers of :mod:`oeeforge.sources.writers`.  Progress lives in the
streaming checkpoint, so a stopped query resumes where it stopped and a
replayed micro-batch changes nothing.  ``trigger(availableNow=True)``
drains what has landed and stops (a scheduled run); a processing-time
trigger keeps the query running.
"""

from oeeforge.streaming.pipelines import (
    start_condition_events_stream,
    start_oee_stream,
    start_unit_bookings_stream,
    stream_condition_events,
    stream_oee_daily,
    stream_unit_bookings,
)

__all__ = [
    "start_condition_events_stream",
    "start_oee_stream",
    "start_unit_bookings_stream",
    "stream_condition_events",
    "stream_oee_daily",
    "stream_unit_bookings",
]
