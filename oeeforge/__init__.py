"""oeeforge: manufacturing KPI jobs on Spark.

Every operator is a function from DataFrames to a DataFrame.  Landing
tables (machine condition events, unit bookings, quantity reports, work
orders and master data) are cleaned, typed and turned into overall
equipment effectiveness, reliability, quality, loss and planning KPIs,
anomaly flags and diagnoses.  Jobs in :mod:`oeeforge.plans` read tables
from a folder, and :mod:`oeeforge.streaming` keeps the ingested facts
current from arriving landing rows.
"""

__version__ = "0.1.0"
