"""KPI, ingestion, repair and audit operators: DataFrames in, DataFrame out."""
