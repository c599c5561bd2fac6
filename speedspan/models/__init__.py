"""Models fitted with Spark MLlib: expected speeds, forecasts, segment clustering and imputation."""
