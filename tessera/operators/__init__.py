"""Report operators: functions from DataFrames to DataFrames, grouped by subject."""
