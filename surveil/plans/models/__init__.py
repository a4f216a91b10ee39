"""Statistical models fitted on Spark aggregates of the full dataset."""
