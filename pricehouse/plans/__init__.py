"""Batch jobs that load, audit and repair the warehouse. Each takes (spark, data_dir)."""
