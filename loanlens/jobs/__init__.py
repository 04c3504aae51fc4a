"""Runnable jobs: each takes a Spark session and the folder holding the source
tables, and returns the job's result as a DataFrame."""
