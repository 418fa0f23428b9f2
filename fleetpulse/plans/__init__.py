"""Runnable plans over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame, so the same
entry points serve scheduled jobs, notebooks and tests.
"""
