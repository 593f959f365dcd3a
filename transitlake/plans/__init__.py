"""Runnable jobs and reports: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the landed input tables as
``<name>.parquet``.  Jobs that write lake layers put them in a fresh folder
under the session's shared checkpoint folder.
"""
