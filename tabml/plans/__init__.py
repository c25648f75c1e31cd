"""End-to-end jobs (one per workflow) and runners that apply them to a data folder.

Jobs take DataFrames or paths plus keyword settings and an optional output
folder; they write files only when given one.  Runner modules
(``*_runs.py``) hold one function per named query, each taking
``(spark, data_dir)`` and returning a DataFrame.
"""
