"""Operators for preparing text corpora: sharding, licence, quality, toxicity, personal-data
and secret scans, token encoding, decontamination, near-duplicate joins and archive audits.

Each module holds one operator with its own interface; ``corpus_runs`` holds the
functions of ``(spark, data_dir)`` that apply them to whole tables.
"""
