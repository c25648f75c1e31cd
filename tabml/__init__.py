"""tabml: messy tabular files to evaluated classifiers, as Spark DataFrame jobs.

Subpackages:

* ``sources``   - reading tables, text exports and pixel vectors; writing tables,
                  single files, reports and lineage-cutting checkpoints.
* ``functions`` - column expressions (quote masking, field counts, safe doubles,
                  date parts, vector packing).
* ``operators`` - DataFrame-to-DataFrame steps: record cleaning and CSV repair,
                  pair joins and features, profiles, encoders, splits, models,
                  metrics and reports.
* ``plans``     - the end-to-end jobs and one runner per named query.
* ``streaming`` - Structured Streaming versions of the counting and scoring jobs.
"""

__version__ = "0.1.0"
