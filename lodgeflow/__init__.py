"""lodgeflow: a Spark pipeline from weekly rental-listing deliveries to a gated price model.

Sub-packages:

- ``sources``: reading the delivery tables, CSV files and raw CSV records.
- ``functions``: column expressions (tokens, dates, divergences, metrics).
- ``operators``: ``DataFrame -> DataFrame`` steps and pyspark.ml stages.
- ``plans``: the jobs a data team runs, one function per job.
- ``streaming``: the continuous versions of the loading and scoring jobs.
"""

__version__ = "0.1.0"
