"""tierflow: batch and streaming retail ETL on Spark.

Raw point-of-sale feeds go through three layers:

* bronze -- the feeds as landed, with lineage columns;
* silver -- deduplicated, validated, repaired sale lines plus a quarantine
  of rejected lines, and the latest version of each dimension row;
* gold -- daily store, category, region and customer aggregates, checked
  before they are published to serving tables.

Column expressions live in :mod:`tierflow.functions`, DataFrame-to-DataFrame
operators in :mod:`tierflow.operators`, readers and writers in
:mod:`tierflow.sources`, named jobs over a folder of landed tables in
:mod:`tierflow.plans` and continuous ingestion in :mod:`tierflow.streaming`.
"""

__version__ = "0.1.0"
