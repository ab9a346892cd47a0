"""carelens: Spark-native analytics for hospital charge, payment and discharge tables.

The library is a set of plain ``DataFrame -> DataFrame`` operators (``carelens.operators``),
column helpers (``carelens.functions``), readers and writers (``carelens.sources``), MLlib
model jobs (``carelens.models``), streaming jobs (``carelens.streaming``) and ready-made
jobs over a folder of tables (``carelens.plans``).  Every job is lazy: it declares a Spark
plan and leaves execution to the caller.
"""

__version__ = "0.1.0"
