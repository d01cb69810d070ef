"""lakeshift: load and maintain a partitioned Parquet data lake with Spark.

The library is a set of ``DataFrame -> DataFrame`` functions (``functions``,
``operators``), readers (``sources``), writers (``sinks``), end-to-end jobs
(``plans``) and continuous loads (``streaming``). Everything runs on the public
DataFrame and Spark SQL APIs; no rows pass through the driver except partition
values and counts.
"""

__version__ = "0.1.0"
