"""Reads from relational databases over JDBC.

Every read returns a lazy ``DataFrame`` with lower-cased column names and
zone-free timestamps (``preferTimestampNTZ``). A query is wrapped as a
subquery in ``dbtable`` so that it can be split into parallel slices:

* ``read_query`` / ``read_table``: one connection, ``fetchsize`` rows per
  round trip;
* ``read_range``: ``num_slices`` connections, each reading a stride of a
  numeric, date or timestamp column between two bounds. The bounds only
  divide the work: the first and last slices are open-ended and a further
  slice reads NULLs, so every row is returned exactly once;
* ``read_keys``: rows for a caller's key list of any length, as one ``IN``
  predicate per slice of at most ``chunk`` keys, each slice its own task.

``session_init`` runs on every connection before reading (for example to set
the session's time zone or date format).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeshift.functions.columns import lower_case_names

FETCH_SIZE = 1000
SLICES = 8


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings; ``properties`` carries user, password and driver options."""

    url: str
    driver: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    fetch_size: int = FETCH_SIZE
    session_init: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true",
                **{k: str(v) for k, v in self.properties.items()}}
        if self.driver:
            opts["driver"] = self.driver
        if self.session_init:
            opts["sessionInitStatement"] = self.session_init
        return opts


def subquery(query: str, alias: str = "src") -> str:
    """A SELECT as a derived table usable in ``dbtable``."""
    return f"({query.strip().rstrip(';')}) {alias}"


def read_query(spark: SparkSession, src: JdbcSource, query: str) -> DataFrame:
    """Rows of a SELECT run in the source database."""
    return lower_case_names(spark.read.format("jdbc").options(**src.options(), dbtable=subquery(query)).load())


def read_table(spark: SparkSession, src: JdbcSource, table: str) -> DataFrame:
    """All rows and columns of a named table."""
    return lower_case_names(spark.read.format("jdbc").options(**src.options(), dbtable=table).load())


def _bound_text(v: object) -> str:
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def range_options(column: str, lower: object, upper: object, num_slices: int = SLICES) -> dict[str, str]:
    """Options that stride ``column`` over ``[lower, upper)`` in ``num_slices`` reads."""
    if num_slices < 1:
        raise ValueError("num_slices must be at least 1")
    return {
        "partitionColumn": column,
        "lowerBound": _bound_text(lower),
        "upperBound": _bound_text(upper),
        "numPartitions": str(num_slices),
    }


def read_range(
    spark: SparkSession, src: JdbcSource, query: str, column: str, lower: object, upper: object,
    num_slices: int = SLICES,
) -> DataFrame:
    """A SELECT read in parallel slices of ``column``; no row outside the bounds is dropped."""
    opts = {**src.options(), "dbtable": subquery(query), **range_options(column, lower, upper, num_slices)}
    return lower_case_names(spark.read.format("jdbc").options(**opts).load())


def sql_literal(v: object) -> str:
    """A SQL literal for a key value (numbers bare, text quoted)."""
    if isinstance(v, bool):
        return "1" if v else "0"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("'", "''") + "'"


def key_predicates(column: str, keys: Iterable[object], chunk: int = 1000) -> list[str]:
    """``column IN (...)`` predicates of at most ``chunk`` distinct non-NULL keys each."""
    distinct = sorted({k for k in keys if k is not None}, key=lambda k: (type(k).__name__, k))
    return [
        f"{column} IN ({', '.join(sql_literal(k) for k in distinct[i:i + chunk])})"
        for i in range(0, len(distinct), chunk)
    ]


def read_keys(
    spark: SparkSession, src: JdbcSource, query: str, column: str, keys: Sequence[object], chunk: int = 1000,
) -> DataFrame:
    """Rows whose ``column`` is in ``keys``; each slice of the list is one parallel read.

    A list held by the caller is already on the driver; a key list that is
    itself a table belongs in a semi-join instead (``DataFrame.join(...,
    "left_semi")``) so it never passes through the driver.
    """
    preds = key_predicates(column, keys, chunk)
    if not preds:
        return read_query(spark, src, f"SELECT * FROM {subquery(query)} WHERE 1 = 0")
    props = {k: v for k, v in src.options().items() if k not in ("url", "dbtable")}
    return lower_case_names(spark.read.jdbc(src.url, subquery(query), predicates=preds, properties=props))
