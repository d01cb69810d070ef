"""Column-oriented JSON payloads: ``{column: {row_label: value}}``.

``payload_rows`` turns a column of such documents into table rows;
``rows_to_column_json`` writes groups of rows back as documents. Both are
built-in expressions (``from_json``, ``explode``, ``collect_list``,
``map_from_entries``, ``to_json``), so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.operators.positions import group_positions

PAYLOAD_SCHEMA = "map<string, map<string, string>>"


def parse_payload(body: Column, schema: str = PAYLOAD_SCHEMA) -> Column:
    """Parse a body as a map of columns to maps of row labels to value text, or as another ``schema``.

    Values keep their JSON text (numbers as written, strings unquoted). A body
    that is not wholly such a value (cut off, an array, a scalar, followed by
    anything but white space) parses to NULL.
    """
    # The parser ignores what follows a value, so the body is followed by one that must be reached.
    end = F.xxhash64(body)
    whole = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":'), end.cast("string"), F.lit("}")),
                        "body string, end bigint", {"mode": "PERMISSIVE"})
    return F.when(whole["end"] == end, F.from_json(body, schema, {"mode": "PERMISSIVE"}))


def typed_value(text: Column, spark_type: str) -> Column:
    """A value's text as ``spark_type``, NULL if it does not fit; a whole number may be written as 7.0."""
    if spark_type in ("int", "bigint", "long"):
        text = F.regexp_replace(text, r"^([+-]?[0-9]+)\.0+$", "$1")
    return text.try_cast(spark_type)


def payload_rows(
    df: DataFrame,
    body: str,
    keep: Sequence[str],
    columns: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Split payloads into table rows and a quarantine of invalid bodies.

    Rows: one per valid payload and row label found under any of its columns,
    with ``keep`` columns, ``row_label`` and each of ``columns`` (name -> Spark
    type; values that are missing for a label, JSON null or not castable give
    NULL). ``{}`` is valid and gives no rows. Quarantine: ``keep`` columns and
    the body of every payload that is not a JSON object of objects.
    """
    parsed = df.select(*keep, F.col(body).alias("_body"), parse_payload(F.col(body)).alias("_m"))
    valid = parsed.where(F.col("_m").isNotNull())
    quarantine = parsed.where(F.col("_m").isNull()).select(*keep, F.col("_body").alias(body))
    labels = F.array_distinct(F.flatten(F.transform(F.map_values("_m"), lambda v: F.coalesce(F.map_keys(v), F.array().cast("array<string>")))))
    exploded = valid.select(*keep, "_m", F.explode(labels).alias("row_label"))

    def value(name: str, spark_type: str) -> Column:
        text = F.try_element_at(F.try_element_at(F.col("_m"), F.lit(name)), F.col("row_label"))
        return typed_value(text, spark_type).alias(name)

    values = [value(name, spark_type) for name, spark_type in columns.items()]
    return exploded.select(*keep, "row_label", *values), quarantine


def _labelled(field: str):
    """``(row, position) -> (label, value)`` for ``transform``; the label is the position."""
    return lambda row, pos: F.struct(pos.cast("string"), row[field])


def rows_to_column_json(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    rows_per_document: int | None = None,
) -> DataFrame:
    """``{column: {label: value}}`` documents, one per group or per bounded part of one.

    Rows are labelled ``"0"``, ``"1"``, ... in ascending ``order_by`` order
    (NULL first). Without ``rows_per_document`` each group is one document:
    its rows are collected with a partial aggregation and sorted inside the
    aggregate, so no window sort runs, but the document is one value and the
    group meets in one task. With ``rows_per_document = n`` positions are
    computed across tasks (``operators.positions``) and each document holds at
    most ``n`` rows of a group, keeping the group's labels, so a hot group is
    never gathered whole; the output then also has ``part`` (0, 1, ...), and
    reading all parts of a group gives back its rows.
    """
    if rows_per_document is None:
        entry = F.struct(
            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
            *[v.alias(f"_v{i}") for i, v in enumerate(values.values())],
        )
        grouped = df.groupBy(*group_by).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list(entry)).alias("_rows")
        )
        maps = [
            F.map_from_entries(F.transform("_rows", _labelled(f"_v{j}"))).alias(name)
            for j, name in enumerate(values)
        ]
        return grouped.select(*group_by, "n_rows", F.to_json(F.struct(*maps)).alias("doc"))

    if rows_per_document < 1:
        raise ValueError("rows_per_document must be at least 1")
    slim = df.select(
        *group_by, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        *[v.alias(f"_v{i}") for i, v in enumerate(values.values())],
    )
    placed = group_positions(slim, list(group_by), [f"_o{i}" for i in range(len(order_by))], "_p")
    entry = F.struct(F.col("_p").cast("string").alias("label"),
                     *[F.col(f"_v{j}") for j in range(len(values))])
    parts = placed.groupBy(*group_by, F.floor(F.col("_p") / rows_per_document).alias("part")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.collect_list(entry).alias("_rows")
    )
    maps = [
        F.map_from_entries(F.transform("_rows", _labelled_by_field(f"_v{j}"))).alias(name)
        for j, name in enumerate(values)
    ]
    return parts.select(*group_by, "part", "n_rows", F.to_json(F.struct(*maps)).alias("doc"))


def _labelled_by_field(field: str):
    """``row -> (row.label, row.<field>)`` for ``transform``."""
    return lambda row: F.struct(row["label"], row[field])
