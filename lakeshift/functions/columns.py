"""Column naming, literals, casts and decimal rounding."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

DECIMAL_TYPE = re.compile(r"^\s*decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)\s*$", re.IGNORECASE)


def lower_case_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name; names that clash afterwards are an error."""
    names = [str(c).lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, lowered in zip(df.columns, names):
        if lowered in seen:
            raise ValueError(f"columns {seen[lowered]!r} and {original!r} clash as {lowered!r}")
        seen[lowered] = original
    return df.toDF(*names)


def stamp(df: DataFrame, **values: object) -> DataFrame:
    """Add run parameters or constants as columns."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def wide_integer(c: Column) -> Column:
    """Cast to ``decimal(38,0)``; fractions round half away from zero."""
    return c.cast("decimal(38,0)")


def quantize_decimal(text: Column, precision: int, scale: int) -> Column:
    """Round decimal text to ``scale`` digits, half to even; overflow raises.

    Rounding works on the exact text, not on a binary float, so ``2.675``
    gives ``2.68`` and ``2.665`` gives ``2.66``.
    """
    # All digits that the type leaves room for are kept; a non-zero digit beyond them
    # is carried in the last one, so that it still breaks a tie.
    digits = min(max(38 - (precision - scale), scale + 1), 38)
    carried = F.replace(F.regexp_replace(F.trim(text), rf"^([^.eE]*\.[0-9]{{{digits - 1}}})[0-9]*[1-9][0-9]*$", "$1@"), F.lit("@"), F.lit("1"))
    exact = carried.try_cast(DecimalType(38, digits))
    out = F.bround(exact, scale).cast(DecimalType(precision, scale))
    overflow = F.raise_error(F.concat(F.lit(f"value does not fit decimal({precision},{scale}): "), text))
    return F.when(F.trim(text).cast("double").isNotNull() & out.isNull(), overflow.cast(DecimalType(precision, scale))).otherwise(out)


def parse_type(name: str) -> DataType | str:
    """Map a type name (``string``, ``bigint``, ``decimal(p,s)``...) to a Spark type."""
    m = DECIMAL_TYPE.match(name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    aliases = {"str": "string", "object": "string", "int64": "bigint", "int32": "int",
               "float64": "double", "float": "double", "bool": "boolean"}
    return aliases.get(name.strip().lower(), name.strip().lower())


def typed_columns(names: Sequence[str], types: Sequence[str]) -> list[Column]:
    """Cast the i-th named column to the i-th type; names past the list stay as they are.

    Decimal types round half to even from the text (see ``quantize_decimal``);
    empty text becomes NULL for every non-string type.
    """
    out = []
    for i, name in enumerate(names):
        c = F.col(f"`{name}`")
        if i >= len(types):
            out.append(c)
            continue
        t = parse_type(types[i])
        if t == "string":
            out.append(c.cast("string").alias(name))
            continue
        text = F.when(F.trim(c.cast("string")) == "", None).otherwise(c.cast("string"))
        if isinstance(t, DecimalType):
            out.append(quantize_decimal(text, t.precision, t.scale).alias(name))
        else:
            out.append(F.trim(text).cast(t).alias(name))
    return out


def cast_by_position(df: DataFrame, types: Sequence[str]) -> DataFrame:
    """Cast the i-th column of ``df`` to the i-th type (see ``typed_columns``)."""
    if len(types) > len(df.columns):
        raise ValueError(f"{len(types)} types for {len(df.columns)} columns")
    return df.select(*typed_columns(df.columns, types))


def null_fallback(primary: str, fallback: str) -> Column:
    return F.coalesce(F.col(primary), F.col(fallback))
