"""Shape records to a schema: flatten nested structs, add absent columns as nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, StructType):
            out.extend(_leaves(f.dataType, path))
        else:
            out.append(path)
    return out


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf of nested structs, named by the dotted path (client.ip).

    A single projection: Spark prunes the leaves a later step does not use.
    """
    cols: list[Column] = []
    for path in _leaves(df.schema):
        c = F.col(f"`{path[0]}`")
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; a column the input lacks is a typed null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
