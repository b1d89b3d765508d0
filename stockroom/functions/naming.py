"""Provider field names to stored column names, and back.

Stored names are the provider's camelCase names with '_' put before every
capital letter that is not the first character, then lower-cased: ``adjClose``
becomes ``adj_close`` and an acronym splits letter by letter (``reportedEPS``
becomes ``reported_e_p_s``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def camel_case(column: str) -> str:
    """Provider field name of a stored column: drop each '_' and capitalise the next letter."""
    head, *rest = column.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def snake_case_col(name: Column) -> Column:
    """The naming rule as a Spark expression, for field names held in data."""
    return F.lower(F.regexp_replace(name, r"(?<!^)([A-Z])", "_$1"))


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn nested struct columns into top-level columns named ``parent_child``;
    arrays and maps stay whole. Refuses names that collide."""
    from pyspark.sql import types as T

    cols: list = []

    def walk(prefix: list[str], dtype: T.StructType) -> None:
        for f in dtype.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, T.StructType):
                walk(path, f.dataType)
            else:
                ref = F.col(".".join(f"`{p}`" for p in path))
                cols.append(ref.alias(sep.join(path)))

    walk([], df.schema)
    out = df.select(*cols)
    if len(set(out.columns)) != len(out.columns):
        raise ValueError(f"flattened names collide: {out.columns}")
    return out
