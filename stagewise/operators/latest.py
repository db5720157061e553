"""Latest row per key, as a map-side-combinable aggregate.

A window ``row_number()`` over the key would send every row of a key to one
task; a hot key (a talent-pool job, a re-landed snapshot) then becomes one
huge task. ``max(struct(order..., row))`` instead combines partially before
the shuffle, so a key with millions of copies leaves each map task as a
single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    Nulls in an order column count as oldest. Rows still tied are compared on
    their remaining values, so the choice is deterministic whatever the input
    order or partitioning.
    """
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # Values that order the rows are not packed a second time; of a struct made up of them, only whether it is there.
    place = {o: F.col(f"_m._o{i}") for i, o in enumerate(order) if isinstance(o, str)}
    fields = {c: [f.name for f in df.schema[c].dataType.fields] for c in cols
              if c not in place and isinstance(df.schema[c].dataType, StructType)}
    split = {c: names for c, names in fields.items() if all(f"{c}.{n}" in place for n in names)}
    rest = [F.col(c).isNotNull().alias(c) if c in split else F.col(c) for c in cols if c not in place]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *([F.struct(*rest).alias("_row")] if rest else []))
    out = df.groupBy(*keys).agg(F.max(packed).alias("_m"))

    def value(c: str) -> Column:
        if c in split:
            return F.when(F.col(f"_m._row.{c}"), F.struct(*[place[f"{c}.{n}"].alias(n) for n in split[c]]))
        return place[c] if c in place else F.col(f"_m._row.{c}")

    return out.select(*[F.col(k) for k in keys], *[value(c).alias(c) for c in cols])
