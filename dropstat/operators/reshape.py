"""Reshaping: flattening nested records into flat columns and pivoting numbered steps.

Flattening follows one rule, applied until no struct or array is left: take the leftmost
struct or array column; a struct is replaced by one column per field, named
``parent<sep>field``; an array keeps its name and is exploded with ``explode_outer``, so a
NULL or empty array still gives one row and no record is lost. Either way the new columns go
to the end of the column list and the scan restarts, so leaves come out breadth-first. Sibling
arrays multiply rows (lengths 2 and 3 give 6 rows).

The final names are worked out from the schema alone, so a name collision fails before any
job starts and the error names both source paths. All work is projections and generators in
one stage: no shuffle and no Python on the executors.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropstat.functions.columns import col_of, quoted


class ColumnCollisionError(ValueError):
    """Two source paths would produce the same flat column name."""


@dataclass
class _Leaf:
    name: str
    path: tuple[str, ...]
    expr: Column
    dtype: T.DataType


def _display(path: tuple[str, ...]) -> str:
    return ".".join(path)


def flatten_nested(
    df: DataFrame,
    sep: str = "_",
    rename: Callable[[str], str] | None = None,
) -> DataFrame:
    """Flattens every struct and explodes every array of ``df`` (see the module docstring).

    ``rename`` maps each final name, for example to remove a token; collisions are checked
    after it, and raise :class:`ColumnCollisionError` naming both paths.
    """
    counter = itertools.count()
    leaves = [
        _Leaf(f.name, (f.name,), quoted(f.name), f.dataType) for f in df.schema.fields
    ]
    current = df

    def is_nested(leaf: _Leaf) -> bool:
        return isinstance(leaf.dtype, (T.StructType, T.ArrayType))

    # First pass: names only, from the schema, to fail fast on collisions.
    _check_names(_planned_names(df.schema, sep), rename)

    while True:
        idx = next((i for i, leaf in enumerate(leaves) if is_nested(leaf)), None)
        if idx is None:
            break
        leaf = leaves.pop(idx)
        if isinstance(leaf.dtype, T.StructType):
            for field in leaf.dtype.fields:
                leaves.append(
                    _Leaf(
                        f"{leaf.name}{sep}{field.name}",
                        leaf.path + (field.name,),
                        leaf.expr.getField(field.name),
                        field.dataType,
                    )
                )
            continue
        # An array: materialize the other leaves under internal names, explode this one.
        internal = [f"__flat{next(counter)}" for _ in leaves]
        exploded = f"__flat{next(counter)}"
        current = current.select(
            *[lf.expr.alias(n) for lf, n in zip(leaves, internal)],
            F.explode_outer(leaf.expr).alias(exploded),
        )
        leaves = [
            _Leaf(lf.name, lf.path, quoted(n), lf.dtype) for lf, n in zip(leaves, internal)
        ]
        leaves.append(_Leaf(leaf.name, leaf.path, quoted(exploded), leaf.dtype.elementType))

    final = [(rename(lf.name) if rename else lf.name) for lf in leaves]
    return current.select(*[lf.expr.alias(n) for lf, n in zip(leaves, final)])


def _planned_names(schema: T.StructType, sep: str) -> list[tuple[str, tuple[str, ...]]]:
    """Final (name, path) pairs in output order, computed from the schema only."""
    pending: list[tuple[str, tuple[str, ...], T.DataType]] = [
        (f.name, (f.name,), f.dataType) for f in schema.fields
    ]
    while True:
        idx = next(
            (i for i, p in enumerate(pending) if isinstance(p[2], (T.StructType, T.ArrayType))),
            None,
        )
        if idx is None:
            return [(n, p) for n, p, _ in pending]
        name, path, dtype = pending.pop(idx)
        if isinstance(dtype, T.StructType):
            pending += [(f"{name}{sep}{f.name}", path + (f.name,), f.dataType) for f in dtype.fields]
        else:
            pending.append((name, path, dtype.elementType))


def _check_names(planned, rename) -> None:
    seen: dict[str, tuple[str, ...]] = {}
    for name, path in planned:
        final = rename(name) if rename else name
        if final in seen:
            raise ColumnCollisionError(
                f"flat column {final!r} would come from both {_display(seen[final])!r} "
                f"and {_display(path)!r}"
            )
        seen[final] = path


def flattened_names(schema: T.StructType, sep: str = "_", rename=None) -> list[str]:
    """The column names ``flatten_nested`` would produce, in order; raises on a collision."""
    planned = _planned_names(schema, sep)
    _check_names(planned, rename)
    return [(rename(n) if rename else n) for n, _ in planned]


def strip_name_token(df: DataFrame, token: str = "data_", anywhere: bool = True) -> DataFrame:
    """Removes ``token`` from column names: everywhere in a name, or only as a prefix.

    Raises :class:`ColumnCollisionError` when two columns would end with the same name.
    """
    def rename(name: str) -> str:
        if anywhere:
            return name.replace(token, "")
        return name[len(token):] if name.startswith(token) else name

    _check_names([(n, (n,)) for n in df.columns], rename)
    return df.toDF(*[rename(n) for n in df.columns])


def token_remover(token: str = "data_", anywhere: bool = True) -> Callable[[str], str]:
    def rename(name: str) -> str:
        if anywhere:
            return name.replace(token, "")
        return name[len(token):] if name.startswith(token) else name

    return rename


def pivot_sequence(
    df: DataFrame,
    keys: Sequence[str],
    step: str,
    value: str | Column,
    steps: Iterable | None = None,
    prefix: str = "",
    width: int = 2,
    aggregate: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Turns numbered steps into one column each: one row per ``keys``, one column per step.

    Each cell is ``aggregate`` (default ``max``) of ``value`` over the rows of that step, so
    repeated steps resolve to the largest value. With ``steps`` given, the columns are exactly
    those steps and other steps are ignored. With ``steps=None`` the distinct steps are
    discovered from the data by one distinct job; a NULL step then gets a column named ``null``. Integer steps are zero-padded to ``width`` digits.
    """
    step_col = col_of(step)
    if steps is None:
        found = df.select(step_col.alias("s")).distinct().orderBy(F.col("s").asc_nulls_first()).collect()
        steps = [r["s"] for r in found]
    steps = list(steps)

    def label(v) -> str:
        if v is None:
            return "null"
        if isinstance(v, int):
            return f"{prefix}{v:0{width}d}"
        return f"{prefix}{v}"

    val = col_of(value)
    cells = [
        aggregate(F.when(step_col.isNull() if s is None else step_col == F.lit(s), val)).alias(label(s))
        for s in steps
    ]
    return df.groupBy(*keys).agg(*cells)
