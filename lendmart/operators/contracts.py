"""Table contracts: declared columns, types and keys of the cleaned and curated tables.

Contracts are data (the ``column_contracts`` table), read once per job. The
table is fixed and small (one row per declared column), so it is collected
to build the projection; the feeds themselves never pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructField, StructType

from lendmart.functions.cleaning import ColumnRule
from lendmart.functions.parsing import finite_float, spark_type, to_type


@dataclass(frozen=True)
class Contract:
    """Ordered declared columns of one table in one layer."""

    table: str
    layer: str
    columns: tuple[tuple[str, str], ...]  # (name, declared type), in order
    keys: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, spark_type(t), True) for c, t in self.columns])


def load_contracts(contracts_df: DataFrame) -> dict[tuple[str, str], Contract]:
    """All contracts of the configuration table, keyed by (table, layer)."""
    rows = contracts_df.select("table_name", "layer", "column_name", "position", "data_type", "is_key").collect()
    grouped: dict[tuple[str, str], list] = {}
    for r in rows:
        grouped.setdefault((r["table_name"], r["layer"]), []).append(r)
    out = {}
    for (table, layer), cols in grouped.items():
        cols = sorted({(r["position"], r["column_name"]): r for r in cols}.values(), key=lambda r: r["position"])
        out[(table, layer)] = Contract(
            table=table,
            layer=layer,
            columns=tuple((r["column_name"], r["data_type"]) for r in cols),
            keys=tuple(r["column_name"] for r in cols if r["is_key"]),
        )
    return out


def require_columns(df: DataFrame, contract: Contract) -> None:
    """Fail when a declared column is missing from ``df``."""
    missing = [c for c in contract.names if c not in df.columns]
    if missing:
        raise ValueError(f"{contract.table}: declared columns missing from the input: {missing}")


def apply_rules(df: DataFrame, rules: tuple[ColumnRule, ...]) -> DataFrame:
    """Apply each column's cleaning steps; other columns pass unchanged.

    Step ``k`` of every column is one projection over the outputs of step
    ``k - 1``. Steps refer to their input several times (a format check and
    the value), so each input must be a computed column, not a repeated
    expression: Catalyst keeps the projections apart rather than re-running
    a regular expression per reference.
    """
    if not rules:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    active = [r for r in rules if r.column in types]
    for k in range(max((len(r.steps) for r in active), default=0)):
        exprs = {}
        for rule in active:
            if k < len(rule.steps):
                c, types[rule.column] = rule.steps[k](F.col(rule.column), types[rule.column])
                exprs[rule.column] = c
        df = df.withColumns(exprs)
    return df


def conform_types(df: DataFrame, contract: Contract, keep_undeclared: bool = True) -> DataFrame:
    """Cast every declared column to its declared type, without raising.

    Declared columns come first, in contract order; undeclared columns follow
    unchanged when ``keep_undeclared`` (silver is open), else are dropped.
    Floats outside the 32-bit range become NULL in a second projection.
    """
    require_columns(df, contract)
    types = {f.name: f.dataType for f in df.schema.fields}
    targets = {name: spark_type(t) for name, t in contract.columns}
    declared = [to_type(F.col(name), types[name], targets[name]).alias(name) for name in contract.names]
    rest = [F.col(c) for c in df.columns if c not in set(contract.names)] if keep_undeclared else []
    typed = df.select(*declared, *rest)
    narrowed = {
        name: finite_float(F.col(name))
        for name, t in targets.items()
        if isinstance(t, FloatType) and types[name] != t
    }
    return typed.withColumns(narrowed) if narrowed else typed
