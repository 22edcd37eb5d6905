"""Repair database constraint violations in a copy of the operational tables.

Tables are checked in topological order, parents first, so deletes cascade to all dependent rows.
Violations are detected on the key columns alone, and full rows are joined only to those small
result sets.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatbazaar.errors import ValidationError
from chatbazaar.functions.jsontext import LOSSLESS_JSON_OPTIONS
from chatbazaar.operators.frames import first_matching_label, union_with_tag
from chatbazaar.operators.joins import chain_lookup_joins
from chatbazaar.quality.tables import (
    orphan_counts,
    repeated_values,
    uniqueness_violations,
)
from chatbazaar.schemas import (
    FOREIGN_KEYS,
    MESSAGES,
    OPERATIONAL_TABLES,
    UNIQUE_COLUMNS,
    Table,
)
from chatbazaar.scratch import materialize
from chatbazaar.session import run_concurrently
from chatbazaar.sources.tables import Tables

_KEEP_CONDITION = "effect IS NULL OR effect = 'cleared'"


def flag_constraint_violations(tables: Tables) -> dict[str, DataFrame]:
    """Return each table's rows once, with an `effect`: 'duplicate', 'orphan', 'cleared' or null."""
    sorter, flagged_tables = TopologicalSorter(), {}
    for fk in FOREIGN_KEYS:
        sorter.add(fk.table.name, fk.target.name)
    sorter.prepare()
    while sorter.is_active():
        names = sorter.get_ready()
        tasks = [
            partial(
                _flag_table_violations,
                OPERATIONAL_TABLES[name],
                tables,
                kept(flagged_tables),
            )
            for name in names
        ]
        flagged_tables.update(
            zip(names, run_concurrently(tables.users.sparkSession, tasks))
        )
        sorter.done(*names)
    return flagged_tables


def kept(flagged_tables: Mapping[str, DataFrame]) -> Tables:
    """Return the repaired tables, excluding duplicate and orphaned rows."""
    return Tables(
        lambda table: flagged_tables[table.name].filter(_KEEP_CONDITION).drop("effect")
    )


def changes(flagged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each affected row's `table_name`, `row_key` and `effect`, plus `record` if removed."""

    def build_change_log(table: Table) -> DataFrame:
        record = F.when(
            ~F.expr(_KEEP_CONDITION),
            F.to_json(F.struct(*table.columns), LOSSLESS_JSON_OPTIONS),
        )
        affected_df = flagged_tables[table.name].dropna(subset="effect")
        return affected_df.select(table.row_key(), "effect", record.alias("record"))

    return union_with_tag(
        "table_name",
        {name: build_change_log(OPERATIONAL_TABLES[name]) for name in flagged_tables},
    )


def require_consistent(tables: Tables) -> None:
    """Raise `ValidationError` if any unique or foreign key constraint is violated."""
    fk_violations_df = (
        orphan_counts(tables).filter("orphan_rows > 0").select("reference")
    )
    violation = (
        uniqueness_violations(tables).select("rule").union(fk_violations_df).first()
    )
    if violation:
        raise ValidationError(
            f"the repaired tables still break the rule on {violation.rule}"
        )


def _flag_table_violations(table: Table, tables: Tables, repaired: Tables) -> DataFrame:
    source_df = tables.read(table)
    violation_lookups = []
    fk_updates = {}
    effect_conditions = dict.fromkeys(("duplicate", "orphan", "cleared"), F.lit(False))
    for column in (column for owner, column in UNIQUE_COLUMNS if owner is table):
        duplicates_df = repeated_values(source_df, column).select("value", "first_id")
        typed_df = duplicates_df.withColumn(
            "value", F.col("value").cast(table.columns[column])
        )
        violation_lookups.append(
            (column, materialize(typed_df.toDF(column, f"_first_{column}")))
        )
        effect_conditions["duplicate"] |= F.col(f"_first_{column}") < F.col("id")
    for fk in (fk for fk in FOREIGN_KEYS if fk.table is table):
        referenced_ids_df = (
            source_df.select(F.col(fk.column).alias("id")).dropna().distinct()
        )
        missing_ids_df = referenced_ids_df.join(
            repaired.read(fk.target), "id", "left_anti"
        ).select("id", F.lit(True))
        violation_lookups.append(
            (
                fk.column,
                materialize(missing_ids_df.toDF(fk.column, f"_lost_{fk.column}")),
            )
        )
        is_parent_missing = F.col(f"_lost_{fk.column}")
        effect_conditions["orphan" if fk.cascades else "cleared"] |= is_parent_missing
        if not fk.cascades:
            should_set_null = is_parent_missing & F.expr(_KEEP_CONDITION)
            fk_updates[fk.column] = F.when(should_set_null, None).otherwise(
                F.col(fk.column)
            )
    df = source_df.distinct() if table is MESSAGES else source_df
    joined_df = chain_lookup_joins(
        df, violation_lookups, spread_by=table.key, profile=source_df
    )
    flagged_df = joined_df.withColumn(
        "effect", first_matching_label(effect_conditions)
    ).withColumns(fk_updates)
    return materialize(flagged_df.select(*table.columns, "effect"))
