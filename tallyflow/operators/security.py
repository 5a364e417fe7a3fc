"""Row-level security: restrict which rollup rows each dashboard role can access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.joins import broadcast_limit, broadcast_size, with_group_totals
from tallyflow.schemas import DIMENSIONS
from tallyflow.sources.scratch import materialize

# Roles with up to this many rules are applied as a filter; larger ones use a join.
FILTER_RULES = 10_000


def expand_rows_by_role(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one copy of each row for every `role_name` that can access it.

    A role can access a row if the row has an allowed value in every dimension that the role's rules
    restrict. A rule on an unknown dimension denies that role all access.

    Rows are equi-joined to roles on each role's first restricted dimension and then filtered on the
    remaining dimensions, which avoids a cross join.
    """
    is_known_dimension = F.col("dimension_name").isin(*DIMENSIONS)
    grants = materialize(
        with_group_totals(
            rules.select("role_name", "dimension_name", "allowed_value").distinct(),
            ["role_name"],
            F.collect_set(F.when(is_known_dimension, F.col("dimension_name"))).alias(
                "restricted"
            ),
            F.bool_and(is_known_dimension).alias("valid"),
        ).filter("valid")
    )
    restricted_dims, size_bytes = grants.agg(
        F.collect_set("dimension_name"), broadcast_size("role_name", "allowed_value")
    ).first()
    dimensions = sorted(restricted_dims) or DIMENSIONS[:1]
    if size_bytes <= broadcast_limit(rows.sparkSession):
        grants = F.broadcast(grants)

    first_dim_grants = grants.filter(
        F.col("dimension_name") == F.array_min("restricted")
    )
    values = [
        F.struct(
            F.lit(name).alias("dimension_name"), F.col(name).alias("allowed_value")
        )
        for name in dimensions
    ]
    candidates = rows.select("*", F.inline(F.array(*values))).join(
        first_dim_grants, ["dimension_name", "allowed_value"]
    )
    for name in dimensions[1:]:
        allowed_df = grants.filter(F.col("dimension_name") == name).select(
            "role_name",
            F.col("allowed_value").alias(name),
            F.lit(True).alias("allowed"),
        )
        candidates = candidates.join(allowed_df, ["role_name", name], "left")
        candidates = candidates.filter(
            F.col("allowed") | ~F.array_contains("restricted", name)
        ).drop("allowed")
    return candidates.select("role_name", *rows.columns)


def filter_by_role(rows: DataFrame, rules: DataFrame, role: str) -> DataFrame:
    """Return the rows that `role` can access, as input to any chart or SQL query. A role without rules gets no rows.

    The role's rules are converted to a filter that is pushed down to the file scan.
    """
    role_rules = rules.filter(F.col("role_name") == role)
    grants = role_rules.select("dimension_name", "allowed_value").take(FILTER_RULES + 1)
    if len(grants) > FILTER_RULES:
        return expand_rows_by_role(rows, role_rules).drop("role_name")
    restricted_dims = {name for name, _ in grants}
    if not restricted_dims or not restricted_dims.issubset(DIMENSIONS):
        return rows.filter(F.lit(False))
    for dimension in sorted(restricted_dims):
        rows = rows.filter(
            F.col(dimension).isin(
                [value for name, value in grants if name == dimension]
            )
        )
    return rows
