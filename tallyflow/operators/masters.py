"""Master data: merge the CDC topics of the seven dimensions into one table of current records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.labels import clean_label, coalesce_unknown
from tallyflow.operators.changes import is_delete, latest_per_key, parse_envelopes
from tallyflow.schemas import (
    ITEM,
    ITEM_CATEGORY,
    POSITION,
    POSITION_SCHEMA,
    PRODUCT_GROUP,
    SourceTable,
    columns_ddl,
)
from tallyflow.sources.scratch import materialize
from tallyflow.sources.topics import Topic, require_log_order

MASTER_KEY = ("dimension", "code")
LABELS = ("label", "category_code", "group_code", "city", "country")
MASTER_SCHEMA = f"{columns_ddl((*MASTER_KEY, *LABELS, 'parent_code'), 'string')}, deleted boolean, {POSITION_SCHEMA}"
# Maps the generic master columns to their names in a customer-only table.
CUSTOMER_COLUMNS = {
    "code": "customer_no",
    "label": "customer_name",
    "city": "customer_city",
    "country": "customer_country",
}


def union_by_dimension(messages: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Union the messages of several master tables, tagging each row with its `dimension`."""
    tagged_dfs = [
        df.withColumn("dimension", F.lit(table.name)) for table, df in messages.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def extract_master_changes(
    messages: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Extract row images with a non-null key from `union_by_dimension` output, as `MASTER_SCHEMA` plus `msg_time`.

    Labels are cleaned, or null if the dimension does not have them. `code` and `parent_code` are left unchanged.
    """

    def extract_column(name: str) -> Column:
        """Extract column `name` from its source field, whose name differs by table."""
        branches = [
            F.when(F.col("dimension") == table.name, F.col("image")[field.source])
            for table in tables
            for field in table.fields
            if field.name == name
        ]
        return F.coalesce(*branches, F.lit(None).cast("string")).alias(name)

    def clean_column(name: str) -> Column:
        dimensions = [
            table.name
            for table in tables
            if name in [field.name for field in table.attributes]
        ]
        return F.when(F.col("dimension").isin(dimensions), clean_label(F.col(name)))

    images = parse_envelopes(
        messages, [field for table in tables for field in table.fields]
    )
    changes = images.select(
        "dimension",
        *[extract_column(name) for name in ("code", *LABELS, "parent_code")],
        is_delete().alias("deleted"),
        *POSITION,
        "msg_time",
    )
    return changes.filter(F.col("code").isNotNull()).withColumns(
        {name: clean_column(name) for name in LABELS}
    )


def read_master_changes(
    spark: SparkSession, topics: Mapping[SourceTable, Topic]
) -> DataFrame:
    """Read all messages currently in the topics and apply `extract_master_changes`."""
    messages = union_by_dimension(
        {table: require_log_order(topic).read(spark) for table, topic in topics.items()}
    )
    return extract_master_changes(messages, list(topics))


def read_current_masters(
    spark: SparkSession, topics: Mapping[SourceTable, Topic]
) -> DataFrame:
    """Return the latest row image of each master record.

    Deleted records are kept and flagged `deleted`, because old ledger entries still need their labels.
    """
    return latest_per_key(
        read_master_changes(spark, topics).drop("msg_time"), MASTER_KEY
    )


def select_dimension(
    masters: DataFrame, table: SourceTable, **aliases: str
) -> DataFrame:
    """Return one dimension's records, selecting only the columns given as `new_name="column"`."""
    records = masters.filter(F.col("dimension") == table.name)
    return records.select(
        *[F.col(column).alias(name) for name, column in aliases.items()]
    )


def build_item_hierarchy(masters: DataFrame) -> DataFrame:
    """Join items to their category and product group names, defaulting missing names to UNKNOWN."""
    items = select_dimension(
        masters,
        ITEM,
        item_no="code",
        item_name="label",
        category_code="category_code",
        group_code="group_code",
        deleted="deleted",
    )
    # Materialize the setup tables so Spark knows they are small and avoids shuffling items on a low-cardinality key.
    setup_df = materialize(
        masters.filter(F.col("dimension").isin(ITEM_CATEGORY.name, PRODUCT_GROUP.name))
    )
    categories = select_dimension(
        setup_df, ITEM_CATEGORY, category_code="code", category_name="label"
    )
    groups = select_dimension(
        setup_df, PRODUCT_GROUP, group_code="code", group_name="label"
    )
    return (
        items.join(categories, "category_code", "left")
        .join(groups, "group_code", "left")
        .select(
            "item_no",
            "item_name",
            "category_code",
            coalesce_unknown("category_name").alias("category_name"),
            "group_code",
            coalesce_unknown("group_name").alias("group_name"),
            "deleted",
        )
    )
