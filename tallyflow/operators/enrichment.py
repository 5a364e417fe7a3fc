"""Enrich turnover lines with item, partner and location labels from master data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyflow.functions.labels import coalesce_unknown
from tallyflow.operators.joins import (
    DerivedRows,
    Lookup,
    attach_lookups,
    broadcast_limit,
    broadcast_size,
)
from tallyflow.operators.masters import LABELS, MASTER_KEY
from tallyflow.operators.turnover import is_transaction_type
from tallyflow.schemas import (
    CATEGORY,
    CUSTOMER,
    EVENT_COLUMNS,
    GROUP,
    ITEM,
    ITEM_CATEGORY,
    LOCATION,
    OTHER,
    POSITION,
    PRODUCT_GROUP,
    PURCHASE_TYPES,
    SALES_TYPES,
    SALESPERSON,
    VENDOR,
    SourceTable,
)
from tallyflow.sources.scratch import materialize

# The turnover line's foreign key column for each dimension.
LINE_KEYS = {
    VENDOR: "vendor_no",
    CUSTOMER: "customer_no",
    ITEM: "item_no",
    SALESPERSON: "salesperson_code",
    LOCATION: "location_code",
}
# The event columns that are copied from a customer record.
CUSTOMER_LABELS = {
    "customer_name": "label",
    "customer_city": "city",
    "customer_country": "country",
}


@dataclass(frozen=True)
class MasterSnapshot:
    """Materialized master records, with the size of each dimension in bytes.

    `small` holds at least the dimensions that can be broadcast, so that their lookups avoid scanning
    the large ones. `others` holds the labels of each dimension's record with the code OTHER, if any.
    """

    records: DataFrame
    small: DataFrame
    sizes: Mapping[str, int]
    others: Mapping[str, Row]

    @classmethod
    def take(cls, masters: DataFrame) -> MasterSnapshot:
        """Materialize master records once for reuse by all subsequent lookups."""
        return cls.of_stored(materialize(masters.select(*MASTER_KEY, *LABELS)))

    @classmethod
    def of_stored(cls, records: DataFrame) -> MasterSnapshot:
        """Build a snapshot from already materialized records. Collects one row of statistics per dimension."""
        other = F.collect_list(F.when(F.col("code") == OTHER, F.struct(*LABELS))).alias(
            "other"
        )
        stats = (
            records.groupBy("dimension")
            .agg(broadcast_size(*MASTER_KEY, *LABELS).alias("size"), other)
            .collect()
        )
        sizes = {row.dimension: row.size for row in stats}
        large_dims = [
            name
            for name, size in sizes.items()
            if size > broadcast_limit(records.sparkSession)
        ]
        small = (
            materialize(
                records.filter(~F.col("dimension").isin(large_dims)).hint("rebalance")
            )
            if large_dims
            else records
        )
        return cls(
            records,
            small,
            sizes,
            {row.dimension: row.other[0] for row in stats if row.other},
        )

    def overlaid(self, changed_records: DataFrame) -> MasterSnapshot:
        """Return a snapshot with `changed_records` upserted. Only those are measured, so sizes become upper bounds."""
        updates = MasterSnapshot.of_stored(
            changed_records.select(*self.records.columns)
        )

        def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return incoming.unionByName(
                existing.join(incoming, list(MASTER_KEY), "left_anti")
            )

        return MasterSnapshot(
            upsert(self.records, updates.records),
            upsert(self.small, updates.small),
            Counter(self.sizes) + Counter(updates.sizes),
            {**self.others, **updates.others},
        )

    def lookup(self, codes: Mapping[SourceTable, Column | str]) -> Lookup:
        """Build a label lookup that matches the first non-null code against its table."""
        join_key = F.coalesce(
            *[F.concat(F.lit(f"{table.name}:"), code) for table, code in codes.items()]
        )
        dimensions = {table.name for table in codes}
        shared_dimensions = self._shared_dimensions
        if dimensions & set(self.sizes) <= set(shared_dimensions):
            return Lookup(*self._shared_records, join_key, _as_labels)
        return Lookup(*self._keyed(sorted(dimensions)), join_key, _as_labels)

    @cached_property
    def _shared_dimensions(self) -> list[str]:
        """The smallest dimensions that fit in one broadcast, which Spark builds once and reuses across lookups."""
        names = sorted(self.sizes, key=self.sizes.get)
        limit = broadcast_limit(self.records.sparkSession)
        return [
            name
            for name, total_size in zip(names, accumulate(map(self.sizes.get, names)))
            if total_size <= limit
        ]

    @cached_property
    def _shared_records(self) -> tuple[DataFrame, int]:
        return self._keyed(self._shared_dimensions)

    def _keyed(self, dimensions: list[str]) -> tuple[DataFrame, int]:
        total_size = sum(self.sizes.get(name, 0) for name in dimensions)
        records = (
            self.records
            if total_size > broadcast_limit(self.records.sparkSession)
            else self.small
        )
        # Use an array: Spark would prune a struct differently for each lookup, preventing broadcast reuse.
        keyed = records.filter(F.col("dimension").isin(dimensions)).select(
            F.concat_ws(":", *MASTER_KEY), F.array(*LABELS)
        )
        return keyed, total_size


def _as_labels(values: Column) -> Column:
    return F.when(
        values.isNotNull(),
        F.struct(*[values[index].alias(name) for index, name in enumerate(LABELS)]),
    )


def master_references(
    lines: DataFrame, foreign_keys: Mapping[SourceTable, str] = LINE_KEYS
) -> DataFrame:
    """Explode turnover lines or stored rows into one `dimension` and `code` per foreign key valid for their type."""
    applicable_types = {
        CUSTOMER: SALES_TYPES,
        SALESPERSON: SALES_TYPES,
        VENDOR: PURCHASE_TYPES,
    }
    references = [
        F.struct(
            F.lit(table.name).alias("dimension"),
            F.col(key).alias("code"),
            (
                is_transaction_type(*applicable_types[table])
                if table in applicable_types
                else F.lit(True)
            ).alias("applies"),
        )
        for table, key in foreign_keys.items()
    ]
    return (
        lines.select("*", F.inline(F.array(*references)))
        .filter("applies")
        .drop("applies")
    )


def attach_item(
    rows: DataFrame | DerivedRows, masters: MasterSnapshot, **extra_lookups: Lookup
) -> DataFrame:
    """Join the `item`, `category` and `group` records needed by `item_labels`, plus any extra lookups."""
    return attach_lookups(
        attach_lookups(rows, item=masters.lookup({ITEM: "item_no"}), **extra_lookups),
        category=masters.lookup({ITEM_CATEGORY: "item.category_code"}),
        group=masters.lookup({PRODUCT_GROUP: "item.group_code"}),
    )


def item_labels() -> dict[str, Column]:
    """Return the item's event columns. Both codes stay null for unmatched items so that a repair can find the row."""
    return {
        "item_name": coalesce_unknown("item.label"),
        CATEGORY: F.col("item.category_code"),
        "item_category_name": coalesce_unknown("category.label"),
        GROUP: F.col("item.group_code"),
        "item_group_name": coalesce_unknown("group.label"),
    }


def requires_shuffle(masters: MasterSnapshot) -> bool:
    """Return whether any lookup in `enrich` is too large to broadcast, in which case input partitioning is lost."""
    partner_size = sum(masters.sizes.get(table.name, 0) for table in (CUSTOMER, VENDOR))
    return max([partner_size, *masters.sizes.values()]) > broadcast_limit(
        masters.records.sparkSession
    )


def enrich(
    lines: DataFrame | DerivedRows,
    masters: MasterSnapshot,
    keep: Sequence[str] = POSITION,
) -> DataFrame:
    """Return one event per turnover line, with the `keep` and event columns. Unmatched labels default to UNKNOWN.

    A line has a customer or a vendor but never both, so they share one join, and lines are shuffled
    at most twice even with the largest master data. The partner key that does not apply is OTHER,
    whose labels are constants.
    """
    partner_keys = {
        table: F.nullif(F.col(LINE_KEYS[table]), F.lit(OTHER))
        for table in (CUSTOMER, VENDOR)
    }
    joined = attach_item(
        lines,
        masters,
        partner=masters.lookup(partner_keys),
        salesperson=masters.lookup({SALESPERSON: "salesperson_code"}),
        location=masters.lookup({LOCATION: "location_code"}),
    )

    def get_partner_label(table: SourceTable, label: str) -> Column:
        other_label = (
            masters.others[table.name][label] if table.name in masters.others else None
        )
        return coalesce_unknown(
            F.when(F.col(LINE_KEYS[table]) == OTHER, other_label).otherwise(
                F.col(f"partner.{label}")
            )
        )

    labels = {
        **item_labels(),
        **{
            name: get_partner_label(CUSTOMER, label)
            for name, label in CUSTOMER_LABELS.items()
        },
        "vendor_name": get_partner_label(VENDOR, "label"),
        "salesperson_name": coalesce_unknown("salesperson.label"),
        "location_name": coalesce_unknown("location.label"),
    }
    return joined.withColumns(labels).select(*keep, *EVENT_COLUMNS)
