"""Schemas for ERP change data capture (CDC) tables, topic messages, turnover events and rollup rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

UNKNOWN = "UNKNOWN"
OTHER = "OTHER"

SALE = "SALE"
SALE_RETURN = "SALE_RETURN"
PURCHASE = "PURCHASE"
PURCHASE_RETURN = "PURCHASE_RETURN"
SALES_TYPES = (SALE, SALE_RETURN)
PURCHASE_TYPES = (PURCHASE, PURCHASE_RETURN)


@dataclass(frozen=True)
class Field:
    """A mapping from an ERP source field to its Spark column name and type."""

    source: str
    name: str
    type: str = "string"

    @property
    def wire_type(self) -> str:
        """The serialized type in a CDC message, where timestamps are encoded as epoch milliseconds."""
        return "bigint" if self.type == "timestamp" else self.type


@dataclass(frozen=True)
class SourceTable:
    """An ERP table ingested through CDC. `link` is a self-referencing foreign key.

    The topic name defaults to `erp.<name>` and can be overridden with `own_topic`.
    """

    name: str
    key: Field
    attributes: tuple[Field, ...]
    link: Field | None = None
    own_topic: str | None = None

    @property
    def topic(self) -> str:
        return self.own_topic or f"erp.{self.name}"

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.key, *self.attributes, *([self.link] if self.link else []))

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Select fields by column name, for jobs that decode only a subset of columns."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


# CDC source tables. Source field names match the ERP payload exactly.
LEDGER = SourceTable(
    "value_entry",
    Field("Entry No_", "entry_no", "bigint"),
    (
        Field("Posting Date", "posting_date", "timestamp"),
        Field("Document Type", "document_type", "int"),
        Field("Item No_", "item_no"),
        Field("Source No_", "source_no"),
        Field("Sales Amount (Actual)", "sales_amount", "double"),
        Field("Cost Amount (Actual)", "cost_amount", "double"),
        Field("Purchase Amount (Actual)", "purchase_amount", "double"),
        Field("Item Ledger Entry Quantity", "quantity", "double"),
        Field("Salespers__Purch_ Code", "salesperson_code"),
        Field("Location Code", "location_code"),
        Field("Document No_", "document_no"),
    ),
)
ITEM = SourceTable(
    "item",
    Field("No_", "code"),
    (
        Field("Description", "label"),
        Field("Item Category Code", "category_code"),
        Field("Product Group Code", "group_code"),
    ),
)
CUSTOMER = SourceTable(
    "customer",
    Field("No_", "code"),
    (
        Field("Name", "label"),
        Field("City", "city"),
        Field("Country_Region Code", "country"),
    ),
    link=Field("Bill-to Customer No_", "parent_code"),
)
VENDOR = SourceTable("vendor", Field("No_", "code"), (Field("Name", "label"),))
SALESPERSON = SourceTable(
    "salesperson", Field("Code", "code"), (Field("Name", "label"),)
)
LOCATION = SourceTable("location", Field("Code", "code"), (Field("Name", "label"),))
ITEM_CATEGORY = SourceTable(
    "item_category",
    Field("Code", "code"),
    (Field("Description", "label"),),
    link=Field("Parent Category", "parent_code"),
)
PRODUCT_GROUP = SourceTable(
    "product_group", Field("Code", "code"), (Field("Description", "label"),)
)

MASTER_TABLES = (
    ITEM,
    CUSTOMER,
    VENDOR,
    SALESPERSON,
    LOCATION,
    ITEM_CATEGORY,
    PRODUCT_GROUP,
)
CAPTURED_TABLES = (LEDGER, *MASTER_TABLES)

# Turnover event and rollup columns, in published order.
TIME = "__time"
DIMENSIONS = (
    "item_no",
    "item_name",
    "item_category_code_from_item",
    "item_category_name",
    "item_group_code_from_item",
    "item_group_name",
    "customer_no",
    "customer_name",
    "customer_city",
    "customer_country",
    "vendor_no",
    "vendor_name",
    "salesperson_code",
    "salesperson_name",
    "location_code",
    "location_name",
    "document_no",
    "transaction_type",
)
MEASURES = ("sales_turnover", "purchase_turnover", "quantity")
TOTALS = ("total_sales_turnover", "total_purchase_turnover", "total_quantity")
COUNT = "transaction_count"

CATEGORY = "item_category_code_from_item"
GROUP = "item_group_code_from_item"
POSITION = ("msg_partition", "msg_offset")
EVENT_COLUMNS = (TIME, *DIMENSIONS, *MEASURES)
STORE_COLUMNS = (TIME, *DIMENSIONS, *TOTALS, COUNT)


def columns_ddl(names: Iterable[str], type_name: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {type_name}" for name in names)


def fields_ddl(fields: Iterable[Field]) -> str:
    """Build a DDL schema string for decoded fields."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


POSITION_SCHEMA = columns_ddl(POSITION, "bigint")
MESSAGE_SCHEMA = f"topic string, {POSITION_SCHEMA}, msg_time timestamp, msg_key string, msg_value string"
REJECT_SCHEMA = f"{POSITION_SCHEMA}, reason string, msg_value string"
EVENT_SCHEMA = f"{TIME} timestamp, {columns_ddl(DIMENSIONS, 'string')}, {columns_ddl(MEASURES, 'double')}"
TRACED_EVENT_SCHEMA = f"{POSITION_SCHEMA}, {EVENT_SCHEMA}"
TOTALS_SCHEMA = f"{columns_ddl(TOTALS, 'double')}, {COUNT} bigint"
STORE_SCHEMA = f"{TIME} timestamp, {columns_ddl(DIMENSIONS, 'string')}, {TOTALS_SCHEMA}"
