"""Business rules for converting ledger entries into sales and purchase turnover lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.money import coalesce_zero
from tallyflow.operators.changes import decode
from tallyflow.schemas import (
    LEDGER,
    OTHER,
    POSITION,
    PURCHASE,
    PURCHASE_RETURN,
    PURCHASE_TYPES,
    SALE,
    SALE_RETURN,
    SALES_TYPES,
    TIME,
)


@dataclass(frozen=True)
class DocumentTypes:
    """ERP codes for the document types that generate turnover. The codes vary between installations."""

    sales_invoice: int = 2
    sales_credit_memo: int = 4
    purchase_invoice: int = 6
    purchase_credit_memo: int = 8

    def __post_init__(self):
        if len(set(astuple(self))) != 4:
            raise ValueError(f"the four document type codes must differ: {self}")

    def transaction_type(self, document_type: Column) -> Column:
        type_by_code = F.map_from_arrays(
            F.lit(list(astuple(self))),
            F.lit([SALE, SALE_RETURN, PURCHASE, PURCHASE_RETURN]),
        )
        return F.coalesce(F.try_element_at(type_by_code, document_type), F.lit(OTHER))


STANDARD_TYPES = DocumentTypes()


def is_transaction_type(*transaction_types: str) -> Column:
    """Return a predicate for lines, events or stored rows with any of the given transaction types."""
    return F.col("transaction_type").isin(*transaction_types)


def classify_entries(
    entries_df: DataFrame,
    types: DocumentTypes = STANDARD_TYPES,
    keep: Sequence[str] = POSITION,
) -> DataFrame:
    """Convert each decoded ledger entry into a turnover line, with the pass-through columns in `keep` first.

    An entry is a sale, a purchase or neither. Sales and purchases each have their own amount and
    partner keys; where these do not apply, the amount is zero and the keys are OTHER. Return amounts
    are negative regardless of the sign they were posted with.
    """
    is_sale = is_transaction_type(*SALES_TYPES)
    is_purchase = is_transaction_type(*PURCHASE_TYPES)

    def compute_turnover(condition: Column, amount: Column) -> Column:
        signed_amount = F.when(
            is_transaction_type(SALE_RETURN, PURCHASE_RETURN), -F.abs(amount)
        ).otherwise(amount)
        # Adding zero normalizes -0.0 to 0.0.
        return F.when(condition, signed_amount + 0.0).otherwise(0.0)

    def get_partner_key(condition: Column, key_col: str) -> Column:
        return F.when(condition, F.col(key_col)).otherwise(OTHER)

    return entries_df.withColumn(
        "transaction_type", types.transaction_type(F.col("document_type"))
    ).select(
        *keep,
        F.col("posting_date").alias(TIME),
        "item_no",
        "location_code",
        "document_no",
        "transaction_type",
        compute_turnover(is_sale, F.col("sales_amount")).alias("sales_turnover"),
        compute_turnover(
            is_purchase, F.coalesce("purchase_amount", "cost_amount")
        ).alias("purchase_turnover"),
        "quantity",
        get_partner_key(is_sale, "source_no").alias("customer_no"),
        get_partner_key(is_purchase, "source_no").alias("vendor_no"),
        get_partner_key(is_sale, "salesperson_code").alias("salesperson_code"),
    )


def turnover_lines(
    messages: DataFrame,
    types: DocumentTypes = STANDARD_TYPES,
    keep: Sequence[str] = POSITION,
) -> DataFrame:
    """Decode each ledger message into a turnover line. A message without a row image yields an empty OTHER line."""
    return classify_entries(decode(messages, LEDGER.attributes), types, keep)


def line_turnover() -> Column:
    """Return the sum of sales and purchase turnover for a line or event, treating null as zero."""
    return coalesce_zero("sales_turnover") + coalesce_zero("purchase_turnover")
