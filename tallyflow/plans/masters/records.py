"""Current snapshots, version history and data quality checks for master records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.labels import normalize_text, coalesce_unknown
from tallyflow.functions.money import cents, total
from tallyflow.operators.changes import decode
from tallyflow.operators.enrichment import LINE_KEYS, master_references
from tallyflow.operators.history import build_version_history
from tallyflow.operators.joins import with_group_totals
from tallyflow.operators.masters import (
    CUSTOMER_COLUMNS,
    LABELS,
    MASTER_KEY,
    read_current_masters,
    build_item_hierarchy,
    read_master_changes,
)
from tallyflow.operators.ordering import as_of_join
from tallyflow.operators.turnover import line_turnover, turnover_lines
from tallyflow.schemas import (
    CUSTOMER,
    ITEM,
    ITEM_CATEGORY,
    LEDGER,
    POSITION,
    PRODUCT_GROUP,
    TIME,
    UNKNOWN,
)
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import (
    cached,
    materialize,
    new_scratch_path,
    temporary_steps,
)
from tallyflow.sources.versioned import publish_table


def master_data_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current, cleaned record of each item, customer, vendor, salesperson, location, category and group."""
    return read_current_masters(spark, LandingZone(spark, folder).masters()).select(
        *MASTER_KEY, *LABELS
    )


def item_hierarchy_current(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a denormalized table of all items with their category and product group names."""
    topics = LandingZone(spark, folder).masters(ITEM, ITEM_CATEGORY, PRODUCT_GROUP)
    return publish_table(
        build_item_hierarchy(read_current_masters(spark, topics)),
        output or new_scratch_path(spark, "items"),
    )


def customer_version_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the customer history (SCD Type 2), with a validity interval for each version.

    A new version starts when the name, city or country changes, or when the record is deleted or restored.
    """
    changes = read_master_changes(spark, LandingZone(spark, folder).masters(CUSTOMER))
    with temporary_steps(spark):
        history = build_version_history(
            changes, "code", ["label", "city", "country", "deleted"]
        )
        return publish_table(
            history.withColumnsRenamed(CUSTOMER_COLUMNS),
            output or new_scratch_path(spark, "history"),
        )


def item_as_of_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ledger message to its item as of the arrival time, so reprocessing gives the same labels."""
    landing = LandingZone(spark, folder)
    versions = read_master_changes(spark, landing.masters(ITEM)).select(
        F.col("code").alias("item_no"),
        "msg_time",
        *POSITION,
        "label",
        "category_code",
        "group_code",
    )
    changes = decode(landing.ledger.read(spark), LEDGER.pick("item_no")).dropna(
        subset=["item_no"]
    )
    with cached(changes.select(*POSITION, "item_no", "msg_time")) as item_refs:
        joined = as_of_join(item_refs, versions, ["item_no"], "msg_time", ties=POSITION)
    return joined.select(
        *POSITION,
        "item_no",
        F.col("match").isNotNull().alias("known"),
        coalesce_unknown("match.label").alias("item_name"),
        "match.category_code",
        "match.group_code",
    )


def unknown_label_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the codes labelled UNKNOWN, with the cause and the affected turnover.

    The cause is null_key, placeholder (the record has no real label), near_match (a record differs
    only in case or surrounding spaces) or no_master. Lines are aggregated per code before any join.
    """
    landing = LandingZone(spark, folder)
    code_totals = (
        master_references(
            turnover_lines(landing.ledger.read(spark)).dropna(subset=[TIME])
        )
        .groupBy(*MASTER_KEY)
        .agg(
            F.count("*").alias("lines"), cents(total(line_turnover())).alias("turnover")
        )
    )
    masters = materialize(
        read_current_masters(spark, landing.masters(*LINE_KEYS)).select(
            *MASTER_KEY, "label"
        )
    )
    normalized_codes = masters.select(
        "dimension",
        normalize_text("code").alias("loose_code"),
        F.lit(True).alias("near"),
    ).distinct()
    cause = (
        F.when(F.col("code").isNull(), "null_key")
        .when(F.col("label") == UNKNOWN, "placeholder")
        .when(
            F.col("label").isNull(),
            F.when(F.col("near"), "near_match").otherwise("no_master"),
        )
    )
    return (
        code_totals.join(masters, list(MASTER_KEY), "left")
        .withColumn("loose_code", normalize_text("code"))
        .filter(coalesce_unknown("label") == UNKNOWN)
        .join(normalized_codes, ["dimension", "loose_code"], "left")
        .select(*MASTER_KEY, cause.alias("cause"), "lines", "turnover")
    )


def late_master_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return master records that arrived after the ledger first referenced them, with the delay.

    Events in between were published with UNKNOWN labels, so the delays indicate how soon after
    ingestion a label repair is worth running.
    """
    landing = LandingZone(spark, folder)
    lines = turnover_lines(landing.ledger.read(spark), keep=["msg_time"])
    first_uses = (
        master_references(lines)
        .groupBy(*MASTER_KEY)
        .agg(F.min("msg_time").alias("first_use"))
    )
    changes = read_master_changes(spark, landing.masters(*LINE_KEYS))
    first_arrivals = changes.groupBy(*MASTER_KEY).agg(
        F.min("msg_time").alias("first_arrival")
    )
    delay = (F.unix_micros("first_arrival") - F.unix_micros("first_use")) / 1e6
    return (
        first_uses.join(first_arrivals, list(MASTER_KEY))
        .withColumn("wait_seconds", delay)
        .filter(delay > 0)
    )


def duplicate_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-deleted customers that share a known name and a country, ignoring case and surrounding spaces.

    Each row includes the lowest customer number in its group, which can be used to consolidate their turnover.
    """
    customers = read_current_masters(
        spark, LandingZone(spark, folder).masters(CUSTOMER)
    ).withColumnsRenamed(CUSTOMER_COLUMNS)
    candidates = materialize(
        customers.filter(~F.col("deleted") & (F.col("customer_name") != UNKNOWN))
    )
    match_keys = {
        "name": normalize_text("customer_name"),
        "country": normalize_text("customer_country"),
    }
    group_aggs = (
        F.min("customer_no").alias("first_customer_no"),
        F.count("*").alias("records"),
    )
    grouped = with_group_totals(
        candidates.withColumns(match_keys), list(match_keys), *group_aggs
    )
    return grouped.filter(F.col("records") > 1).select(
        *CUSTOMER_COLUMNS.values(), "first_customer_no", "records"
    )
