"""Version history (SCD Type 2) of master records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordering import SlicedWindow
from tallyflow.schemas import POSITION
from tallyflow.sources.scratch import cached, materialize


def build_version_history(
    changes: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive messages (in log order) with identical `tracked_cols` into one version.

    Each version has a `version_no` and a `messages` count, and is valid from the arrival of its
    first message until the next version starts. Hot keys are spread across multiple tasks.
    """
    window = SlicedWindow([key], POSITION)
    with cached(
        changes.select(
            key, *POSITION, "msg_time", F.struct(*tracked_cols).alias("state")
        )
    ) as change_log:
        sliced = window.cut(change_log)
    with_previous = window.last_before(sliced, previous=F.col("state"))
    is_new_version = ~F.col("state").eqNullSafe(F.col("previous"))
    flagged = materialize(
        with_previous.withColumn("opens", is_new_version.cast("int")).drop(
            "previous", *POSITION
        )
    )

    numbered = window.sum_before(flagged, opened=F.col("opens"))
    version_start = F.when(F.col("opens") == 1, F.struct("state", "msg_time"))
    versions = materialize(
        numbered.groupBy(
            key, (F.col("opened") + F.col("opens")).cast("int").alias("version_no")
        ).agg(F.max(version_start).alias("opening"), F.count("*").alias("messages"))
    )
    next_versions = versions.select(
        key,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("opening.msg_time").alias("valid_to"),
    )
    return versions.join(next_versions, [key, "version_no"], "left").select(
        key,
        "version_no",
        "opening.state.*",
        "messages",
        F.col("opening.msg_time").alias("valid_from"),
        "valid_to",
    )
