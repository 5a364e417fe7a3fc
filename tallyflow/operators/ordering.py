"""Running aggregates over ordered groups of any size.

A Spark window processes each group in one task, which fails for a global customer ranking or for
an item on a third of all rows. `SlicedWindow` range-partitions the rows into evenly sized slices,
runs the window within each slice, and carries one summary row forward from each slice to the next.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate as running_totals

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.money import coalesce_zero
from tallyflow.operators.joins import join_null_safe
from tallyflow.sources.scratch import materialize

_SLICE, _ROW, _CARRY = "_slice", "_row", "_carry"
_FILE = "_metadata.file_name"


@dataclass(frozen=True)
class SlicedWindow:
    """A window over rows grouped by `keys`, which may be empty, and sorted by `order` within each group.

    Call `cut` first. Its result can be filtered or given new columns before each running aggregate.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows into sorted slices.

        Range bounds come from a sample, so the result is materialized to give every later step
        the same slices, even after an executor is lost.
        """
        sort_cols = [*self.keys, *self.order]
        sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        return materialize(
            sorted_df.withColumns(
                {_SLICE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
            )
        )

    def sum_before(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add one column per named expression, holding its sum over the group's preceding rows."""
        return self._running(
            rows,
            values,
            F.sum,
            F.sum,
            lambda local, carry: coalesce_zero(local) + coalesce_zero(carry),
        )

    def last_before(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add one column per named expression, holding its last non-null value in the group's preceding rows."""
        return self._running(
            rows,
            values,
            lambda value: F.max_by(value, F.when(value.isNotNull(), F.col(_ROW))),
            lambda value: F.last(value, ignorenulls=True),
            F.coalesce,
        )

    def _running(
        self,
        rows: DataFrame,
        values: dict[str, Column],
        summarize: Callable[[Column], Column],
        accumulate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        last_groups = self._last_groups(rows).groupBy(_SLICE, *self.keys)
        summaries = last_groups.agg(
            *[summarize(value).alias(name) for name, value in values.items()]
        )
        # There is one summary per slice, so they fit in one task and can be broadcast.
        global_window = Window.partitionBy(F.lit(0)).orderBy(_SLICE)
        group_window = Window.partitionBy(F.lit(0), *self.keys).orderBy(_SLICE)
        carry_df = summaries.select(
            F.lead(_SLICE).over(global_window).alias(_SLICE),
            *self.keys,
            F.struct(
                *[
                    accumulate(F.col(name)).over(group_window).alias(name)
                    for name in values
                ]
            ).alias(_CARRY),
        )
        local_window = (
            Window.partitionBy(_SLICE, *self.keys)
            .orderBy(_ROW)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_df = rows.withColumns(
            {
                name: accumulate(value).over(local_window)
                for name, value in values.items()
            }
        )
        return (
            join_null_safe(
                local_df, F.broadcast(carry_df), [_SLICE, *self.keys], "left"
            )
            .withColumns(
                {name: combine(F.col(name), F.col(_CARRY)[name]) for name in values}
            )
            .drop(_CARRY)
        )

    def _last_groups(self, rows: DataFrame) -> DataFrame:
        """Return the rows of each slice's last group, the only group that can continue into the next slice."""
        if not self.keys:
            return rows
        last_keys = (
            rows.groupBy(_SLICE)
            .agg(F.max_by(F.struct(*self.keys), _ROW).alias("last"))
            .select(_SLICE, "last.*")
        )
        return join_null_safe(rows, F.broadcast(last_keys), [_SLICE, *self.keys])


class SortedChunks:
    """Rows sorted once and read in consecutive chunks of `size` rows. `counts` holds each chunk's row count."""

    def __init__(self, rows: DataFrame, order_by: Sequence[str], size: int):
        self._ordered = SlicedWindow([], order_by).cut(rows)
        self._size = size
        by_file = self._ordered.groupBy(F.col(_FILE).alias("name"), _SLICE)
        file_stats = by_file.agg(F.min(_ROW).alias("first"), F.count("*").alias("rows"))
        self._files = sorted(file_stats.collect(), key=lambda file: file.first)
        self._before = list(
            running_totals((file.rows for file in self._files), initial=0)
        )
        self.counts = [
            min(size, self._before[-1] - start)
            for start in range(0, self._before[-1], size)
        ]

    def read(self, start: int, stop: int, index_col: str, size_col: str) -> DataFrame:
        """Read chunks `start` to `stop` (exclusive), scanning only their files, and add each chunk's index and size."""
        total_rows = self._before[-1]
        first_file, first_row_id = self._locate(start * self._size)
        last_file, last_row_id = self._locate(min(stop * self._size, total_rows) - 1)
        files = self._files[first_file : last_file + 1]
        # Row IDs are contiguous within a slice, so one offset per slice converts them to global ranks.
        offsets = {
            file[_SLICE]: rows_before - file.first
            for file, rows_before in zip(files, self._before[first_file:])
        }
        offset = F.map_from_arrays(F.lit(list(offsets)), F.lit(list(offsets.values())))[
            F.col(_SLICE)
        ]
        chunk_index = F.floor((F.col(_ROW) + offset) / self._size)
        in_range = F.col(_FILE).isin([file.name for file in files]) & F.col(
            _ROW
        ).between(first_row_id, last_row_id)
        new_cols = {
            index_col: chunk_index,
            size_col: F.least(F.lit(self._size), total_rows - chunk_index * self._size),
        }
        return self._ordered.filter(in_range).withColumns(new_cols).drop(_SLICE, _ROW)

    def _locate(self, rank: int) -> tuple[int, int]:
        file_index = bisect_right(self._before, rank) - 1
        return (
            file_index,
            self._files[file_index].first + rank - self._before[file_index],
        )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str],
) -> DataFrame:
    """Add a `match` column with the latest version of each row's key at or before the row's time.

    `match` is a struct of the version's columns, or null if there is no match. Ties on time are broken
    by the greatest `ties` values, with nulls lowest. A null key or time never matches.

    Both sides are unioned into one sorted timeline and the latest version is forward-filled, so no
    row is ever paired with more than one version.
    """
    right_df = versions.dropna(subset=[*keys, time_col]).select(
        *keys,
        time_col,
        F.lit(0).alias("_side"),
        F.struct(*ties).alias("_tie"),
        F.struct(*[name for name in versions.columns if name not in keys]).alias(
            "_version"
        ),
    )
    # The hash allows rows with the same key and time to be split across slices.
    left_df = rows.withColumns({"_side": F.lit(1), "_spread": F.hash(*rows.columns)})
    window = SlicedWindow(keys, [time_col, "_side", "_tie", "_spread"])
    timeline = window.cut(left_df.unionByName(right_df, allowMissingColumns=True))
    filled_df = window.last_before(timeline, match=F.col("_version"))
    return filled_df.filter(F.col("_side") == 1).select(*rows.columns, "match")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their rank in `place`.

    Spark applies the per-group limit within each task before the shuffle, so a large group does not
    end up in one task.
    """
    ranked_df = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("place") <= n)
