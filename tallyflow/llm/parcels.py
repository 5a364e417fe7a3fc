"""Shuffle many small records as a few compressed packets, one per batch and destination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import is_run_start, build_binary_array, flatten_bytes
from tallyflow.llm.tasks import Columns, map_groups
from tallyflow.session import get_shuffle_partitions

PACKET_SCHEMA = "destination int, numbers binary, strings binary"
FAN_OUT = 4096

# Returns the concatenated words of the records at the given indices.
WordSerializer = Callable[[np.ndarray], bytes]


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to `destinations` groups, each processed in full by a single task.

    A record has `fields` 64-bit integers and `words` space-terminated words. A batch is split into at most `fan_out`
    packets. With more destinations than that, packets would shrink to single records, so adjacent destinations
    share an intermediate hub that merges the packets of many batches and splits them by final destination.
    """

    destinations: int
    fields: int
    words: int = 0
    fan_out: int = FAN_OUT

    def pack(
        self,
        keys: np.ndarray,
        values: np.ndarray,
        serialize_words: WordSerializer | None = None,
    ) -> Columns:
        """Encode records, one per row of `values`, as packets. Records with equal `keys` share a destination.

        A key must depend only on its record: a retried task may batch its rows differently after some
        destinations have already fetched packets from the first attempt.
        """
        destinations = (keys % self.destinations).astype(np.int64)
        if self._per_hub > 1:
            values = np.column_stack([values, destinations])
        return _encode_packets(destinations // self._per_hub, values, serialize_words)

    def deliver(
        self,
        packets: DataFrame,
        func: Callable[[np.ndarray, bytes], Columns],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packets and call `func` per destination with one array per field and the concatenated words."""
        if self._per_hub > 1:
            # Salt each hub into as many groups as it has destinations, so hub groups are no larger than final groups.
            salted_key = (
                F.col("destination") * self._per_hub
                + F.spark_partition_id() % self._per_hub
            )
            packets = self._gather(
                packets.withColumn("destination", salted_key),
                self._relay,
                PACKET_SCHEMA,
            )
        return self._gather(
            packets, lambda group: func(*_decode_packets(group, self.fields)), schema
        )

    @property
    def _per_hub(self) -> int:
        return -(-self.destinations // self.fan_out)

    def _gather(
        self, packets: DataFrame, func: Callable[[pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Distribute destinations evenly across shuffle partitions and apply `func` to each destination in turn."""
        num_partitions = min(
            self.destinations,
            max(self.fan_out, get_shuffle_partitions(packets.sparkSession)),
        )
        return map_groups(
            packets.repartitionById(num_partitions, "destination"),
            ["destination"],
            func,
            schema,
        )

    def _relay(self, packets: pa.Table) -> Columns:
        values, words = _decode_packets(packets, self.fields + 1)
        return _encode_packets(
            values[-1],
            values[:-1].T.copy(),
            _make_word_serializer(words, self.words) if self.words else None,
        )


def _encode_packets(
    destinations: np.ndarray, values: np.ndarray, serialize_words: WordSerializer | None
) -> Columns:
    compress = zstandard.ZstdCompressor(level=1).compress
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    run_starts = np.flatnonzero(is_run_start(destinations[order]))
    indices_per_packet = np.split(order, run_starts)[1:]
    return [
        destinations[order[run_starts]],
        # Transpose into byte planes so that the high-order bytes compress to almost nothing.
        [
            compress(values[indices].view(np.uint8).T.tobytes())
            for indices in indices_per_packet
        ],
        [
            compress(serialize_words(indices)) if serialize_words else None
            for indices in indices_per_packet
        ],
    ]


def _decode_packets(packets: pa.Table, num_fields: int) -> tuple[np.ndarray, bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [
        np.frombuffer(decompress(data), np.uint8)
        for data in packets["numbers"].to_pylist()
    ]
    values = (
        np.vstack([buffer.reshape(8 * num_fields, -1).T for buffer in buffers])
        .copy()
        .view(np.int64)
    )
    return np.ascontiguousarray(values.T), b"".join(
        map(decompress, packets["strings"].drop_null().to_pylist())
    )


def _make_word_serializer(words: bytes, words_per_record: int) -> WordSerializer:
    word_ends = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" ")) + 1
    records = build_binary_array(words, np.append(0, word_ends)[::words_per_record])
    return lambda indices: flatten_bytes(records.take(indices))[0]
