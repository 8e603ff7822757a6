"""Pack integer columns into compressed messages for a shuffle.

Steps that exchange a few integers per *word* of a corpus would spend most of their time and disk on
per-row overhead. Instead, a task sends each receiver a single row (a message) containing all of its
values in compressed form. Spark shuffles the messages and groups them by ``receiver``.

A payload holds the entry count, the byte width of each column, and then the compressed *byte
planes*: for each column, the least significant byte of every value, then the next byte, and so on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.llm.arrays import sizes_to_offsets, is_run_start, concat_ranges

MESSAGE_SCHEMA = (
    "kind string, receiver bigint, sender bigint, payload binary, amount bigint"
)

_COUNT_BYTES = 8


def _to_byte_planes(columns: Sequence[np.ndarray]) -> tuple[bytes, np.ndarray]:
    widths, planes = [], []
    for column in columns:
        values = np.ascontiguousarray(column.astype(np.int64, copy=False)).view(
            np.uint64
        )
        widths.append(max(1, (int(values.max(initial=0)).bit_length() + 7) // 8))
        planes += [values.view(np.uint8)[byte_idx::8] for byte_idx in range(widths[-1])]
    return bytes(widths), np.stack(planes)


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Reassemble a column from its byte planes, using the narrowest dtype that fits."""
    values = planes[-1].astype(np.min_scalar_type(256 ** len(planes) - 1))
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def _unpack(payloads: Sequence[bytes], n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the payloads and return their entry counts and concatenated columns."""
    sizes = np.array(
        [int.from_bytes(payload[:_COUNT_BYTES]) for payload in payloads], np.int64
    )
    offsets = sizes_to_offsets(sizes).tolist()
    body_offset = _COUNT_BYTES + n_columns
    headers = [payload[_COUNT_BYTES:body_offset] for payload in payloads]
    widths = {header: np.array(list(header)) for header in set(headers)}
    plane_offsets = sizes_to_offsets(
        reduce(np.maximum, widths.values(), np.ones(n_columns, int))
    )
    layouts = {
        header: concat_ranges(plane_offsets[:-1], col_widths)
        for header, col_widths in widths.items()
    }
    codec = pa.Codec("zstd")
    planes = np.zeros((plane_offsets[-1], offsets[-1]), np.uint8)
    for payload, header, start, stop in zip(payloads, headers, offsets, offsets[1:]):
        rows = layouts[header]
        body = codec.decompress(payload[body_offset:], len(rows) * (stop - start))
        planes[rows, start:stop] = np.ndarray((len(rows), stop - start), np.uint8, body)
    columns = np.empty((n_columns, offsets[-1]), np.uint64)
    for column, plane_start, plane_stop in zip(
        columns, plane_offsets, plane_offsets[1:]
    ):
        column[:] = _from_byte_planes(planes[plane_start:plane_stop])
    return sizes, columns.view(np.int64)


def _rows(
    kind: str,
    sender: int,
    receivers: Sequence[int],
    payloads: Sequence,
    amount: int | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "kind": pa.array([kind] * len(payloads), pa.string()),
            "receiver": pa.array(receivers, pa.int64()),
            "sender": pa.array([sender] * len(payloads), pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
            "amount": pa.array([amount] * len(payloads), pa.int64()),
        }
    )


def build_messages(
    kind: str,
    sender: int,
    receivers: np.ndarray | int,
    columns: Sequence[np.ndarray],
    indices: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack the rows at ``indices`` (default: all) into one message per receiver, keeping order."""
    widths, planes = _to_byte_planes(columns)
    if indices is not None:
        planes = planes.take(indices, axis=1)
    if np.ndim(receivers) == 0:
        receivers, starts = [receivers], [0]
    else:
        if np.any(receivers[1:] < receivers[:-1]):
            order = _argsort_by_receiver(receivers)
            receivers = receivers[order]
            planes = planes.take(order, axis=1)
        starts = np.flatnonzero(is_run_start(receivers)).tolist()
        receivers = receivers[starts]
    codec, payloads = pa.Codec("zstd"), []
    for start, stop in zip(starts, [*starts[1:], planes.shape[1]]):
        body = codec.compress(planes[:, start:stop].ravel(), asbytes=True)
        payloads.append((stop - start).to_bytes(_COUNT_BYTES) + widths + body)
    return _rows(kind, sender, receivers, payloads)


def _argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    downcast = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    return np.argsort(downcast, kind="stable")


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard (receiver ID) for each 64-bit key."""
    return (keys.view(np.uint64) % np.uint64(n_shards)).view(np.int64)


def index_keys_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, ...]:
    """Assign IDs to the distinct keys in shard order, which is the order responses are read in.

    Returns the ID of every key and, for each ID, one index into ``keys`` and its shard.
    """
    codes, unique_keys = pd.factorize(keys)
    shards = assign_shards(unique_keys, n_shards)
    order = _argsort_by_receiver(shards)
    key_ids = np.empty_like(order)
    unique_idx = np.empty_like(order)
    key_ids[order], unique_idx[codes] = np.arange(len(order)), np.arange(len(keys))
    return key_ids[codes], unique_idx[order], shards[order]


def report(kind: str, amount: int) -> pa.RecordBatch:
    """Build a message with one task's partial sum, for Spark to aggregate."""
    return _rows(kind, 0, [0], [None], int(amount))


class Inbox:
    """Reader for one receiver's messages. Messages of each kind are read in sender order."""

    def __init__(self, messages: pa.Table) -> None:
        self.owner = messages["receiver"][0].as_py()
        self._parcels = messages

    def read(self, kind: str, n_columns: int) -> np.ndarray:
        """Return the concatenated columns of all messages of the given kind."""
        return self.read_with_senders(kind, n_columns)[1]

    def read_with_senders(
        self, kind: str, n_columns: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sender of each entry, along with the same columns as ``read``."""
        messages = self._parcels.filter(pc.equal(self._parcels["kind"], kind)).sort_by(
            "sender"
        )
        sizes, columns = _unpack(messages["payload"].to_pylist(), n_columns)
        return np.repeat(messages["sender"].to_numpy(), sizes), columns


def messages_to_table(*messages: pa.RecordBatch) -> pa.Table:
    """Combine message batches into a table to return from an ``applyInArrow`` function."""
    return pa.Table.from_batches(messages, _rows("", 0, [], []).schema)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Select messages of the given kinds, pruning partitions if the table is partitioned by kind."""
    return messages.where(col("kind").isin(*kinds))


def apply_per_receiver(
    messages: Sequence[DataFrame],
    func: Callable[[pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Union the messages, group them by receiver, and apply ``func`` to each group."""
    inboxes = reduce(DataFrame.unionByName, messages).groupBy("receiver")
    return inboxes.applyInArrow(lambda inbox: func(inbox), schema)
