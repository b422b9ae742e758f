"""Block-based shuffle for records that are too small and too numerous to store as individual Spark rows.

A corpus has as many n-grams as words. As Spark rows they would take several times the space of the text, so each
task packs its records into one compressed block per shard, and Spark shuffles the blocks. The number of shards
scales with the data, so that each shard fits in a worker's memory.

Records are lists of equal-length columns. Each column is either an array of 64-bit numbers or a byte matrix.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import DoubleType, StructType

from viatico.llm.arrays import changes, first_occurrences, mix64, lengths_to_offsets

Records = list[np.ndarray]

BLOCK_SCHEMA = "shard long, block binary"
_ARROW_BLOCK_SCHEMA = pa.schema({"shard": pa.int64(), "block": pa.binary()})

# Column encodings, in order: byte matrix, plain, run-length, and run-length with delta-encoded values.
_BYTES, _EVERY, _CHANGES, _STEPS = range(4)

_WIDE_VALUE_THRESHOLD = (1 << 24) - 1
_CHUNK_RECORDS = 750_000


def pack_records(records: Sequence[np.ndarray]) -> bytes:
    """Encode and compress records. Small values, increasing values and runs of equal values compress well."""
    header, sections = [len(records[0]), len(records)], []
    for column in records:
        encoding, width, *column_sections = (
            (_BYTES, column.shape[1], column.ravel())
            if column.ndim == 2
            else _encode_numeric_column(column)
        )
        header += [encoding, width]
        sections += [section for section in column_sections if len(section)]
    sections.insert(0, np.array(header, "<i4"))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(section.nbytes for section in sections)
    )
    # Flush after each section so that it gets its own entropy table.
    parts = [
        compressor.compress(section)
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for section in sections
    ]
    return b"".join([*parts, compressor.flush()])


def _encode_numeric_column(column: np.ndarray) -> list:
    """Return the encoding, byte plane count, run-start bitmap, up to three byte planes and the overflow values."""
    encoding = _EVERY
    values = column.view(np.uint64)
    run_bitmap = ()
    is_run_start = changes(values)
    use_delta = 16 * np.count_nonzero(values[1:] < values[:-1]) < np.count_nonzero(
        is_run_start
    )
    if use_delta or 4 * np.count_nonzero(is_run_start) < 3 * len(values):
        encoding = _STEPS if use_delta else _CHANGES
        values = values[np.flatnonzero(is_run_start)]
        run_bitmap = np.packbits(is_run_start)
    if use_delta:
        values[1:] = values[1:] - values[:-1]
    clipped = np.minimum(values, _WIDE_VALUE_THRESHOLD).astype("<u4")
    n_planes = (int(clipped.max(initial=0)).bit_length() + 7) // 8
    planes = [(clipped >> 8 * plane).astype(np.uint8) for plane in range(n_planes)]
    return [
        encoding,
        n_planes,
        run_bitmap,
        *planes,
        values[np.flatnonzero(clipped == _WIDE_VALUE_THRESHOLD)],
    ]


def unpack(block: bytes) -> Records:
    """Decode a block into records. Numeric columns are returned as int64; view them as their original dtype."""
    data, offset = zstandard.decompress(block), 0

    def read(dtype: str, count: int) -> np.ndarray:
        nonlocal offset
        section = np.frombuffer(data, dtype, count, offset)
        offset += section.nbytes
        return section

    def read_numbers(count: int, n_planes: int) -> np.ndarray:
        clipped = np.zeros(count, np.uint32)
        for plane in read("u1", n_planes * count).reshape(n_planes, count)[::-1]:
            clipped <<= 8
            clipped |= plane
        values = clipped.astype(np.int64)
        overflow_rows = np.flatnonzero(clipped == _WIDE_VALUE_THRESHOLD)
        values[overflow_rows] = read("<i8", len(overflow_rows))
        return values

    def read_column(n_rows: int, encoding: int, width: int) -> np.ndarray:
        if encoding == _BYTES:
            return read("u1", n_rows * width).reshape(n_rows, width)
        if encoding == _EVERY:
            return read_numbers(n_rows, width)
        is_run_start = np.unpackbits(
            read("u1", (n_rows + 7) // 8), count=n_rows + 1
        ).view(bool)
        is_run_start[n_rows] = True
        run_offsets = np.flatnonzero(is_run_start)
        values = read_numbers(len(run_offsets) - 1, width)
        return np.repeat(
            values.cumsum() if encoding == _STEPS else values,
            run_offsets[1:] - run_offsets[:-1],
        )

    n_rows, n_columns = read("<i4", 2).tolist()
    return [
        read_column(n_rows, encoding, width)
        for encoding, width in read("<i4", 2 * n_columns).reshape(-1, 2).tolist()
    ]


def concat_records(parts: Iterable[Sequence[np.ndarray]]) -> Records:
    return [np.concatenate(columns) for columns in zip(*parts)]


def take(records: Sequence[np.ndarray], rows: np.ndarray | slice) -> Records:
    return [column[rows] for column in records]


def rechunk_records(parts: Iterable[Records], chunk_size: int) -> Iterator[Records]:
    """Coalesce records into chunks of about ``chunk_size`` rows."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part[0])
        if n_buffered >= chunk_size:
            chunk = concat_records(buffer)
            buffer = []
            n_buffered = 0
            yield chunk
    if buffer:
        chunk, buffer = concat_records(buffer), []
        yield chunk


def unpack_in_chunks(blocks: Iterable[bytes], chunk_size: int) -> Iterator[Records]:
    return rechunk_records(map(unpack, blocks), chunk_size)


def group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    """Yield (shard, blocks) for each shard in a partition produced by ``Exchange.gather``."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["block"].to_pylist())
    )
    for shard, group in itertools.groupby(rows, lambda row: row[0]):
        yield shard, (block for _, block in group)


def sender_salt(n_salts: int) -> Column:
    """Return a salt for spreading blocks. It is stable across task retries, even if records are packed differently."""
    return (spark_partition_id() % n_salts).cast("int")


def wrap_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Wrap ``BLOCK_SCHEMA`` rows for a later stage, so that one scan can feed two shuffles. Call within a task.

    The wrapper row has a negative shard that encodes its source partition. Relays and receivers forward it as is.
    """
    partition_id = TaskContext.get().partitionId()
    return pa.record_batch(
        [[-1 - partition_id], [blocks.serialize().to_pybytes()]], _ARROW_BLOCK_SCHEMA
    )


def unwrap_blocks(blocks: DataFrame) -> DataFrame:
    """Extract the rows that ``wrap_blocks`` wrapped, ignoring all other blocks."""

    def unwrap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.ipc.read_record_batch(wrapped.as_py(), _ARROW_BLOCK_SCHEMA)
                for wrapped in batch["block"]
            )

    return blocks.filter("shard < 0").mapInArrow(unwrap, BLOCK_SCHEMA)


@dataclass(frozen=True)
class Exchange:
    """Routes records to numbered shards.

    A batch is split into at most ``fan_out`` blocks; otherwise blocks would shrink to single records on a large
    cluster. With more shards than that, each block targets a range of shards and is split further in later hops.
    """

    shards: int
    fan_out: int = 1024

    @classmethod
    def sized_for(cls, total: float, per_shard: int) -> Exchange:
        return cls(max(1, math.ceil(total / per_shard)))

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a shard by its low 32 bits, leaving the high 32 bits for use within the shard."""
        return ((hashes & 0xFFFFFFFF) * np.uint64(self.shards) >> 32).view(np.int64)

    def send(self, shard: np.ndarray, records: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows by shard, preserving order within a block. Call within a task."""
        return self._split(shard, records, self._spans[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle and split the output of ``send`` until every block belongs to a single shard."""
        for prev_span, span in itertools.pairwise(self._spans):
            # Salt each shard range across as many tasks as it has shards.
            repartitioned = blocks.repartition(col("shard") + sender_salt(prev_span))
            blocks = repartitioned.sortWithinPartitions("shard").mapInArrow(
                partial(self._relay, span), BLOCK_SCHEMA
            )
        return blocks

    def gather(
        self, blocks: DataFrame, n_partitions: int, like_buckets: bool = False
    ) -> DataFrame:
        """Co-locate the blocks of each shard and sort them by shard, for ``group_by_shard``.

        Shards are assigned to partitions round-robin or, with ``like_buckets``, hashed as in a table bucketed by shard.
        """
        delivered = self.deliver(blocks)
        if like_buckets:
            return delivered.repartition(n_partitions, "shard").sortWithinPartitions(
                "shard"
            )
        return delivered.repartitionById(
            n_partitions, col("shard").cast("int")
        ).sortWithinPartitions("shard")

    @property
    def _spans(self) -> list[int]:
        """The number of shards a block may cover after each hop. All hops have roughly the same fan-out."""
        n_hops = next(
            n_hops
            for n_hops in itertools.count(1)
            if self.fan_out**n_hops >= self.shards
        )
        return [
            math.ceil(self.shards ** (1 / n_hops)) ** remaining_hops
            for remaining_hops in reversed(range(n_hops))
        ]

    def _relay(
        self, span: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for first_shard, blocks in group_by_shard(batches):
            if first_shard < 0:
                yield from (
                    pa.record_batch([[first_shard], [block]], _ARROW_BLOCK_SCHEMA)
                    for block in blocks
                )
                continue
            for *records, shard in unpack_in_chunks(blocks, _CHUNK_RECORDS):
                yield self._split(shard, records, span)

    def _split(
        self, shard: np.ndarray, records: Sequence[np.ndarray], span: int
    ) -> pa.RecordBatch:
        target = shard if span == 1 else shard // span
        min_target = target.min(initial=self.shards)
        # Relative to the minimum, targets stay below the fan-out, so they fit a narrow dtype that sorts quickly.
        relative = target - min_target
        relative = relative.astype(np.min_scalar_type(relative.max(initial=0)))
        # Scattering the records writes sequentially within each block, which improves cache locality.
        positions = np.empty(len(shard), np.int64)
        positions[np.argsort(relative, kind="stable")] = np.arange(len(shard))
        records = [
            _scatter(column, positions)
            for column in (records if span == 1 else [*records, shard])
        ]
        offsets = lengths_to_offsets(np.bincount(relative))
        non_empty = np.flatnonzero(np.diff(offsets))
        blocks = [
            pack_records(take(records, slice(offsets[i], offsets[i + 1])))
            for i in non_empty
        ]
        return pa.record_batch(
            {
                "shard": (min_target + non_empty) * span,
                "block": pa.array(blocks, pa.binary()),
            }
        )


def _scatter(column: np.ndarray, positions: np.ndarray) -> np.ndarray:
    scattered = np.empty(column.shape, column.dtype)
    scattered[positions] = column
    return scattered


def sum_by_key(
    source: DataFrame,
    read_records: Callable[[Iterable[pa.RecordBatch]], Iterator[Records]],
    schema: StructType,
    n_keys: int,
    n_partitions: int,
) -> DataFrame:
    """Group the records that ``read_records`` extracts from the source by key, and sum the remaining columns.

    Every shard contributes to nearly every document, so these partial sums are also shuffled as packed blocks.
    """
    exchange = Exchange(max(n_partitions, math.ceil(4 * n_keys / _CHUNK_RECORDS)))
    dtypes = [
        np.float64 if field.dataType == DoubleType() else np.int64
        for field in schema.fields[1:]
    ]

    def aggregate(records: Records) -> Records:
        keys, *columns = records
        first_indices = first_occurrences(mix64(keys))
        unique_rows = np.flatnonzero(first_indices == np.arange(len(keys)))
        sums = (
            np.bincount(first_indices, column.view(dtype))[unique_rows].astype(dtype)
            for column, dtype in zip(columns, dtypes)
        )
        return [keys[unique_rows], *sums]

    def send_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sums in map(
            aggregate, rechunk_records(read_records(batches), _CHUNK_RECORDS)
        ):
            yield exchange.send(exchange.shard_of(mix64(sums[0])), sums)

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, blocks in group_by_shard(batches):
            yield pa.record_batch(reduce_blocks(blocks, aggregate), schema.names)

    return exchange.gather(
        source.mapInArrow(send_partial_sums, BLOCK_SCHEMA), n_partitions
    ).mapInArrow(merge_partial_sums, schema)


def reduce_blocks(
    blocks: Iterable[bytes], merge: Callable[[Records], Records]
) -> Records:
    """Merge a shard's records incrementally, so that the records of a hot key are never all in memory at once."""
    acc = []
    for chunk in unpack_in_chunks(blocks, 2 * _CHUNK_RECORDS):
        acc = [merge(concat_records([*acc, chunk]) if acc else chunk)]
    return acc[0]
