"""Executor-side helpers that expand a nested join and write one Parquet file per task."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Maximum cells (rows x columns) a task expands in memory at once. Each chunk becomes a row group.
CELLS_PER_GROUP = 12_000_000


def write_part(
    batches: Iterable[pa.RecordBatch], names: Sequence[str], file: Path
) -> bool:
    """Write the expanded batches atomically, or return False if there are no rows."""
    max_rows = max(1, CELLS_PER_GROUP // len(names))
    row_groups = (
        pa.table(columns, names=names)
        for batch in filter(len, batches)
        for columns in expand_cartesian_product(batch, max_rows)
    )
    if (first_group := next(row_groups, None)) is None:
        return False
    file.parent.mkdir(parents=True, exist_ok=True)
    # Readers skip names that start with an underscore, so a failed attempt adds no rows.
    temp_file = file.with_name(f"_{uuid.uuid4().hex}.draft")
    with pq.ParquetWriter(
        temp_file, first_group.schema, store_schema=False, write_batch_size=8192
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group)
    temp_file.replace(file)
    return True


def expand_cartesian_product(
    batch: pa.RecordBatch, max_rows: int
) -> Iterator[list[pa.Array]]:
    """Expand each row into the Cartesian product of its struct lists. Null lists produce nulls.

    Yields flattened columns in evenly sized chunks of at most ``max_rows`` rows.
    """
    product_sizes = np.ones(len(batch), np.int64)
    for column in filter(_is_list_column, batch.columns):
        product_sizes *= np.maximum(_get_list_lengths(column), 1)
    ends = np.cumsum(product_sizes)
    starts = ends - product_sizes
    total_rows = int(ends[-1])
    n_chunks = -(-total_rows // max_rows)
    for chunk in range(n_chunks):
        output_indices = np.arange(
            total_rows * chunk // n_chunks, total_rows * (chunk + 1) // n_chunks
        )
        rows = np.searchsorted(ends, output_indices, "right")
        yield _take_combinations(
            batch[rows[0] : rows[-1] + 1], rows - rows[0], output_indices - starts[rows]
        )


def _take_combinations(
    batch: pa.RecordBatch, rows: np.ndarray, combination_ids: np.ndarray
) -> list[pa.Array]:
    """Build flat columns by decoding each mixed-radix combination ID into one index per list."""
    columns, row_indices = [], pa.array(rows)
    for column in batch.columns:
        if _is_list_column(column):
            lengths = _get_list_lengths(column)
            combination_ids, positions = np.divmod(
                combination_ids, np.maximum(lengths, 1)[rows]
            )
            offsets = np.cumsum(lengths) - lengths
            element_indices = pa.array(
                offsets[rows] + positions, mask=(lengths == 0)[rows]
            )
            columns += [
                _take(field, element_indices) for field in column.flatten().flatten()
            ]
        else:
            columns.append(_take(column, row_indices))
    return columns


def _take(column: pa.Array, indices: pa.Array) -> pa.Array:
    """Take values by index, dictionary-encoding strings so long values don't inflate a chunk."""
    is_string = column.type in (pa.string(), pa.large_string())
    return (column.dictionary_encode() if is_string else column).take(indices)


def _is_list_column(column: pa.Array) -> bool:
    return pa.types.is_list(column.type)


def _get_list_lengths(list_array: pa.Array) -> np.ndarray:
    return list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)
