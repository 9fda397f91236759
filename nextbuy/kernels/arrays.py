"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile

_VECTOR_BATCH_SIZE = 8192
_READ_BUFFER_BYTES = 1 << 20


def flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and the flattened values of a list column."""
    lists = column.combine_chunks()
    return lists.value_lengths().to_numpy(), lists.flatten().to_numpy()


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_list_column(column)[1].reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows to a binary column. Spark copies binary values in bulk, but lists element by element."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    ).cast(pa.binary())


def unpack_vectors(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize a non-empty binary column produced by ``pack`` into a matrix."""
    row_bytes = len(column[0].as_py())
    rows = column.combine_chunks().cast(pa.binary(row_bytes))
    return np.frombuffer(
        rows.buffers()[1].slice(rows.offset * row_bytes, len(rows) * row_bytes), dtype
    ).reshape(len(rows), -1)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of roughly ``target_bytes`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_parquet_files(address: str, **options) -> Iterator[ParquetFile]:
    file_system, directory = FileSystem.from_uri(address)
    for entry in file_system.get_file_info(
        FileSelector(directory, allow_not_found=True)
    ):
        if entry.extension == "parquet":
            with ParquetFile(entry.path, filesystem=file_system, **options) as file:
                yield file


def _read_selected_rows(
    file: ParquetFile, wanted: Mapping[str, pa.Array]
) -> Iterator[dict]:
    keys = file.read(list(wanted), use_threads=False)
    mask = np.logical_and.reduce(
        [pc.is_in(keys[name], values).to_numpy() for name, values in wanted.items()]
    )
    group_ends = np.cumsum(
        [
            file.metadata.row_group(group_idx).num_rows
            for group_idx in range(file.num_row_groups)
        ],
        dtype=int,
    )
    for group_idx, group_mask in enumerate(np.split(mask, group_ends)):
        if group_mask.any():
            row_group = file.read_row_group(group_idx, use_threads=False)
            for row_idx in np.flatnonzero(group_mask):
                yield from row_group.slice(row_idx, 1).to_pylist()


def stored_rows(address: str, wanted: Mapping[str, pa.Array]) -> Iterator[dict]:
    """Yield the rows of a Parquet directory that match ``wanted``, a mapping from column name to allowed values.

    Loads one row group at a time and skips those without a match. Yields nothing if the directory doesn't exist.
    """
    for file in _iter_parquet_files(address):
        yield from _read_selected_rows(file, wanted)


def _read_vector_batches(
    file: ParquetFile, lang: str | None, ids: np.ndarray
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield batches of (positions in ``ids``, packed vectors) for one language. ``ids`` must be sorted ascending."""
    lang_column = file.read(["lang"], use_threads=False)["lang"].combine_chunks()
    lang_matches = np.array(
        [*(name == lang for name in lang_column.dictionary.to_pylist()), lang is None]
    )
    if not (mask := lang_matches[lang_column.indices.fill_null(-1).to_numpy()]).any():
        return
    file_ids = file.read(["id"], use_threads=False)["id"].to_numpy()
    positions = np.minimum(np.searchsorted(ids, file_ids), len(ids) - 1)
    offset = 0
    mask &= ids[positions] == file_ids
    for batch in file.iter_batches(
        _VECTOR_BATCH_SIZE, columns=["vector"], use_threads=False
    ):
        has_vector = batch["vector"].is_valid().to_numpy(zero_copy_only=False)
        if len(
            selected := np.flatnonzero(mask[offset : offset + len(batch)] & has_vector)
        ):
            yield positions[offset + selected], batch["vector"].take(selected)
        offset += len(batch)


def load_vectors(
    uris: Sequence[str], lang: str | None, ids: np.ndarray, dim: int, dtype: np.dtype
) -> np.ndarray:
    """Load one language's vectors for ``ids`` from Parquet directories in batches. ``ids`` must be sorted ascending."""
    vectors = np.empty((len(ids), dim), dtype)
    num_found = 0
    for uri in uris:
        for file in _iter_parquet_files(
            uri,
            buffer_size=_READ_BUFFER_BYTES,
            pre_buffer=False,
            read_dictionary=["lang"],
        ):
            for positions, packed in (
                _read_vector_batches(file, lang, ids) if file.metadata.num_rows else ()
            ):
                vectors[positions] = unpack_vectors(pa.chunked_array([packed]), dtype)
                num_found += len(positions)
    if num_found != len(ids):
        raise FileNotFoundError(f"Found {num_found} of {len(ids)} vectors in {uris}.")
    return vectors


def groups(table: pa.Table, keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Group a table by ``keys`` and yield (key values, rows) pairs. With no keys, all rows form one group."""
    if not table.num_rows:
        return
    codes = np.zeros(table.num_rows, dtype=np.int64)
    for key in keys:
        encoded = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    if (np.diff(codes) < 0).any():
        order = np.argsort(codes, kind="stable")
        table, codes = table.take(order), codes[order]
    boundaries = [0, *np.flatnonzero(np.diff(codes)) + 1, len(codes)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield tuple(table[key][start].as_py() for key in keys), table.slice(
            start, end - start
        )


def unpack_sorted_vectors(
    table: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``id`` column and the unpacked ``vector`` column, sorted by id for binary search."""
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], unpack_vectors(table["vector"], dtype)[order]


def pack_block_payloads(rows: pa.Table, block_range: range) -> pa.Table:
    """Return one row of serialized ids and vectors per block in ``block_range`` that appears in ``needed_by``."""
    counts, blocks = flatten_list_column(rows["needed_by"])
    in_range = (blocks >= block_range.start) & (blocks < block_range.stop)
    source_rows = np.repeat(np.arange(len(rows)), counts)[in_range][
        np.argsort(blocks[in_range], kind="stable")
    ]
    target_blocks, block_sizes = np.unique(blocks[in_range], return_counts=True)
    offsets = np.append(0, np.cumsum(block_sizes))

    def pack_by_block(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(offsets * values[0].nbytes),
            pa.py_buffer(values.take(source_rows, axis=0)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(target_blocks), buffers
        ).cast(pa.binary())

    ids = rows["id"].to_numpy()
    vectors = unpack_vectors(rows["vector"], np.uint8)
    return pa.table(
        {
            "block": target_blocks,
            "ids": pack_by_block(ids),
            "vectors": pack_by_block(vectors),
        }
    )


def unpack_block_payloads(
    payloads: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize one block's rows from ``pack_block_payloads`` into ids and vectors, sorted by id."""
    id_chunks = [
        np.frombuffer(payload.as_buffer(), np.int64) for payload in payloads["ids"]
    ]
    ids = np.concatenate(id_chunks)
    order = np.argsort(ids)
    positions = np.empty(len(ids), np.int64)
    positions[order] = np.arange(len(ids))
    vector_chunks = [
        np.frombuffer(payload.as_buffer(), dtype) for payload in payloads["vectors"]
    ]
    vectors = np.empty((len(ids), len(vector_chunks[0]) // len(id_chunks[0])), dtype)
    for chunk_positions, vector_chunk in zip(
        np.split(positions, np.cumsum([len(chunk) for chunk in id_chunks])),
        vector_chunks,
    ):
        vectors[chunk_positions] = vector_chunk.reshape(len(chunk_positions), -1)
    return ids[order], vectors
