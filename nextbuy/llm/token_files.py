"""Store token ids in compressed binary files that support random access by document.

Each shard of consecutive documents is one seekable Zstandard file with one frame per document. A frame holds
little-endian token ids of two bytes each, or four for large vocabularies. The file metadata stores that width and the
document ids. A Parquet manifest lists the files, so a file is visible only after Spark commits the task that wrote it.
"""

import functools
import struct
import uuid
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from nextbuy.kernels.arrays import groups
from nextbuy.llm.seekable import FrameReader, FrameWriter
from nextbuy.llm.shards import (
    DOCUMENTS_PER_SHARD,
    assign_shard,
    partition_texts_by_shard,
)
from nextbuy.llm.tokenizing import ID_TYPE, DocumentEncoder, read_tokenizer_json
from nextbuy.llm.workers import WorkerSingleton
from nextbuy.sources.files import qualify_path
from nextbuy.sources.outputs import new_version, require_version

DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_MANIFEST_SCHEMA = (
    "shard long, file string, first_doc_id long, n_documents long, n_tokens long"
)

# Metadata header: bytes per token id, then the number of leading documents with a null id.
_METADATA_HEADER_FORMAT = "<QQ"


def _write_shard(
    output_uri: str, shard: int, documents: Iterator[tuple], id_width: int
) -> dict:
    """Write one shard file and return its manifest row.

    Retries are idempotent: each task attempt writes the same bytes to a unique temporary file and renames it when done.
    """
    file_system, output_dir = FileSystem.from_uri(output_uri)
    file_system.create_dir(output_dir)
    file_name = f"tokens-{shard:05d}.zst"
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    doc_ids = array("q")
    null_id_count = 0
    n_tokens = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = FrameWriter(stream)
        for _, doc_id, token_ids in documents:
            writer.add(token_ids.astype(f"<u{id_width}").tobytes())
            doc_ids.append(doc_id or 0)
            null_id_count += doc_id is None
            n_tokens += len(token_ids)
        writer.finish(
            struct.pack(_METADATA_HEADER_FORMAT, id_width, null_id_count)
            + np.asarray(doc_ids, "<i8").tobytes()
        )
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    return {
        "shard": shard,
        "file": file_name,
        "first_doc_id": doc_ids[0],
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
    }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_documents: int = DOCUMENTS_PER_SHARD,
) -> None:
    """Tokenize each text, append ``end_id`` and publish the files, sorted by ``doc_id``, as a new version of ``path``.

    Null or empty text is encoded as just ``end_id``. Every row is written: null ids come first, and rows with the same
    id are sorted by text. Other columns are ignored. Executors write the files directly, one document at a time, so
    ``path`` must be on a shared file system that Arrow can open.
    """
    spark = docs.sparkSession
    encoder_factory = functools.partial(DocumentEncoder, end_id=end_id)
    shared_encoder = WorkerSingleton(
        spark, encoder_factory, read_tokenizer_json(spark, tokenizer_path)
    )
    with new_version(spark, str(path)) as version_dir:
        output_uri = qualify_path(spark, version_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = shared_encoder.get()
            id_width = (
                2
                if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
                else 4
            )
            for shard, documents in groupby(
                encoder.documents(batches), lambda document: document[0]
            ):
                yield pa.RecordBatch.from_pylist(
                    [_write_shard(output_uri, shard, documents, id_width)]
                )

        partition_texts_by_shard(docs, shard_documents).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ).write.parquet(f"{version_dir}/manifest")


def _read_shard(
    file_uri: str, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Read the documents in ``requested_ids``, or all if None. ``token_offset`` is the token count of all earlier files."""
    file_system, path = FileSystem.from_uri(file_uri)
    with file_system.open_input_file(path) as file:
        reader = FrameReader(file, file_uri)
        id_width, null_id_count = struct.unpack_from(
            _METADATA_HEADER_FORMAT, reader.note
        )
        doc_ids = np.frombuffer(
            reader.note, "<i8", offset=struct.calcsize(_METADATA_HEADER_FORMAT)
        )
        lengths = reader.sizes // id_width
        starts = token_offset + np.cumsum(lengths) - lengths
        frame_indices = np.arange(len(doc_ids))
        if requested_ids is not None:
            frame_indices = frame_indices[
                np.isin(doc_ids, requested_ids) & (frame_indices >= null_id_count)
            ]
        for batch in reader.portions(frame_indices):
            token_ids = [
                np.frombuffer(content, f"<u{id_width}").astype(ID_TYPE).tobytes()
                for content in reader.read(batch)
            ]
            batch_doc_ids = pa.array(doc_ids[batch], mask=batch < null_id_count)
            yield pa.record_batch(
                {
                    "doc_id": batch_doc_ids,
                    "start": starts[batch],
                    "n_tokens": lengths[batch],
                    "ids": token_ids,
                }
            )


def read_token_files(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or fetch only the frames of those whose ``doc_id`` is in ``requested_ids``.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. Requested ids are deduplicated, and null or unknown ones are ignored. The
    read fails if a frame doesn't match its checksum.
    """
    version_dir = require_version(spark, str(path))
    base_uri = qualify_path(spark, version_dir)
    has_id_filter = requested_ids is not None
    # Safe to collect: the manifest has one row per shard, and the number of shards is bounded.
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{version_dir}/manifest")
    first_ids = [
        row.first_doc_id
        for row in sorted(manifest.select("shard", "first_doc_id").collect())
    ]
    shard_window = Window.orderBy("shard")
    requests = manifest.select(
        "file",
        (row_number().over(shard_window) - 1).alias("number"),
        (F.sum("n_tokens").over(shard_window) - col("n_tokens")).alias("start"),
    )
    if has_id_filter:
        distinct_ids = (
            requested_ids.select(col("doc_id").cast("long")).dropna().distinct()
        )
        requests = distinct_ids.withColumn(
            "number", assign_shard(col("doc_id"), first_ids[1:])
        ).join(requests, "number")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (file_name, token_offset), rows in groups(
                pa.table(batch), ["file", "start"]
            ):
                yield from _read_shard(
                    f"{base_uri}/{file_name}",
                    token_offset,
                    rows["doc_id"].to_numpy() if has_id_filter else None,
                )

    return requests.repartitionById(max(1, len(first_ids)), "number").mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )
