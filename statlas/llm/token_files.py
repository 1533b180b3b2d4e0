"""Binary token files: a flat array of token IDs with Elias-Fano encoded document boundaries.

Each file is little-endian and contains these sections, in order:

    token IDs    all documents concatenated, 16 bits per ID or 32 for a large vocabulary; can be memory-mapped
    boundaries   Elias-Fano: the start offset of each document in tokens, plus the end offset of the last one
    document IDs Elias-Fano; documents with a null ID come first in the file and are not listed
    trailer      the byte offsets of the previous two sections, the bytes per token ID and the magic bytes

Tasks write directly to shared storage, using unique file names for each attempt. The `manifest` Parquet table in
the same folder lists the files from successful attempts, each with its corpus-wide `first_token` offset.
Readers only open files in the manifest, so orphaned files from a lost executor are never read.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlas.functions.names import column
from statlas.llm.batches import iter_slices
from statlas.llm.bpe import Encoder, load_vocabulary, token_bytes
from statlas.llm.elias_fano import EliasFano, encode
from statlas.llm.ragged import (
    lengths_to_offsets,
    to_list_array,
    to_string_array,
    iter_segment_slices,
)
from statlas.llm.words import sanitise_text
from statlas.sources import filesystem
from statlas.sources.tables import write_table

MAGIC_BYTES = b"TOKEF001"
TOKENS_PER_FILE = 2**28
DOCUMENTS_PER_FILE = 2**20
# Measured in bytes of text when encoding, and in token IDs when reading.
SLICE_SIZE = 2**22
_TRAILER_FORMAT = "<QQB8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)

# A batch of documents: (non-null document IDs, concatenated token IDs, document lengths).
Chunk = tuple[np.ndarray, np.ndarray, np.ndarray]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenFile:
    """Random-access reader for an open token file. It does not need Spark, so training code can use it."""

    def __init__(self, source: pa.NativeFile):
        trailer_offset = source.size() - _TRAILER_BYTES
        bounds_offset, doc_ids_offset, bytes_per_id, magic = struct.unpack(
            _TRAILER_FORMAT, source.read_at(_TRAILER_BYTES, trailer_offset)
        )
        if magic != MAGIC_BYTES:
            raise ValueError("not a complete token file")
        self._source = source
        self._dtype = np.dtype(f"<u{bytes_per_id}")
        self.bounds = EliasFano(
            source.read_at(doc_ids_offset - bounds_offset, bounds_offset)
        )
        self._doc_ids = EliasFano(
            source.read_at(trailer_offset - doc_ids_offset, doc_ids_offset)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token IDs of the document at zero-based index `number`."""
        return self.tokens(*self.bounds.values(number, number + 2))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        bytes_per_id = self._dtype.itemsize
        return np.frombuffer(
            self._source.read_at(
                int(stop - start) * bytes_per_id, int(start) * bytes_per_id
            ),
            self._dtype,
        )

    def doc_ids(self) -> pa.Array:
        non_null_ids = self._doc_ids.values(0, len(self._doc_ids))
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _write_file(
    uri: str, chunks: Iterator[Chunk], dtype: np.dtype, file_tokens: int
) -> tuple[int, int]:
    """Stream chunks into one file until it is full or the input ends; return its document and token counts."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    doc_ids, lengths = [], []
    with fs.open_output_stream(path) as sink:
        for chunk_doc_ids, token_ids, chunk_lengths in chunks:
            sink.write(token_ids.astype(dtype))
            doc_ids.append(chunk_doc_ids)
            lengths.append(chunk_lengths)
            if (
                sink.tell() >= file_tokens * dtype.itemsize
                or sum(map(len, lengths)) >= DOCUMENTS_PER_FILE
            ):
                break
        bounds = lengths_to_offsets(np.concatenate(lengths))
        bounds_offset = sink.tell()
        doc_ids_offset = bounds_offset + sink.write(encode(bounds))
        sink.write(encode(np.concatenate(doc_ids)))
        sink.write(
            struct.pack(
                _TRAILER_FORMAT,
                bounds_offset,
                doc_ids_offset,
                dtype.itemsize,
                MAGIC_BYTES,
            )
        )
    return len(bounds) - 1, int(bounds[-1])


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str | None = None,
    *,
    end_id: int,
    special_tokens: bool = False,
    file_tokens: int = TOKENS_PER_FILE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id` and write to a new `folder` in integer ID order; return the manifest.

    Files roll over shortly after reaching `file_tokens`. With `special_tokens`, special token names in a text are
    encoded as those tokens. A null or empty text produces only `end_id`, and long texts are never split. Null IDs
    sort first, and rows with duplicate IDs are all written in a deterministic order. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, filesystem.join(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds token files")
    folder_uri = filesystem.qualify_path(spark, folder)
    vocabulary = load_vocabulary(spark, vocabulary_path)
    dtype = np.dtype(
        "<u2" if max(len(token_bytes(vocabulary.value)) - 1, end_id) < 2**16 else "<u4"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        encoder = Encoder(vocabulary.value, special_tokens)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], min(SLICE_SIZE, file_tokens))
        ):
            token_ids, bounds = encoder(rows["text"])
            yield np.array(rows["id"].drop_null()), np.insert(
                token_ids, bounds[1:], end_id
            ), np.diff(bounds) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encode_batches(batches)
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.bin"
            num_documents, num_tokens = _write_file(
                f"{folder_uri}/{file_name}",
                chain([first_chunk], chunks),
                dtype,
                file_tokens,
            )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "documents": [num_documents],
                    "tokens": [num_tokens],
                }
            )

    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitise_text(text_column).alias("text"),
    )
    sort_keys = ("id", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = sorted_texts.mapInArrow(
        write_partition, "file string, documents bigint, tokens bigint"
    )
    # The unpartitioned window has only one row per file, and file names sort in corpus order.
    first_token = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    return write_table(
        files.withColumn("first_token", first_token),
        filesystem.join(folder, "manifest"),
        replace=False,
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its corpus-wide token offset), `n_tokens` and `token_ids`.

    Token IDs are returned as an array or, if `packed`, as binary little-endian 32-bit integers. Each file is read
    in slices by its own task.
    """
    folder_uri = filesystem.qualify_path(spark, folder)

    def iter_document_batches(
        token_file: TokenFile, first_token: int
    ) -> Iterator[pa.RecordBatch]:
        doc_ids = token_file.doc_ids()
        all_bounds = token_file.bounds.values(0, len(token_file) + 1)
        for doc_slice in iter_segment_slices(all_bounds, SLICE_SIZE):
            bounds = all_bounds[doc_slice.start : doc_slice.stop + 1]
            token_ids = token_file.tokens(bounds[0], bounds[-1]).astype("<i4")
            offsets = bounds - bounds[0]
            doc_tokens = (
                to_string_array(token_ids, 4 * offsets).cast(pa.binary())
                if packed
                else to_list_array(token_ids, offsets)
            )
            columns = [
                doc_ids[doc_slice],
                first_token + bounds[:-1],
                np.diff(bounds),
                doc_tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            fs, path = _resolve_filesystem(f"{folder_uri}/{entry['file']}")
            with fs.open_input_file(path) as source:
                yield from iter_document_batches(
                    TokenFile(source), entry["first_token"]
                )

    manifest = spark.read.parquet(filesystem.join(folder, "manifest"))
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )
