"""Write and read a corpus as compressed token id files, ordered by ``doc_id``.

    <folder>/tokens/*.pfor   token ids
    <folder>/manifest/       Parquet; one row per file, with the file's global token offset as ``start``

Each file contains :mod:`footfall.llm.pfor` blocks followed by four little-endian int64 arrays: block byte offsets,
document token offsets, document ids, and a null mask (1 for a null id). The 24-byte footer holds the block count,
document count and magic bytes. Each task attempt writes its own files, and the manifest lists only those from
committed attempts, so writes tolerate executor loss.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from footfall.llm.columns import iter_text_slices
from footfall.llm.pfor import BLOCK_SIZE, pack_blocks, unpack_blocks
from footfall.llm.ragged import sizes_to_offsets, slice_by_budget
from footfall.llm.tokens import JsonTokenizer, cache_per_worker
from footfall.llm.words import split_at_offsets
from footfall.operators.scans import with_prefix_sum
from footfall.sources.files import Folder
from footfall.sources.scratch import checkpoint_rows

TOKENS_PER_FILE = 64 * 1024 * 1024

_TOKENS_PER_READ = 1024 * 1024
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC_BYTES = b"PFORIDS1"
_MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint, n_bytes bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    percentile: float = 0.9,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, write the token files to a new folder and return the manifest.

    A null or empty text produces only ``eos_id``. Null document ids sort first; rows with duplicate ids are all
    written, ordered by text hash. Empty input produces an empty manifest. ``by_word`` is passed to
    :class:`JsonTokenizer`. The folder must be on a file system accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).is_folder("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    with open(tokenizer_path, "rb") as tokenizer_file:
        get_tokenizer = cache_per_worker(
            spark, partial(JsonTokenizer, by_word=by_word), tokenizer_file.read()
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _locate(f"{folder}/tokens")
        fs.create_dir(root)
        slices = _tokenize_batches(batches, get_tokenizer, eos_id)
        for file_idx, first_slice in enumerate(slices):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_idx:06d}-{uuid.uuid4().hex[:12]}.pfor"
            with fs.open_output_stream(f"{root}/{file_name}") as sink:
                file_stats = _write_file(
                    sink, chain([first_slice], slices), percentile, tokens_per_file
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])

    # Include the source partition id so duplicate rows can be spread across range partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text"), spark_partition_id(), "text"
    )
    sorted_docs = (
        keyed.toDF(*sort_keys, "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = checkpoint_rows(
        sorted_docs.select("doc_id", "text").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )
    with_prefix_sum(manifest, "start", col("n_tokens"), ["file"]).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``token_ids`` and ``start`` (global token offset), using one task per file.

    ``token_ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_file = TokenFile(f"{folder}/tokens/{entry['file']}")
            for row_slice in slice_by_budget(
                np.diff(token_file.doc_bounds), _TOKENS_PER_READ
            ):
                bounds = token_file.doc_bounds[row_slice.start : row_slice.stop + 1]
                values = token_file.read(bounds[0], bounds[-1]).astype("<i4")
                offsets = bounds - bounds[0]
                ids = (
                    split_at_offsets(values.tobytes(), 4 * offsets)
                    if as_bytes
                    else pa.ListArray.from_arrays(offsets, values)
                )
                starts = bounds[:-1] + entry["start"]
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[row_slice],
                        "start": starts,
                        "token_ids": ids,
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return partitioned.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, token_ids {'binary' if as_bytes else 'array<int>'}",
    )


class TokenFile:
    """Random-access reader for a single token file.

    Document ``n`` has id ``doc_ids[n]`` and occupies token positions ``[doc_bounds[n], doc_bounds[n + 1])``.
    """

    def __init__(self, path: str):
        self._files, self._path = _locate(path)
        with self._files.open_input_file(self._path) as source:
            footer_offset = source.size() - _FOOTER_BYTES
            n_blocks, n_docs, magic = struct.unpack(
                _FOOTER_FORMAT, source.read_at(_FOOTER_BYTES, footer_offset)
            )
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{path} is not a complete token file")
            sizes = [n_blocks + 1, n_docs + 1, n_docs, n_docs]
            index = np.frombuffer(
                source.read_at(8 * sum(sizes), footer_offset - 8 * sum(sizes)), "<i8"
            )
        self._block_bounds, self.doc_bounds, doc_ids, null_mask = np.split(
            index, np.cumsum(sizes[:-1])
        )
        self.doc_ids = pa.array(doc_ids, mask=null_mask == 1)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.doc_bounds[-1]:
            raise IndexError(
                f"{start} to {stop} is not within the file's {self.doc_bounds[-1]} ids"
            )
        bounds = self._block_bounds[
            start // BLOCK_SIZE : (stop + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        with self._files.open_input_file(self._path) as source:
            data = source.read_at(bounds[-1] - bounds[0], bounds[0])
        return unpack_blocks(data, bounds[:-1] - bounds[0])[start % BLOCK_SIZE :][
            : stop - start
        ]


def _locate(path: str) -> tuple[FileSystem, str]:
    return (
        FileSystem.from_uri(path)
        if urlsplit(path).scheme
        else (LocalFileSystem(), path)
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    get_tokenizer: Callable[[], JsonTokenizer],
    eos_id: int,
) -> Iterator[tuple]:
    """Yield the document ids, token counts and flattened token ids for each slice of documents."""
    for rows in iter_text_slices(batches, "text"):
        token_ids = get_tokenizer().encode(rows["text"])
        sizes = token_ids.value_lengths().to_numpy()
        yield rows["doc_id"], sizes + 1, np.insert(
            token_ids.flatten().to_numpy(), np.cumsum(sizes), eos_id
        )
        pa.default_memory_pool().release_unused()


def _write_file(
    sink: pa.NativeFile, slices: Iterator[tuple], percentile: float, target_tokens: int
) -> dict[str, int]:
    """Write slices until the file reaches ``target_tokens`` or the input is exhausted, then the index and footer."""
    block_sizes, doc_sizes, doc_ids, null_masks = [], [], [], []

    def write_blocks(values: np.ndarray) -> None:
        data, sizes = pack_blocks(values, percentile)
        sink.write(data)
        block_sizes.append(sizes)

    buffer, n_tokens = np.empty(0, np.int32), 0
    for ids, sizes, tokens in slices:
        doc_ids.append(ids.fill_null(0).to_numpy().copy())
        null_masks.append(ids.is_null().to_numpy(zero_copy_only=False))
        doc_sizes.append(sizes)
        n_tokens += len(tokens)
        buffer = np.concatenate([buffer, tokens])
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE])
        write_blocks(full_blocks)
        if n_tokens >= target_tokens:
            break
    write_blocks(buffer)

    block_sizes, doc_sizes = np.concatenate(block_sizes), np.concatenate(doc_sizes)
    index = np.concatenate(
        [
            sizes_to_offsets(block_sizes),
            sizes_to_offsets(doc_sizes),
            *doc_ids,
            *null_masks,
        ]
    )
    sink.write(
        index.astype("<i8").tobytes()
        + struct.pack(_FOOTER_FORMAT, len(block_sizes), len(doc_sizes), _MAGIC_BYTES)
    )
    return {"n_docs": len(doc_sizes), "n_tokens": n_tokens, "n_bytes": sink.tell()}
