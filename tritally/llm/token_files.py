"""Storage for a tokenized corpus as a folder of seekable Zstandard files, sorted by ``doc_id``.

The file format is described in :mod:`tritally.llm.seekable`. A Parquet table, ``manifest``, in the
same folder lists each file with its id range and its offset in the global token stream. Every task
attempt writes to unique file names, and the manifest is written last, from the successful attempts
only. Orphaned files from a lost executor are therefore never read.

Tasks access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an object
store.
"""

import functools
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tritally import settings
from tritally.arguments import require_positive
from tritally.llm.arrays import Ragged, lengths_to_offsets, run_offsets
from tritally.llm.bpe import shared_codec
from tritally.llm.pieces import PieceEncoder, read_tokenizer
from tritally.llm.seekable import FrameReader, FrameWriter
from tritally.llm.tasks import slices, text_slices, sanitized_text
from tritally.llm.word_stream import CHUNK_CHARACTERS
from tritally.operators.ordering import RowOrder
from tritally.storage.folders import Location
from tritally.storage.scratch import materialize
from tritally.workers import ship_package

_MANIFEST_SCHEMA = "part int, file string, first_id long, last_id long, n_documents long, n_tokens long"
_READ_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_MAX_FILE_DOCUMENTS = 250_000
_PIECES_PER_CALL = 256


@functools.lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> tuple[PieceEncoder, int]:
    """Return the encoder for a tokenizer and its maximum token id, cached per process."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(pieces: list[str]) -> Ragged:
        if len(pieces[0]) > CHUNK_CHARACTERS:
            # The library cannot stream. The codec gives the same ids if it supports the tokenizer.
            with suppress(ValueError):
                return shared_codec(tokenizer_json).encode_each(pieces)
        # The library encodes each string of a pre-tokenized input independently.
        encoding = tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return Ragged(np.array(encoding.ids, np.int32), lengths_to_offsets(lengths))

    def encode(pieces: list[str]) -> Ragged:
        # A piece that crosses a chunk boundary, as every long piece does, gets its own batch.
        chunks = (
            lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
            // CHUNK_CHARACTERS
        )
        bounds = run_offsets(
            np.arange(len(pieces)) // _PIECES_PER_CALL, chunks[:-1], chunks[1:]
        )
        parts = [encode_batch(pieces[start:stop]) for start, stop in pairwise(bounds)]
        ids = np.concatenate([np.empty(0, np.int32), *(part.values for part in parts)])
        lengths = np.concatenate(
            [np.empty(0, np.int64), *(part.lengths for part in parts)]
        )
        return Ragged(ids, lengths_to_offsets(lengths))

    max_token_id = max(tokenizer.get_vocab().values())
    return PieceEncoder(tokenizer_json, max_token_id, encode), max_token_id


def _open_filesystem(uri: str) -> fs.FileSystem:
    """Return a file system rooted at ``uri``, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    file_system, path = fs.FileSystem.from_uri(re.sub(r"^s3a\b", "s3", uri))
    return fs.SubTreeFileSystem(path, file_system)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            ids = encoder(batch["text"][rows])
            terminated_ids = Ragged(
                np.insert(ids.values, ids.offsets[1:], end_id),
                lengths_to_offsets(ids.lengths + 1),
            )
            yield from zip(
                batch["doc_id"][rows].to_pylist(), terminated_ids, strict=True
            )


def _read_documents(
    reader: FrameReader, positions: np.ndarray, start: int
) -> Iterator[pa.RecordBatch]:
    """Read the documents at the given ascending positions in a file, coalescing adjacent reads."""
    lengths = np.diff(reader.token_offsets)[positions]
    for rows in slices(4 * lengths):
        batch_positions = positions[rows]
        runs = Ragged(
            batch_positions,
            run_offsets(batch_positions - np.arange(len(batch_positions))),
        )
        ids = np.concatenate(
            [reader.read(run[0], run[-1] + 1) for run in runs], dtype="<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(reader.doc_ids[batch_positions]),
                "start": start + reader.token_offsets[batch_positions],
                "n_tokens": lengths[rows],
                "ids": Ragged(ids, lengths_to_offsets(lengths[rows]))
                .to_binaries()
                .cast(pa.binary()),
            }
        )


class TokenFiles:
    """Reads and writes the token files in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ship_package(spark)
        self._spark = spark
        self._folder = Location(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        file_tokens: int = 64_000_000,
        level: int = 3,
    ) -> "TokenFiles":
        """Tokenize each text in full with ``tokenizers``, append ``end_id`` and write the result.

        A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort
        first, and rows with the same id are ordered by a hash of their text. Other columns are
        ignored. A file is closed once it holds ``file_tokens`` tokens. Empty input produces an
        empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
        """
        require_positive(file_tokens=file_tokens)
        if not 0 <= end_id < 2**31:
            raise ValueError(f"end_id must be from 0 to 2 ** 31 - 1, not {end_id}")
        manifest = self._folder / "manifest"
        if manifest.exists():
            raise FileExistsError(manifest.path)
        self._folder.make_folder()
        uri = self._folder.uri
        tokenizer = self._spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder, max_token_id = _get_encoder(tokenizer.value)
            id_bytes = 2 if max(max_token_id, end_id) < 2**16 else 4
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid.uuid4().hex[:12]
            documents = _tokenize_batches(batches, encoder, end_id)
            for file_index, first_document in enumerate(documents):
                name = f"tokens-{partition_id:07d}-{file_index:05d}-{attempt_id}.zst"
                with _open_filesystem(uri).open_output_stream(
                    name, None, 1 << 20
                ) as stream:
                    writer = FrameWriter(stream, id_bytes, level)
                    for n_written, document in enumerate(
                        chain([first_document], documents), start=1
                    ):
                        writer.add(*document)
                        if (
                            writer.n_tokens >= file_tokens
                            or n_written == _MAX_FILE_DOCUMENTS
                        ):
                            break
                    writer.finish()
                ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [
                    None
                ]
                yield pa.record_batch(
                    {
                        "part": pa.array([partition_id], pa.int32()),
                        "file": [name],
                        "first_id": pa.array(ids[:1], pa.int64()),
                        "last_id": pa.array(ids[-1:], pa.int64()),
                        "n_documents": [len(writer.doc_ids)],
                        "n_tokens": [writer.n_tokens],
                    }
                )

        # The last key lets range partitioning split large groups of identical rows, avoiding skew.
        sort_keys = ["doc_id", "text_hash", "origin"]
        written_files = materialize(
            docs.select(
                F.col("doc_id").cast("long").alias("doc_id"),
                sanitized_text().alias("text"),
                F.xxhash64(sanitized_text()).alias("text_hash"),
                F.spark_partition_id().alias("origin"),
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        file_order = RowOrder(["part", "file"], shard=F.shiftright("part", 10))
        file_order.sum_before(written_files.rows, start="n_tokens").write.parquet(
            manifest.path
        )
        written_files.discard()
        return self

    def manifest(self) -> DataFrame:
        """Return one row per ``file``, with its id range, counts and ``start`` token offset."""
        path = (self._folder / "manifest").path
        return self._spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(path)

    def read(self, doc_ids: list[int] | None = None) -> DataFrame:
        """Read all documents, or those with the given ids, as ``doc_id, start, n_tokens, ids``.

        ``start`` is the total token count of all preceding documents, and ``ids`` are little-endian
        unsigned 32-bit integers. Only the frames of requested documents are fetched and
        decompressed. Each frame's checksum is verified, and a corrupt frame fails the job with
        ``CorruptTokenFile``.
        """
        uri = self._folder.uri
        target_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

        def may_contain_target(file: dict) -> bool:
            first, last = file["first_id"], file["last_id"]
            return first is not None and bool(
                np.any((target_ids >= first) & (target_ids <= last))
            )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            files = (file for batch in batches for file in batch.to_pylist())
            for file in (
                files if target_ids is None else filter(may_contain_target, files)
            ):
                with _open_filesystem(uri).open_input_file(file["file"]) as stream:
                    reader = FrameReader(stream, stream.size())
                    ids, positions = reader.doc_ids, np.arange(len(reader.doc_ids))
                    if target_ids is not None:
                        positions = positions[np.isin(ids.data, target_ids) & ~ids.mask]
                    yield from _read_documents(reader, positions, file["start"])

        # Repartition, or Spark would size tasks by the manifest rather than by the files it lists.
        manifest_df = self.manifest().repartition(
            settings.get_shuffle_partitions(self._spark), "file"
        )
        return manifest_df.mapInArrow(read_partition, _READ_SCHEMA)
