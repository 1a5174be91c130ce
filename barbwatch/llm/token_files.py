"""Read and write token ids as Simple-8b files, sorted by document id.

A directory holds one ``.s8b`` file per task and a Parquet ``manifest`` that lists them in order.
Each task attempt writes a uniquely named file, and Spark commits the manifest row of only one
attempt, so orphaned files from a lost executor are never read.

A file is a sequence of frames, each covering the documents in a few megabytes of text. A frame
consists of little-endian 64-bit words: `MAGIC`, the CRC-32 of its four streams, their lengths, and
the streams themselves: document id validity flags, delta-encoded document ids, token counts,
and token ids.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from barbwatch.errors import OutputExists
from barbwatch.llm.batches import (
    ASCII_SPACE,
    SegmentEncoder,
    lengths_to_offsets,
    slice_text_batches,
)
from barbwatch.llm.simple8b import WORD, pack, unpack
from barbwatch.llm.vocabularies import create_worker_cache
from barbwatch.sources import filesystem

MAGIC = int.from_bytes(b"S8BTOK01", "little")
MANIFEST_SCHEMA = "file string, part long, n_docs long, n_tokens long, least_id long, greatest_id long"

_HEADER_WORDS = 6
_WORDS_PER_CALL = 256


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def _build_text_encoder(
    tokenizer: Tokenizer, by_word: bool, cache: dict
) -> SegmentEncoder:
    def encode(text: str):
        return tokenizer.encode(text, add_special_tokens=False)

    def encode_texts(texts: list[bytes]) -> Iterator[bytes]:
        for text in texts:
            yield np.array(
                encode(text.decode(errors="replace")).ids, np.int32
            ).tobytes()

    def encode_words(segments: list[bytes]) -> Iterator[bytes]:
        # Batch words to amortize the per-call overhead, then split the result by token offsets.
        for i in range(0, len(segments), _WORDS_PER_CALL):
            words = [
                word.decode(errors="replace")
                for word in segments[i : i + _WORDS_PER_CALL]
            ]
            encoding = encode(" ".join(words))
            packed = np.array(encoding.ids, np.int32).tobytes()
            token_starts = [start for start, _ in encoding.offsets]
            word_starts = lengths_to_offsets([len(word) + 1 for word in words])
            bounds = (4 * np.searchsorted(token_starts, word_starts)).tolist()
            yield from (packed[start:end] for start, end in zip(bounds, bounds[1:]))

    split_mask = np.zeros((256, 256), bool)
    if by_word:
        split_mask[:, list(ASCII_SPACE)] = True
        split_mask[ord("a") : ord("z") + 1, list(b".,")] = True
    return SegmentEncoder(split_mask, encode_words if by_word else encode_texts, cache)


def _encode_frame(doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    streams = [pack(values) for values in (has_id, deltas, lengths, tokens)]
    body = np.concatenate(streams).tobytes()
    return (
        np.array([MAGIC, zlib.crc32(body), *map(len, streams)], WORD).tobytes() + body
    )


def read_frames(uri: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token offsets, and packed tokens of each frame in a file."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        while header := file.read(_HEADER_WORDS * WORD.itemsize):
            header = header.ljust(_HEADER_WORDS * WORD.itemsize, b"\xff")
            magic, checksum, *lengths = np.frombuffer(header, WORD).tolist()
            body = file.read(
                min(sum(lengths) * WORD.itemsize, file.size() - file.tell())
            )
            if magic != MAGIC or zlib.crc32(body) != checksum:
                raise OSError(f"{uri} is damaged, or is no token file")
            has_id, deltas, counts, tokens = np.split(
                np.frombuffer(body, WORD), np.cumsum(lengths[:-1])
            )
            doc_ids = pa.array(
                np.cumsum(unpack(deltas)).view(np.int64), mask=unpack(has_id) == 0
            )
            yield doc_ids, lengths_to_offsets(unpack(counts).view(np.int64)), tokens


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, eos_id: int, by_word: bool = False
) -> None:
    """Tokenize each text, append ``eos_id``, and write to a new directory in ``doc_id`` order.

    ``tokenizer_path`` points to a ``tokenizers`` library file. Set ``by_word`` if that tokenizer
    drops whitespace and splits punctuation from letters: the output is then identical, but each
    distinct word is encoded only once. Executors write to ``path`` through Arrow filesystems.

    A null or empty text produces only ``eos_id``, and long texts are not truncated. Null ids sort
    first. Rows with duplicate ids are all written, ordered by a hash of their text. Empty input
    produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    if filesystem.list_names(spark, path):
        raise OutputExists(f"{path} is not empty")
    base_uri = filesystem.qualify_path(spark, path)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    cache = create_worker_cache(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if (batch := next(slices, None)) is None:
            return
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = _build_text_encoder(tokenizer, by_word, cache.value)
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:07d}-{uuid.uuid4().hex}.s8b"
        n_docs, n_tokens, id_bounds = 0, 0, []
        fs, root = _resolve_filesystem(base_uri)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{file_name}") as file:
            while batch is not None:
                ids = encode(batch["text"])
                offsets = ids.offsets.to_numpy()
                tokens = np.insert(ids.values.to_numpy(), offsets[1:], eos_id)
                file.write(_encode_frame(batch["doc_id"], np.diff(offsets) + 1, tokens))
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(tokens)
                id_bounds += pc.min_max(batch["doc_id"]).as_py().values()
                batch = next(slices, None)
        min_id, max_id = pc.min_max(pa.array(id_bounds, pa.int64())).as_py().values()
        file_stats = dict(
            part=partition_id,
            n_docs=n_docs,
            n_tokens=n_tokens,
            least_id=min_id,
            greatest_id=max_id,
        )
        columns = {
            key: pa.array([value], pa.int64()) for key, value in file_stats.items()
        }
        yield pa.record_batch({"file": [file_name], **columns})

    # Include the input partition id in the range key to avoid skew from many identical rows.
    sort_columns = ["doc_id", "text_hash", "origin"]
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long"),
            "text",
            xxhash64("text").alias("text_hash"),
            spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("doc_id", "text")
    )
    sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per token file, with its global token offset as ``start``."""
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    return files.withColumn("start", cumulative_tokens - col("n_tokens"))


def read_token_files(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids`` for each document.

    ``start`` is the document's global token offset, and the checksum covers its token ids as
    little-endian 32-bit integers. ``between`` is an optional inclusive ``doc_id`` range; only the
    files and blocks that overlap it are decoded. A corrupt file raises an error.
    """
    base_uri = filesystem.qualify_path(spark, path)
    files = read_manifest(spark, path)
    if between:
        low, high = between
        files = files.filter((col("greatest_id") >= low) & (col("least_id") <= high))

    def decode_file(file_name: str, start: int) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, packed in read_frames(f"{base_uri}/{file_name}"):
            starts = start + offsets
            start = start + offsets[-1]
            doc_indices = np.arange(len(doc_ids))
            if between:
                in_range = pc.and_(
                    pc.greater_equal(doc_ids, low), pc.less_equal(doc_ids, high)
                )
                doc_indices = doc_indices[
                    in_range.fill_null(False).to_numpy(zero_copy_only=False)
                ]
            if not len(doc_indices):
                continue
            offsets = offsets[doc_indices[0] : doc_indices[-1] + 2]
            tokens = unpack(packed, int(offsets[0]), int(offsets[-1])).astype("<i4")
            offsets = offsets - offsets[0]
            columns = {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts[doc_indices],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids) for ids in np.split(tokens, offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), tokens
                )
            yield pa.record_batch(columns)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from decode_file(row["file"], row["start"])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    repartitioned = files.select("file", "start").repartition(max(files.count(), 1))
    return repartitioned.mapInArrow(
        read_files, f"{schema}, ids array<int>" if with_ids else schema
    )
