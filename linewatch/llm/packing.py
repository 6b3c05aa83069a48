"""Pack tokenized documents into fixed-length sequences, stored as binary shards.

A document is split only if it exceeds the sequence length. Segments are hash-partitioned into
shards, which also shuffles the corpus, and one task packs each shard using best-fit bin packing.
The output folder contains:

- `shards/*.npz`, readable with `numpy.load`, each containing
  - `input_ids`: a matrix with one sequence per row, padded with the EOS token;
  - `position_ids`: a matrix of positions that restart at 0 in every segment and are 0 for padding;
  - `cu_seqlens`: the cumulative lengths of all segments in row-major order, excluding padding;
  - `row_starts`: the index of each row's first segment, followed by the total segment count.
- `manifest`, a Parquet table with each shard's `file` and the origins of its `segments`.

Only files listed in the manifest are valid. Each task attempt writes to a unique file name and
Spark commits the manifest last, so executor loss and speculative execution cannot corrupt a shard.
"""

import base64
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linewatch.llm.batches import (
    iter_blocks,
    lengths_to_offsets,
    to_single_list_array,
    salt_duplicate_ids,
    iter_rows,
    make_stage_unique_id,
    iter_values,
)
from linewatch.llm.best_fit import best_fit_decreasing
from linewatch.llm.columns import to_utf8_bytes
from linewatch.session import get_shuffle_partitions
from linewatch.sources.folders import Folder
from linewatch.sources.parquet import write_table

# Standard pre-tokenization pattern for byte-level BPE. The group has no lookahead, so the
# tokenizer's regex engine can match it in a single step.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# The tokenizer's regex engine fails on much longer runs, so they are tokenized in chunks.
MAX_RUN_LENGTH = 100_000

_LONG_RUN = re.compile(
    rf"(?<!\s)\s{{{MAX_RUN_LENGTH},}}+|(?<!\S)\S{{{MAX_RUN_LENGTH},}}+"
)
_TEXT_BYTES_PER_BLOCK = 2 << 20
_TOKENS_PER_BATCH = 1 << 19
_SEGMENT_ORIGINS_FIELD = (
    "segments array<struct<doc_id: long, doc_key: long, offset: long>>"
)
_SEGMENT_SCHEMA = "doc_id long, doc_key long, salt long, offset long, ids binary"
_MANIFEST_SCHEMA = (
    f"shard int, file string, n_sequences long, n_tokens long, {_SEGMENT_ORIGINS_FIELD}"
)
_SEQUENCE_SCHEMA = (
    "shard int, sequence int, dtype string, input_ids binary, position_ids binary, "
    f"cu_seqlens array<int>, {_SEGMENT_ORIGINS_FIELD}"
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The id after the highest rank (EOS) ends each document."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a `tiktoken` rank file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "packing",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def write_packed(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Pack documents (`doc_id`, `text`) into shards in a new folder and return the manifest.

    The folder must be accessible to both Spark and `pyarrow.fs` from every executor. Each shard
    holds about `shard_bytes` of text. Every token is stored exactly once: a long document fills
    whole sequences, and its remainder is packed like a short document. A segment is described by
    its `doc_id`, its `doc_key` (a hash of the id and text) and the `offset` of its first token.

    Null or empty text yields only the EOS token. Malformed UTF-8 becomes replacement characters.
    Words and whitespace runs over `MAX_RUN_LENGTH` characters are tokenized in chunks, which still
    decode to the original text. Duplicate rows and null ids are all packed. Equal-length segments
    are ordered by hash, so shards are independent of input partitioning unless rows are duplicated.
    Other columns are ignored, and empty input produces no shards.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for a token")
    doc_key = xxhash64("doc_id", "text").alias("doc_key")
    texts = docs.select(
        col("doc_id").cast("long"), doc_key, to_utf8_bytes("text").alias("text")
    )
    # Upper bound: one token per byte, plus one EOS token per document.
    max_tokens = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_shards = -(-max_tokens // shard_bytes)

    segments = (
        # Duplicates are salted by position. Sorting makes this deterministic, so a retried task
        # sends each one to the same shard as before and none is written twice or lost.
        texts.sortWithinPartitions("doc_key")
        .mapInArrow(
            partial(
                _tokenize_into_segments, vocabulary=vocabulary, length=sequence_length
            ),
            _SEGMENT_SCHEMA,
        )
        .withColumn("lot", xxhash64(lit(seed), "doc_key", "salt", "offset"))
        .withColumn("shard", pmod("lot", lit(num_shards)).cast("int"))
        .repartitionById(
            min(num_shards, get_shuffle_partitions(docs.sparkSession)), "shard"
        )
    )
    shard_folder = Folder(docs.sparkSession, f"{folder}/shards")
    shard_folder.create()
    uri = shard_folder.uri()
    end_id = vocabulary.end_id

    def write_shard(shard_segments: pa.Table) -> pa.Table:
        return _write_shard(shard_segments, uri, sequence_length, end_id)

    manifest = segments.groupBy("shard").applyInArrow(write_shard, _MANIFEST_SCHEMA)
    return write_table(manifest, f"{folder}/manifest")


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per `shard` and `sequence`, with that sequence's slice of the stored arrays.

    `input_ids` and `position_ids` are raw bytes; load them with `numpy.frombuffer` and the row's
    `dtype`. A row's `cu_seqlens` starts at 0 and ends where its padding begins.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    read_shards = partial(_read_shards, uri=Folder(spark, f"{folder}/shards").uri())
    return manifest.repartitionById(get_shuffle_partitions(spark), "shard").mapInArrow(
        read_shards, _SEQUENCE_SCHEMA
    )


def _tokenize_into_segments(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into segments of at most `length` tokens."""
    encode = vocabulary.encoding().encode_ordinary
    end_id = vocabulary.end_id
    for block_idx, block in enumerate(
        iter_blocks(batches, "text", _TEXT_BYTES_PER_BLOCK)
    ):
        rows, offsets, segments = [], [], []
        for row, text in enumerate(iter_values(block["text"])):
            parts = [
                *map(encode, _split_long_runs(text.decode(errors="replace"))),
                [end_id],
            ]
            ids = np.concatenate(
                [np.array(part, np.min_scalar_type(end_id)) for part in parts]
            )
            for offset in range(0, len(ids), length):
                rows.append(row)
                offsets.append(offset)
                segments.append(ids[offset : offset + length].tobytes())
        salts = salt_duplicate_ids(
            block["doc_key"].combine_chunks(), make_stage_unique_id(block_idx)
        )
        origins = {name: block[name].take(rows) for name in ("doc_id", "doc_key")}
        segment_table = pa.table(
            {**origins, "salt": salts[rows], "offset": offsets, "ids": segments}
        )
        yield from segment_table.to_batches()


def _split_long_runs(text: str) -> list[str]:
    """Split text only within words or whitespace runs longer than `MAX_RUN_LENGTH` characters."""
    runs = _LONG_RUN.finditer(text) if len(text) > MAX_RUN_LENGTH else ()
    split_points = [
        pos for run in runs for pos in range(run.start(), run.end(), MAX_RUN_LENGTH)[1:]
    ]
    return [
        text[start:stop]
        for start, stop in zip([0, *split_points], [*split_points, None])
    ]


def _write_shard(segments: pa.Table, uri: str, length: int, end_id: int) -> pa.Table:
    """Pack and write the segments of one shard, and return its manifest row."""
    id_dtype = np.min_scalar_type(end_id)
    lengths = pc.binary_length(segments["ids"]).to_numpy() // id_dtype.itemsize
    hash_order = np.argsort(segments["lot"].to_numpy())
    bins = best_fit_decreasing(lengths[hash_order], length)
    # Shuffle the bins: they are opened longest segment first, which would bias the training order.
    rows = np.random.default_rng(0).permutation(bins.max() + 1)[bins]
    order = hash_order[np.argsort(rows, kind="stable")]
    cu_seqlens = lengths_to_offsets(lengths[order])
    row_starts = lengths_to_offsets(np.bincount(rows))

    output_dtype = np.min_scalar_type(max(end_id, length - 1))
    input_ids = np.full((len(row_starts) - 1, length), end_id, output_dtype)
    position_ids = np.zeros_like(input_ids)
    for i, (row, segment) in enumerate(zip(np.sort(rows), order)):
        start, stop = cu_seqlens[i : i + 2] - cu_seqlens[row_starts[row]]
        input_ids[row, start:stop] = np.frombuffer(
            segments["ids"][segment].as_buffer(), id_dtype
        )
        position_ids[row, start:stop] = np.arange(stop - start)

    shard = segments["shard"][0]
    filename = f"{shard.as_py():08d}-{uuid.uuid4().hex}.npz"
    layout = {
        "position_ids": position_ids,
        "cu_seqlens": cu_seqlens,
        "row_starts": row_starts,
    }
    _save_shard_arrays(f"{uri}/{filename}", input_ids, layout)
    origins = segments.select(["doc_id", "doc_key", "offset"]).take(order)
    return pa.table(
        {
            "shard": pa.array([shard]),
            "file": [filename],
            "n_sequences": [len(input_ids)],
            "n_tokens": cu_seqlens[-1:],
            "segments": to_single_list_array(
                origins.to_struct_array().combine_chunks()
            ),
        }
    )


def _save_shard_arrays(
    uri: str, input_ids: np.ndarray, layout: dict[str, np.ndarray]
) -> None:
    """Write the token ids uncompressed for speed, and deflate the highly compressible layout."""
    fs, path = _resolve_filesystem(uri)
    with (
        fs.open_output_stream(path, buffer_size=1 << 20) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
    ):
        with archive.open(
            zipfile.ZipInfo("input_ids.npy"), "w", force_zip64=True
        ) as member:
            np.save(member, input_ids)
        for name, values in layout.items():
            with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                np.save(member, values)


def _read_shards(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for shard in iter_rows(batches):
        fs, path = _resolve_filesystem(f"{uri}/{shard['file']}")
        with fs.open_input_file(path) as stream, np.load(stream) as archive:
            arrays = dict(archive)
        num_sequences, length = arrays["input_ids"].shape
        batch_size = max(1, _TOKENS_PER_BATCH // length)
        for rows in np.split(
            np.arange(num_sequences), range(batch_size, num_sequences, batch_size)
        ):
            yield _build_sequence_batch(shard, arrays, rows)


def _build_sequence_batch(
    shard: pa.StructScalar, arrays: dict[str, np.ndarray], rows: np.ndarray
) -> pa.RecordBatch:
    row_starts = arrays["row_starts"][rows[0] : rows[-1] + 2]
    offsets = arrays["cu_seqlens"]
    return pa.record_batch(
        {
            "shard": pa.repeat(shard["shard"], len(rows)),
            "sequence": rows.astype(np.int32),
            "dtype": [arrays["input_ids"].dtype.str] * len(rows),
            "input_ids": [row.tobytes() for row in arrays["input_ids"][rows]],
            "position_ids": [row.tobytes() for row in arrays["position_ids"][rows]],
            "cu_seqlens": [
                np.int32(offsets[a : b + 1] - offsets[a])
                for a, b in pairwise(row_starts)
            ],
            "segments": pa.ListArray.from_arrays(row_starts, shard["segments"].values),
        }
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
