"""SentencePiece encoding via a lookup table of distinct words, and decoding.

SentencePiece replaces spaces with a marker. In most models no piece crosses a word boundary, so a
text's token ids are the concatenated ids of its marker-prefixed words, and each distinct word in
the corpus only has to be segmented once:

1. Each block of documents is dictionary-encoded into distinct words and indices into that list.
2. Each word is shuffled to the task for its hash bucket, which segments it and caches the result.
   Words are deduplicated per block, so even the most frequent word is not a hot key.
3. The token ids are shuffled back to their block and joined to the texts by position.

Words and ids are sent as one compressed payload per block and bucket. Texts are never shuffled:
the block's word indices, a quarter of the text size, are split evenly across its payload rows.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, forall, when
from sentencepiece import SentencePieceProcessor
from zstandard import ZstdCompressor, decompress

from linewatch.llm.batches import (
    iter_blocks,
    invert_permutation,
    lengths_to_offsets,
    to_single_list_array,
    pack_ints,
    group_indices_by_value,
    make_stage_unique_id,
    unpack_ints,
    iter_values,
)
from linewatch.llm.chunks import BoundedCache, WordIndex
from linewatch.llm.columns import unpack_row, to_utf8_bytes, pack_row
from linewatch.session import get_shuffle_partitions

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Sentinel bytes that never occur in UTF-8. The second replaces the three-byte marker.
_BETWEEN_WORDS, _MARK = b"\xff", b"\xfe"
# A serialized normalizer_spec with no character map, dummy prefix or whitespace removal. Appending
# it to a model overrides the model's normalizer, which has already been applied to the words.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_PAYLOAD_COMPRESSION_LEVEL = 7
_TABLE_BYTES = 192 << 20
_DOCUMENTS_PER_BATCH = 128

_PAYLOAD_SCHEMA = "block long, bucket int, parcel binary, layout_share binary"
_LAYOUT_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": "binary",
        "codes": "binary",
        "owners": "binary",
    }
)


def encode(
    docs: DataFrame,
    model_path: str | Path,
    decoded: bool = False,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Encode each (`doc_id`, `text`) row as (`doc_id`, `ids`), matching SentencePiece's output.

    No BOS or EOS ids are added. If `decoded` is set, a `decoded` column holds the decoded text.
    If the model has pieces that span words, each text is treated as one word. There is one bucket
    per shuffle partition; a bucket with over a million distinct words re-segments some of them.

    Null and empty texts have no ids, and texts are never truncated. Duplicate rows and null ids
    are preserved. Other columns are ignored, and empty input produces empty output.
    """
    model = Path(model_path).read_bytes()
    buckets = get_shuffle_partitions(docs.sparkSession)
    split = respects_word_boundaries(model)
    index_blocks = partial(
        _index_blocks, model=model, split=split, buckets=buckets, size=block_bytes
    )
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))

    def join_by_position(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _join_by_position(pa.Table.from_batches(batches), model, decoded)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return (
        # Sort so that a retried task builds exactly the same blocks.
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(index_blocks, _PAYLOAD_SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_segment_words, model=model), _PAYLOAD_SCHEMA)
        .groupBy("block")
        .applyInArrow(join_by_position, schema)
    )


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column, without a shuffle.

    An empty list decodes to an empty string. The text is null if the list is null or contains a
    null or out-of-vocabulary id. All rows and columns are kept; an existing `decoded` is replaced.
    """
    model = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield _decode(ids, processor)

    max_id = SentencePieceProcessor(model_proto=model).vocab_size() - 1
    valid_ids = when(
        forall("ids", lambda token_id: token_id.between(0, max_id)), col("ids")
    )
    return unpack_row(
        encoded.select(pack_row(), decode_ids(valid_ids).alias("decoded")), "decoded"
    )


def respects_word_boundaries(model: bytes) -> bool:
    """Check that no piece, including runs of unknowns, has a marker after a non-marker character."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    return MARKER in pieces and not any(
        MARKER in piece.lstrip(MARKER) for piece in pieces
    )


def _index_blocks(
    batches: Iterable[pa.RecordBatch],
    model: bytes,
    split: bool,
    buckets: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    normalize = SentencePieceProcessor(model_proto=model).normalize
    marker = MARKER.encode()

    def delimit_words(text: bytes) -> bytes:
        if not split:
            return normalize(text)
        delimited = normalize(text).replace(marker, _BETWEEN_WORDS + _MARK)
        # A run of markers can be a single piece, so keep it attached to the following word.
        return delimited.replace(_MARK + _BETWEEN_WORDS, _MARK)

    for block_idx, block in enumerate(iter_blocks(batches, "text", size)):
        index = WordIndex.of(
            map(delimit_words, iter_values(block["text"])), _BETWEEN_WORDS
        )
        hashes = map(xxhash.xxh32_intdigest, index.words.to_numpy(zero_copy_only=False))
        bucket_ids = np.fromiter(hashes, np.int64) % buckets
        order = index.frequent_first(bucket_ids)
        index = index.reordered(order)
        bucket_ids = bucket_ids[order]
        layout = {
            "doc_ids": to_single_list_array(block["doc_id"].combine_chunks()),
            "lengths": [pack_ints(index.lengths)],
            "codes": [pack_ints(index.codes)],
            "owners": [pack_ints(bucket_ids)],
        }
        serialized = pa.record_batch(layout, schema=_LAYOUT_SCHEMA).serialize()
        yield _build_bucket_payloads(
            make_stage_unique_id(block_idx), index.words, bucket_ids, serialized
        )


def _build_bucket_payloads(
    block_id: int, words: pa.Array, bucket_ids: np.ndarray, layout: pa.Buffer
) -> pa.RecordBatch:
    """Build one row per non-empty bucket, with its compressed words and a chunk of the layout."""
    words_np = words.to_numpy(zero_copy_only=False)
    indices_by_bucket = group_indices_by_value(bucket_ids)
    compress = ZstdCompressor(_PAYLOAD_COMPRESSION_LEVEL).compress
    layout_chunks = np.array_split(
        np.frombuffer(layout, np.uint8), len(indices_by_bucket)
    )
    return pa.record_batch(
        {
            "block": [block_id] * len(indices_by_bucket),
            "bucket": pa.array(list(indices_by_bucket), pa.int32()),
            "parcel": [
                compress(_BETWEEN_WORDS.join(words_np[indices]))
                for indices in indices_by_bucket.values()
            ],
            "layout_share": [chunk.tobytes() for chunk in layout_chunks],
        }
    )


def _segment_words(
    batches: Iterable[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    """Replace each payload's words with token ids, using the vocabulary size as word terminator."""
    processor = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
    terminator = processor.vocab_size()
    marker = MARKER.encode()
    typecode = np.min_scalar_type(terminator).char

    def encode_word(word: bytes) -> bytes:
        return array(
            typecode, [*processor.encode(word.replace(_MARK, marker)), terminator]
        ).tobytes()

    cache = BoundedCache(encode_word, _TABLE_BYTES)
    compress = ZstdCompressor(_PAYLOAD_COMPRESSION_LEVEL).compress

    def encode_payload(payload: bytes) -> bytes:
        words = decompress(payload).split(_BETWEEN_WORDS)
        return compress(b"".join(map(cache.__getitem__, words)))

    for batch in batches:
        ids = pa.array(map(encode_payload, iter_values(batch["parcel"])), pa.binary())
        yield batch.set_column(batch.schema.get_field_index("parcel"), "parcel", ids)


def _join_by_position(
    payloads: pa.Table, model: bytes, decoded: bool
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    payloads = payloads.sort_by("bucket")
    serialized = b"".join(iter_values(payloads["layout_share"]))
    (layout,) = pa.ipc.read_record_batch(serialized, _LAYOUT_SCHEMA).to_struct_array()
    lookup_table = _unpack_id_lists(
        iter_values(payloads["parcel"]), processor.vocab_size()
    )
    # The lookup table lists the block's words in bucket order.
    lookup_indices = invert_permutation(
        np.argsort(unpack_ints(layout["owners"]), kind="stable")
    )
    codes = unpack_ints(layout["codes"])
    doc_offsets = lengths_to_offsets(unpack_ints(layout["lengths"]))
    doc_ids = layout["doc_ids"].values
    for start in range(0, len(doc_ids), _DOCUMENTS_PER_BATCH):
        bounds = doc_offsets[start : start + _DOCUMENTS_PER_BATCH + 1]
        ids_by_word = lookup_table.take(lookup_indices[codes[bounds[0] : bounds[-1]]])
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(bounds - bounds[0]), ids_by_word.values
        )
        batch = pa.record_batch({"doc_id": doc_ids.slice(start, len(ids)), "ids": ids})
        yield (
            batch.append_column("decoded", _decode(ids, processor))
            if decoded
            else batch
        )


def _unpack_id_lists(payloads: Iterable[bytes], terminator: int) -> pa.ListArray:
    flat_ids = np.frombuffer(
        b"".join(map(decompress, payloads)), np.min_scalar_type(terminator)
    )
    lengths = np.diff(np.flatnonzero(flat_ids == terminator), prepend=-1) - 1
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), flat_ids[flat_ids != terminator].astype(np.int32)
    )


def _decode(ids: pa.ListArray, processor: SentencePieceProcessor) -> pa.Array:
    id_lists = ids.to_numpy(zero_copy_only=False)
    texts = (
        None if id_list is None else processor.decode(id_list.tolist())
        for id_list in id_lists
    )
    return pa.array(texts, pa.string())
