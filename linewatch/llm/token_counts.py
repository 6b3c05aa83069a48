"""Byte-pair encoding (BPE) token counts, computed without materializing the tokens."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linewatch.llm.batches import iter_values
from linewatch.llm.chunks import BoundedCache
from linewatch.llm.columns import to_utf8_bytes

# Unicode White_Space characters, matching the definition of `\s` in the tokenizers library.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# Matches a word with its leading whitespace, or a text's trailing whitespace. A full stop or comma
# after a plain word starts a new chunk, so that the word still hits the cache.
_CHUNK = re.compile(
    f"[{_SPACE}]*+(?:[{_LATIN_LETTERS}]++(?=[ .,])|[^{_SPACE}]++)|[{_SPACE}]++"
)
_PLAIN_WORD = re.compile(f" [{_LATIN_LETTERS}]++")

_UNSUPPORTED_IN_MODEL = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_IN_ADDED_TOKEN = ("single_word", "lstrip", "rstrip", "normalized")
# Pipeline steps whose output for a word does not depend on whether it is at a text boundary.
_WORDWISE_STEPS = {"NFC", "NFD", "Lowercase", "Replace", "Split", "Digits", "ByteLevel"}


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each (`doc_id`, `text`) row, without a shuffle.

    The file must define a `tokenizers` byte-level BPE in which no token spans a word and the
    whitespace, full stop or comma after it. Counts match that library's, excluding BOS and EOS
    tokens. A special token that appears literally in a text counts as one token.

    Null and empty texts count as 0, and texts are never truncated. Malformed UTF-8 is decoded to
    replacement characters. Duplicate rows and null ids are preserved. Other columns are ignored,
    and empty input gives empty output.
    """
    definition = json.loads(Path(tokenizer_path).read_text("utf-8"))
    _validate_tokenizer(definition)
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    schema = texts.schema[:1].add("n_bytes", "long").add("n_tokens", "long")
    return texts.mapInArrow(partial(_count_batches, definition=definition), schema)


class Merges(NamedTuple):
    """BPE merge table over token ids: `ranks[left][right]` per pair, merged ids in `products[rank]`."""

    ranks: list[dict[int, int]]
    products: list[int]

    @classmethod
    def of(cls, pairs: Iterable[Sequence[str]], vocab: dict[str, int]) -> "Merges":
        merges = cls([{} for _ in range(max(vocab.values()) + 1)], [])
        for rank, (left, right) in enumerate(pairs):
            merges.ranks[vocab[left]][vocab[right]] = rank
            merges.products.append(vocab[left + right])
        return merges


def count_merged_symbols(symbols: list[int], merges: Merges) -> int:
    """Count the symbols left after merging adjacent pairs, lowest rank and leftmost first.

    Uses a doubly linked list of symbols and a heap of candidate pairs, so n symbols take
    O(n log n). Heap entries invalidated by an earlier merge are skipped when popped.
    Mutates `symbols` in place.
    """
    (ranks, products), n_symbols, n_merges = merges, len(symbols), 0
    # Current rank of the pair starting at each symbol. Heap entries pack rank and index into one int.
    pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)] + [None]
    heap = [
        rank * n_symbols + left
        for left, rank in enumerate(pair_ranks)
        if rank is not None
    ]
    heapify(heap)
    prev_links = list(range(-1, n_symbols))
    next_links = list(range(1, n_symbols + 1))
    while heap:
        rank, left = divmod(heappop(heap), n_symbols)
        if pair_ranks[left] != rank:
            continue
        n_merges += 1
        merged = symbols[left] = products[rank]
        previous, right = prev_links[left], next_links[left]
        following = next_links[left] = next_links[right]
        prev_links[following] = left
        pair_ranks[left] = pair_ranks[right] = None
        if previous >= 0:
            pair_ranks[previous] = rank = ranks[symbols[previous]].get(merged)
            if rank is not None:
                heappush(heap, rank * n_symbols + previous)
        if following < n_symbols:
            pair_ranks[left] = rank = ranks[merged].get(symbols[following])
            if rank is not None:
                heappush(heap, rank * n_symbols + left)
    return n_symbols - n_merges


def make_token_counter(definition: dict) -> Callable[[str], int]:
    """Build a function that counts the tokens in a text, caching counts per word and chunk."""
    model = definition["model"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = Merges.of(pairs, model["vocab"])
    token_to_id = model["vocab"].__getitem__
    suffix = model.get("end_of_word_suffix") or ""
    special_tokens = sorted(
        (token["content"] for token in definition["added_tokens"]), key=len
    )
    special_pattern = re.compile(
        "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
    )
    split_words = _make_word_splitter(definition)

    def count_word_tokens(word: str) -> int:
        return count_merged_symbols(
            [*map(token_to_id, word[:-1]), token_to_id(word[-1] + suffix)], merges
        )

    word_cache = BoundedCache(count_word_tokens)
    chunk_cache = BoundedCache(
        lambda chunk: sum(map(word_cache.__getitem__, split_words(chunk)))
    )

    def count_text_tokens(text: str) -> int:
        parts = special_pattern.split(text)
        counts = (
            sum(map(chunk_cache.__getitem__, _CHUNK.findall(part))) for part in parts
        )
        return sum(counts) + len(parts) - 1

    return count_text_tokens


def _make_word_splitter(definition: dict) -> Callable[[str], list[str]]:
    """Wrap the tokenizer's normalizer and pre-tokenizer, whose Unicode tables differ from Python's."""
    empty_model = {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    tokenizer = Tokenizer.from_str(json.dumps(definition | empty_model))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def split_words(chunk: str) -> list[str]:
        return [word for word, _ in pre_tokenize(normalize(chunk))]

    # Fast path: most chunks are plain words. Use a translation table if they map letter by letter.
    space = "".join(split_words(" a")).removesuffix("a")
    letter_map = {
        c: "".join(split_words(f" {c}")).removeprefix(space) for c in _LATIN_LETTERS
    }
    table = str.maketrans({" ": space, **letter_map})
    probe = f" {_LATIN_LETTERS * 2}"
    if split_words(probe) != [probe.translate(table)]:
        return split_words
    is_plain_word = _PLAIN_WORD.fullmatch
    return lambda chunk: (
        [chunk.translate(table)] if is_plain_word(chunk) else split_words(chunk)
    )


def _count_batches(
    batches: Iterable[pa.RecordBatch], definition: dict
) -> Iterator[pa.RecordBatch]:
    count_text_tokens = make_token_counter(definition)
    for batch in batches:
        n_bytes, n_tokens = [], []
        for text in iter_values(batch["text"]):
            n_bytes.append(len(text))
            n_tokens.append(count_text_tokens(text.decode(errors="replace")))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
        )


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    steps = [
        *_flatten_steps(definition["normalizer"]),
        *_flatten_steps(definition["pre_tokenizer"]),
    ]
    step_types = {step["type"] for step in steps}
    if model["type"] != "BPE" or "ByteLevel" not in step_types:
        raise ValueError("the tokenizer is not a byte-level BPE")
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if not all(
        byte + suffix in model["vocab"]
        for byte in ByteLevel.alphabet()
        for suffix in suffixes
    ):
        raise ValueError("the tokenizer lacks a symbol for some bytes")
    unsupported = [
        *sorted(step_types - _WORDWISE_STEPS),
        *(option for option in _UNSUPPORTED_IN_MODEL if model.get(option)),
        *(
            option
            for option in _UNSUPPORTED_IN_ADDED_TOKEN
            if any(t.get(option) for t in added_tokens)
        ),
        *("add_prefix_space" for step in steps if step.get("add_prefix_space")),
    ]
    if unsupported:
        raise ValueError(f"the tokenizer uses {', '.join(unsupported)}")


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or ():
            yield from _flatten_steps(child)
    elif step:
        yield step
