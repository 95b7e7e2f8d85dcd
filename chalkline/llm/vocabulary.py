"""Byte-level BPE encoding with a vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chalkline.llm.batches import (
    to_list_array,
    to_string_array,
    list_sizes,
    sizes_to_offsets,
    get_string_buffers,
)

# The BPE encoding, and the bytes of each token indexed by id.
Vocabulary = tuple[tiktoken.Encoding, pa.Array]

# The pattern a byte-level tokenizer uses to split text before applying BPE merges.
_PRE_TOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# The bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [9, 10, 11, 12, 13, 32, 0xC2, 0xE1, 0xE2, 0xE3]
)
# The pre-tokenizer pattern overflows the regex stack on a very long whitespace run, unless it ends the text.
_LONG_CHUNK_THRESHOLD = 10_000
_LONG_WHITESPACE_END_PATTERN = regex.compile(
    r"(?=\p{White_Space}\P{White_Space})(?<=\p{White_Space}{100})"
)


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=4)
def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Load a vocabulary into ``tiktoken``, which produces the same ids as ``tokenizers`` several times faster.

    This holds for plain byte-level files whose ids follow merge order; other files raise ``ValueError``.
    """
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    char_to_byte = _build_char_to_byte_map()
    ranks = {
        bytes(map(char_to_byte.__getitem__, token)): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special_tokens
    }
    encoding = tiktoken.Encoding(
        tokenizer_file,
        pat_str=_PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return encoding, pa.array(
        encoding.decode_tokens_bytes(range(encoding.n_vocab)), pa.binary()
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in merges]
    return (
        merged_ids == sorted(set(merged_ids))
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            regex.fullmatch(r"[^\p{L}\s]\S*", token["content"])
            for token in added_tokens
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


def encode_strings(vocabulary: Vocabulary, strings: pa.Array) -> pa.Array:
    """Encode each string as a list of token ids. Special token text is encoded as that special token.

    No token crosses the boundary before a word's leading space. Strings are therefore split there, and the
    deduplicated chunks that start with such a space are concatenated and encoded in a single call.
    """
    encoding, token_bytes = vocabulary
    data, offsets = get_string_buffers(strings)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 32) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_string_array(data, chunk_offsets).dictionary_encode()
    unique_chunks = chunks.dictionary
    sizes = pc.binary_length(chunks.dictionary).to_numpy()
    starts_word = pc.match_substring_regex(unique_chunks, r"^ [^\pZ\pC]").to_numpy(
        zero_copy_only=False
    )
    is_batched = starts_word & (sizes < _LONG_CHUNK_THRESHOLD)

    batched_ids = _encode_text(
        encoding,
        get_string_buffers(unique_chunks.filter(is_batched))[0].tobytes().decode(),
    )
    batched_offsets = np.searchsorted(
        sizes_to_offsets(pc.binary_length(token_bytes).to_numpy()[batched_ids]),
        sizes_to_offsets(sizes[is_batched]),
    )
    unbatched_ids = [
        _encode_long_chunk(encoding, chunk)
        for chunk in unique_chunks.filter(~is_batched).to_pylist()
    ]
    token_counts = np.concatenate(
        [np.diff(batched_offsets), np.fromiter(map(len, unbatched_ids), np.int64)]
    )
    id_lists = to_list_array(
        np.concatenate([batched_ids, *unbatched_ids]).view(np.int32), token_counts
    )
    list_idx = (
        np.where(
            is_batched, np.cumsum(is_batched), is_batched.sum() + np.cumsum(~is_batched)
        )
        - 1
    )
    return concat_list_groups(
        id_lists.take(list_idx[chunks.indices.to_numpy()]),
        np.diff(np.searchsorted(chunk_offsets, offsets)),
    )


def concat_list_groups(lists: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive lists into one list per group, with ``group_sizes`` lists in each group."""
    return to_list_array(
        lists.flatten(),
        np.diff(sizes_to_offsets(list_sizes(lists))[sizes_to_offsets(group_sizes)]),
    )


def _encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


def _encode_long_chunk(encoding: tiktoken.Encoding, chunk: str) -> np.ndarray:
    if len(chunk) < _LONG_CHUNK_THRESHOLD:
        return _encode_text(encoding, chunk)
    return np.concatenate(
        [
            _encode_text(encoding, part)
            for part in _LONG_WHITESPACE_END_PATTERN.split(chunk)
        ]
    )


def serialize_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize id sequences as little-endian unsigned 32-bit integers, the usual format of token files."""
    return to_string_array(
        ids.astype("<i4", copy=False), 4 * sizes_to_offsets(counts), pa.large_binary()
    ).cast(pa.binary())


def serialize_token_id_column(ids: Column | str) -> Column:
    """Serialize a column of token id lists with :func:`serialize_token_ids`."""

    @arrow_udf("binary")
    def to_bytes(lists: pa.Array) -> pa.Array:
        return serialize_token_ids(lists.flatten().to_numpy(), list_sizes(lists))

    return to_bytes(ids)
