"""Pack tokenized documents into training sequences using first-fit decreasing.

Documents are hash-partitioned into groups of bounded size. One task tokenizes and packs a group, so the text
is shuffled once, and sources are mixed regardless of input order. Group assignment is a deterministic hash
of the document, so a retried task produces the same sequences.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chalkline.llm.batches import list_sizes, sizes_to_offsets, concat_ranges
from chalkline.llm.frames import select_id_and_text, limit_arrow_batch_size
from chalkline.llm.vocabulary import (
    serialize_token_ids,
    encode_strings,
    load_vocabulary,
)

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Per-row overhead added to the text size, so that groups of empty documents are bounded too.
_ROW_BYTES = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    *,
    group_bytes: int = 4 << 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``end_id``; null or empty text yields only that token. A
    document is split only where it fills a whole sequence. Each output row is one piece, with its ``doc_id``,
    its ``start`` within the document's ``doc_tokens`` tokens, its ``length`` and ``ids``, its
    ``sequence_id``, and its ``offset`` in that sequence, where pieces are contiguous from 0.
    Token ids are serialized as little-endian unsigned 32-bit integers, ready to write to a token file.
    Sequence ids are unique but not consecutive. Rows with a null or duplicate id are each packed. ``seed``
    determines the order of equal-length pieces. A larger ``group_bytes`` reduces padding.
    """
    limit_arrow_batch_size(docs)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )
    texts = select_id_and_text(docs, id_column, text_column)
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_groups = math.ceil(total_bytes / group_bytes)

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for group, rows in _iter_groups(batches, 2 * group_bytes):
            ids = encode_strings(vocabulary.value, rows["text"])
            pieces = _pack_group(
                rows["doc_id"],
                ids,
                end_id,
                capacity,
                max(next_sequence_id, group << 32),
            )
            next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    return (
        texts.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
        .withColumn("group", pmod("draw", lit(n_groups)))
        .repartition("group")
        .sortWithinPartitions("group", "draw")
        .mapInArrow(pack_groups, _PIECES_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into rows of ``sequence_id``, ``ids`` and the ``lengths`` of their pieces.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    n_tokens = F.sum("length").cast("int")
    n_padding = when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    padded = concat(
        sorted_pieces["ids"], array_repeat(lit(pad_id.to_bytes(4, "little")), n_padding)
    )
    ids = aggregate(padded, lit(b""), lambda acc, chunk: concat(acc, chunk))
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign each item, longest first, to the first bin it fits in. Return each item's bin and offset.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so finding the first fit and updating its free space both take O(log n).
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < lengths[item])
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= lengths[item]
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _iter_groups(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rebatch sorted rows by group, splitting groups that are oversized due to hash skew or duplicates."""
    current_group = None
    buffer = []
    buffered_bytes = 0
    for batch in batches:
        start = 0
        sizes = pc.binary_length(batch["text"]).to_pylist()
        for row, (group, size) in enumerate(
            zip(batch["group"].to_pylist(), sizes, strict=True)
        ):
            if buffered_bytes and (
                group != current_group or buffered_bytes > max_bytes
            ):
                yield current_group, pa.concat_batches([*buffer, batch[start:row]])
                start, buffer, buffered_bytes = row, [], 0
            current_group = group
            buffered_bytes = buffered_bytes + size + _ROW_BYTES
        buffer.append(batch[start:])
    if buffered_bytes:
        yield current_group, pa.concat_batches(buffer)


def _pack_group(
    doc_ids: pa.Array,
    token_ids: pa.Array,
    end_id: int,
    capacity: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Split one group's documents into pieces and pack them into sequences."""
    doc_tokens = list_sizes(token_ids) + 1
    tokens = np.insert(
        token_ids.flatten().to_numpy(), sizes_to_offsets(doc_tokens - 1)[1:], end_id
    )
    n_pieces = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), n_pieces)
    starts = capacity * concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(capacity, doc_tokens[doc_idx] - starts)
    bins, offsets = first_fit_decreasing(lengths.tolist(), capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "ids": serialize_token_ids(tokens, lengths),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": first_sequence_id + np.array(bins),
            "offset": offsets,
        }
    )
