"""Tests for sequence packing, using a naive first-fit reference and exact round-trip checks."""

import random
import struct
import zlib
from collections import Counter, defaultdict

from chalkline.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from chalkline.llm.queries import packed_pieces
from chalkline.llm.vocabulary import default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.results import values


def pack_token_ids(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting that each sequence is contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_first_fit_decreasing_matches_naive_reference():
    rng = random.Random(4)
    for count in (0, 1, 2, 64, 300):
        lengths = [rng.randint(1, 50) for _ in range(count)]
        bin_loads, expected = [0] * count, [None] * count
        for item in sorted(range(count), key=lambda item: -lengths[item]):
            bin_index = next(
                i for i in range(count) if bin_loads[i] + lengths[item] <= 50
            )
            expected[item] = (bin_index, bin_loads[bin_index])
            bin_loads[bin_index] += lengths[item]
        assert list(zip(*first_fit_decreasing(lengths, 50), strict=True)) == expected


def test_packs_each_sample_token_exactly_once(spark, sample_dir, ids_of):
    pieces = packed_pieces(spark, sample_dir).sort("doc_id", "start").collect()
    ids_by_doc = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    token_counts = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(pack_token_ids(*token_ids))
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces, 1024)
    assert sum(lengths) > 0.97 * 1024 * len(lengths)


def test_packing_edge_cases_in_many_groups_is_independent_of_partitioning(
    spark, ids_of, configured
):
    rng = random.Random(5)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 30) for _ in range(100))]),
        *[(None, "repeated row")] * 200,
    ]
    docs = with_conflicting_columns(frame(spark, rows), "group", "draw", "ids")
    pieces = pack_documents(
        docs, default_tokenizer_file(), 64, end_id=50256, group_bytes=2000
    )
    actual = pieces.collect()
    sequence_lengths(actual, 64)
    tokenized_docs = [(doc_id, [*ids_of(text), 50256]) for doc_id, text in rows]
    assert Counter(
        (piece.doc_id, piece.start, piece.ids) for piece in actual
    ) == Counter(
        (doc_id, start, pack_token_ids(*ids[start : start + 64]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    expected = values(pieces.drop("ids"))
    configured(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    repacked = pack_documents(
        docs.repartition(5),
        default_tokenizer_file(),
        64,
        end_id=50256,
        group_bytes=2000,
    )
    assert values(repacked.drop("ids")) == expected
    assert pack_documents(docs.limit(0), default_tokenizer_file()).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (1, 2, 1, pack_token_ids(9)),
        (1, 0, 2, pack_token_ids(7, 8)),
        (2, 0, 4, pack_token_ids(1, 2, 3, 4)),
    ]
    pieces = frame(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert values(build_padded_sequences(pieces, 8)) == [
        (1, pack_token_ids(7, 8, 9, 0, 0, 0, 0, 0), [2, 1]),
        (2, pack_token_ids(1, 2, 3, 4), [4]),
    ]
