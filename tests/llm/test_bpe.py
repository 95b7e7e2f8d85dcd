"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest

from chalkline.llm import bpe
from chalkline.llm.queries import token_digests
from chalkline.llm.vocabulary import (
    default_tokenizer_file,
    encode_strings,
    load_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    frame,
    with_conflicting_columns,
)
from tests.results import collect_by_key

# U+0870 and U+1E4D0 were assigned as letters after the Unicode version that Java 17 supports.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u3000\x00",
    *[
        "  ",
        "\n\n",
        " the",
        "the",
        "Ünï",
        "e\u0301",
        "'s",
        "'ll",
        "'",
        "12",
        "٣",
        ".",
        "?!",
        "»",
        "😀",
        "漢",
    ],
    *["\u0870", "\U0001e4d0", "<|endoftext|>", "<|endof", "text|>"],
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def test_chunked_merging_matches_reference_tokenizer(ids_of):
    texts = [*generate_edge_case_texts(3000), " " * 1_200_000 + "x"]
    vocabulary = load_vocabulary(default_tokenizer_file())
    assert encode_strings(vocabulary, pa.array(texts)[1:]).to_pylist() == [
        ids_of(text) for text in texts[1:]
    ]


@pytest.mark.parametrize("common_words", [0, 20, 100_000])
def test_encode_decode_round_trips_for_any_common_word_limit(
    spark, ids_of, common_words
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *generate_edge_case_texts(2000)]),
        (None, "no id"),
        (None, "none"),
        (3, "x"),
        (3, "other"),
    ]
    docs = with_conflicting_columns(frame(spark, rows), "key", "words", "ids")
    encoded = bpe.encode(docs, default_tokenizer_file(), common_words=common_words)
    actual = bpe.decode(encoded, default_tokenizer_file()).collect()
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        (doc_id, tuple(ids_of(text)), text or "") for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(3)
    id_lists = [
        [],
        [50256, 99_999],
        *(rng.choices(range(256), k=6) for _ in range(3000)),
    ]
    df = frame(
        spark,
        [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])],
        "doc_id long, ids array<long>",
    )
    expected = {
        doc_id: tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(id_lists)
    }
    assert collect_by_key(
        bpe.decode(df, default_tokenizer_file()), "doc_id", "text"
    ) == expected | {-1: "", -2: "a"}


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, ids_of):
    actual = collect_by_key(
        token_digests(spark, sample_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        ids = ids_of(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        assert actual[doc_id] == (len(ids), *digests)


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert bpe.encode(frame(spark, []), default_tokenizer_file()).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
