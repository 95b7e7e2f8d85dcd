"""BPE encoding using a table of distinct words, and decoding using a token lookup table.

Spark pre-tokenizes texts into words, each distinct word is encoded once, and its token ids are joined back
to every occurrence. Word frequencies are heavily skewed, so the join has two paths. The most frequent words,
which would be hot keys, go into a bounded broadcast table. All other words are shuffled by word, encoded
within each partition, and joined back to their documents. Both paths produce the same token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chalkline.llm.batches import (
    to_list_array,
    to_string_array,
    list_sizes,
    sizes_to_offsets,
    iter_slices,
    get_string_buffers,
    iter_text_slices,
)
from chalkline.llm.frames import (
    select_id_and_text,
    with_shuffle_cleanup,
    limit_arrow_batch_size,
)
from chalkline.llm.vocabulary import concat_list_groups, encode_strings, load_vocabulary

# A word is a sequence of letters with an optional leading space, or otherwise extends to the next whitespace.
# Every boundary is also a tokenizer boundary, so words can be encoded independently. Letters are not split
# from a following code point that is unassigned in Java's Unicode version.
_WHITESPACE_CHARS = r"\t-\r\x85\p{Z}"
_WORD_PATTERN = rf" ?\p{{L}}++(?!\p{{Cn}})|[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++|[{_WHITESPACE_CHARS}]++"

_MAX_COMMON_WORD_BYTES = 64
_WORDS_PER_SLICE = 1 << 20


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    common_words: int = 1 << 19,
    sample_bytes: int = 128 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching ``tokenizers`` with no special tokens added.

    Broadcasts up to ``common_words`` of the most frequent words in a random sample of about ``sample_bytes``.
    Neither parameter affects the output. Null and empty texts produce an empty id list. Rows with a null or
    duplicate document id are each encoded from their own text.
    """
    limit_arrow_batch_size(docs)
    sc = docs.sparkSession.sparkContext
    vocabulary = sc.broadcast(load_vocabulary(tokenizer_file))
    texts_df = select_id_and_text(docs, id_column, text_column)
    common_table = sc.broadcast(
        _build_common_word_table(texts_df, vocabulary, common_words, sample_bytes)
    )
    words_df = texts_df.select(
        "doc_id",
        coalesce("doc_id", xxhash64("text")).alias("key"),
        F.hash("text").alias("version"),
        _pretokenize("text").alias("words"),
    )
    rare_ids_df = (
        words_df.select(
            "key",
            "version",
            posexplode(_extract_rare_words(common_table)).alias("position", "word"),
        )
        # Long words can be frequent but are excluded from the common table, so salt them by document key.
        .repartition(
            F.hash(
                "word", when(octet_length("word") > _MAX_COMMON_WORD_BYTES, col("key"))
            )
        )
        .sortWithinPartitions("word")
        .select("key", "version", "position", _encode_words(vocabulary).alias("ids"))
        .repartition("key", "version")
        .groupBy("key", "version")
        .agg(
            sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare_ids")
        )
    )
    indices_df = words_df.select(
        "doc_id",
        "key",
        "version",
        _compress_word_indices(common_table).alias("outline"),
    )
    # Force a sort-merge join: the rare ids grow with the corpus and must not be broadcast on a low estimate.
    joined_df = indices_df.join(rare_ids_df.hint("merge"), ["key", "version"], "left")
    return joined_df.select("doc_id", _assemble_token_ids(common_table).alias("ids"))


def decode(
    encoded_df: DataFrame, tokenizer_file: str, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``text`` column by decoding each row's token ids to UTF-8, including special tokens.

    The id-to-token table is only vocabulary-sized, so it is broadcast for a map-side lookup. Null and unknown
    ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_table = encoded_df.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)[1]
    )

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        tokens = pa.concat_arrays([token_table.value, pa.array([b""])])
        sizes = list_sizes(id_lists)
        chunks = []
        for row_slice in iter_slices(sizes):
            ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy().view(np.uint32)
            data, offsets = get_string_buffers(
                tokens.take(np.minimum(ids, len(tokens) - 1))
            )
            chunks.append(
                to_string_array(
                    data, offsets[sizes_to_offsets(sizes[row_slice])], pa.large_binary()
                ).cast(pa.binary())
            )
        return pa.concat_arrays(chunks)

    ids = col(ids_column).try_cast("array<int>")
    return encoded_df.withColumn(
        "text", make_valid_utf8(decode_batch(ids).cast("string"))
    )


def _pretokenize(text_column: str) -> Column:
    return regexp_extract_all(text_column, lit(_WORD_PATTERN), 0)


def _encode_words(vocabulary: Broadcast) -> Column:
    """Encode the ``word`` column to token ids. Duplicate words within a slice are encoded once."""

    @arrow_udf("array<int>")
    def encode_batch(words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_strings(vocabulary.value, chunk)
                for chunk in iter_text_slices(words)
            ]
        )

    return encode_batch("word")


def _build_common_word_table(
    texts_df: DataFrame, vocabulary: Broadcast, max_words: int, sample_bytes: int
) -> dict[str, pa.Array]:
    """Build a ``word`` to ``ids`` lookup table of short words repeated in a sample, most frequent first."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    top_words_df = (
        texts_df.sample(min(1.0, sample_bytes / total_bytes), seed=0)
        .select(explode(_pretokenize("text")).alias("word"))
        .filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
        .groupBy("word")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(max_words)
        .select("word", _encode_words(vocabulary).alias("ids"))
    )
    table = with_shuffle_cleanup(top_words_df).toArrow()
    return {name: table[name].combine_chunks() for name in table.column_names}


def _lookup_common_words(
    word_lists: pa.Array, common_table: Broadcast
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each slice's words, their 1-based common table indices (0 if absent), and document offsets."""
    sizes = list_sizes(word_lists)
    for row_slice in iter_slices(sizes, _WORDS_PER_SLICE):
        words = word_lists[row_slice].flatten()
        indices = (
            pc.index_in(words, common_table.value["word"]).fill_null(-1).to_numpy() + 1
        )
        yield words, indices, sizes_to_offsets(sizes[row_slice])


def _extract_rare_words(common_table: Broadcast) -> Column:
    """Return each document's words that are missing from the common table, preserving order."""

    @arrow_udf("array<string>")
    def extract_batch(word_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(
                    words.filter(indices == 0),
                    np.diff(sizes_to_offsets(indices == 0)[offsets]),
                )
                for words, indices, offsets in _lookup_common_words(
                    word_lists, common_table
                )
            ]
        )

    return extract_batch("words")


def _compress_word_indices(common_table: Broadcast) -> Column:
    """Encode each document as a compressed array of indices into the common table.

    The indices are shuffled in place of the text, so they are compressed to reduce network I/O. They are
    first split into byte planes, which group bytes of equal significance.
    """

    @arrow_udf("binary")
    def compress_batch(word_lists: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed_indices = []
        for _, indices, offsets in _lookup_common_words(word_lists, common_table):
            byte_planes = indices.astype("<i4").view(np.uint8).reshape(-1, 4)
            compressed_indices += [
                compress(doc_planes.T.tobytes())
                for doc_planes in np.split(byte_planes, offsets[1:-1])
            ]
        return pa.array(compressed_indices, pa.binary())

    return compress_batch("words")


def _assemble_token_ids(common_table: Broadcast) -> Column:
    """Merge the token ids of common and rare words into document order using the compressed indices."""

    @arrow_udf("array<int>")
    def assemble_batch(compressed_indices: pa.Array, rare_ids: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        common_ids = common_table.value["ids"]
        chunks = []
        for row_slice in iter_slices(pc.binary_length(compressed_indices).to_numpy()):
            byte_planes = [
                np.frombuffer(decompress(payload), np.uint8).reshape(4, -1)
                for payload in compressed_indices[row_slice].to_pylist()
            ]
            indices = np.frombuffer(np.hstack(byte_planes).T.tobytes(), "<i4")
            lookup = pa.concat_arrays(
                [common_ids, rare_ids[row_slice].flatten().cast(common_ids.type)]
            )
            ids = lookup.take(
                np.where(
                    indices > 0, indices, len(common_ids) + np.cumsum(indices == 0)
                )
                - 1
            )
            chunks.append(
                concat_list_groups(
                    ids, np.array([doc_planes.shape[1] for doc_planes in byte_planes])
                )
            )
        return pa.concat_arrays(chunks)

    return assemble_batch("outline", "rare_ids")
