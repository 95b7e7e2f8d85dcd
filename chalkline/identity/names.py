"""Generate join keys for fuzzy matching of person names."""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    format_string,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from chalkline.operators.frames import with_column_computed_once

SAME = "same"
TYPO = "typo"
SHORTENED = "shortened"

# Mask hashes to 60 bits so that a few can be summed without overflow.
_HASH_MASK = (1 << 60) - 1

_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def tokenize_normalized(col_name: str) -> Column:
    """Tokenize a string column into lowercase words with accents removed."""
    normalized = translate(
        lower(col_name),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return regexp_extract_all(
        regexp_replace(normalized, r"\p{M}", ""), lit(r"[\p{L}\p{Nd}]+"), 0
    )


def _hash(*cols: Column) -> Column:
    return xxhash64(*cols).bitwiseAND(_HASH_MASK)


def _sum_hashes(hashes: Column) -> Column:
    return aggregate(
        hashes, lit(0).cast("long"), lambda acc, x: (acc + x).bitwiseAND(_HASH_MASK)
    )


def _build_name_keys(
    match_type: str, variant_hashes: Column, shortened_side: str = ""
) -> Column:
    match_type_col = lit(match_type).alias("name_agreement")
    salt = lit(match_type + shortened_side)
    return transform(
        variant_hashes,
        lambda x: struct(
            match_type_col, xxhash64(salt, x.bitwiseAND(_HASH_MASK)).alias("name_key")
        ),
    )


def generate_name_match_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Explode ``name`` into one ``name_key`` per variant. Names on opposite sides match if they share a key.

    ``name_agreement`` holds the match type. Word order is ignored. Typo matches share a variant with at
    most one character deleted. A shortened variant abbreviates one word to its initial, or omits one of
    three or more words. It must match the other side's full name, since two shortened variants are not
    enough evidence of a match.

    Each variant is hashed as the sum of its word or trigram hashes, so it can be derived from the full
    name's hash in constant time and the total cost is linear in the name's length.
    """
    words, chars, word_hash_sum, trigram_hash_sum = map(
        col, ("words", "chars", "sums.words", "sums.trigrams")
    )

    def hash_trigram(pos: Column, *offsets: int) -> Column:
        return _hash(*(chars[pos + offset] for offset in offsets))

    def hash_without_char(pos: Column) -> Column:
        removed_sum = (
            hash_trigram(pos, -2, -1, 0)
            + hash_trigram(pos, -1, 0, 1)
            + hash_trigram(pos, 0, 1, 2)
        )
        return (
            trigram_hash_sum
            - removed_sum
            + hash_trigram(pos, -2, -1, 1)
            + hash_trigram(pos, -1, 1, 2)
        )

    def build_shortened_keys(
        min_words: int, hash_replacement: Callable[[Column], Column]
    ) -> Column:
        variant_hashes = transform(
            words, lambda word: word_hash_sum - _hash(word) + hash_replacement(word)
        )
        return _build_name_keys(
            SHORTENED,
            when(size(words) >= min_words, variant_hashes).otherwise(array()),
            side,
        )

    trigram_hashes = transform(
        sequence(lit(0), size(chars) - 3), lambda pos: hash_trigram(pos, 0, 1, 2)
    )
    hash_sums = struct(
        _sum_hashes(transform(words, lambda word: _hash(word))).alias("words"),
        _sum_hashes(trigram_hashes).alias("trigrams"),
    )
    deletion_hashes = transform(sequence(lit(2), size(chars) - 3), hash_without_char)
    match_keys = concat(
        _build_name_keys(SAME, array(word_hash_sum)),
        _build_name_keys(TYPO, array_append(deletion_hashes, trigram_hash_sum)),
        build_shortened_keys(2, lambda word: _hash(word.substr(1, 1))),
        build_shortened_keys(3, lambda _: lit(0)),
        _build_name_keys(SHORTENED, array(word_hash_sum), other_side),
    )
    with_words = with_column_computed_once(
        df, "words", sort_array(tokenize_normalized("name"))
    ).filter(size(words) > 0)
    with_chars = with_column_computed_once(
        with_words, "chars", split(format_string("  %s  ", array_join(words, " ")), "")
    )
    return (
        with_column_computed_once(with_chars, "sums", hash_sums)
        .select(*df.drop("name").columns, inline(match_keys))
        .distinct()
    )
