"""Toxicity scoring with two Kneser-Ney language models, one for toxic texts and one for ordinary texts.

Both are interpolated bigram models over stems and suffixes, so they generalise to inflections of an insult
that are missing from the training data. Independently trained models would differ by chance on every rare
n-gram, and that noise would outweigh a few insults. An n-gram therefore uses class-specific counts only where
the classes differ significantly; all other n-grams, and the last backoff level, use pooled counts.

Spark counts n-grams over all labelled texts. A small model is broadcast, so scoring needs no shuffle. For a
large model only the most frequent terms are broadcast; the rest are joined from a table, with the same result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bitwise_not,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from chalkline.checkpoints import temp_directory
from chalkline.llm.batches import (
    to_list_array,
    to_string_array,
    chain,
    hash_strings,
    index_words,
    iter_slices,
    get_string_buffers,
    iter_text_slices,
)
from chalkline.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    with_shuffle_cleanup,
    prefiltered_join,
    limit_arrow_batch_size,
    sanitize_text,
    materialize_sequentially,
)
from chalkline.llm.training import get_labelled_texts, minimize, sigmoid
from chalkline.operators import sieve

_CLASSES = ("ordinary", "toxic")
_STEM_CHARS = 5
_DISCOUNT = 0.75
# Minimum G statistic (p of about 1e-4) and minimum ratio between the class rates for a difference to count
# as significant.
_MIN_EVIDENCE = 15.0
_MIN_RATE_RATIO = 4.0
# L2 penalty that keeps the calibration slope finite when the classes are perfectly separable.
_SLOPE_PENALTY = 0.01
# For calibration, texts are grouped by their ratio rounded to this precision and reduced to a mean and count.
_RATIO_DECIMALS = 6
# N-grams take more space than their source text, so a large corpus is shuffled in passes, one shard at a time.
_PASS_BYTES = 64 << 20
_MAX_PASSES = 3
_RARE_SHARE_PER_PASS = 0.04
# Trigrams are shuffled as arrays, one per partition. Each partition covers about this many bytes of text.
_PARTITION_BYTES = 2 << 20
_TRIGRAM_BUFFER_SIZE = 400_000
_TRIGRAM_COLUMNS = ["history", "token", "before", "label"]
_TRIGRAM_COUNT_COLUMNS = [*_TRIGRAM_COLUMNS, "count"]

_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)

# Sorted hashes and one row of values per hash. An extra last row holds the default for missing hashes.
LookupTable = tuple[np.ndarray, np.ndarray]


class Weights(NamedTuple):
    """Log-ratio contributions of each history, token and bigram, on top of the constant ``per_token``.

    ``broadcast`` holds the common terms and a hash bitmap of the rare ones, which filters out most unknown
    terms before the join. It is reused for all scoring because each broadcast takes disk on every executor.
    ``scored`` caches the ratios of the labelled texts by text hash, so they do not go through the join again.
    """

    broadcast: Broadcast[tuple[LookupTable, np.ndarray]]
    rare: DataFrame
    per_token: float
    passes: int
    scored: DataFrame | None = None

    @property
    def common(self) -> LookupTable:
        """The lookup table of common terms that is broadcast to every task."""
        return self.broadcast.value[0]


class _Terms(NamedTuple):
    """The components of both models, and each model's continuation probability for an unseen token."""

    bigrams: DataFrame
    histories: DataFrame
    continuations: DataFrame
    unseen: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The terms of both language models, and the logistic curve that maps their log ratio to a score.

    A model that is too large to broadcast has ``weights`` instead of ``tables``.
    """

    tables: dict[str, LookupTable]
    slope: float = 0.0
    intercept: float = 0.0
    weights: Weights | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    broadcast_terms: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit both language models and the calibration curve on all labelled documents, deduplicated by text.

    A label is toxic if it is true or non-zero. Null labels are ignored, and conflicts resolve to toxic.
    ``broadcast_terms`` caps the number of terms held by the driver and each task; it does not affect scores.
    The temporary copy of the labelled texts and their counts are deleted from disk after use.
    """
    is_toxic = col(label_column).cast("boolean").alias("label")
    texts = select_id_and_text(docs, id_column, text_column)
    labelled = get_labelled_texts(
        texts, labels.select(col(id_column).alias("doc_id"), is_toxic)
    )
    with temp_directory(docs.sparkSession) as temp_dir:
        labelled = materialize_sequentially([labelled], "labelled", temp_dir)
        model = _fit_language_models(labelled, broadcast_terms)
        return ToxicityModel({}) if model is None else _calibrate_model(model, labelled)


def _fit_language_models(
    labelled: DataFrame, broadcast_terms: int
) -> ToxicityModel | None:
    """Fit both language models, or return None if either class has no tokens."""
    total_bytes = labelled.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_passes = min(ceil(total_bytes / _PASS_BYTES), _MAX_PASSES)
    num_partitions = ceil(total_bytes / _PARTITION_BYTES)
    counts = [
        _count_bigrams(labelled, shard, num_passes, ceil(num_partitions / num_passes))
        for shard in range(num_passes)
    ]
    with temp_directory(labelled.sparkSession) as temp_dir:
        terms = _compute_kneser_ney_terms(
            materialize_sequentially(counts, "bigrams", temp_dir), temp_dir
        )
        if terms is None:
            return None
        if (
            terms.bigrams.count()
            + terms.histories.count()
            + terms.continuations.count()
            <= broadcast_terms
        ):
            return ToxicityModel(_to_lookup_tables(terms))
        return ToxicityModel({}, weights=_to_weights(terms, broadcast_terms))


def _calibrate_model(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Compute the log ratios of the labelled texts and fit the calibration curve to them."""
    if model.weights is None:
        with_ratios = _with_log_ratio(labelled, model, col("text"))
    else:
        scored = _compute_log_ratios_by_join(
            _select_digest_and_text(labelled, col("text")), model.weights
        )
        model = replace(model, weights=model.weights._replace(scored=scored))
        with_ratios = _attach_log_ratios(labelled, scored, col("text"))
    points = (
        with_ratios.groupBy("label", F.round("log_ratio", _RATIO_DECIMALS))
        .agg(avg("log_ratio").alias("ratio"), F.count("*").alias("texts"))
        .toArrow()
        .drop_null()
        .sort_by([("ratio", "ascending"), ("label", "ascending")])
    )
    slope, intercept = fit_calibration_curve(
        *(points[name].to_numpy() for name in ("ratio", "label", "texts"))
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``log_ratio``, ``score`` (0 to 1) and ``is_toxic`` (whether the score is at least ``threshold``).

    The ratio is the toxic minus the ordinary log-likelihood per token, and depends only on the text. Null
    texts and texts without words get a null ratio and a score of 0, as do all texts if either class had no
    words in training. Duplicate rows are kept and scored.
    """
    score = coalesce(
        1 / (1 + exp(-model.intercept - model.slope * col("log_ratio"))), lit(0.0)
    )
    with_ratios = _with_log_ratio(docs, model, sanitize_text(text_column))
    return with_ratios.withColumns({"score": score, "is_toxic": score >= threshold})


def _with_log_ratio(docs: DataFrame, model: ToxicityModel, text: Column) -> DataFrame:
    if model.weights is None:
        ratio = _log_ratio(docs, model.tables, text) if model.tables else lit(None)
        return docs.withColumn("log_ratio", ratio.cast("double"))
    scored = model.weights.scored
    unscored = prefiltered_join(
        _select_digest_and_text(docs, text), scored.select("_digest"), "_digest", "anti"
    )
    return _attach_log_ratios(
        docs, scored.union(_compute_log_ratios_by_join(unscored, model.weights)), text
    )


def _select_digest_and_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.select(xxhash64(text).alias("_digest"), text.alias("text"))


def _attach_log_ratios(docs: DataFrame, ratios: DataFrame, text: Column) -> DataFrame:
    # Precompute the join key so that a shuffle join moves the text only if the caller selects it.
    hashed = docs.select("*", xxhash64(text).alias("_digest"))
    joined = hashed.join(broadcast_if_small(ratios), "_digest", "left")
    return joined.withColumn("log_ratio", col("_ratio")).drop("_digest", "_ratio")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into lower-case stems and suffixes.

    Returns the distinct token hashes, each token's index into them, and each token's row index. Index 0
    holds the hash 0, which is the start-of-text marker.
    """
    data, offsets = get_string_buffers(texts)
    # Arrow reads one character past a trailing space, so pad the last text with a valid character.
    normalized = np.append(_SEPARATOR_TO_SPACE[data], np.uint8(0))
    words = index_words(pc.utf8_split_whitespace(to_string_array(normalized, offsets)))
    cleaned = pc.utf8_lower(pc.replace_substring_regex(words.spellings, r"\pP+", ""))
    stems = hash_strings(pc.utf8_slice_codeunits(cleaned, 0, _STEM_CHARS))
    suffixes = chain(hash_strings(pc.utf8_slice_codeunits(cleaned, _STEM_CHARS)), 1)
    suffixes[pc.utf8_length(cleaned).to_numpy() <= _STEM_CHARS] = 0
    hashes, indices = np.unique(
        np.concatenate([stems, suffixes, np.zeros(1, np.uint64)]), return_inverse=True
    )
    token = indices[:-1].reshape(2, -1).T[words.spelling].ravel()
    return hashes, token[token > 0], np.repeat(words.row, 2)[token > 0]


def _get_previous_tokens(token: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return each token's predecessor in its text, or the start marker for the first token."""
    return np.where(np.diff(row, prepend=-1) == 0, np.roll(token, 1), 0)


def _iter_trigrams(
    batches: Iterable[pa.RecordBatch], shard: int, num_shards: int
) -> Iterator[pa.Table]:
    """Yield the trigrams of labelled texts whose last token hashes to the given shard."""
    for batch in batches:
        for row_slice in iter_slices(pc.binary_length(batch["text"]).to_numpy()):
            hashes, token, row = _tokenize(batch["text"][row_slice])
            history = _get_previous_tokens(token, row)
            in_shard = np.flatnonzero((hashes % np.uint64(num_shards) == shard)[token])
            keys = [
                hashes.view(np.int64)[idx[in_shard]]
                for idx in (history, token, _get_previous_tokens(history, row))
            ]
            label = batch["label"][row_slice].take(row[in_shard])
            yield pa.table(
                [*keys, label, np.ones(len(in_shard), np.int64)], _TRIGRAM_COUNT_COLUMNS
            )


def _buffer_trigrams(tables: Iterable[pa.Table]) -> Iterator[list[pa.Table]]:
    """Buffer trigram tables until there are enough rows to aggregate efficiently."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= _TRIGRAM_BUFFER_SIZE:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _sum_trigram_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(_TRIGRAM_COLUMNS, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"}).select(_TRIGRAM_COUNT_COLUMNS)


def _count_bigrams(
    labelled: DataFrame, shard: int, num_shards: int, num_partitions: int
) -> DataFrame:
    """Count the occurrences and distinct preceding tokens of each bigram in a shard, per class."""

    def partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for trigrams in map(
            _sum_trigram_counts,
            _buffer_trigrams(filter(len, _iter_trigrams(batches, shard, num_shards))),
        ):
            bigram_hashes = chain(
                *(
                    trigrams[name].to_numpy().view(np.uint64)
                    for name in ("history", "token")
                )
            )
            # Partitions are hash ranges, so one sort both partitions the trigrams and clusters them by bigram.
            order = np.argsort(bigram_hashes)
            partition = (bigram_hashes[order] >> np.uint64(33)).astype(
                np.int64
            ) * num_partitions >> 31
            partition_ids, sizes = np.unique(partition, return_counts=True)
            lists = [
                to_list_array(column.combine_chunks().take(order), sizes)
                for column in trigrams.columns
            ]
            yield pa.record_batch(
                [partition_ids, *lists], ["part", *trigrams.column_names]
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        flattened = (
            pa.table({name: batch[name].flatten() for name in _TRIGRAM_COUNT_COLUMNS})
            for batch in batches
        )
        aggregated = []
        for tables in _buffer_trigrams(flattened):
            aggregated = [_sum_trigram_counts(aggregated + tables)]
        (trigrams,) = aggregated
        is_toxic, measures = trigrams["label"].to_numpy(), {}
        for name, in_class in zip(_CLASSES, (~is_toxic, is_toxic), strict=True):
            measures |= {
                name: trigrams["count"].to_numpy() * in_class,
                f"{name}_contexts": in_class.astype(int),
            }
        bigrams = pa.table(
            {"history": trigrams["history"], "token": trigrams["token"], **measures}
        )
        sums = bigrams.group_by(["history", "token"], use_threads=False).aggregate(
            [(name, "sum") for name in measures]
        )
        yield from sums.rename_columns(
            {f"{name}_sum": name for name in measures}
        ).to_batches()
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(labelled)
    array_fields = [
        f"{name} array<{'boolean' if name == 'label' else 'long'}>"
        for name in _TRIGRAM_COUNT_COLUMNS
    ]
    count_fields = [f"{name} long, {name}_contexts long" for name in _CLASSES]
    return (
        labelled.mapInArrow(partition_trigrams, ", ".join(["part long", *array_fields]))
        .groupBy("part")
        .applyInArrow(
            aggregate_partition, ", ".join(["history long, token long", *count_fields])
        )
    )


def _classes_differ(totals: list[int]) -> Column:
    """Test whether the class context rates differ, by G-test and rate ratio. Duplicate text adds no contexts."""
    counts = [col(f"{name}_contexts") for name in _CLASSES]
    lifts = [
        count / sum(counts) * (sum(totals) / total)
        for count, total in zip(counts, totals, strict=True)
    ]
    g_statistic = 2 * sum(
        coalesce(count * log(lift), lit(0))
        for count, lift in zip(counts, lifts, strict=True)
    )
    return (g_statistic >= _MIN_EVIDENCE) & (
        greatest(*lifts) >= _MIN_RATE_RATIO * least(*lifts)
    )


def _class_or_pooled_counts(
    suffix: str, totals: list[int], is_class_specific: Column
) -> dict[str, Column]:
    """Return each class's count scaled to the combined total where class-specific, else the pooled count."""
    pooled = sum(col(name + suffix) for name in _CLASSES)
    scaled = {
        name: col(name + suffix) * (sum(totals) / total)
        for name, total in zip(_CLASSES, totals, strict=True)
    }
    return {
        "shared": pooled,
        **{
            name: when(is_class_specific, count).otherwise(pooled)
            for name, count in scaled.items()
        },
    }


def _compute_kneser_ney_terms(bigrams: DataFrame, temp_dir: str) -> _Terms | None:
    """Compute the terms of P(token | history) = (bigram + freed * continuation) / total for both classes."""
    measures = ("sum({})", "sum({}_contexts)", "count_if({} > 0)")
    occurrences, contexts, distinct_counts = bigrams.select(
        [
            array(*(expr(measure.format(name)) for name in _CLASSES))
            for measure in measures
        ]
    ).first()
    if not all(distinct_counts):
        return None
    tokens = (
        bigrams.groupBy("token")
        .agg(*(count_if(col(name) > 0).alias(f"{name}_contexts") for name in _CLASSES))
        .withColumn("is_own", _classes_differ(distinct_counts))
        .withColumns(
            _class_or_pooled_counts("_contexts", distinct_counts, col("is_own"))
        )
    )
    tokens = materialize_sequentially([tokens], "tokens", temp_dir)
    # A bigram seen only once contributes all of its probability mass to the backoff.
    discounted_counts = {
        f"{name}_kept": expr(f"if(shared > 1, greatest({name} - {_DISCOUNT}D, 0), 0)")
        for name in _CLASSES
    }
    # A bigram that starts with a discriminative token inherits its class skew and would double-count it.
    is_class_specific = col("own_token") | (
        isnull("own_history") & _classes_differ(contexts)
    )
    discriminative_tokens = broadcast_if_small(
        tokens.filter("is_own").select("token", "is_own")
    )
    discounted = (
        bigrams.join(discriminative_tokens.toDF("token", "own_token"), "token", "left")
        .join(discriminative_tokens.toDF("history", "own_history"), "history", "left")
        .withColumns(_class_or_pooled_counts("", occurrences, is_class_specific))
        .withColumns(discounted_counts)
    )
    histories = discounted.groupBy("history").agg(
        *(
            expr(f"if(sum({name}) > 0, sum({name} - {name}_kept), 1) AS {name}_freed")
            for name in _CLASSES
        ),
        *(
            expr(f"if(sum({name}) > 0, sum({name}), 1) AS {name}_total")
            for name in _CLASSES
        ),
        F.sum("shared").alias("shared"),
    )
    repeated = discounted.filter("shared > 1").select(
        "history", "token", *discounted_counts, "shared"
    )
    return _Terms(
        repeated,
        materialize_sequentially([histories], "histories", temp_dir),
        *_compute_continuation_probs(tokens),
    )


def _compute_continuation_probs(tokens: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the per-class continuation probabilities of each token and of an unseen token."""
    discounted = {name: greatest(col(name) - _DISCOUNT, lit(0.0)) for name in _CLASSES}
    totals = tokens.agg(
        (F.sum(col("shared") + 1) + 1).alias("backoff"),
        *(F.sum(name).alias(name) for name in _CLASSES),
        *(
            F.sum(col(name) - discounted[name]).alias(f"{name}_freed")
            for name in _CLASSES
        ),
    ).first()
    unseen_probs = [
        totals[f"{name}_freed"] / totals["backoff"] / totals[name] for name in _CLASSES
    ]
    probs = (
        (discounted[name] / totals[name] + unseen_prob * (col("shared") + 1)).alias(
            name
        )
        for name, unseen_prob in zip(_CLASSES, unseen_probs, strict=True)
    )
    return tokens.select("token", *probs, "shared"), np.array(unseen_probs)


def _to_lookup_tables(terms: _Terms) -> dict[str, LookupTable]:
    return {
        "bigram": _collect_lookup_table(terms.bigrams.drop("shared"), 2, default=0),
        "history": _collect_lookup_table(terms.histories.drop("shared"), 1, default=1),
        "continuation": _collect_lookup_table(
            terms.continuations.drop("shared"), 1, default=terms.unseen
        ),
    }


def _to_weights(terms: _Terms, broadcast_terms: int) -> Weights:
    """Decompose a token's log ratio into additive weights: two backoff factors and a bigram correction.

    A token is keyed by its hash, a history by the complement of its hash, and a bigram by their chained hash.
    """

    @arrow_udf("long")
    def bigram_key(history: pa.Array, token: pa.Array) -> pa.Array:
        return pa.array(
            chain(*(part.to_numpy().view(np.uint64) for part in (history, token))).view(
                np.int64
            )
        )

    def select_weights(
        rows: DataFrame, key: Column, factor_template: str, baseline: float = 0.0
    ) -> DataFrame:
        ordinary, toxic = (expr(factor_template.format(name)) for name in _CLASSES)
        return rows.select(
            key.alias("term"),
            (log(toxic / ordinary) - baseline).alias("weight"),
            "shared",
        )

    per_token = float(np.log(terms.unseen[1] / terms.unseen[0]))
    backoff_mass = broadcast_if_small(
        terms.histories.select("history", "ordinary_freed", "toxic_freed")
    )
    continuations = broadcast_if_small(terms.continuations.drop("shared"))
    bigrams = terms.bigrams.join(backoff_mass, "history").join(continuations, "token")
    weight_dfs = [
        select_weights(
            terms.histories, bitwise_not("history"), "{0}_freed / {0}_total"
        ),
        select_weights(terms.continuations, col("token"), "{0}", per_token),
        select_weights(
            bigrams, bigram_key("history", "token"), "1 + {0}_kept / ({0}_freed * {0})"
        ),
    ]
    weights = materialize_sequentially(weight_dfs, "weights")
    frequencies, term_counts = np.array(
        sorted(weights.groupBy("shared").count().collect(), reverse=True)
    ).T
    exceeds_limit = np.cumsum(term_counts) > broadcast_terms
    is_rare = col("shared") <= int(frequencies[exceeds_limit].max(initial=0))
    common, rare = (
        weights.filter(condition).drop("shared") for condition in (~is_rare, is_rare)
    )
    bitmap_words = with_shuffle_cleanup(sieve.build_hash_bitmap(rare, "term")).toArrow()
    rare_bitmap = np.zeros(sieve.WORDS, np.int64)
    rare_bitmap[bitmap_words["_word"].to_numpy()] = bitmap_words["_bits"].to_numpy()
    rare_fraction = np.average(exceeds_limit, weights=frequencies * term_counts)
    num_passes = min(1 + int(rare_fraction / _RARE_SHARE_PER_PASS), _MAX_PASSES)
    broadcast = rare.sparkSession.sparkContext.broadcast(
        (_collect_lookup_table(common, 1, default=np.nan), rare_bitmap)
    )
    return Weights(broadcast, rare, per_token, num_passes)


def _collect_lookup_table(
    rows: DataFrame, num_key_columns: int, default: float | np.ndarray
) -> LookupTable:
    columns = [column.to_numpy() for column in rows.toArrow().columns]
    keys = [column.view(np.uint64) for column in columns[:num_key_columns]]
    hashes = chain(*keys) if num_key_columns == 2 else keys[0]
    order = np.argsort(hashes)
    values = np.column_stack([column[order] for column in columns[num_key_columns:]])
    return hashes[order], np.vstack([values, np.full(values.shape[1], default, float)])


def _lookup(table: LookupTable, keys: np.ndarray) -> np.ndarray:
    hashes, values = table
    indices = np.searchsorted(hashes, keys)
    return values[
        np.where(np.append(hashes, np.uint64(0))[indices] == keys, indices, -1)
    ]


def token_probabilities(
    tables: dict[str, LookupTable],
    hashes: np.ndarray,
    history: np.ndarray,
    token: np.ndarray,
) -> np.ndarray:
    """Return the ordinary and toxic P(token | history). ``history`` and ``token`` index into ``hashes``."""
    backoff_mass, total = np.hsplit(_lookup(tables["history"], hashes)[history], 2)
    bigram_counts = _lookup(tables["bigram"], chain(hashes[history], hashes[token]))
    return (
        bigram_counts + backoff_mass * _lookup(tables["continuation"], hashes)[token]
    ) / total


def _log_ratio(docs: DataFrame, tables: dict[str, LookupTable], text: Column) -> Column:
    limit_arrow_batch_size(docs)
    broadcast = docs.sparkSession.sparkContext.broadcast(tables)

    @arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        results = []
        for text_slice in iter_text_slices(texts):
            hashes, token, row = _tokenize(text_slice)
            ordinary, toxic = token_probabilities(
                broadcast.value, hashes, _get_previous_tokens(token, row), token
            ).T
            token_counts = np.bincount(row, minlength=len(text_slice))
            total = np.bincount(row, np.log(toxic / ordinary), len(text_slice))
            results.append(
                pa.array(total / np.maximum(token_counts, 1), mask=token_counts == 0)
            )
        return pa.concat_arrays(results)

    return log_ratio(text)


def _compute_log_ratios_by_join(texts: DataFrame, weights: Weights) -> DataFrame:
    """Return the ``_ratio`` of each ``_digest``. Common terms are summed map-side, rare terms through a join."""
    limit_arrow_batch_size(texts)
    broadcast = weights.broadcast

    def sum_common_weights(batches):
        common, rare_bitmap = broadcast.value
        for batch in batches:
            for row_slice in iter_slices(pc.binary_length(batch["text"]).to_numpy()):
                digests = batch["_digest"][row_slice]
                hashes, token, row = _tokenize(batch["text"][row_slice])
                history = _get_previous_tokens(token, row)
                bigrams, bigram_idx = np.unique(
                    chain(hashes[history], hashes[token]), return_inverse=True
                )
                terms = np.concatenate([hashes, ~hashes, bigrams])
                term_idx = np.column_stack(
                    [token, history + len(hashes), bigram_idx + 2 * len(hashes)]
                ).ravel()
                weight = _lookup(common, terms)[:, 0]
                terms = terms.view(np.int64)
                is_absent = (
                    rare_bitmap[(terms >> 6) % len(rare_bitmap)] >> (terms & 63)
                ) & 1 == 0
                weight[np.isnan(weight) & is_absent] = 0
                weight = weight[term_idx]
                term_rows = np.repeat(row, 3)
                is_rare, num_rows = np.isnan(weight), len(digests)
                common_sums = np.bincount(
                    term_rows, np.where(is_rare, 0, weight), num_rows
                ).astype(float)
                rare_terms = to_list_array(
                    terms[term_idx[is_rare]],
                    np.bincount(term_rows[is_rare], minlength=num_rows),
                )
                columns = [
                    digests,
                    np.bincount(row, minlength=num_rows),
                    common_sums,
                    rare_terms,
                ]
                yield pa.record_batch(columns, ["_digest", "tokens", "known", "rare"])

    def compute_ratios(shard_texts: DataFrame) -> DataFrame:
        # An extra row carries each text's partial sums. Its join key only spreads these rows to avoid skew.
        exploded = (
            shard_texts.mapInArrow(
                sum_common_weights,
                "_digest long, tokens long, known double, rare array<long>",
            )
            .selectExpr(
                "*", "posexplode(concat(array(_digest), rare)) AS (place, term)"
            )
            .selectExpr(
                "_digest", "term", "if(place = 0, struct(tokens, known), NULL) AS own"
            )
        )
        total = F.sum(coalesce("own.known", "weight"))
        return (
            exploded.join(weights.rare, "term", "left")
            .filter("own IS NOT NULL OR weight IS NOT NULL")
            .groupBy("_digest")
            .agg(
                (try_divide(total, F.sum("own.tokens")) + weights.per_token).alias(
                    "_ratio"
                )
            )
        )

    shard = pmod("_digest", lit(weights.passes))
    return materialize_sequentially(
        [compute_ratios(texts.filter(shard == n)) for n in range(weights.passes)],
        "ratios",
    )


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative = np.cumsum(counts[order])
    return values[order][
        np.searchsorted(
            cumulative, [(cumulative[-1] - 1) // 2, cumulative[-1] // 2], "right"
        )
    ].mean()


def fit_calibration_curve(
    ratios: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray | None = None
) -> tuple[float, float]:
    """Return the slope and intercept of the logistic curve mapping a ratio to the probability of toxic wording.

    Some texts are labelled toxic for reasons not evident in their words. This label noise rate is fitted
    jointly with the curve, which it would otherwise flatten. Both classes are weighted to the size of the
    minority class. ``counts`` is the number of texts each ratio represents, one by default.
    """
    counts = np.ones(len(ratios), int) if counts is None else counts
    class_sizes = np.where(is_toxic, counts[is_toxic].sum(), counts[~is_toxic].sum())
    sample_weights = counts * (class_sizes.min() / class_sizes)
    centre = _weighted_median(ratios[~is_toxic], counts[~is_toxic])
    scale = max(
        abs(_weighted_median(ratios[is_toxic], counts[is_toxic]) - centre), 1e-6
    )
    scaled = (ratios - centre) / scale

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        slope, intercept, noise_logit = params
        logit = slope * scaled + intercept
        log_p_ordinary = -np.logaddexp(0, logit) - np.logaddexp(0, noise_logit)
        p_toxic = -np.expm1(log_p_ordinary)
        loss = -sample_weights @ np.where(is_toxic, np.log(p_toxic), log_p_ordinary)
        residuals = sample_weights * np.where(is_toxic, 1 - 1 / p_toxic, 1)
        # A pseudo-count of one noisy label keeps the noise rate from collapsing to zero.
        prior = _SLOPE_PENALTY * slope**2 / 2 + np.logaddexp(0, -noise_logit)
        grad_noise = residuals.sum() * sigmoid(noise_logit) - sigmoid(-noise_logit)
        grad_logit = residuals * sigmoid(logit)
        grad_slope = grad_logit @ scaled + _SLOPE_PENALTY * slope
        return loss + prior, np.array([grad_slope, grad_logit.sum(), grad_noise])

    # Run to full convergence; stopping early would make the scores depend on Spark's summation order.
    slope, intercept, _ = minimize(objective, np.array([1.0, 0.0, -3.0]), tolerance=0)
    return float(slope / scale), float(intercept - slope * centre / scale)
