"""Jobs that run each corpus operator on a folder of Parquet tables with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from chalkline.llm import bpe, jaccard, spotsigs
from chalkline.llm.licenses import scan_licenses
from chalkline.llm.main_text import extract_main_text
from chalkline.llm.neighbours import find_nearest_neighbours
from chalkline.llm.packing import pack_documents
from chalkline.llm.quality import fit_quality, score_quality
from chalkline.llm.splices import compute_splice_similarity
from chalkline.llm.toxicity import fit_toxicity, score_toxicity
from chalkline.llm.url_filter import Rule, filter_urls, fit_templates, mentions_terms
from chalkline.llm.vocabulary import default_tokenizer_file, serialize_token_id_column

# License phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact base phrase positions, detected licenses and best match score."""

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    notices = col("notices")
    base_matches = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["similarity"]), lit(0.0)).alias("score"),
        notices,
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer_file = default_tokenizer_file()
    encoded = bpe.encode(read_table(spark, folder, "documents"), tokenizer_file)
    return bpe.decode(encoded, tokenizer_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(serialize_token_id_column("ids"), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to an edited copy and to the next document."""
    return compute_splice_similarity(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_chars",
        sha2("edited", 256).alias("edited_sha256"),
        spotsigs.signatures_to_hex("signatures").alias("fingerprint"),
        spotsigs.signatures_to_hex("edited_signatures").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        "size_band",
        "matches_next",
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and tail probability, training on two thirds of the ratings."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels.filter(~_is_held_out())))
    return scored.select(
        "doc_id", _is_held_out(), "expected_grade", "tail_probability", "selected"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to templates learned from terms in fetched pages."""
    pages = read_table(spark, folder, "pages")
    classified = filter_urls(
        pages.select("page_id", "url"),
        fit_templates(pages, mentions_terms("html")),
        URL_RULES,
    )
    return classified.drop("url")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, scored by distance."""
    neighbours = find_nearest_neighbours(
        read_table(spark, folder, "embeddings"), col("vec_id") % 100 == 0
    )
    return neighbours.withColumnRenamed("distance", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using models trained on two thirds of the labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_is_held_out())))
    return scored.select(
        "doc_id",
        _is_held_out(),
        "score",
        col("is_toxic").cast("int").alias("predicted"),
        "log_ratio",
    )


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.find_near_duplicates(read_table(spark, folder, "documents")).drop(
        "n_rows"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return with_checksums(
        pack_documents(read_table(spark, folder, "documents"), default_tokenizer_file())
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that token file readers can verify each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")
