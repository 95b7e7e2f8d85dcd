"""Filter out toxic, low-quality and duplicate documents, then pack the rest into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Both classifiers
are trained on that directory's ``labels`` and ``documents`` tables. The filters preserve their input
columns, regardless of name, and treat null text as empty. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from chalkline.checkpoints import new_checkpoint_path
from chalkline.llm.jaccard import find_near_duplicates
from chalkline.llm.linking import deduplicate_by_component
from chalkline.llm.packing import pack_documents
from chalkline.llm.quality import fit_quality, score_quality
from chalkline.llm.queries import read_table, with_checksums
from chalkline.llm.toxicity import fit_toxicity, score_toxicity
from chalkline.llm.vocabulary import default_tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on all labels and drop rows with toxicity of 0.7 or more. Keep all rows if a class is missing."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(_nest_source_row(docs), model)
        .filter("NOT is_toxic")
        .select("row.*")
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows more likely to be low quality than high. Keep all rows if fewer than two grades are labelled."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_quality(_nest_source_row(docs), model).filter("selected").select("row.*")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the smallest ID in each near-duplicate cluster, plus all rows with a null ID."""
    return deduplicate_by_component(docs, find_near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the chunks with their IDs."""
    return with_checksums(pack_documents(docs, default_tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result under ``spark.checkpoint.dir`` for the next."""
    checkpoint_dir = new_checkpoint_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Nest the source row in a struct so score columns cannot overwrite input columns of the same name."""
    return docs.select(struct("*").alias("row"), "text")
