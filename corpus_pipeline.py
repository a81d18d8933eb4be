"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII, and mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, including extra ones, and every stage accepts
an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwatch.llm import decontamination, jaccard, mixing, pii, quality
from tillwatch.llm.queries import TRAINING_MIX, train_quality_model, read_corpus_table
from tillwatch.session import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null or blank text.

    Texts are scored without truncation. Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs, train_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents are linked by a Jaccard similarity of at least 0.8 on five-word shingles, computed
    without truncation. Blank texts and null IDs are kept, and duplicate rows are kept once.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark anywhere in their text.

    Null and blank texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with tags in texts of any length, and recompute ``n_chars``.

    Returns one row per input row, including duplicates. Null text stays null, as does ``n_chars``.
    """
    return pii.mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that no source dominates; see ``mixing.mix_sources`` for the schema."""
    return mixing.mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in a shared scratch directory."""
    scratch_dir = new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
