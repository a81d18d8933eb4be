"""Queries that apply each corpus operator to a full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from tillwatch.llm import (
    decontamination,
    extraction,
    jaccard,
    licences,
    mixing,
    nearest,
    negatives,
    packing,
    pii,
    quality,
    resampling,
    substrings,
    urls,
)
from tillwatch.llm.chain_field import ChainField
from tillwatch.llm.shingles import SimilaritySettings
from tillwatch.llm.texts import total_length
from tillwatch.sources.tables import table_path

SITE_RULES = (
    urls.SiteRule("allow", "com", "/"),
    urls.SiteRule("block", "example.com", "/en/"),
    urls.SiteRule("allow", "www.example.com", "/en/"),
    urls.SiteRule("block", "net", "/es/"),
    urls.SiteRule("block", "net", "/fr/"),
)

# Remove 75% of the imbalance between sources, however balanced they already are.
TRAINING_MIX = mixing.MixSettings(min_flattening=0.75)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is in duplicate 400-byte substrings, and hash the rest."""
    return substrings.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, comma-separated, and their terms."""
    scanned = licences.scan_licences(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("licences", array_join("licences", ","))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard threshold 0.85 on 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.jaccard_components(
        docs, SimilaritySettings(shingle_words=4, threshold=0.85)
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix the size of the corpus in which no source dominates."""
    return mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Labels are joined on ``page_id = doc_id``, and a page is unwanted if toxic or of low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS unwanted"
    )
    classified = urls.classify_urls(
        pages, urls.mine_url_rules(pages.join(labels, "page_id")), SITE_RULES
    )
    return classified.drop("url")


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> ChainField:
    """Train the quality model on the labelled ``docs``, holding out 20% for testing."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~_is_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors)


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]
    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_length("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark, and its rank if in the 10% sample."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resampling.score_importance(docs, benchmark).drop("n_words")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, and its checksum."""
    settings = packing.PackingSettings("byte_bpe_50k.json")
    pieces = packing.split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), settings
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_pieces_to_sequences(checksummed, settings.capacity)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives for each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return negatives.mine_hard_negatives(vectors, col("vec_id") % 50 == 0)
