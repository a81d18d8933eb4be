"""Temperature-based source mixing, using only DataFrame operations.

Each source's weight is its token share raised to an exponent, then normalised. An exponent of 1
preserves the corpus distribution and 0 gives uniform weights. The exponent is found by bisection.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tillwatch.operators.lookup import Lookup, skew_join
from tillwatch.session import checkpoint

# Each pass over the sources evaluates every exponent reachable in this many bisection steps.
BISECTIONS_PER_PASS = 8
PASSES = 4


@dataclass(frozen=True)
class MixSettings:
    """Targets and limits for a training mix.

    Weights are flattened until their entropy reaches ``target_entropy`` times the uniform entropy
    and closes at least the fraction ``min_flattening`` of the gap between the corpus entropy and
    the uniform entropy. Flattening stops early if any source would exceed ``max_epochs``.
    ``token_budget`` is the size of the mix in tokens and defaults to the corpus size.
    """

    target_entropy: float = 0.95
    min_flattening: float = 0.0
    max_epochs: float = 4.0
    token_budget: int | None = None
    seed: int = 0


def _bisect_exponent(
    sources: DataFrame, max_entropy: float, budget: int, max_epochs: float
):
    """Return the lowest exponent within the entropy and epoch limits, and its normalising sum."""
    steps = 2**BISECTIONS_PER_PASS
    low, high, normaliser = 0.0, 1.0, 1.0
    raw_weight = F.pow("share", "exponent")
    total = F.sum(raw_weight)
    for _ in range(PASSES):
        step_size = (high - low) / steps
        grid = transform(
            sequence(lit(0), lit(steps - 1)), lambda i: low + i * step_size
        )
        by_exponent = sources.withColumn("exponent", explode(grid)).groupBy("exponent")
        metrics = by_exponent.agg(
            total.alias("total"),
            (F.log(total) - F.sum(raw_weight * F.log(raw_weight)) / total).alias(
                "entropy"
            ),
            (budget * F.max(raw_weight / col("tokens")) / total).alias("epochs"),
        )
        for candidate in sorted(metrics.collect(), reverse=True):
            if candidate.entropy > max_entropy + 1e-12 or candidate.epochs > max_epochs:
                low = candidate.exponent
                break
            high = candidate.exponent
            normaliser = candidate.total
        if high == low:
            break
    return high, normaliser


def source_weights(
    doc_sizes: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute per-source ``weight`` and ``quota`` from rows of ``source`` and positive ``tokens``.

    Scales to high-cardinality sources such as web hosts, since only aggregates are collected to the
    driver. Raises ``ValueError`` if no exponent can fill the budget within ``max_epochs``.
    """
    sources = checkpoint(
        doc_sizes.groupBy("source").agg(
            F.sum("tokens").alias("tokens"), count("*").alias("documents")
        )
    )
    totals = sources.agg(count("*"), F.sum("tokens"), expr("sum(tokens * ln(tokens))"))
    source_count, tokens, weighted_log_sum = totals.first()
    budget = (tokens or 0) if settings.token_budget is None else settings.token_budget
    if source_count and budget > tokens * settings.max_epochs:
        raise ValueError(
            f"{tokens} tokens cannot fill {budget} in {settings.max_epochs} epochs"
        )
    sources = sources.withColumn("share", col("tokens") / (tokens or 1))
    uniform_entropy, corpus_entropy = (
        (log(source_count), log(tokens) - weighted_log_sum / tokens)
        if source_count
        else (0.0, 0.0)
    )
    max_entropy = max(
        settings.target_entropy * uniform_entropy,
        corpus_entropy + settings.min_flattening * (uniform_entropy - corpus_entropy),
    )
    exponent, normaliser = _bisect_exponent(
        sources, max_entropy, budget, settings.max_epochs
    )
    weight = F.pow("share", exponent) / normaliser
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    running_total = F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_total - col(column)


def _sample_documents(doc_sizes: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled document and epoch, with its token offset in its source's stream.

    A source with n documents is hashed into sqrt(n) blocks, so partitions of both windows hold at
    most about sqrt(n) rows, regardless of source skew.
    """
    weights_lookup = Lookup(
        weights.withColumnRenamed("tokens", "epoch_tokens"), ["source"]
    )
    block = pmod(xxhash64(lit(seed), "key"), ceil(sqrt("documents")))
    docs_with_block = weights_lookup.attach(doc_sizes, "inner").select(
        *doc_sizes.columns, block.alias("block")
    )
    block_sizes = docs_with_block.groupBy("source", "block").agg(
        F.sum("tokens").alias("block_tokens")
    )
    epochs = sequence(lit(0), expr("quota div epoch_tokens").cast("int"))
    block_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "source", "epoch", "block"), "block"
    )
    block_offset = col("epoch") * col("epoch_tokens") + _exclusive_prefix_sum(
        "block_tokens", block_window
    )
    blocks_within_quota = (
        weights_lookup.attach(block_sizes, "inner")
        .withColumn("epoch", explode(epochs))
        .withColumn("block_offset", block_offset)
        .filter("block_offset < quota")
    )
    doc_window = Window.partitionBy("source", "block", "epoch").orderBy(
        xxhash64(lit(seed), "epoch", "key"), "key"
    )
    return (
        docs_with_block.join(blocks_within_quota, ["source", "block"])
        .withColumn(
            "offset", col("block_offset") + _exclusive_prefix_sum("tokens", doc_window)
        )
        .withColumn("mix_position", expr("try_divide(offset + tokens / 2, quota)"))
        .filter("mix_position < 1")
    )


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Build the training mix from ``docs``, with one row for each time a document is sampled.

    Each source is sampled in blocks, reshuffled every epoch, until its quota is met to the nearest
    document. Sampling is without replacement within an epoch. Tokens are whitespace-delimited and
    counted over the full text. Input columns are preserved and the following are added or
    overwritten: ``n_tokens``, the zero-based ``epoch``, the source's ``weight``, the ``exponent``,
    and ``mix_position``, a sort key in [0, 1) that interleaves sources in proportion to their
    weights.

    A null ``source`` is treated as a separate source and a null ``doc_id`` as a regular ID. Null
    and blank texts have no tokens and are never sampled, so input without tokens yields no rows.
    Duplicate rows are all counted and sampled together. Order depends only on the rows and seed.
    """
    source = struct("source")
    key = struct(
        "doc_id", xxhash64("source", isnull("source"), "text").alias("version")
    )
    n_tokens = regexp_count("text", lit(r"\S+")).cast("long")
    doc_sizes = checkpoint(
        docs.groupBy(key.alias("key"), source.alias("source")).agg(
            F.sum(n_tokens).alias("tokens"), count("*").alias("copies")
        )
    ).filter("tokens > 0")
    added_cols = ["n_tokens", "epoch", "weight", "exponent", "mix_position"]
    samples = _sample_documents(
        doc_sizes, source_weights(doc_sizes, settings), settings.seed
    )
    samples = samples.withColumn("n_tokens", expr("tokens div copies")).select(
        "key", *added_cols
    )
    keyed_docs = docs.drop(*added_cols).select(
        key.alias("key"), struct("*").alias("row")
    )
    return skew_join(keyed_docs, samples, ["key"]).select("row.*", *added_cols)
