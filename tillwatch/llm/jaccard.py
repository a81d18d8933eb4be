"""Exact Jaccard similarity self-join on word shingles, returned as connected components.

1. Deduplicate identical texts, keeping one representative of each.
2. Count segment subsets across the corpus (see ``shingles``). A set with more unique subsets than
   its slack cannot match another, which prunes most documents without shuffling their text.
3. Index the remaining documents' subsets and deletion neighbourhoods, and pick the cheapest probes.
4. Compare each document with its pivot, the most typical document returned by its probes. A cluster
   of near-duplicates therefore costs one comparison per document.
5. Group documents into cells by pivot. Compare the candidates that could still merge components
   cell by cell, in tiles of bounded size. Each task emits only spanning edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillwatch.llm.components import connected_components
from tillwatch.llm.shingles import (
    SizeBand,
    SimilaritySettings,
    exact_shingles,
    hashed_shingles,
)
from tillwatch.llm.texts import (
    iter_text_chunks,
    list_array,
    lengths_to_offsets,
    text_bytes,
)
from tillwatch.operators.lookup import Lookup, skew_join
from tillwatch.session import checkpoint

# Each side of a tile targets the average text size per shuffle partition, clamped to these bounds.
MIN_TILE_BYTES = 2**17
MAX_TILE_BYTES = 2**21
_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "partner": pa.int64()})

Batches = Iterator[pa.RecordBatch]


def _measured(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute ``digest``, ``n_shingles``, ``bands`` and the row count (``rows``) for each id."""
    band_type = pa.list_(pa.struct(dict.fromkeys(SizeBand._fields, pa.int64())))

    def compute_stats(batches: Batches) -> Batches:
        for batch, chunk in iter_text_chunks(batches):
            sizes = [
                len(shingles)
                for shingles in hashed_shingles(chunk, similarity.shingle_words)
            ]
            bands = pa.array(
                [list(similarity.bands(size)) for size in sizes], band_type
            )
            batch = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield batch.append_column("bands", bands)

    bands_ddl = "array<struct<top: long, segments: long, slack: long>>"
    return (
        texts.withColumn("digest", unhex(sha2("text", 256)))
        .mapInArrow(
            compute_stats,
            f"doc_id long, digest binary, n_shingles long, bands {bands_ddl}",
        )
        .groupBy("doc_id")
        .agg(
            F.min(struct("digest", "n_shingles", "bands")).alias("set"),
            count("*").alias("rows"),
        )
        .select("doc_id", "set.*", "rows")
    )


def _build_signature_index(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row per text and band, with its ``signatures`` and each signature's segment."""

    def compute_signatures(batches: Batches) -> Batches:
        for batch, chunk in iter_text_chunks(batches):
            shingle_sets = hashed_shingles(chunk, similarity.shingle_words)
            entries = [
                (doc_id, *band, *similarity.signatures(shingles, band))
                for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets)
                for band in similarity.bands(len(shingles))
            ]
            if entries:
                *scalar_cols, signatures, segments = zip(*entries)
                lengths = [len(entry) for entry in signatures]
                list_cols = [
                    list_array(lengths, np.concatenate(col))
                    for col in (signatures, segments)
                ]
                names = ["doc_id", *SizeBand._fields, "signatures", "segment_of"]
                yield pa.record_batch([*map(pa.array, scalar_cols), *list_cols], names)

    lists_ddl = "signatures array<long>, segment_of array<int>"
    return texts.mapInArrow(
        compute_signatures,
        f"doc_id long, top long, segments long, slack long, {lists_ddl}",
    )


def _find_candidate_ids(
    texts: DataFrame, doc_stats: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ids that are duplicated or have at most ``slack`` unique subsets in some band."""
    subsets_only = SimilaritySettings(
        similarity.shingle_words, similarity.threshold, deletion_segments=0
    )
    unique_subset_counts = (
        _build_signature_index(texts, subsets_only)
        .select("doc_id", "top", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(
            count("*").alias("owners"),
            F.min("doc_id").alias("doc_id"),
            F.min("top").alias("top"),
        )
        .filter("owners = 1")
        .groupBy("doc_id", "top")
        .count()
    )
    bands = doc_stats.select("doc_id", "rows", inline("bands"))
    band_counts = bands.join(unique_subset_counts, ["doc_id", "top"], "left")
    return (
        band_counts.filter("coalesce(count, 0) <= slack OR rows > 1")
        .select("doc_id")
        .distinct()
    )


def _select_inverted_lists(
    similarity: SimilaritySettings, band: SizeBand, shared: dict[str, np.ndarray]
):
    """Return the inverted lists a set probes, the lists that contain it, and its typicality score.

    Each signature has two lists: an even id for whole subsets and an odd id for deletions.
    """
    is_whole = shared["whole"]
    segment = shared["segment"]
    subset_counts = shared["subsets"]
    n_exact = np.where(is_whole, subset_counts - 1, 0)
    n_near = np.where(is_whole, shared["deletions"], subset_counts)
    costs = (np.bincount(segment, cost, band.segments) for cost in (n_exact, n_near))
    depth = similarity.allocate(band, *costs)[segment]
    member_of = shared["signature"] << 1 | ~is_whole
    probes = [
        member_of[(depth > 0) & (n_exact > 0)],
        member_of[(depth > 1) & (n_near > 0)] ^ 1,
    ]
    return np.concatenate(probes), member_of, np.log1p(n_exact).sum() / band.segments


def _allocate_inverted_lists(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Apply ``_select_inverted_lists`` to each text and band, dropping rows with no probes."""
    index = checkpoint(_build_signature_index(texts, similarity))
    entries = index.select(
        "*", posexplode("signatures").alias("at", "signature")
    ).selectExpr(
        "doc_id",
        *SizeBand._fields,
        "signature",
        "segment_of[at] AS segment",
        "at < segments AS whole",
    )
    list_lengths = (
        entries.groupBy("signature")
        .agg(
            count_if("whole").alias("subsets"),
            count_if(~F.col("whole")).alias("deletions"),
        )
        .filter("subsets > 0 AND subsets + deletions > 1")
    )
    fields = ["signature", "segment", "whole", "subsets", "deletions"]

    def allocate(batches: Batches) -> Batches:
        for batch in batches:
            offsets = lengths_to_offsets(batch["shared"].value_lengths().to_numpy())
            flat = batch["shared"].flatten()
            columns = {
                name: flat.field(name).to_numpy(zero_copy_only=False) for name in fields
            }
            bands = map(
                SizeBand, *(batch[name].to_pylist() for name in SizeBand._fields)
            )
            selections = [
                _select_inverted_lists(
                    similarity,
                    band,
                    {name: columns[name][start:end] for name in fields},
                )
                for band, start, end in zip(bands, offsets, offsets[1:])
            ]
            *list_cols, typicality = zip(*selections)
            list_cols = [
                list_array([len(ids) for ids in col], np.concatenate(col))
                for col in list_cols
            ]
            names = ["doc_id", "looks_up", "member_of", "typical"]
            yield pa.record_batch(
                [batch["doc_id"], *list_cols, pa.array(typicality)], names
            )

    return (
        skew_join(entries, list_lengths, ["signature"], spread_by="doc_id")
        .groupBy("doc_id", *SizeBand._fields)
        .agg(collect_list(struct(*fields)).alias("shared"))
        .mapInArrow(
            allocate,
            "doc_id long, looks_up array<long>, member_of array<long>, typical double",
        )
        .filter(F.size("looks_up") > 0)
    )


def _assign_cells(allocations: DataFrame) -> DataFrame:
    """Return each id with its pivot's id (``cell``) and typicality score (``typical``)."""
    pivot_rank = struct("typical", F.col("doc_id").alias("cell")).alias("pivot")
    members = allocations.select(explode("member_of").alias("list"), pivot_rank)
    list_pivots = members.groupBy("list").agg(F.max("pivot").alias("pivot"))
    probes = allocations.select("doc_id", explode("looks_up").alias("list"))
    doc_pivots = checkpoint(
        skew_join(probes, list_pivots, ["list"], spread_by="doc_id")
        .select("doc_id", "pivot")
        .union(allocations.select("doc_id", pivot_rank))
        .groupBy("doc_id")
        .agg(F.max("pivot").alias("pivot"))
    )
    # Cheap probes avoid a cluster's centre, so use the pivot's own pivot to keep it in one cell.
    first_hop = doc_pivots.selectExpr("doc_id", "pivot.cell AS via")
    second_hop = doc_pivots.withColumnRenamed("doc_id", "via")
    resolved_pivots = skew_join(first_hop, second_hop, ["via"], spread_by="doc_id")
    return checkpoint(resolved_pivots.select("doc_id", "pivot.*"))


def _compare_to_pivots(
    texts: DataFrame, cells: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each text with its cell and whether it matches the pivot (``settled``)."""

    def verify(batches: Batches) -> Batches:
        for batch, chunk in iter_text_chunks(batches):
            shingle_sets = exact_shingles(
                chunk + batch["pivot"].to_pylist(), similarity.shingle_words
            )
            matches_pivot = [
                similarity.links(
                    len(np.intersect1d(doc_set, pivot_set, True)),
                    len(doc_set),
                    len(pivot_set),
                )
                for doc_set, pivot_set in zip(shingle_sets, shingle_sets[len(chunk) :])
            ]
            yield batch.drop_columns("pivot").append_column(
                "settled", pa.array(matches_pivot)
            )

    pivots = texts.selectExpr("doc_id AS cell", "text AS pivot")
    pairs = skew_join(cells, pivots, ["cell"], spread_by="doc_id").join(texts, "doc_id")
    return pairs.select("doc_id", "cell", "typical", "text", "pivot").mapInArrow(
        verify, "doc_id long, cell long, typical double, text binary, settled boolean"
    )


def _find_candidate_cells(
    assigned_docs: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return each id with the cells containing candidates it may not be connected to yet.

    Candidate generation is symmetric, so across cells only the side with lower typicality probes,
    which saves work for large clusters. Within a cell, only documents that did not match the pivot
    probe.
    """
    doc_cells = assigned_docs.select(
        "doc_id", "settled", struct("typical", "cell").alias("home")
    )
    cell_allocations = checkpoint(allocations.drop("typical").join(doc_cells, "doc_id"))
    list_cells = cell_allocations.selectExpr(
        "explode(member_of) AS list", "home AS holder"
    ).distinct()
    probes = cell_allocations.selectExpr(
        "doc_id", "settled", "home", "explode(looks_up) AS list"
    )
    return (
        skew_join(probes, list_cells, ["list"], spread_by="doc_id")
        .filter("holder > home OR holder = home AND NOT settled")
        .select("doc_id", "holder.cell")
        .distinct()
    )


def _spanning_edges(
    probes: pa.Table, members: pa.Table, similarity: SimilaritySettings
) -> pa.Table:
    """Compare a tile's documents exactly and return only the edges needed to connect matches."""
    if not (len(probes) and len(members)):
        return _EDGE_SCHEMA.empty_table()
    texts = members["text"].to_pylist() + probes["text"].to_pylist()
    shingle_sets = exact_shingles(texts, similarity.shingle_words)
    ids = members["doc_id"].to_numpy()
    sizes = np.array([len(s) for s in shingle_sets[: len(members)]])
    shingles = np.concatenate(shingle_sets[: len(members)])
    offsets = lengths_to_offsets(sizes)[:-1]
    components = np.where(
        members["settled"].to_numpy(), members["cell"].to_numpy(), ids
    )
    probe_mask = np.zeros(max(s[-1] for s in shingle_sets) + 1, dtype=np.int32)
    edges = []
    for doc_id, probe_set in zip(
        probes["doc_id"].to_pylist(), shingle_sets[len(members) :]
    ):
        probe_mask[probe_set] = 1
        overlaps = np.add.reduceat(
            probe_mask[shingles], offsets, dtype=np.int32
        ).astype(np.int64)
        probe_mask[probe_set] = 0
        matched = np.unique(
            components[similarity.links(overlaps, len(probe_set), sizes)]
        )
        edges += [
            {"doc_id": doc_id, "partner": other} for other in matched if other != doc_id
        ]
        if len(matched) > 1:
            components[np.isin(components, matched)] = matched[0]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _find_edges_by_tile(
    assigned_docs: DataFrame, candidate_cells: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the edges between each cell's members and the documents that probe it."""
    doc_sizes = assigned_docs.select(
        "doc_id", "cell", octet_length("text").alias("bytes")
    )
    probe_sizes = candidate_cells.join(doc_sizes.drop("cell"), "doc_id")
    cell_sizes = checkpoint(
        probe_sizes.groupBy("cell")
        .agg(F.sum("bytes").alias("visitor_bytes"))
        .join(
            doc_sizes.groupBy("cell").agg(F.sum("bytes").alias("member_bytes")), "cell"
        )
    )
    [total_bytes] = cell_sizes.selectExpr(
        "coalesce(sum(visitor_bytes + member_bytes), 0)"
    ).first()
    n_partitions = int(
        assigned_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_bytes = min(max(total_bytes // n_partitions, MIN_TILE_BYTES), MAX_TILE_BYTES)

    def group_by_tile(ids: DataFrame, side: str, other_side: str):
        n_blocks, n_other_blocks = (
            ceil(F.col(f"{prefix}_bytes") / tile_bytes) for prefix in (side, other_side)
        )
        return (
            skew_join(ids, cell_sizes, ["cell"], spread_by="doc_id")
            .join(assigned_docs.drop("cell"), "doc_id")
            .withColumn(f"{side}_block", pmod(xxhash64("doc_id"), n_blocks))
            .withColumn(
                f"{other_side}_block", explode(sequence(lit(0), n_other_blocks - 1))
            )
            .groupBy("cell", "visitor_block", "member_block")
        )

    tiles = group_by_tile(candidate_cells, "visitor", "member").cogroup(
        group_by_tile(assigned_docs.select("doc_id", "cell"), "member", "visitor")
    )
    return tiles.applyInArrow(
        lambda probes, members: _spanning_edges(probes, members, similarity),
        "doc_id long, partner long",
    )


def _find_similarity_edges(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges that give the same components as the full similarity graph of ``texts``."""
    allocations = checkpoint(_allocate_inverted_lists(texts, similarity))
    assigned_docs = checkpoint(
        _compare_to_pivots(texts, _assign_cells(allocations), similarity)
    )
    tile_edges = _find_edges_by_tile(
        assigned_docs,
        checkpoint(_find_candidate_cells(assigned_docs, allocations)),
        similarity,
    )
    return assigned_docs.filter("settled").select("doc_id", "cell").union(tile_edges)


def jaccard_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each integer ``doc_id`` with its ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. The full text is
    tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a
    single shingle. The threshold is inclusive. Inverted lists and candidates are never capped, and
    matches are verified against the actual words.

    Null or blank texts have no shingles and match nothing. Rows with a null id are dropped. Rows
    sharing an id produce one row, for the text with the lowest SHA-256. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes()).filter(
        "doc_id IS NOT NULL"
    )
    doc_stats = checkpoint(_measured(texts, similarity))
    non_empty = doc_stats.filter("n_shingles > 0").select("doc_id", "digest")
    canonical_ids = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("node"), count("*").alias("n")
    )
    duplicates = skew_join(
        non_empty, canonical_ids.filter("n > 1"), ["digest"], spread_by="doc_id"
    )
    duplicates = Lookup(
        duplicates.filter("doc_id != node").select("doc_id", "node"),
        ["doc_id"],
        skewed=False,
    )

    candidate_ids = _find_candidate_ids(
        duplicates.attach(texts, "left_anti"),
        duplicates.attach(doc_stats, "left_anti"),
        similarity,
    )
    candidate_texts = checkpoint(
        Lookup(candidate_ids, ["doc_id"], skewed=False)
        .attach(texts, "left_semi")
        .groupBy("doc_id")
        .agg(min_by("text", sha2("text", 256)).alias("text"))
    )
    roots = connected_components(_find_similarity_edges(candidate_texts, similarity))
    nodes = duplicates.attach(doc_stats).selectExpr(
        "doc_id", "n_shingles", "coalesce(node, doc_id) AS node"
    )
    return skew_join(nodes, roots, ["node"], "left", spread_by="doc_id").selectExpr(
        "doc_id", "n_shingles", "coalesce(root, node) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in each ``jaccard_components`` component.

    Rows are returned unchanged. Blank texts and rows with a null id are kept. Rows sharing an id
    are kept or dropped together, except that those with identical text are deduplicated.
    """
    near_duplicates = jaccard_components(docs, similarity).filter(
        "doc_id != component_id"
    )
    near_duplicates = Lookup(near_duplicates.select("doc_id"), ["doc_id"], skewed=False)
    rows = docs.select("doc_id", struct("*").alias("row"))
    canonical_rows = near_duplicates.attach(rows, "left_anti")
    duplicate_ids = Lookup(
        rows.groupBy("doc_id").count().filter("count > 1"), ["doc_id"]
    )
    if not duplicate_ids.size:
        return canonical_rows.select("row.*")
    deduplicated = duplicate_ids.attach(canonical_rows, "left_semi").withColumn(
        "text", F.col("row.text")
    )
    deduplicated = deduplicated.dropDuplicates(["doc_id", "text"]).drop("text")
    return (
        duplicate_ids.attach(canonical_rows, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )
