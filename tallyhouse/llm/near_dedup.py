"""Near-duplicate detection with bottom-k sketches.

1. Collapse documents with identical shingle sets into one.
2. Build an inverted index of sketch values, with prefix filtering. Near duplicates share so many values that they must
   share one of their rarer ones, so a document is omitted from the posting lists of its most frequent values, which
   is where boilerplate ends up.
3. Compare every member of a posting list with the list's most central member. This connects a large group of
   duplicates in a linear number of comparisons.
4. A document can only link to another group through shingles that also occur in other groups. Compare documents that
   have enough such shingles with the members of other groups that share the same center, tile by tile.

Each comparison estimates similarity from the union of the two sketches and, unless that rules the pair out, computes
it exactly on the full shingle sets. Posting lists are never truncated, and there are no false positive edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    struct,
)

from tallyhouse.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    checkpoint_to_storage,
)
from tallyhouse.llm.exchange import RECORDS_PER_BATCH, compute_shard_count
from tallyhouse.llm.shared_keys import SharedKeyFinder
from tallyhouse.llm.sketches import (
    SimilarityConfig,
    to_padded_matrix,
    has_common_value,
    unpack_sketches,
)
from tallyhouse.llm.tasks import Batches, Texts, map_batches, iter_text_chunks
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join, skewed_lookup_join
from tallyhouse.sources.scratch import release

TILE_ROWS = 512

_EDGE_SCHEMA = "source long, target long"
_PAIR_BATCH_SIZE = 4096
_SHINGLES_PER_ROW = 2_000


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component of near duplicates, and the document with
    that id is kept. Null text and text without words match nothing. Rows with a null id are dropped, and duplicate
    ids resolve to the greatest text.
    """
    return _assign_components(
        deduplicate_by_id(select_id_and_text(docs)), likeness, tile_rows
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _assign_components(select_id_and_text(docs), likeness, TILE_ROWS)
        .filter("NOT kept")
        .select("doc_id")
    )
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, tile_rows: int
) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    sketches = checkpoint_to_storage(
        map_batches(docs, partial(_compute_sketches, likeness), schema)
    )
    representatives = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    doc_nodes = skewed_lookup_join(sketches.drop("sketch"), representatives, "digest")
    doc_nodes = checkpoint_to_storage(
        doc_nodes.select(
            "doc_id", "n_shingles", coalesce("node", "doc_id").alias("node")
        )
    )
    distinct_sketches = checkpoint_to_storage(
        sketches.drop("digest").join(
            doc_nodes.filter("doc_id = node"), "doc_id", "left_semi"
        )
    )
    release(sketches)

    postings = _postings(distinct_sketches, likeness)
    clusters = checkpoint_to_storage(_build_candidate_clusters(postings))
    candidate_docs = checkpoint_to_storage(
        distinct_sketches.join(clusters, "doc_id", "left_semi").join(docs, "doc_id")
    )
    release(distinct_sketches, postings)

    center_edges = _find_edges_to_centers(clusters, candidate_docs, likeness)
    cross_group_docs = _find_cross_group_candidates(
        candidate_docs, connected_components(center_edges), likeness
    )
    cross_group_edges = _find_cross_group_edges(
        checkpoint_to_storage(clusters.join(cross_group_docs, "doc_id")),
        candidate_docs,
        likeness,
        tile_rows,
    )
    components = connected_components(center_edges.union(cross_group_edges))
    release(clusters, candidate_docs)

    component_id = coalesce("component", "node")
    return skewed_lookup_join(doc_nodes, components, "node").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def _compute_sketches(likeness: SimilarityConfig, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingle_sets = likeness.shingle_sets(Texts.of(chunk["text"]))
        sizes = np.array(list(map(len, shingle_sets)))
        digests = pa.array(
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ]
        )
        sketches = pa.array(
            [shingles[: likeness.sketch_size].tobytes() for shingles in shingle_sets],
            pa.binary(),
        )
        yield pa.record_batch(
            [chunk["doc_id"], sizes, digests, sketches],
            ["doc_id", "n_shingles", "digest", "sketch"],
        )


def _postings(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build an inverted index of shared sketch values, omitting each document's most frequent ones.

    All sketches use the same ordering, by document frequency (`holders`). The rarest value that two near duplicates
    share therefore precedes all their other shared values in both sketches. `common` is the fraction of the sketch
    from a given value onward.
    """

    def extract_sketch_values(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values, sizes = unpack_sketches(chunk["sketch"])
        return np.repeat(np.arange(len(chunk)), sizes), values.view(np.uint64), values

    finder = SharedKeyFinder(
        compute_shard_count(
            sketches.sparkSession,
            sketches.count() * likeness.sketch_size,
            RECORDS_PER_BATCH,
        )
    )
    doc_values = checkpoint_to_storage(
        finder.find(sketches, "sketch", extract_sketch_values).selectExpr(
            "doc_id", "note AS value"
        )
    )
    doc_frequencies = (
        doc_values.groupBy("value")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("value")
    )
    postings = checkpoint_to_storage(
        skewed_lookup_join(doc_values, doc_frequencies, "value", "inner")
        .withColumn("place", row_number().over(frequency_window))
        .join(sketches.drop("sketch"), "doc_id")
        .filter(col("place") >= likeness.least_overlap(col("n_shingles")))
        .selectExpr(
            "value",
            "doc_id",
            f"place / least(n_shingles, {likeness.sketch_size}) AS common",
        )
    )
    release(doc_values)
    return postings


def _build_candidate_clusters(postings: DataFrame) -> DataFrame:
    """Pair each `doc_id` with the `centre` of each shared posting list: the member with the fewest rarer values.

    Lists with the same center merge into one cluster, so a group of duplicates isn't reprocessed for each shared value.
    """
    center = F.min(struct(-col("common"), "doc_id"))["doc_id"].alias("centre")
    centers = (
        postings.groupBy("value")
        .agg(count("*").alias("members"), center)
        .filter("members > 1")
    )
    return (
        skewed_lookup_join(postings, centers, "value", "inner")
        .select("doc_id", "centre")
        .distinct()
    )


def _find_edges_to_centers(
    clusters: DataFrame, candidate_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the (member, center) pairs that pass the sketch estimate and then the exact similarity check."""

    def join_doc_columns(edges: DataFrame, *columns: str) -> DataFrame:
        for endpoint in ("source", "target"):
            endpoint_docs = candidate_docs.select("doc_id", *columns).toDF(
                endpoint, *(f"{endpoint}_{name}" for name in columns)
            )
            edges = skewed_lookup_join(edges, endpoint_docs, endpoint, "inner")
        return edges

    def filter_by_estimate(batches: Batches) -> Batches:
        for batch in batches:
            sketches = (
                to_padded_matrix(batch["source_sketch"]),
                to_padded_matrix(batch["target_sketch"]),
            )
            sizes = (
                batch["source_n_shingles"].to_numpy(),
                batch["target_n_shingles"].to_numpy(),
            )
            yield batch.select(["source", "target"]).filter(
                likeness.may_be_alike(*sketches, *sizes)
            )

    def verify_pairs(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(
            iter_text_chunks(batches, "source_text"), "target_text"
        ):
            shingle_sets = (
                likeness.shingle_sets(Texts.of(chunk[column]))
                for column in ("source_text", "target_text")
            )
            yield chunk.select(["source", "target"]).filter(
                list(map(likeness.are_alike, *shingle_sets))
            )

    pairs = clusters.toDF("source", "target").filter("source <> target")
    likely_pairs = map_batches(
        join_doc_columns(pairs, "n_shingles", "sketch"),
        filter_by_estimate,
        _EDGE_SCHEMA,
    )
    return checkpoint_to_storage(
        map_batches(join_doc_columns(likely_pairs, "text"), verify_pairs, _EDGE_SCHEMA)
    )


def _find_cross_group_candidates(
    candidate_docs: DataFrame, groups: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the documents, with their `group`, that share enough shingles (`n_foreign`) with other groups to match.

    The exact count rules out documents that combine a shared passage with some unique text, for which sketches would
    leave many borderline pairs.
    """

    def extract_shingles(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingle_sets = likeness.shingle_sets(Texts.of(chunk["text"]))
        row_indices = np.repeat(np.arange(len(chunk)), list(map(len, shingle_sets)))
        return (
            row_indices,
            np.concatenate(shingle_sets).view(np.uint64),
            chunk["member"].to_numpy()[row_indices],
        )

    with_groups = lookup_join(candidate_docs, groups.toDF("doc_id", "group"), "doc_id")
    with_groups = with_groups.withColumn("group", coalesce("group", "doc_id"))
    total_shingles = candidate_docs.agg(F.sum("n_shingles")).first()[0] or 0
    finder = SharedKeyFinder(
        compute_shard_count(
            candidate_docs.sparkSession, total_shingles, RECORDS_PER_BATCH
        )
    )
    shared_shingles = finder.find(
        with_groups.selectExpr("group AS doc_id", "doc_id AS member", "text"),
        "text",
        extract_shingles,
    )
    cross_group_counts = shared_shingles.groupBy(col("note").alias("doc_id")).agg(
        count("*").alias("n_foreign")
    )
    with_counts = with_groups.select("doc_id", "group", "n_shingles").join(
        cross_group_counts, "doc_id"
    )
    return with_counts.filter(
        likeness.is_enough(col("n_foreign"), col("n_shingles"), col("n_foreign"))
    )


def _find_cross_group_edges(
    members: DataFrame,
    candidate_docs: DataFrame,
    likeness: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    """Return edges that connect all groups with near duplicates among the `members` of the same cluster.

    Each cluster is partitioned into bands: first the members outside its largest group (`stray_bands`), then that
    group (`main_bands`). A tile pairs a band of the first kind with itself or a later band, so members of the largest
    group, however many, are never compared with each other. Long texts count as several rows when sizing bands.
    """
    group_sizes = members.groupBy("centre", "group").agg(
        expr(f"sum(1 + n_shingles DIV {_SHINGLES_PER_ROW}) AS size")
    )
    multi_group_clusters = (
        group_sizes.groupBy("centre")
        .agg(
            expr("max(struct(size, group)).group AS main_group"),
            expr(f"ceil(max(size) / {tile_rows}) AS main_bands"),
            expr(f"ceil((sum(size) - max(size)) / {tile_rows}) AS stray_bands"),
        )
        .filter("stray_bands > 0")
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("centre")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_expr = (
        "pmod(xxhash64(doc_id), IF(group = main_group, main_bands, stray_bands))"
    )
    band_expr = f"IF(group = main_group, stray_bands, 0) + {bucket_expr}"
    partner_bands_expr = (
        "sequence(0L, stray_bands + IF(group = main_group, 0, main_bands) - 1)"
    )
    tiled = (
        skewed_lookup_join(members, multi_group_clusters, "centre", "inner")
        .withColumn("earlier", collect_list("centre").over(preceding_window))
        .join(candidate_docs.drop("n_shingles"), "doc_id")
        .selectExpr(
            "*", f"{band_expr} AS band", f"explode({partner_bands_expr}) AS partner"
        )
        .selectExpr(
            *(
                "centre",
                "least(band, partner) AS low_band",
                "greatest(band, partner) AS high_band",
                "band",
            ),
            *(
                "doc_id",
                "group",
                "n_shingles",
                "n_foreign",
                "earlier",
                "sketch",
                "text",
            ),
        )
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile.combine_chunks().to_batches()[0], likeness)

    return tiled.groupBy("centre", "low_band", "high_band").applyInArrow(
        find_edges, _EDGE_SCHEMA
    )


def _find_tile_edges(tile: pa.RecordBatch, likeness: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of verified edges over the groups that have near duplicates in a tile."""

    @cache
    def get_shingles(row: int) -> np.ndarray:
        return likeness.shingle_sets(Texts.of(tile["text"].slice(row, 1)))[0]

    groups = tile["group"].to_numpy().copy()
    edges = []
    for left, right in _generate_candidate_pairs(tile, likeness):
        if groups[left] != groups[right] and likeness.are_alike(
            get_shingles(left), get_shingles(right)
        ):
            groups[groups == groups[right]] = groups[left]
            edges.append((left, right))
    return pa.table(
        [tile["doc_id"].take(rows) for rows in np.array(edges, int).reshape(-1, 2).T],
        ["source", "target"],
    )


def _generate_candidate_pairs(
    tile: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[list[int]]:
    """Yield a tile's row pairs that pass the sketch estimate. A pair in several clusters comes only from the first."""
    column_names = ("doc_id", "group", "n_shingles", "n_foreign", "band")
    doc_ids, groups, sizes, cross_group_counts, bands = (
        tile[name].to_numpy() for name in column_names
    )
    low_rows, high_rows = (
        np.flatnonzero(bands == tile[name][0].as_py())
        for name in ("low_band", "high_band")
    )
    is_candidate = likeness.is_enough(
        np.minimum(cross_group_counts[low_rows, None], cross_group_counts[high_rows]),
        sizes[low_rows, None],
        sizes[high_rows],
    )
    is_candidate &= groups[low_rows, None] != groups[high_rows]
    low_indices, high_indices = np.nonzero(
        is_candidate
        & (
            (bands[low_rows, None] < bands[high_rows])
            | (doc_ids[low_rows, None] < doc_ids[high_rows])
        )
    )

    sketches = to_padded_matrix(tile["sketch"])
    earlier_centers = to_padded_matrix(tile["earlier"])
    for start in range(0, len(low_indices), _PAIR_BATCH_SIZE):
        pairs = np.stack(
            [
                low_rows[low_indices[start : start + _PAIR_BATCH_SIZE]],
                high_rows[high_indices[start : start + _PAIR_BATCH_SIZE]],
            ]
        )
        pairs = pairs[:, ~has_common_value(*earlier_centers[pairs])]
        yield from pairs[
            :, likeness.may_be_alike(*sketches[pairs], *sizes[pairs])
        ].T.tolist()
