"""Detect near-duplicate embeddings using a sharded inverted file index with product quantization (IVF-PQ).

A full vector is shuffled only to its own inverted list; the lists it probes receive just its PQ codes. The vector
is fetched for exact cosine similarity only where the codes indicate a candidate neighbor.
"""

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lumenfold.llm.arrays import (
    from_list,
    matrix_from_binary,
    matrix_to_binary,
    offsets_to_row_indices,
    to_list,
)
from lumenfold.llm.components import UnionFind, connected_components, with_components
from lumenfold.llm.corpus import deduplicate_by_key
from lumenfold.llm.exchange import settle, share
from lumenfold.llm.quantizer import ProductQuantizer, resize_vectors, normalize_vectors
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.sizes import repartition_for_compute

TILE_VECTORS = 4096
_SAMPLE_PER_LIST = 64
_PROBE_SAMPLE = 2000
_VECTORS_AT_ONCE = 256
# Tolerance for single-precision rounding errors in the index.
_SLACK = 1e-3
_CELL = ("label", "size", "shard")


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list(column)[0].reshape(len(column), -1)


def _fit_index(
    vectors: DataFrame,
    max_per_label: int,
    threshold: float,
    recall: float,
    max_sample: int,
    subspace_dimensions: int,
) -> tuple[ProductQuantizer, int]:
    """Fit the quantizer and choose the number of probes on a sample of the vectors with the most common dimension."""
    dim, num_vectors = (
        vectors.groupBy("size").count().orderBy(desc("count"), "size").first()
    )
    num_lists = max(
        min(isqrt(max_per_label), (max_sample - _PROBE_SAMPLE) // _SAMPLE_PER_LIST), 1
    )
    sample_size = min(num_lists * _SAMPLE_PER_LIST + _PROBE_SAMPLE, max_sample)
    bucket = pmod(xxhash64("id"), num_vectors)
    sampled = (
        vectors.where((col("size") == dim) & (bucket < 2 * sample_size))
        .orderBy(bucket, "id")
        .limit(sample_size)
    )
    sample = normalize_vectors(_to_matrix(sampled.select("embedding").toArrow()[0]))
    holdout_size = min(len(sample) // 2, _PROBE_SAMPLE)
    quantizer = ProductQuantizer.fit(
        sample[holdout_size:],
        num_lists,
        subspace_dimensions,
        np.sqrt(2 - 2 * threshold),
    )
    return quantizer, quantizer.sufficient_probes(
        sample[: max(holdout_size, 1)], threshold, recall
    )


def _index_vectors(
    vectors: DataFrame, quantizer: Broadcast, num_probes: int
) -> DataFrame:
    """Add the `lists` each vector probes (its own first), its PQ `codes` in that list and the quantization `error`."""

    @arrow_udf("lists array<int>, codes binary, error float")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        index = quantizer.value
        dims = embeddings.value_lengths().to_numpy()
        normalized = np.empty((len(dims), index.centroids.shape[1]), np.float32)
        for dim in np.unique(dims):
            normalized[dims == dim] = resize_vectors(
                normalize_vectors(_to_matrix(embeddings.filter(dims == dim))),
                normalized.shape[1],
            )
        lists = index.nearest_lists(normalized, num_probes).astype(np.int32)
        codes, errors = index.encode(normalized, lists[:, 0])
        columns = [
            to_list(lists.ravel(), np.arange(len(lists) + 1) * num_probes),
            matrix_to_binary(codes),
            errors,
        ]
        return pa.StructArray.from_arrays(columns, ["lists", "codes", "error"])

    return vectors.withColumn("entry", encode_embeddings("embedding")).select(
        *vectors.columns, "entry.*"
    )


def _assign_to_shards(indexed: DataFrame, num_shards: int) -> DataFrame:
    """Assign each vector to its own list's shard as a member, and its codes to each probed list's shard as a query."""
    member = array(
        struct(
            (get("lists", 0) % num_shards).alias("shard"), lit(True).alias("is_member")
        )
    )
    queries = transform(
        "lists",
        lambda i: struct(
            (i % num_shards).alias("shard"), lit(False).alias("is_member")
        ),
    )
    return indexed.select("*", inline(concat(member, array_distinct(queries)))).select(
        *(*_CELL, "id", "is_member", "codes", "error"),
        get("lists", 0).alias("own_list"),
        F.filter(
            "lists", lambda i: ~col("is_member") & (i % num_shards == col("shard"))
        ).alias("probed"),
        when(col("is_member"), col("embedding")).alias("embedding"),
    )


def _tiles(seats: DataFrame, tile_vectors: int) -> GroupedData:
    """Split the members and queries of each label's shard into blocks, and group by tile (member-query block pair)."""
    block_counts = seats.groupBy(*_CELL).agg(
        F.ceil(count_if("is_member") / tile_vectors).alias("member_blocks"),
        F.ceil(count_if(~col("is_member")) / (4 * tile_vectors)).alias("query_blocks"),
    )
    member_blocks = col("member_blocks")
    query_blocks = col("query_blocks")
    id_hash = xxhash64("id")
    row_start = pmod(id_hash, member_blocks) * query_blocks
    tile_ids = when(
        col("is_member"), sequence(row_start, row_start + query_blocks - 1)
    ).otherwise(
        sequence(
            pmod(id_hash, query_blocks), member_blocks * query_blocks - 1, query_blocks
        )
    )
    with_block_counts = join_lookup(
        seats, settle(block_counts.where("member_blocks > 0")), _CELL
    )
    tiled = with_block_counts.select(*seats.columns, explode(tile_ids).alias("tile"))
    return repartition_for_compute(tiled, *_CELL, "tile").groupBy(*_CELL, "tile")


def _squared_search_radius(errors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the triangle-inequality bound on the squared distance from a quantized vector to any true neighbor."""
    return (np.sqrt(2 - 2 * threshold) + errors) ** 2 + _SLACK


def _screen_tile(
    rows: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> pa.Table:
    """Return the rows that have a candidate neighbor in the tile, comparing member vectors with query PQ codes."""
    ids, is_member, own_lists = (
        rows[name].to_numpy() for name in ("id", "is_member", "own_list")
    )
    codes = matrix_from_binary(rows["codes"])
    sq_radii = _squared_search_radius(rows["error"].to_numpy(), threshold)
    (probed, offsets), embeddings = (
        from_list(rows["probed"]),
        rows["embedding"].combine_chunks(),
    )
    query_rows = offsets_to_row_indices(offsets)
    is_candidate = np.zeros(len(rows), bool)
    for list_id in np.intersect1d(own_lists[is_member], probed):
        list_members = np.flatnonzero(is_member & (own_lists == list_id))
        queries = query_rows[probed == list_id]
        for members in np.array_split(
            list_members, len(list_members) // _VECTORS_AT_ONCE + 1
        ):
            normalized = normalize_vectors(_to_matrix(embeddings.take(members)))
            in_radius = (
                quantizer.squared_distances(
                    normalized, own_lists[queries], codes[queries]
                )
                <= sq_radii[queries, None]
            )
            in_radius &= ids[queries, None] != ids[members]
            is_candidate[queries[in_radius.any(axis=1)]] = is_candidate[
                members[in_radius.any(axis=0)]
            ] = True
    return rows.select(["id", "shard", "is_member"]).filter(is_candidate)


def _search_tile(
    rows: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> pa.Table:
    """Return the neighbor count and smallest connected id for each vector that has neighbors in the tile."""
    ids, vertex_indices = np.unique(rows["id"].to_numpy(), return_inverse=True)
    is_member, copies, errors = (
        rows[name].to_numpy() for name in ("is_member", "copies", "error")
    )
    normalized = normalize_vectors(_to_matrix(rows["embedding"]))
    lists = _to_matrix(rows["lists"])
    codes = matrix_from_binary(rows["codes"])
    sq_radii = _squared_search_radius(errors, threshold)
    union_find = UnionFind(len(ids))
    degrees = np.zeros(len(ids), np.int64)
    for list_id in np.unique(lists[is_member, 0]):
        members = np.flatnonzero(is_member & (lists[:, 0] == list_id))
        list_queries = np.flatnonzero(~is_member & (lists == list_id).any(axis=1))
        for queries in np.array_split(
            list_queries, len(list_queries) // _VECTORS_AT_ONCE + 1
        ):
            in_radius = (
                quantizer.squared_distances(
                    normalized[queries], list_id, codes[members]
                )
                <= sq_radii[members, None]
            )
            hit_rows = in_radius.any(axis=1)
            hit_columns = in_radius.any(axis=0)
            member_hits = members[hit_rows]
            query_hits = queries[hit_columns]
            is_edge = in_radius[hit_rows][:, hit_columns] & (
                normalized[member_hits] @ normalized[query_hits].T >= threshold
            )
            # If two vectors probe each other's lists, count the pair only in the list of the greater id.
            is_mutual_probe = (lists[member_hits, :, None] == lists[query_hits, 0]).any(
                axis=1
            )
            is_edge &= ~is_mutual_probe | (
                vertex_indices[member_hits, None] > vertex_indices[query_hits]
            )
            degrees[vertex_indices[member_hits]] += is_edge @ copies[query_hits]
            degrees[vertex_indices[query_hits]] += copies[member_hits] @ is_edge
            row, column = np.nonzero(is_edge)
            union_find.unite(
                vertex_indices[member_hits[row]], vertex_indices[query_hits[column]]
            )
    return pa.table(
        {"id": ids, "links": degrees, "component": ids[union_find.roots]}
    ).filter(degrees > 0)


def _links(
    indexed: DataFrame,
    quantizer: Broadcast,
    threshold: float,
    num_shards: int,
    tile_vectors: int,
) -> DataFrame:
    """Find neighbors by screening for candidates with PQ codes, then verifying them with the full vectors."""

    def screen(tile: pa.Table) -> pa.Table:
        return _screen_tile(tile, quantizer.value, threshold)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, quantizer.value, threshold)

    quantized_tiles = _tiles(_assign_to_shards(indexed, num_shards), tile_vectors)
    candidates = settle(
        quantized_tiles.applyInArrow(
            screen, "id bigint, shard int, is_member boolean"
        ).distinct()
    )
    candidate_tiles = _tiles(candidates.join(indexed, "id"), tile_vectors)
    return settle(
        candidate_tiles.applyInArrow(
            search, "id bigint, links bigint, component bigint"
        )
    )


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    recall: float = 0.998,
    min_probes: int = 6,
    max_sample: int = 2**17,
    subspace_dimensions: int = 4,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each of `vectors` (vec_id, embedding, label).

    Vectors with the same label and dimension are neighbors if their cosine similarity is at least `threshold`.
    Each connected component is identified by its smallest `vec_id`, and that vector is kept.

    The index is trained on at most `max_sample` vectors, then populated with all of them. Every vector probes
    enough lists to reach the target `recall` for pairs at the threshold, and at least `min_probes`. PQ table lookups
    prune members that cannot be close enough, and the rest are verified by exact double-precision cosine similarity.
    Identical vectors are searched once. Edges are counted and merged in tiles of about `tile_vectors`
    members, so the full edge list is never materialized.

    A vector has no neighbors if its label is null, if it is null, empty or all zeros, or if it has a null or
    non-finite element. Rows are deduplicated by `vec_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = deduplicate_by_key(
        vectors.select(col("vec_id").cast("bigint"), "embedding", "label"),
        "vec_id",
        "embedding",
    )
    is_valid = forall("embedding", lambda x: F.abs(x) < float("inf")) & exists(
        "embedding", lambda x: x != 0
    )
    distinct = settle(
        rows.where(isnotnull("label") & is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        .withColumn("size", size("embedding"))
    )
    matches = distinct.select(
        "id", (col("copies") - 1).alias("links"), col("id").alias("component")
    )
    if (
        max_per_label := distinct.groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
    ):
        quantizer, num_probes = _fit_index(
            distinct, max_per_label, threshold, recall, max_sample, subspace_dimensions
        )
        num_probes = min(max(num_probes, min_probes), len(quantizer.centroids))
        quantizer_bc = share(vectors.sparkSession, quantizer)
        indexed = settle(_index_vectors(distinct, quantizer_bc, num_probes))
        num_shards = ceil(max_per_label / tile_vectors)
        matches = matches.union(
            _links(indexed, quantizer_bc, threshold, num_shards, tile_vectors)
        )
    components = connected_components(
        matches.where("id != component").select("id", "component")
    )
    clusters = with_components(
        matches.groupBy("id").agg(F.sum("links").alias("links")), components
    )
    linked = settle(
        distinct.join(clusters.where("links > 0"), "id").select(
            "label", "embedding", "links", "component"
        )
    )
    return (
        join_lookup(rows, linked, ["label", "embedding"], "left")
        .select(
            "vec_id",
            coalesce("links", lit(0)).alias("n_links"),
            coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )
