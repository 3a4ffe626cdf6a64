"""Item-item nearest neighbors by cosine similarity over the users who liked each photo (Sarwar et al., 2001).

The result is exact and uses every like, while avoiding quadratic pair generation for very active users:

* A regular user's likes fit in one basket of bounded size. Co-occurrences are counted per photo from the baskets that
  contain it, so pairs need not be shuffled as rows; see `tallies`.
* The most active users (hubs) are each encoded as one bit in a per-photo bitmask. Their contribution to a pair's
  count is the number of shared bits, so their photos need not be paired up. A hub only generates candidates
  for the few photos that could reach a top-N list through hubs alone.
* If more than `max_hubs` users exceed the basket size, the less active ones generate pairs only where an upper bound
  shows that the pair could reach a top-N list; see `heavy_users`. Only that search needs the other pairs as a table.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    nth_value,
    sort_array,
    sqrt,
    struct,
)

from lumenfold.operators.batches import arrow_schema
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.sizes import repartition_for_compute, task_count
from lumenfold.recommend.heavy_users import NeighborRanker, add_heavy_user_counts
from lumenfold.recommend.tallies import (
    ShortIds,
    CandidateAggregator,
    rank_top_candidates,
    deal,
    pack_lists,
)
from lumenfold.sources.folders import materialize, materialize_counted
from lumenfold.sources.local import from_rows

BASKET_SIZE = 512
MAX_HUBS = 2048
DECIMALS = 9
# Target co-occurrences per task, and the maximum per photo before it is split across tasks.
TASK_MEETINGS = 6_000_000
PART_MEETINGS = 2_000_000
# Approximate number of co-occurrences converted to candidate lists per batch.
BATCH_MEETINGS = 500_000

_BASKET = "sort_array(collect_list(struct(photo_id, fans, hubs))) AS photos"

# SQL templates for word {0} of a photo's hub bitmask: all hubs, and only those more active than the current row's hub.
_ALL_HUBS = "bit_or(IF(hub_no DIV 64 = {0}, shiftleft(1L, hub_no % 64), 0L))"
_BUSIER_HUBS = "hubs.w{0} & IF(hub_no DIV 64 = {0}, ~shiftleft(-1L, hub_no % 64), IF(hub_no DIV 64 > {0}, -1L, 0L))"


def _bitmask_struct_sql(word: str, words: range) -> str:
    return f"struct({', '.join(f'{word.format(i)} AS w{i}' for i in words)})"


def _build_baskets(likes: DataFrame, *keys: str) -> DataFrame:
    return repartition_for_compute(likes, *keys).groupBy(*keys).agg(expr(_BASKET))


def _tiles(left: DataFrame, right: DataFrame, basket_size: int) -> DataFrame:
    """Hash each user's likes on both sides into baskets, and return one `photos, others` row per basket pair."""

    def count_baskets(likes: DataFrame, axis: str) -> DataFrame:
        return likes.groupBy("user_id").agg(
            ceil(count("*") / basket_size).alias(f"{axis}_parts")
        )

    def replicate_baskets(likes: DataFrame, axis: str, other_axis: str) -> DataFrame:
        bucketed = join_lookup(likes, basket_counts, "user_id").withColumn(
            axis, expr(f"pmod(xxhash64(photo_id), {axis}_parts)")
        )
        baskets = _build_baskets(bucketed, "user_id", axis, f"{other_axis}_parts")
        return baskets.selectExpr(
            "user_id",
            axis,
            f"explode(sequence(0, {other_axis}_parts - 1)) AS {other_axis}",
            "photos",
        )

    basket_counts = materialize(
        count_baskets(left, "down").join(count_baskets(right, "across"), "user_id")
    )
    join_keys = ["user_id", "down", "across"]
    left_baskets = repartition_for_compute(
        replicate_baskets(left, "down", "across"), *join_keys
    )
    return left_baskets.join(
        replicate_baskets(right, "across", "down").withColumnRenamed(
            "photos", "others"
        ),
        join_keys,
    )


def _select_hub_candidates(
    hub_likes: DataFrame, photos: DataFrame, n: int, words: range
) -> DataFrame:
    """Select the hub likes whose photo could be a top-N neighbor when a pair's only common users are hubs.

    Each pair is attributed to its least active common hub. Among that hub's photos, those with the same set of
    more active hubs have equal overlap counts, so they rank by fewest likes, then smallest id.
    Keep `n + 1` photos, since a photo is not its own neighbor, plus any that could tie with the last
    one after rounding.
    """
    group_keys = ["user_id", "busier_hubs"]
    masked_likes = hub_likes.withColumn(
        "busier_hubs", expr(_bitmask_struct_sql(_BUSIER_HUBS, words))
    )
    candidates = top_per_group(masked_likes, [*group_keys, "fans"], ["photo_id"], n + 1)
    group_window = (
        Window.partitionBy(*group_keys)
        .orderBy("fans")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    tolerance = photos.agg(sqrt(F.max("fans")) * 10.0**-DECIMALS).scalar()
    return (
        candidates.withColumn("last_fans", nth_value("fans", n + 1).over(group_window))
        .withColumn("slack", tolerance)
        .where("last_fans IS NULL OR 1 / sqrt(fans) >= 1 / sqrt(last_fans) - slack")
        .select(*hub_likes.columns)
    )


def _pairs_within_baskets(baskets: DataFrame) -> DataFrame:
    """Generate each unordered photo pair `a, b` once per basket, with the smaller id first."""
    exploded = baskets.selectExpr("photos", "posexplode(photos) AS (place, a)").where(
        "place + 1 < size(photos)"
    )
    pair_positions = exploded.selectExpr(
        "photos", "a", "explode(sequence(place + 1, size(photos) - 1)) AS place"
    )
    return pair_positions.selectExpr("a", "photos[place] AS b")


def _pairs_across_baskets(tiles: DataFrame) -> DataFrame:
    """Generate photo pairs `a, b` across each tile's two baskets, excluding self-pairs, with the smaller id first."""
    pairs = tiles.selectExpr("explode(photos) AS one", "others").selectExpr(
        "one", "explode(others) AS other"
    )
    non_self_pairs = pairs.where("one.photo_id != other.photo_id")
    return non_self_pairs.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b"
    )


def _count_cooccurrences(cooccurrences: DataFrame, ranker: NeighborRanker) -> DataFrame:
    """Count the common users of each photo pair, and emit the pair in both directions.

    Input rows are `a, b, fan`, where `a` has the smaller id and `fan` is 0 for a hub candidate.
    """
    pairs = cooccurrences.select(
        col("a.photo_id").alias("low"),
        col("b.photo_id").alias("high"),
        expr("sqrt(double(a.fans) * b.fans) AS norm"),
        ranker.common_hubs.alias("common_hubs"),
        "fan",
    )
    return (
        pairs.groupBy("low", "high")
        .agg(
            (F.sum("fan") + F.max("common_hubs")).alias("common_fans"),
            F.max("norm").alias("norm"),
        )
        .selectExpr(
            "stack(2, low, high, high, low) AS (photo_id, neighbor_id)",
            "common_fans",
            "norm",
        )
    )


def _split_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split tile batches by pair count, since a single row can expand to many pairs."""
    for batch in batches:
        sizes = (
            batch[side].value_lengths().to_numpy() for side in ("photos", "others")
        )
        _, starts = np.unique(
            np.multiply(*sizes, dtype=np.int64).cumsum() // BATCH_MEETINGS,
            return_index=True,
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _offers(
    tiles: DataFrame,
    weight: int,
    ids: ShortIds,
    words: range,
    parts: Callable[..., np.ndarray],
) -> DataFrame:
    """Emit each row's `others` as a packed candidate list for each of its `photos`.

    `weight` is 1 for a user's basket and 0 for hub candidates. Candidate bitmask words are included only where the
    source photo's own word is nonzero, so most photos need none. `parts` maps a photo's like count and hub count to
    the number of parts its candidates are split into.
    """
    key_type = (
        tiles.schema["photos"].dataType.elementType["photo_id"].dataType.simpleString()
    )
    schema = f"key {key_type}, parts bigint, own_fans bigint, fan int, size int, photos binary, fans binary"
    schema += "".join(f", own_w{i} bigint, w{i} binary" for i in words)
    batch_schema = arrow_schema(schema)
    id_dtype = np.int32 if ids.data_type == "int" else np.int64

    def build_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        sources = batch["photos"].flatten()
        candidates = batch["others"].flatten()
        row_indices = np.arange(len(batch)).repeat(
            batch["photos"].value_lengths().to_numpy()
        )
        sizes = batch["others"].value_lengths().to_numpy()
        offsets = np.append(0, sizes.cumsum())
        source_like_counts = sources.field("fans").to_numpy()
        packed_ids = pack_lists(
            (
                candidates.field("photo_id").to_numpy().astype(np.int64) - ids.first
            ).astype(id_dtype),
            offsets,
        )
        packed_counts = pack_lists(
            candidates.field("fans").cast(pa.int32()).to_numpy(), offsets
        )
        columns = [
            source_like_counts,
            np.full(len(row_indices), weight),
            sizes[row_indices],
            packed_ids.take(row_indices),
            packed_counts.take(row_indices),
        ]
        source_hub_counts = np.zeros_like(source_like_counts)
        for i in words:
            source_word, candidate_word = (
                side.field("hubs").field(i).to_numpy() for side in (sources, candidates)
            )
            source_hub_counts += np.bitwise_count(source_word.view(np.uint64))
            columns += [
                source_word,
                pack_lists(candidate_word, offsets).take(
                    pa.array(row_indices, mask=source_word == 0)
                ),
            ]
        return pa.record_batch(
            [
                sources.field("photo_id"),
                parts(source_like_counts, source_hub_counts),
                *columns,
            ],
            schema=batch_schema,
        )

    return tiles.mapInArrow(
        lambda batches: deal(map(build_candidates, _split_tile_batches(batches))),
        schema.replace("parts", "part"),
    )


def _aggregate_top_neighbors(
    candidates: DataFrame, ids: ShortIds, ranker: NeighborRanker, tasks: int
) -> DataFrame:
    """Rank neighbors from packed candidate lists. Equivalent to `ranker.lists` over all pairs in `candidates`."""

    def score_candidates(agg: CandidateAggregator) -> list[np.ndarray]:
        overlap_counts = agg.total("fan")
        for i in ranker.words:
            overlap_counts += np.bitwise_count(
                (agg.first(f"own_w{i}") & agg.first(f"w{i}")).view(np.uint64)
            )
        norm = np.sqrt(agg.first("own_fans").astype(float) * agg.first("fans"))
        scaled_similarity = np.floor(
            overlap_counts * 10.0**ranker.decimals / norm + 0.5
        ).astype(np.int64)
        return [
            np.where(agg.photos + ids.first == agg.first("key"), -1, scaled_similarity),
            overlap_counts,
        ]

    return rank_top_candidates(
        candidates, ids, score_candidates, ["units", "common_fans"], ranker.n, tasks
    ).select(
        col("key").alias("photo_id"),
        col("rank").alias("neighbor_rank"),
        col("photo_id").cast(candidates.schema["key"].dataType).alias("neighbor_id"),
        "common_fans",
        (col("units") / 10**ranker.decimals).alias("similarity"),
    )


def nearest_neighbors(
    likes: DataFrame, n: int, basket_size: int = BASKET_SIZE, max_hubs: int = MAX_HUBS
) -> DataFrame:
    """Find each photo's `n` nearest neighbors from distinct `user_id, photo_id` rows.

    Returns `photo_id, neighbor_rank, neighbor_id, common_fans, similarity`. Similarities are rounded half up to
    `DECIMALS` places, and ties are broken by the smaller neighbor id. `likes` is scanned several times.
    The result is materialized, so it is cheap to reuse.
    """
    user_counts = likes.groupBy("user_id").count()
    heavy_users, num_heavy_users = materialize_counted(
        user_counts.where(col("count") > basket_size)
    )
    hub_rows = (
        heavy_users.orderBy(desc("count"), "user_id")
        .limit(min(max_hubs, num_heavy_users))
        .collect()
    )
    hubs = from_rows(
        likes.sparkSession,
        enumerate(user_id for user_id, _ in hub_rows),
        "hub_no int, user_id bigint",
    )
    likes_with_hubs = likes.join(broadcast(hubs), "user_id", "left")
    words = range(max(len(hub_rows) - 1, 0) // 64 + 1)
    photo_stats = materialize(
        likes_with_hubs.groupBy("photo_id").agg(
            count("*").alias("fans"),
            expr(_bitmask_struct_sql(_ALL_HUBS, words)).alias("hubs"),
        )
    )
    num_regular_pairs = (
        user_counts.where(col("count") <= basket_size)
        .agg(F.sum(col("count") * col("count")))
        .first()[0]
    )
    tasks = task_count(
        likes,
        (num_regular_pairs or 0)
        + (n + 1) * sum(num_likes for _, num_likes in hub_rows),
        TASK_MEETINGS,
    )

    def join_photo_stats(df: DataFrame) -> DataFrame:
        return join_lookup(df, photo_stats, "photo_id", keys_from=likes, tasks=tasks)

    regular_likes = join_photo_stats(
        join_lookup(likes, heavy_users, "user_id", "left_anti")
        if num_heavy_users
        else likes
    )
    if hub_rows:
        hub_likes = materialize(
            join_photo_stats(likes_with_hubs.where("hub_no IS NOT NULL"))
        )
        hub_tiles = _tiles(
            hub_likes,
            materialize(_select_hub_candidates(hub_likes, photo_stats, n, words)),
            basket_size,
        )

    if num_heavy_users > len(hub_rows):
        cooccurrences = _pairs_within_baskets(
            _build_baskets(regular_likes, "user_id")
        ).withColumn("fan", lit(1))
        if hub_rows:
            cooccurrences = cooccurrences.union(
                _pairs_across_baskets(hub_tiles).withColumn("fan", lit(0))
            )
        ranker = NeighborRanker(n, DECIMALS, words)
        heavy_likes = join_lookup(
            likes_with_hubs.where("hub_no IS NULL").drop("hub_no"),
            heavy_users,
            "user_id",
            "left_semi",
        )
        pairs = add_heavy_user_counts(
            _count_cooccurrences(cooccurrences, ranker),
            materialize(heavy_likes),
            photo_stats,
            ranker,
            basket_size,
        )
        return materialize(ranker.lists(pairs))

    ids = ShortIds.of(photo_stats)
    words = words if hub_rows else range(0)
    # Sorting by like count makes the counts repeat across baskets, so they compress well.
    basket = sort_array(collect_list(struct("fans", "photo_id", "hubs")))
    baskets = (
        regular_likes.repartition(tasks, "user_id")
        .groupBy("user_id")
        .agg(basket.alias("photos"))
    )
    max_hub_likes = hub_rows[0]["count"] if hub_rows else 0

    def estimate_num_parts(
        like_counts: np.ndarray, hub_counts: np.ndarray
    ) -> np.ndarray:
        return (
            like_counts * basket_size + hub_counts * max_hub_likes - 1
        ) // PART_MEETINGS + 1

    candidates = _offers(
        baskets.withColumn("others", col("photos")), 1, ids, words, estimate_num_parts
    )
    if hub_rows:
        candidates = candidates.union(
            _offers(hub_tiles, 0, ids, words, estimate_num_parts)
        )
    return _aggregate_top_neighbors(
        candidates, ids, NeighborRanker(n, DECIMALS, words), tasks
    )
