"""Neighbor search for heavy users: very active non-hub users who generate too many photo pairs to count in full.

Pairs that cannot enter a top-`n` neighbor list are pruned, and the results remain exact:

1. Sort each heavy user's photos by ascending fan count, and pair each photo with a short prefix of every list it is
   in. Together with the known pairs, this gives it `n` neighbors, the last of which sets its threshold (`bar`).
2. A photo's heavy and hub fans give an upper bound on the common fans of any unknown pair. The resulting similarity
   bound falls below the threshold once the other photo has too many fans, so each list is only scanned to that cutoff.
3. Count the candidate pairs whose tighter upper bound, computed from both photos, still meets the threshold.
4. Use lookups to count any remaining known pair that could meet the threshold once its regular fans are included.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.sets import union_by_name
from lumenfold.operators.sizes import repartition_for_compute
from lumenfold.operators.temporal import totals_as_of
from lumenfold.operators.timelines import with_running_values
from lumenfold.sources.folders import materialize

_PAIR = ["photo_id", "neighbor_id"]
_LARGEST = 2**63 - 1
_NORM = "sqrt(double(a.fans) * b.fans)"
# Each bit set in only one photo's signature implies at least one heavy fan that the other photo lacks.
_MOST_HEAVY_IN_COMMON = "least(a.heavy - bit_count(a.signature & ~b.signature), b.heavy - bit_count(b.signature & ~a.signature))"


@dataclass(frozen=True)
class NeighborRanker:
    """Ranks the top `n` neighbors by similarity rounded to `decimals`. `words` indexes the words of the hub bitmask."""

    n: int
    decimals: int
    words: range

    @property
    def common_hubs(self) -> Column:
        """The number of hub users who like both photos `a` and `b`."""
        return expr(
            " + ".join(f"bit_count(a.hubs.w{i} & b.hubs.w{i})" for i in self.words)
        )

    def similarity(self, common_fans: Column, norm: Column) -> Column:
        return floor(common_fans * 10.0**self.decimals / norm + 0.5) / 10**self.decimals

    def lists(self, pairs: DataFrame) -> DataFrame:
        """Select each photo's top `n` from `photo_id, neighbor_id, common_fans, norm`; ties go to the smaller id."""
        scored_pairs = pairs.withColumn(
            "similarity", self.similarity(col("common_fans"), col("norm"))
        ).drop("norm")
        top_neighbors = top_per_group(
            scored_pairs,
            ["photo_id"],
            [desc("similarity"), "neighbor_id"],
            self.n,
            "neighbor_rank",
        )
        return top_neighbors.select(
            "photo_id", "neighbor_rank", "neighbor_id", "common_fans", "similarity"
        )


def _build_photo_profiles(heavy_likes: DataFrame, photos: DataFrame) -> DataFrame:
    """Build a struct `a` per photo with its `heavy` fan count and bit signature. It sorts by fan count, then id."""
    signature = expr(
        "bit_or(shiftleft(1L, int(pmod(xxhash64(user_id), 64)))) AS signature"
    )
    photo_stats = (
        heavy_likes.groupBy("photo_id")
        .agg(count("*").alias("heavy"), signature)
        .join(photos, "photo_id")
    )
    return materialize(
        photo_stats.select(
            "photo_id",
            struct("fans", "photo_id", "hubs", "heavy", "signature").alias("a"),
        )
    )


def _build_user_baskets(likes: DataFrame, basket_size: int) -> DataFrame:
    """Split each user's sorted `photos` into baskets of up to `basket_size`, keyed by start offset (`place`)."""
    ranked_likes = with_running_values(
        likes, ["user_id"], ["standing"], sums={"place": lit(1)}
    )
    start_offset = expr(f"(place - 1) DIV {basket_size} * {basket_size} AS place")
    return materialize(
        ranked_likes.groupBy("user_id", start_offset).agg(
            sort_array(collect_list("a")).alias("photos")
        )
    )


def _meetings(readers: DataFrame, shelves: DataFrame, basket_size: int) -> DataFrame:
    """Pair each row's photo `a` with every other photo `b` in the first `reach` entries of its user's sorted list."""
    offsets = explode(
        sequence(lit(0).cast("bigint"), col("reach") - 1, lit(basket_size))
    )
    basket_requests = repartition_for_compute(
        readers.where("reach > 0"), "photo_id"
    ).withColumn("place", offsets)
    basket_prefix = F.slice(
        "photos", 1, least(col("reach") - col("place"), lit(basket_size)).cast("int")
    )
    candidates = join_lookup(basket_requests, shelves, ["user_id", "place"]).withColumn(
        "b", explode(basket_prefix)
    )
    return candidates.drop("photos").where("a.photo_id != b.photo_id")


def _count_cooccurrences(candidates: DataFrame, ranker: NeighborRanker) -> DataFrame:
    return candidates.groupBy("a.photo_id", col("b.photo_id").alias("neighbor_id")).agg(
        F.max(expr(_NORM)).alias("norm"),
        F.max(ranker.common_hubs).alias("common_fans"),
        count("*").alias("heavy"),
    )


def _merge_pair_counts(*pairs: DataFrame) -> DataFrame:
    """Merge the counts for each pair, adding its `heavy` common fans to `common_fans`."""
    common_fans = F.max("common_fans") + zeroifnull(F.max("heavy"))
    return (
        union_by_name(*pairs)
        .groupBy(*_PAIR)
        .agg(common_fans.alias("common_fans"), F.max("norm").alias("norm"))
    )


def _candidate_cutoff(ranker: NeighborRanker) -> Column:
    """Return the largest sort key at which a photo could meet the threshold of `a` with only heavy and hub fans."""
    max_common_fans = expr(
        " + ".join(["a.heavy", *(f"bit_count(a.hubs.w{i})" for i in ranker.words)])
    )
    unrounded_threshold = col("bar") - 0.5 * 10.0**-ranker.decimals
    max_fans = floor(
        least(
            (max_common_fans / unrounded_threshold) ** 2 / col("a.fans") * (1 + 1e-12),
            lit(2.0**62),
        )
    )
    can_only_tie = ranker.similarity(
        max_common_fans, sqrt(col("a.fans") * max_fans.cast("double"))
    ) <= col("bar")
    has_threshold = col("bar") > 0
    return struct(
        when(has_threshold, max_fans).otherwise(_LARGEST).alias("fans"),
        when(has_threshold & (max_fans > 0) & can_only_tie, col("bar_id"))
        .otherwise(_LARGEST)
        .alias("photo_id"),
    )


def _join_common_heavy_users(pairs: DataFrame, heavy_likes: DataFrame) -> DataFrame:
    """Return one row per pair `a, b` and common heavy fan, by semi-joining the smaller fan set against the larger."""
    probe_id, other_id = (
        expr(f"IF(a.heavy {op} b.heavy, a, b).photo_id") for op in ("<=", ">")
    )
    fans = join_lookup(
        materialize(pairs.withColumn("photo_id", probe_id)), heavy_likes, "photo_id"
    )
    return fans.withColumn("photo_id", other_id).join(
        heavy_likes, ["user_id", "photo_id"], "left_semi"
    )


def add_heavy_user_counts(
    known: DataFrame,
    heavy_likes: DataFrame,
    photos: DataFrame,
    ranker: NeighborRanker,
    basket_size: int,
) -> DataFrame:
    """Add co-occurrences from `heavy_likes` to the `known` pair counts, which exclude heavy users.

    Counts are exact for every pair that enters a top-`n` list. Other pairs may be undercounted or missing.
    """
    known = materialize(known)
    profiles = _build_photo_profiles(heavy_likes, photos)
    likes = join_lookup(heavy_likes, profiles, "photo_id")
    likes = materialize(likes.withColumn("standing", struct("a.fans", "a.photo_id")))
    baskets = _build_user_baskets(likes, basket_size)

    initial_counts = _count_cooccurrences(
        _meetings(likes.withColumn("reach", lit(ranker.n + 1)), baskets, basket_size),
        ranker,
    )
    thresholds = ranker.lists(_merge_pair_counts(known, initial_counts)).where(
        col("neighbor_rank") == ranker.n
    )
    thresholds = materialize(
        thresholds.selectExpr("photo_id", "similarity AS bar", "neighbor_id AS bar_id")
    )

    def can_meet_threshold(non_heavy_fans: Column) -> Column:
        upper_bound = ranker.similarity(
            non_heavy_fans + expr(_MOST_HEAVY_IN_COMMON), expr(_NORM)
        )
        return (
            isnull("bar")
            | (upper_bound > col("bar"))
            | (upper_bound == col("bar")) & expr("b.photo_id <= bar_id")
        )

    probes = join_lookup(likes, thresholds, "photo_id", "left").withColumn(
        "standing", _candidate_cutoff(ranker)
    )
    list_entries = likes.select("user_id", "standing", lit(1).alias("reach"))
    probes = materialize(
        totals_as_of(materialize(probes), list_entries, ["user_id"], "standing")
    )
    candidates = _meetings(probes, baskets, basket_size).where(
        can_meet_threshold(ranker.common_hubs)
    )

    heavy_pairs = join_lookup(
        join_lookup(known, profiles, "photo_id"),
        profiles.toDF("neighbor_id", "b"),
        "neighbor_id",
    )
    unresolved_pairs = join_lookup(
        heavy_pairs, thresholds, "photo_id", "left", keys_from=known
    )
    unresolved_pairs = unresolved_pairs.where(
        can_meet_threshold(col("common_fans")) & ~can_meet_threshold(ranker.common_hubs)
    ).select("a", "b")
    return _merge_pair_counts(
        known,
        _count_cooccurrences(candidates, ranker),
        _count_cooccurrences(
            _join_common_heavy_users(unresolved_pairs, heavy_likes), ranker
        ),
    )
