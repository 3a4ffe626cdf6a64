"""Candidate generation from large photo groups, without joining users to every photo in a group.

Each group (`shelf`) occupies a contiguous range of row numbers (`slot`). For a user who has seen `s` photos,
any `s + n` slots of a group contain at least `n` unseen photos, so only those slots are looked up. The result
is exact, and the cost is linear in the amount of feedback regardless of group size. When all users start
at offset 0, a short prefix of each group covers nearly all of them, and the cost is linear in the number of users.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lumenfold.functions.columns import ColumnOrName
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ordering import number_rows
from lumenfold.operators.rows import explode_range
from lumenfold.operators.sizes import fits_broadcast, measured, repartition_for_compute
from lumenfold.recommend.feedback import PAIR
from lumenfold.sources.folders import materialize


@dataclass(frozen=True)
class Shelves:
    """An index of numbered photos (`slots`), slot ranges per group (`extents`) and `seen` user-photo pairs to exclude."""

    slots: DataFrame
    extents: DataFrame
    seen: DataFrame

    @classmethod
    def arrange(
        cls, members: DataFrame, order_by: ColumnOrName, seen: DataFrame
    ) -> "Shelves":
        """Build the index from `shelf, photo_id, ...` rows, sorted by `order_by` within each group."""
        slots = number_rows(members, ["shelf", order_by], "slot").rows
        extents = slots.groupBy("shelf").agg(
            F.min("slot").alias("first_slot"), count("*").alias("shelf_size")
        )
        return cls(slots.drop("shelf"), measured(extents), seen)

    def locate(self, requests: DataFrame, n: int) -> DataFrame:
        """Add the group's slot range, and a scan `depth` sufficient for `n` unseen photos, to `user_id, shelf` rows."""
        depths = self.seen.groupBy("user_id").agg((count("*") + n).alias("depth"))
        return (
            join_lookup(requests, self.extents, "shelf")
            .join(depths, "user_id", "left")
            .fillna(n, ["depth"])
        )

    def unseen(self, requests: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the unseen photos within `depth` slots of each request's `start`, wrapping around the group."""
        spans = requests.select(
            "user_id",
            *keep_cols,
            "first_slot",
            "shelf_size",
            "start",
            least("depth", "shelf_size").alias("span")
        )
        requested_slots = explode_range(spans, "span", "step").selectExpr(
            "user_id", *keep_cols, "first_slot + (start + step) % shelf_size AS slot"
        )
        if not fits_broadcast(self.slots):
            requested_slots = materialize(requested_slots)
        return (
            join_lookup(requested_slots, self.slots, "slot")
            .drop("slot")
            .join(self.seen, PAIR, "left_anti")
        )

    def first_unseen(self, requests: DataFrame, n: int, *keep_cols: str) -> DataFrame:
        """Return a superset of the first `n` unseen photos in each request's group, possibly with duplicates.

        Every request scans the first `2 * n` photos, and falls back to its full `depth` only if fewer than `n` are unseen.
        """
        prefix_slots = sequence(
            "first_slot", col("first_slot") + least("shelf_size", lit(2 * n)) - 1
        )
        prefixes = (
            self.extents.select("first_slot", explode(prefix_slots).alias("slot"))
            .join(self.slots, "slot")
            .groupBy("first_slot")
            .agg(
                sort_array(collect_list(struct("slot", "photo_id")))["photo_id"].alias(
                    "head"
                )
            )
        )
        request_cols = ["user_id", *keep_cols, "first_slot", "shelf_size", "depth"]
        candidates = join_lookup(
            requests.select(*request_cols), measured(prefixes), "first_slot"
        )
        candidates = repartition_for_compute(candidates, "user_id")
        candidates = candidates.select(
            *request_cols, posexplode("head").alias("place", "photo_id")
        )
        flagged = candidates.join(
            self.seen.withColumn("is_seen", lit(True)), PAIR, "left"
        )
        unseen_ids = sort_array(
            collect_list(when(isnull("is_seen"), struct("place", "photo_id")))
        )["photo_id"]
        prefix_results = materialize(
            flagged.groupBy(*request_cols).agg(F.slice(unseen_ids, 1, n).alias("found"))
        )
        prefix_photos = prefix_results.select(
            "user_id", *keep_cols, explode("found").alias("photo_id")
        )
        incomplete = prefix_results.where(
            (size("found") < n) & (col("shelf_size") > 2 * n)
        )
        return (
            prefix_photos
            if incomplete.isEmpty()
            else prefix_photos.unionByName(
                self.unseen(incomplete.withColumn("start", lit(0)), *keep_cols)
            )
        )
