"""Train and persist models on existing photos, then score new photos in later sessions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, size, transform, when, zeroifnull

from lumenfold.learning.encoding import CodeBook
from lumenfold.learning.kmeans import Clustering
from lumenfold.learning.models import FEATURES
from lumenfold.learning.table_trees import DeepTree, TableTree
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.recommend.clusters import cluster_photos
from lumenfold.recommend.favorites import build_weighted_examples
from lumenfold.recommend.feedback import Opinions, encode_photos, photo_feature_columns
from lumenfold.sources.folders import materialize
from lumenfold.sources.store import Store

_CODES = "photo_codes"
_CENTERS = "photo_centers"
_TREE = "verdict_tree"


@dataclass(frozen=True)
class PhotoScorer:
    """An encoder, clustering model and decision tree over a photo's first color, first tag, size and orientation."""

    book: CodeBook
    clustering: Clustering
    tree: TableTree

    @classmethod
    def fit(cls, feedback: Opinions, k: int, n_init: int) -> "PhotoScorer":
        encoded, codebook = encode_photos(feedback.photos, photo_feature_columns())
        encoded = materialize(encoded.select("photo_id", col("codes").alias(FEATURES)))
        (_, clustering), tree = run_concurrently(
            encoded.sparkSession,
            lambda: cluster_photos(encoded, k, n_init),
            lambda: DeepTree().fit(build_weighted_examples(feedback.examples, encoded)),
        )
        return cls(codebook, clustering, tree)

    def save(self, store: Store, name: str) -> None:
        """Publish all three artifacts as one version, so readers never mix artifacts from different training runs."""

        def write_artifacts(staging_path: str) -> None:
            staging_store = Store(store.spark, staging_path)
            staging_store.publish_all(
                {_CODES: self.book.table, _CENTERS: self.clustering.table(store.spark)}
            )
            self.tree.save(staging_store, _TREE, list(photo_feature_columns()))

        store.publish_with(name, write_artifacts)

    @classmethod
    def load(cls, store: Store, name: str) -> "PhotoScorer":
        model_store = Store(store.spark, store.current_path(name))
        return cls(
            CodeBook.from_table(model_store.current(_CODES)),
            Clustering.from_table(model_store.current(_CENTERS)),
            TableTree.load(model_store, _TREE),
        )

    def score(self, photos: DataFrame) -> DataFrame:
        """Return each photo's `codes`, nearest `center`, `prediction`, and `unseen_values` missing from the codebook.

        An unseen value is encoded as null and makes the photo's center and prediction null.
        """
        feature_cols = photo_feature_columns()
        raw_features = photos.select(
            "photo_id", *(column.alias(name) for name, column in feature_cols.items())
        )
        unseen_values = F.filter(
            array(*feature_cols), lambda _, i: get("codes", i).isNull()
        )
        is_fully_encoded = size("unseen_values") == 0
        encoded = self.book.encode_list(
            raw_features, list(feature_cols), strict=False
        ).withColumns(
            {"unseen_values": unseen_values, FEATURES: transform("codes", zeroifnull)}
        )
        return self.tree.predict(encoded.drop(*feature_cols), "prediction").select(
            "photo_id",
            "codes",
            when(
                is_fully_encoded,
                self.clustering.center(self.clustering.assign(FEATURES)),
            ).alias("center"),
            when(is_fully_encoded, col("prediction")).alias("prediction"),
            "unseen_values",
        )
