"""Product quantization: compress vectors to one byte per subvector, using codebooks trained on the full dataset.

Components are first quantized to integers, so all arithmetic is exact and neither the codebooks nor the codes depend
on partitioning or task retries. Vectors are not shuffled: in each iteration, every task computes partial sums per
centroid, and only the codebooks are collected to the driver.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    forall,
    lit,
    struct,
    try_sum,
    when,
)

from lumenfold.functions.numbers import is_finite
from lumenfold.llm.arrays import (
    from_list,
    matrix_from_binary,
    matrix_to_binary,
    concat_ranges,
    offsets_to_row_indices,
    to_list,
)
from lumenfold.llm.corpus import Columns, map_columns, deduplicate_by_key
from lumenfold.llm.exchange import share
from lumenfold.llm.orchard import OrchardIndex, smallest_exact_dtype
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.sizes import spread
from lumenfold.sources.folders import materialize
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store

MAX_ENTRIES = 256
# Above this value, doubles cannot represent every integer exactly.
MAX_LEVEL = 2**53

_ENTRY_SUMS_SCHEMA = "part int, entry int, members bigint, totals array<decimal(38, 0)>"
_CODEBOOKS_SCHEMA = "scale int, shape array<int>, levels array<bigint>"


@dataclass(frozen=True)
class Codebooks:
    """Quantized centroids, indexed as `entries[part, index]`. A component `x` has level `floor(scale * x)`."""

    entries: np.ndarray
    scale: int

    @cached_property
    def orchards(self) -> list[OrchardIndex]:
        return [OrchardIndex(centroids) for centroids in self.entries]

    def digest(self) -> str:
        """Return the SHA-256 of all levels as comma-separated decimals, ordered by part, entry and position."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Quantize and split vectors into subvectors, indexed as `[part, row, position]`. Zero-pad short vectors."""
        (values, offsets), (parts, _, width) = from_list(vectors), self.entries.shape
        limit = MAX_LEVEL / self.scale
        levels = np.zeros((len(vectors), parts * width), np.int64)
        levels[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            np.floor(values.clip(-limit, limit) * self.scale)
        )
        return levels.reshape(len(vectors), parts, width).swapaxes(0, 1)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id, label, embedding` per id, dropping null vectors and those with null or non-finite components."""
    label = (
        "label"
        if "label" in embeddings.columns
        else lit(None).cast("int").alias("label")
    )
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), label, col("embedding").cast("array<double>")
    )
    return spread(
        deduplicate_by_key(vectors, "vec_id", "embedding").where(
            forall("embedding", is_finite)
        )
    )


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Set each centroid to the floored mean of its assigned subvectors. Centroids of empty clusters are unchanged."""
    codebooks_bc, (parts, size, width) = (
        share(vectors.sparkSession, codebooks),
        codebooks.entries.shape,
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((parts, size), np.int64)
        totals = np.zeros((parts, size, width), object)
        for batch in batches:
            for part, points in enumerate(codebooks_bc.value.cut(batch["embedding"])):
                nearest, _ = codebooks_bc.value.orchards[part].nearest(points)
                sums = np.zeros(
                    (size, width),
                    smallest_exact_dtype(len(points) * int(np.abs(points).max())),
                )
                np.add.at(sums, nearest, points.astype(sums.dtype))
                counts[part] += np.bincount(nearest, minlength=size)
                totals[part] += sums.astype(object)
        nonempty = counts.nonzero()
        yield *nonempty, counts[nonempty], pa.array(
            totals[nonempty].tolist(), pa.list_(pa.decimal128(38, 0))
        )

    totals = expr(f"array({', '.join(f'sum(totals[{i}])' for i in range(width))})")
    sums = map_columns(
        vectors.select("embedding"), sum_partition, _ENTRY_SUMS_SCHEMA
    ).groupBy("part", "entry")
    centroids = codebooks.entries.copy()
    for part, entry, cluster_size, cluster_totals in sums.agg(
        F.sum("members"), totals
    ).collect():
        centroids[part, entry] = [
            int(total) // cluster_size for total in cluster_totals
        ]
    return replace(codebooks, entries=centroids)


def fit_codebooks(
    embeddings: DataFrame,
    *,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train a k-means codebook for each of `parts` equal-width subvectors of `embeddings` (vec_id, embedding).

    Only rows that pass `filter_valid_vectors` are used. Centroids are initialized from the vectors with the smallest
    ids, so a codebook is smaller if there are fewer vectors than `entries`, and empty if there are none. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of `parts`. Levels are clipped at `MAX_LEVEL`.
    Duplicate rows count once, but identical vectors with different ids count separately.
    """
    if not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook has from 1 to {MAX_ENTRIES} entries")
    vectors = filter_valid_vectors(embeddings)
    max_dim = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    codebooks = Codebooks(np.zeros((parts, 0, -(-max_dim // parts)), np.int64), scale)
    codebooks = replace(
        codebooks,
        entries=codebooks.cut(
            vectors.orderBy("vec_id").limit(entries).toArrow()["embedding"]
        ),
    )
    for _ in range(rounds if max_dim else 0):
        codebooks = _update_codebooks(vectors, codebooks)
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode the `embeddings` that pass `filter_valid_vectors`, returning `vec_id, label, code, error`.

    `code` has one byte per subvector: the index of the nearest centroid, with ties going to the lower index. `error`
    is the sum of squared distances to those centroids, in quantized units, or null if it overflows 64 bits. Both are
    null if a vector cannot be encoded because the codebooks are empty or were trained on shorter vectors.
    """
    codebooks_bc, (parts, size, width) = (
        share(embeddings.sparkSession, codebooks),
        codebooks.entries.shape,
    )

    @arrow_udf("code binary, error bigint")
    def encode(vectors: pa.Array) -> pa.Array:
        encodable = (vectors.value_lengths().to_numpy() <= parts * width) & (size > 0)
        codes = np.zeros((len(vectors), parts), np.uint8)
        errors = np.zeros(len(vectors), object)
        for part, points in enumerate(
            codebooks_bc.value.cut(vectors.filter(encodable)) if encodable.any() else []
        ):
            codes[encodable, part], distances = codebooks_bc.value.orchards[
                part
            ].nearest(points)
            errors[encodable] += distances.astype(object)
        columns = [
            matrix_to_binary(codes),
            pa.array(np.where(errors < 2**63, errors, None), pa.int64()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["code", "error"], mask=pa.array(~encodable)
        )

    encoded = filter_valid_vectors(embeddings).select(
        "vec_id", "label", encode("embedding").alias("coded")
    )
    return encoded.select("vec_id", "label", "coded.*")


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct `vec_id, embedding` for rows with a non-null `code`, using the midpoint of each quantization bin."""
    midpoints_bc = share(
        codes.sparkSession, (codebooks.entries + 0.5) / codebooks.scale
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = midpoints_bc.value[
                np.arange(len(midpoints_bc.value)), matrix_from_binary(batch["code"])
            ]
            yield batch["vec_id"], to_list(
                vectors.ravel(), np.arange(len(batch) + 1) * vectors[0].size
            )

    encoded = codes.where("code IS NOT NULL").select("vec_id", "code")
    return map_columns(encoded, decode, "vec_id bigint, embedding array<double>")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add `label_error`, the total `error` per label, or null on 64-bit overflow. Null labels form one group."""
    keyed = materialize(codes).withColumn("_label", struct("label"))
    total = when(count("error") == count("*"), try_sum("error"))
    totals = materialize(keyed.groupBy("_label").agg(total.alias("label_error")))
    return join_lookup(keyed, totals, "_label").drop("_label")


def save_codebooks(codebooks: Codebooks, store: Store, name: str = "codebooks") -> None:
    """Publish codebooks as a single-row table."""
    store.publish(
        name,
        from_rows(
            store.spark,
            [(codebooks.scale, codebooks.entries.shape, codebooks.entries.ravel())],
            _CODEBOOKS_SCHEMA,
        ),
    )


def load_codebooks(store: Store, name: str = "codebooks") -> Codebooks:
    scale, shape, levels = store.current(name, _CODEBOOKS_SCHEMA).first()
    return Codebooks(np.array(levels, np.int64).reshape(shape), scale)
