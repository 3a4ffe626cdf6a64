"""Language identification using a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al. (2017). It is fitted by stochastic gradient descent on a bounded sample,
and then applied to whole texts on the executors without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from itertools import pairwise, product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from lumenfold.llm.arrays import (
    extend_hashes,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from lumenfold.llm.corpus import Words, byte_slices, prepare_documents, release_memory
from lumenfold.llm.exchange import share
from lumenfold.sources.local import collect_bounded, from_rows
from lumenfold.sources.store import Store

UNDETERMINED = "und"
MAX_DOCUMENTS, MAX_BYTES = 12_000, 8 * 2**20
SUBWORD_BYTES = (2, 3, 4, 5)
# Texts are split into examples of these character lengths, so training and calibration cover short and long inputs.
EXAMPLE_LENGTHS = (8, 16, 32, 64, 128, 256)

_LETTER_PATTERN = r"\p{L}"
_CALIBRATION_SHARE = 5
_BATCH_SIZE = 16
_SUM_CHUNK_ROWS = 2**15
# Limit the bytes per inference batch, since words and subwords use tens of times the memory of the raw text.
_JUDGED_BYTES = 2**21
_MODEL_SCHEMA = "languages array<string>, embeddings array<double>, weights array<array<double>>, calibration array<double>"


def _hash_subwords(
    vocabulary: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams and offsets for each word's letters, lowercased and wrapped in `<` and `>`."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary.cast(pa.string())), r"[^\p{L}\p{M}]+", ""
    )
    delimited = pc.binary_join_element_wise("<", letters, ">", "")
    data, offsets = from_binary(pc.if_else(pc.equal(letters, ""), "", delimited))
    lengths = np.diff(offsets)
    remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    padded = np.pad(data, (0, max(SUBWORD_BYTES)))
    ngrams = np.empty((len(data), len(SUBWORD_BYTES)), np.int32)
    hashes = data.astype(np.uint64)
    for column, size in enumerate(SUBWORD_BYTES):
        hashes = extend_hashes(hashes, padded[size - 1 :][: len(data)])
        ngrams[:, column] = (hashes >> np.uint64(32)) * np.uint64(
            num_buckets
        ) >> np.uint64(32)
    counts = np.maximum(lengths[:, None] + 1 - SUBWORD_BYTES, 0).sum(axis=1)
    return ngrams[remaining_bytes[:, None] >= SUBWORD_BYTES], lengths_to_offsets(counts)


def _sum_vectors(
    vectors: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the `vectors` selected by each segment of `indices`, gathering them in chunks to bound memory use."""
    sums = np.zeros((len(offsets) - 1, vectors.shape[1]), vectors.dtype)
    for start in range(0, len(indices), _SUM_CHUNK_ROWS):
        stop = min(start + _SUM_CHUNK_ROWS, len(indices))
        start_row = np.searchsorted(offsets, start, "right") - 1
        end_row = np.searchsorted(offsets, stop)
        chunk_offsets = offsets[start_row : end_row + 1].clip(start, stop) - start
        sums[start_row:end_row] += row_sums(
            vectors.take(indices[start:stop], axis=0), chunk_offsets
        )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Length-dependent temperature scaling. At `half_evidence` subwords, logits are scaled by `sharpness / 2`."""

    sharpness: float = 1.0
    half_evidence: float = 0.0

    def probabilities(self, logits: np.ndarray, num_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (
                self.sharpness
                * num_subwords
                / np.maximum(num_subwords + self.half_evidence, 1)
            )[:, None]
        )

    @classmethod
    def fit(
        cls, logits: np.ndarray, num_subwords: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Minimize log loss by grid search. Platt-style label smoothing ensures an optimum even on separable data."""
        targets = (np.eye(logits.shape[1])[labels] * len(labels) + 1) / (
            len(labels) + logits.shape[1]
        )
        candidates = [
            cls(*params)
            for params in product(np.geomspace(0.25, 16, 19), (0, 4, 16, 64, 256))
        ]
        return min(
            candidates,
            key=lambda c: -np.sum(
                targets * np.log(c.probabilities(logits, num_subwords) + 1e-300)
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Its size depends only on the buckets, dimensions and languages, so it can be broadcast."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration = Calibration()

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count for each text. Each distinct word is embedded once."""
        words = Words.of(texts)
        ngrams, offsets = _hash_subwords(words.vocabulary, len(self.embeddings))
        sums = _sum_vectors(
            _sum_vectors(self.embeddings, ngrams, offsets), words.codes, words.offsets
        )
        num_subwords = row_sums(np.diff(offsets)[words.codes], words.offsets)
        return sums / np.maximum(num_subwords, 1)[:, None] @ self.weights, num_subwords

    def _judge(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        label_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        rejected = ~has_letter
        if self.languages:
            probabilities = self.calibration.probabilities(*self.logits(texts))
            label_indices = (probabilities.argmax(axis=1) + 1) * has_letter
            scores = probabilities.max(axis=1).round(9) * has_letter
            rejected |= scores < min_score
        predictions = pa.array([UNDETERMINED, *self.languages]).take(label_indices)
        return pa.StructArray.from_arrays(
            [predictions, scores, rejected], ["lang_pred", "score", "rejected"]
        )

    def prediction(self, df: DataFrame, min_score: float = 0.6) -> Column:
        """Return a struct of `lang_pred`, `score` and `rejected` for the `text` column; see `identify_languages`."""
        broadcast_model = share(df.sparkSession, self)

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (batch.fill_null("") for batch in batches):
                chunks = [
                    texts[start:end] for start, end in byte_slices(texts, _JUDGED_BYTES)
                ] or [texts]
                yield pa.concat_arrays(
                    [broadcast_model.value._judge(chunk, min_score) for chunk in chunks]
                )
            release_memory()

        return predict(df["text"].cast("string"))


def _sample_texts(
    labelled_df: DataFrame,
    max_documents: int,
    max_bytes: int,
    max_languages: int,
    seed: int,
) -> pa.Table:
    """Sample up to `max_documents` distinct, untruncated texts within `max_bytes` in total, balanced by language."""
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.select(
        col("text").cast("string"), col("lang").cast("string")
    ).where("lang IS NOT NULL")
    language_counts = collect_bounded(
        labelled_df.groupBy("lang").count(), max_languages, "languages"
    )
    hashed_df = labelled_df.withColumn("draw", xxhash64("text", "lang", lit(seed)))
    # Expected rank of a text in a random ordering of its language. Sorting by it interleaves the languages.
    expected_rank = pmod("draw", 2**40) / 2**40 * col("size")
    candidates_df = (
        hashed_df.join(
            broadcast(from_rows(spark, language_counts, "lang string, size bigint")),
            "lang",
        )
        .where(expected_rank < max_documents)
        .where(col("text").rlike(_LETTER_PATTERN))
        .select(expected_rank.alias("place"), "draw", octet_length("text"))
        .distinct()
        .orderBy("place", "draw")
        .limit(max_documents)
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for _, text_hash, text_bytes in candidates_df.collect():
        if text_bytes <= remaining_bytes:
            sampled_hashes.append((text_hash,))
            remaining_bytes -= text_bytes
    texts = (
        hashed_df.join(
            broadcast(from_rows(spark, sampled_hashes, "draw bigint")), "draw"
        )
        .distinct()
        .toArrow()
    )
    return texts.sort_by([("lang", "ascending"), ("draw", "ascending")])


def _split_into_examples(
    texts: pa.ChunkedArray, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Split each whole text into examples of random `EXAMPLE_LENGTHS`; return them with their source text indices."""
    split_texts = []
    for text in texts.to_pylist():
        ends = rng.choice(EXAMPLE_LENGTHS, len(text) // min(EXAMPLE_LENGTHS)).cumsum()
        split_texts.append(
            [
                text[start:end]
                for start, end in pairwise(
                    [0, *ends[ends < len(text)].tolist(), len(text)]
                )
            ]
        )
    examples = pa.array(split_texts, pa.list_(pa.string()))
    return examples.flatten(), examples.value_parent_indices().to_numpy()


def _run_sgd(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    min_steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Minimize log loss in place with at least `min_steps` of mini-batch SGD, decaying the learning rate to zero.

    Training runs for whole epochs over the shuffled examples, so every example is used.
    """
    words = Words.of(texts)
    ngrams, word_offsets = _hash_subwords(words.vocabulary, len(model.embeddings))
    ngram_counts = np.diff(word_offsets)
    word_counts = np.diff(words.offsets)
    order = np.concatenate(
        [
            rng.permutation(len(texts))
            for _ in range(ceil(min_steps * _BATCH_SIZE / len(texts)))
        ]
    )
    batches = np.split(order, range(_BATCH_SIZE, len(order), _BATCH_SIZE))
    for step_size, batch in zip(
        np.linspace(learning_rate, 0, len(batches), endpoint=False),
        batches,
        strict=True,
    ):
        codes = words.codes[concat_ranges(words.offsets[batch], word_counts[batch])]
        ngram_ids, columns = np.unique(
            ngrams[concat_ranges(word_offsets[codes], ngram_counts[codes])],
            return_inverse=True,
        )
        rows = np.repeat(
            offsets_to_row_indices(lengths_to_offsets(word_counts[batch])),
            ngram_counts[codes],
        )
        counts = np.zeros((len(batch), len(ngram_ids)))
        np.add.at(counts.ravel(), rows * len(ngram_ids) + columns, 1.0)
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        mean_embeddings = frequencies @ model.embeddings[ngram_ids]
        errors = _softmax(mean_embeddings @ model.weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        model.embeddings[ngram_ids] -= frequencies.T @ (
            step_size * errors @ model.weights.T
        )
        model.weights[:] -= step_size * mean_embeddings.T @ errors


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    max_languages: int = 2_000,
    buckets: int = 2**17,
    dimensions: int = 8,
    steps: int = 3_000,
    rate: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the rows of `labelled_df` (text, lang) that have a language and at least one letter.

    The sample is limited to `max_documents` texts and `max_bytes` in total. Texts are deduplicated and never
    truncated. Every fifth text per language is held out to calibrate the probabilities. Raises an error if there
    are more than `max_languages` languages.
    """
    sample = _sample_texts(labelled_df, max_documents, max_bytes, max_languages, seed)
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    # Initialize embeddings to zero so that subwords unseen in training do not favour any language.
    weights = rng.normal(size=(dimensions, len(languages)))
    model = LanguageModel(tuple(languages), np.zeros((buckets, dimensions)), weights)
    if not len(sample):
        return model
    texts, doc_indices = _split_into_examples(sample["text"], rng)
    held_out = (concat_ranges(1, np.bincount(labels)) % _CALIBRATION_SHARE == 0)[
        doc_indices
    ]
    labels = labels[doc_indices]
    _run_sgd(model, texts.filter(~held_out), labels[~held_out], steps, rate, rng)
    if not held_out.any():
        return model
    return replace(
        model,
        calibration=Calibration.fit(
            *model.logits(texts.filter(held_out)), labels[held_out]
        ),
    )


def save_language_model(
    model: LanguageModel, store: Store, name: str = "language_model"
) -> None:
    """Publish the model as a single-row table."""
    row = (
        model.languages,
        model.embeddings.ravel(),
        model.weights.tolist(),
        astuple(model.calibration),
    )
    store.publish(name, from_rows(store.spark, [row], _MODEL_SCHEMA))


def load_language_model(store: Store, name: str = "language_model") -> LanguageModel:
    languages, embeddings, weights, calibration = store.current(
        name, _MODEL_SCHEMA
    ).first()
    embeddings = np.reshape(embeddings, (-1, len(weights)))
    return LanguageModel(
        tuple(languages), embeddings, np.array(weights), Calibration(*calibration)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.6
) -> DataFrame:
    """Return `lang_pred`, its calibrated probability `score`, and a `rejected` flag for `docs` (doc_id, text).

    Texts are never truncated. A text is rejected if its score is below `min_score`, as happens with
    ambiguous fragments and scripts unseen in training. Null texts and texts without letters are labelled
    `und` with score 0 and rejected. Ties go to the language that sorts first, and duplicate rows are
    counted once. A model trained on no data labels every text `und`, but rejects only those without
    letters.
    """
    texts_df = prepare_documents(docs)
    return texts_df.select(
        "doc_id", model.prediction(texts_df, min_score).alias("found")
    ).select("doc_id", "found.*")
