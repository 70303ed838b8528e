"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random bipolar (+1/-1) vector. A trigram is encoded by rotating its
letter vectors by two, one and zero positions and multiplying them elementwise (binding). A text's
profile is the sum of its trigram vectors (bundling), and a language's prototype is the sum of its
profiles. Each text is assigned to the prototype with the highest cosine similarity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from filmloom.llm.batches import (
    filter_texts,
    map_arrow_batches,
    map_texts,
    slice_batches,
    select_text_columns,
)
from filmloom.llm.ragged import mix64

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1024
SLICE_BYTES = 2**18
TRIGRAMS_PER_BATCH = 256


@dataclass(frozen=True)
class LanguageModel:
    """One L2-normalized prototype vector per language, sorted by language name."""

    languages: Sequence[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between random vectors."""
        return 3 / self.prototypes.shape[1] ** 0.5


@dataclass(frozen=True)
class _Trigrams:
    """Sparse trigram weights: text ``rows[i]`` has ``letters[trigrams[i]]`` with ``weights[i]``."""

    alphabet: np.ndarray
    letters: np.ndarray
    trigrams: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def count(cls, texts: pa.Array) -> "_Trigrams":
        """Count the lowercased trigrams centered on each letter, treating non-letters as spaces.

        Each weight is the rounded square root of the count, so repeated phrases do not dominate.
        """
        padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        unique_points = np.flatnonzero(np.bincount(code_points))
        alphabet = np.array(
            [ord(" "), *(point for point in unique_points if chr(point).isalpha())]
        )
        code_lookup = np.zeros(unique_points[-1] + 1, np.int64)
        code_lookup[alphabet] = np.arange(len(alphabet))
        codes = code_lookup[code_points]

        base = len(alphabet)
        rows = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
        keys = ((codes[:-2] * base + codes[1:-1]) * base + codes[2:]) * len(
            padded
        ) + rows[1:-1]
        keys = keys.astype(np.min_scalar_type(base**3 * len(padded)))[codes[1:-1] > 0]
        keys, counts = np.unique(keys, return_counts=True)
        trigram_ids, rows = np.divmod(keys.astype(np.int64), len(padded))
        is_new_trigram = np.diff(trigram_ids, prepend=-1) > 0
        letters = np.column_stack(
            np.unravel_index(trigram_ids[is_new_trigram], (base,) * 3)
        )
        return cls(
            alphabet,
            letters,
            np.cumsum(is_new_trigram) - 1,
            rows,
            np.rint(np.sqrt(counts)),
        )

    def bundle(self, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
        """Return the weighted sum of trigram vectors per group, given each text's group id."""
        # A set bit encodes -1, so elementwise multiplication is XOR.
        seeds = self.alphabet[:, None] * dimensions + np.arange(dimensions // 64)
        bits = np.unpackbits(mix64(mix64(seeds)).astype("<u8").view(np.uint8), axis=1)
        first, second, third = (
            np.packbits(np.roll(bits, shift, axis=1), axis=1) for shift in (2, 1, 0)
        )

        n_groups = group_ids.max() + 1
        entry_groups = group_ids[self.rows]
        negative_weights = np.zeros((n_groups, dimensions), np.float32)
        for start in range(0, len(self.letters), TRIGRAMS_PER_BATCH):
            a, b, c = self.letters[start : start + TRIGRAMS_PER_BATCH].T
            trigram_bits = np.unpackbits(
                first[a] ^ second[b] ^ third[c], axis=1
            ).astype(np.float32)
            entries = slice(*self.trigrams.searchsorted([start, start + len(a)]))
            flat_indices = (
                entry_groups[entries] * len(a) + self.trigrams[entries] - start
            )
            weights = np.bincount(
                flat_indices, self.weights[entries], n_groups * len(a)
            )
            negative_weights += (
                weights.astype(np.float32).reshape(n_groups, -1) @ trigram_bits
            )
        return (
            np.bincount(entry_groups, self.weights, n_groups)[:, None]
            - 2.0 * negative_weights
        )


def compute_text_profiles(texts: pa.Array, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Return an integer-valued profile per text, all zeros if the text is null or has no letters."""
    return _Trigrams.count(texts).bundle(np.arange(len(texts)), dimensions)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def fit_language_model(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit one prototype per language from rows with a ``lang`` and a ``text`` containing a letter.

    Each task emits one partial sum per language. The sums are integers, so the result does not
    depend on partitioning. To bound the model size, more than ``MAX_LANGUAGES`` labels is an error.
    """
    if dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")
    too_many_labels_msg = f"lang holds more than {MAX_LANGUAGES} labels"

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        partial_sums = {}
        for batch in slice_batches(batches):
            labels = batch["lang"].dictionary_encode()
            bundles = _Trigrams.count(batch["text"]).bundle(
                labels.indices.to_numpy(), dimensions
            )
            for language, bundle in zip(labels.dictionary.to_pylist(), bundles):
                if bundle.any():
                    partial_sums[language] = partial_sums.get(
                        language, 0
                    ) + bundle.astype(np.int64)
            if len(partial_sums) > MAX_LANGUAGES:
                raise ValueError(too_many_labels_msg)
        yield list(partial_sums), list(partial_sums.values())

    labelled_docs = docs.select("lang", "text").dropna()
    totals = (
        map_arrow_batches(
            labelled_docs, sum_profiles, "lang string, bundle array<long>"
        )
        .select("lang", posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(too_many_labels_msg)
    bundles = dict(sorted(totals))
    prototypes = np.array(list(bundles.values()), np.float64).reshape(-1, dimensions)
    return LanguageModel(list(bundles), _l2_normalize(prototypes))


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language as ``lang_pred``, with its cosine similarity (0 to 1) as ``score``.

    Only ``text`` is used. If it is null or has no letters, or the model has no languages, the
    result is ``und`` with score 0. Ties are broken by language name. Duplicate rows are preserved,
    and the output columns replace any ``keep`` columns with the same name.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    def predict_batch(batch: pa.RecordBatch) -> Sequence:
        prototypes = broadcast_prototypes.value
        if not len(prototypes):
            return [UNDETERMINED] * len(batch), np.zeros(len(batch))
        profiles = compute_text_profiles(batch["text"], prototypes.shape[1])
        similarities = (_l2_normalize(profiles) @ prototypes.T).round(9)
        label_idx = np.where(profiles.any(axis=1), similarities.argmax(axis=1), -1)
        return labels[label_idx], similarities.max(axis=1).clip(0, 1)

    schema = "lang_pred string, score double"
    return map_texts(
        select_text_columns(docs, keep), predict_batch, schema, keep, SLICE_BYTES
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep rows whose language score exceeds ``model.chance_score``, preserving all columns."""
    return filter_texts(
        docs,
        lambda df, keep: identify_languages(df, model, keep),
        col("score") > model.chance_score,
    )
