"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by binding its letter
vectors: rotating each by its position and multiplying them element-wise. A text's profile bundles
(sums) its n-gram vectors, and a language's prototype bundles all its training texts. A document is
assigned the language whose prototype has the highest cosine similarity to its profile.

Bundling is integer addition, so each task computes a partial sum and the prototypes do not depend
on how the corpus is partitioned.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import TooManyCategoriesError
from loanloom.llm.batches import (
    iter_bounded_batches,
    iter_bounded_slices,
    broadcast,
    flatten_binary_array,
    sizes_to_offsets,
)
from loanloom.llm.documents import content, doc_id

UNDETERMINED = "und"
# Set well above noise: the cosine similarity of unrelated vectors has a standard deviation of
# 1 / sqrt(dimensions), or 0.022 by default.
MIN_SCORE = 0.1
# Limit per-task matrix sizes by capping the characters, texts and n-grams processed at once.
BLOCK_CHARS = 1 << 19
TEXTS_PER_BLOCK = 256
BLOCK_NGRAMS = 512


@dataclass(frozen=True)
class HypervectorEncoder:
    """Case-insensitive encoder from texts to hypervectors. All non-letters map to a space.

    Each letter produces one n-gram, which starts at the preceding symbol.
    """

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.ngram < 2 or self.dimensions % 8:
            raise ValueError(
                "n-grams need two symbols, and dimensions come in multiples of eight"
            )

    def symbol_vector(self, symbol: str) -> np.ndarray:
        """Derive a vector from the symbol's hash, so any script works without a lookup table."""
        digest = hashlib.shake_128(f"{self.seed}:{symbol}".encode()).digest(
            self.dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8)).view(np.int8) * 2 - 1

    def bundle(
        self, texts: Sequence[str], group_ids: Sequence[int], n_groups: int
    ) -> np.ndarray:
        """Sum the texts' n-gram vectors by group, where a group is a document or a language."""
        chunks, chunk_group_ids = [], []
        for text, group_id in zip(texts, group_ids):
            padded = " " + text + " " * (self.ngram - 2)
            for start in range(0, len(text), BLOCK_CHARS):
                chunks.append(padded[start : start + BLOCK_CHARS + self.ngram - 1])
                chunk_group_ids.append(group_id)
        sums = np.zeros((n_groups, self.dimensions))
        for block in iter_bounded_slices(
            sizes_to_offsets(list(map(len, chunks))), BLOCK_CHARS
        ):
            sums += self._bundle_block(chunks[block], chunk_group_ids[block], n_groups)
        return sums

    def _bundle_block(
        self, chunks: list[str], group_ids: list[int], n_groups: int
    ) -> np.ndarray:
        """Encode each distinct n-gram once, then sum by group via a product with the counts."""
        alphabet, symbols = _encode_symbols("".join(chunks))
        ngrams, ngram_ids = _find_distinct_ngrams(symbols, len(alphabet), self.ngram)
        # N-grams that cross a chunk boundary go to an extra group, which is discarded.
        lengths = [
            n for chunk in chunks for n in (len(chunk) - self.ngram + 1, self.ngram - 1)
        ]
        group_by_position = np.repeat(
            [g for group_id in group_ids for g in (group_id, n_groups)], lengths
        )
        pair_counts = pa.array(
            ngram_ids * (n_groups + 1) + group_by_position[: len(ngram_ids)]
        ).value_counts()
        pair_keys, counts = (
            pair_counts.field(name).to_numpy() for name in ("values", "counts")
        )
        pair_ngrams, pair_groups = np.divmod(pair_keys, n_groups + 1)

        vectors = np.stack([self.symbol_vector(symbol) for symbol in alphabet])
        rotated = [
            np.roll(vectors, self.ngram - 1 - position, axis=1)
            for position in range(self.ngram)
        ]
        rotated[1][alphabet.index(" ")] = 0
        sums = np.zeros((n_groups + 1, self.dimensions), np.float32)
        for start in range(0, len(ngrams), BLOCK_NGRAMS):
            batch = ngrams[start : start + BLOCK_NGRAMS]
            ngram_vectors = rotated[0][batch[:, 0]]
            for position in range(1, self.ngram):
                ngram_vectors *= rotated[position][batch[:, position]]
            batch_pairs = np.flatnonzero(
                (pair_ngrams >= start) & (pair_ngrams < start + BLOCK_NGRAMS)
            )
            weights = np.zeros((n_groups + 1, len(batch)), np.float32)
            weights[pair_groups[batch_pairs], pair_ngrams[batch_pairs] - start] = (
                counts[batch_pairs]
            )
            sums += weights @ ngram_vectors.astype(np.float32)
        return sums[:n_groups]


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in alphabetical order, each with one row of ``prototypes``."""

    space: HypervectorEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's nearest language and cosine similarity, clipped to [0, 1]."""
        norms = np.linalg.norm(self.prototypes, axis=1)
        for profile in self.space.bundle(texts, range(len(texts)), len(texts)):
            if self.languages and profile.any():
                similarities = (
                    self.prototypes @ profile / norms / np.linalg.norm(profile)
                )
                yield self.languages[similarities.argmax()], min(
                    max(float(similarities.max()), 0.0), 1.0
                )
            else:
                yield UNDETERMINED, 0.0


def fit_language_profiles(
    docs: DataFrame,
    label: str = "lang",
    encoder: HypervectorEncoder = HypervectorEncoder(),
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per language from the full text of all labelled rows, including duplicates.

    Labels whose texts contain no letters are skipped. Every task holds all prototypes in memory, so
    more than ``max_languages`` labels raises ``TooManyCategoriesError``.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(encoder.dimensions, np.int64)
        )
        for batch in iter_bounded_batches(batches):
            labels = batch["language"].dictionary_encode()
            languages = labels.dictionary.to_pylist()
            group_ids = labels.indices.to_pylist()
            sums = encoder.bundle(
                _decode_texts(batch["content"]), group_ids, len(languages)
            )
            for language, total in zip(languages, sums):
                totals[language] += total.astype(np.int64)
        for language, total in totals.items():
            if total.any():
                yield pa.record_batch({"language": [language], "total": [total]})

    labelled_df = docs.select(F.col(label).cast("string").alias("language"), content())
    labelled_df = labelled_df.filter("language IS NOT NULL")
    if labelled_df.select("language").distinct().count() > max_languages:
        raise TooManyCategoriesError(f"{label} has more than {max_languages} languages")
    prototypes_df = (
        labelled_df.mapInArrow(
            compute_partial_sums, "language string, total array<bigint>"
        )
        .select("language", F.posexplode("total").alias("dimension", "total"))
        .groupBy("language", "dimension")
        .agg(F.sum("total").alias("total"))
        .groupBy("language")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "total")))["total"])
    )
    prototypes_by_language = dict(sorted(prototypes_df.collect()))
    prototypes = np.array(list(prototypes_by_language.values()), float).reshape(
        -1, encoder.dimensions
    )
    return LanguageProfiles(encoder, tuple(prototypes_by_language), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, including duplicates.

    Predictions use only the text. The result is ``und`` with score 0 if the text is null or has no
    letters, or if no languages were learned. Ties are broken alphabetically. Long texts are not
    truncated. Empty input returns no rows, and other columns are ignored.
    """
    predictions_df = docs.select(
        doc_id(),
        _build_prediction_column(docs.sparkSession, profiles).alias("prediction"),
    )
    return predictions_df.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved. ``languages`` defaults to all learned languages. If none were
    learned, texts cannot be classified, so only rows without any letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    allowed_languages = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = _build_prediction_column(docs.sparkSession, profiles)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _build_prediction_column(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = broadcast(spark, profiles)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(contents: pa.Array) -> pa.Array:
        offsets = flatten_binary_array(contents)[1]
        weights = np.maximum(np.diff(offsets), BLOCK_CHARS // TEXTS_PER_BLOCK)
        predictions = [
            prediction
            for rows in iter_bounded_slices(sizes_to_offsets(weights), BLOCK_CHARS)
            for prediction in broadcast_profiles.value.classify(
                _decode_texts(contents[rows])
            )
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict_language(content())


def _decode_texts(contents: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in contents.to_pylist()]


def _encode_symbols(text: str) -> tuple[list[str], np.ndarray]:
    """Return the text's alphabet, with space first, and each character's index in it."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    alphabet = {" ": 0}
    symbol_lookup = np.zeros(len(counts), np.int64)
    for character in map(chr, np.flatnonzero(counts)):
        if character.isalpha():
            symbol_lookup[ord(character)] = alphabet.setdefault(
                character.lower(), len(alphabet)
            )
    return list(alphabet), symbol_lookup[code_points]


def _find_distinct_ngrams(
    symbols: np.ndarray, n_symbols: int, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows of symbols, and the row index for each text position."""
    ngrams = np.arange(n_symbols)[:, None]
    ngram_ids = symbols
    for position in range(1, n):
        encoded = pa.array(
            ngram_ids[:-1] * n_symbols + symbols[position:]
        ).dictionary_encode()
        prefix_ids, last_symbols = np.divmod(encoded.dictionary.to_numpy(), n_symbols)
        ngrams = np.column_stack([ngrams[prefix_ids], last_symbols])
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
    return ngrams, ngram_ids
