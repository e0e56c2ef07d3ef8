"""Language identification using averaged hashed subword embeddings and a softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained by stochastic gradient descent on a bounded sample. Inference runs over full texts on the
executors, without a shuffle.

A softmax always predicts some language, so 20% of the sample is held out to calibrate two
rejection criteria: low familiarity (the fraction of subwords common in any trained language), and
low confidence on a short text, using a temperature that increases for shorter texts. A long,
familiar text with a low score is treated as a mix of trained languages and is accepted.

Familiarity has high variance over a few letters and very little over a paragraph, so its threshold
is calibrated by length. A single threshold suited to short texts would accept related languages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    regexp_instr,
    substring,
    when,
    xxhash64,
)

from storefront.llm.batches import (
    CODE_POINTS,
    lookup_code_points,
    softmax,
    iter_strings,
)
from storefront.llm.corpus import read_table, deterministic_uniform

UNDETERMINED = "und"
MAX_EXAMPLES = 16_000
EXAMPLE_CHARS = 256
MIN_CONFIDENCE = 0.5

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHAR_BATCH_SIZE = 65_536

_EMBEDDING_DIM = 16
_STEPS = 2_000
_BATCH_EXAMPLES = 32
_BAG_SUBWORDS = 64
_EMBEDDING_RATE, _OUTPUT_RATE = 1.0, 0.01

_HOLDOUT_INTERVAL = 5
_CALIBRATION_CHARS = (4, 8, 16, 32, 64, 256)
_LONG_TEXT_SUBWORDS = 500
_COMMON_MASS = 0.9
_UNFAMILIAR_QUANTILE = 0.05
_FAMILIARITY_SLACK = 0.9


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its calibration parameters.

    ``vectors`` has one row per subword bucket: its embedding, followed by 1 if it is common.
    ``floors`` has one row per language: the minimum familiarity at each ``floor_subwords`` length.
    """

    languages: tuple[str, ...]
    letters: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    short_text_heat: float = 0.0
    floor_subwords: np.ndarray | None = None
    floors: np.ndarray | None = None

    def predict(
        self, text: Column | str, min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Return a struct column of ``lang_pred``, ``score``, ``familiarity`` and ``accepted``.

        ``score`` is the probability of the predicted language. Texts that are null or have no
        letters are rejected as ``und`` with score 0, as are all texts if the model has no
        languages. Other texts get a trained language even when rejected, with ties broken by code
        point order. Long texts are not truncated.
        """

        @arrow_udf(
            "lang_pred string, score double, familiarity double, accepted boolean"
        )
        def identify(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._identify(value, min_confidence) for value in iter_strings(texts)]
            )

        return identify(text)

    def _identify(self, text: str, min_confidence: float) -> dict:
        language = UNDETERMINED
        score = 0.0
        familiarity = 0.0
        accepted = False
        if self.languages and _has_letter(text):
            logits, familiarity, num_subwords = self._read(text)
            probs = softmax(
                logits / (self.temperature + self.short_text_heat / num_subwords)
            )
            label = probs.argmax()
            language = self.languages[label]
            score = float(probs[label])
            is_reliable = score >= min_confidence or num_subwords >= _LONG_TEXT_SUBWORDS
            accepted = is_reliable and familiarity >= self._min_familiarity(
                label, num_subwords
            )
        return dict(
            lang_pred=language, score=score, familiarity=familiarity, accepted=accepted
        )

    def _min_familiarity(self, label: int, num_subwords: int) -> float:
        if self.floors is None:
            return 0.0
        return float(np.interp(num_subwords, self.floor_subwords, self.floors[label]))

    def _read(self, text: str) -> tuple[np.ndarray, float, int]:
        """Return the logits, familiarity and total subword count. The text must have a letter."""
        vector_sum = np.zeros(self.vectors.shape[1])
        num_subwords = 0
        for buckets in _iter_subword_buckets(text, self.letters):
            vector_sum += np.ones(len(buckets), np.float32) @ self.vectors.take(
                buckets, axis=0
            )
            num_subwords += len(buckets)
        return (
            vector_sum[:-1] @ self.output / num_subwords,
            float(vector_sum[-1] / num_subwords),
            num_subwords,
        )


def train_language_model(
    labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> LanguageModel:
    """Train a classifier on up to ``max_examples`` excerpts from ``labelled_docs`` (text, lang).

    The sample is stratified equally by language, and each excerpt is ``EXAMPLE_CHARS`` characters
    from a pseudorandom offset. Rows with no language or no letters are skipped, and duplicates
    count once.
    """
    letter_table = _build_letter_table()
    examples = _sample_examples(labelled_docs, max_examples, seed)
    languages = tuple(sorted({language for language, _ in examples}))
    if not languages:
        return LanguageModel(
            (), letter_table, np.zeros((0, 1), np.float32), np.zeros((0, 0))
        )
    labels = np.searchsorted(languages, [language for language, _ in examples])
    texts = np.array([text for _, text in examples], object)
    # Examples are sorted by language, so each language's first example is never held out.
    rank_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = rank_in_language % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1

    bags = [
        np.concatenate(list(_iter_subword_buckets(text, letter_table)))
        for text in texts[~is_holdout]
    ]
    embeddings, output_weights = _fit_sgd(
        bags, labels[~is_holdout], len(languages), seed
    )
    if len(languages) < _EMBEDDING_DIM:
        # The model is linear, so precomputing the product gives the same logits with less memory.
        embeddings = np.einsum("bd,dl->bl", embeddings, output_weights)
        output_weights = np.eye(len(languages))
    vectors = np.column_stack(
        [embeddings, _find_common_buckets(bags, labels[~is_holdout])]
    )
    model = LanguageModel(
        languages, letter_table, vectors.astype(np.float32), output_weights
    )
    return _calibrate_model(model, texts[is_holdout], labels[is_holdout])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the `LanguageModel.predict` fields for every row, including duplicates.

    Predictions use only ``text``, and other columns are ignored. Empty input returns no rows.
    """
    return docs.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: Sequence[str] | None = None
) -> DataFrame:
    """Filter to rows with an accepted prediction in ``languages``, keeping all columns."""
    prediction = model.predict("text")
    allowed_languages = model.languages if languages is None else languages
    return docs.where(
        prediction["accepted"] & prediction["lang_pred"].isin(list(allowed_languages))
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), *predictions.columns[1:]
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _build_letter_table() -> np.ndarray:
    """Build a code point table mapping letters and marks to lowercase and word separators to 0."""
    return np.array(
        [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
            for char in map(chr, range(CODE_POINTS))
        ],
        np.uint32,
    )


def _iter_subword_buckets(text: str, letter_table: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks of hash buckets for each word's character n-grams, including word boundaries."""
    padded = f" {text}" + " " * _MAX_SUBWORD_LENGTH
    for start in range(0, len(text) + 1, _CHAR_BATCH_SIZE):
        codes = lookup_code_points(
            padded[start : start + _CHAR_BATCH_SIZE + _MAX_SUBWORD_LENGTH], letter_table
        )
        count, is_letter = len(codes) - _MAX_SUBWORD_LENGTH, codes > 0
        first, second, third = (is_letter[shift : shift + count] for shift in range(3))
        hashes, buckets = np.ones(count, np.uint32), []
        for offset, in_word in enumerate(
            (first, first | second, second, second & third)
        ):
            hashes = (hashes + codes[offset : offset + count]) * _HASH_MULTIPLIER
            buckets.append(hashes.compress(in_word))
        yield np.concatenate(buckets) >> (32 - _BUCKET_BITS)


def _sample_examples(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> list[tuple[str, str]]:
    """Return a stratified sample of (language, excerpt), sorted by language and random draw."""
    labelled_docs = labelled_docs.select("lang", "text").where(col("lang").isNotNull())
    language_counts = (
        labelled_docs.groupBy("lang").count().limit(max_examples + 1).collect()
    )
    if len(language_counts) > max_examples:
        raise ValueError(f"{max_examples} examples are too few for so many languages.")
    if not language_counts:
        return []
    sample_rates = map_from_arrays(
        lit([language for language, _ in language_counts]),
        lit(
            [
                max_examples / len(language_counts) / count
                for _, count in language_counts
            ]
        ),
    )
    max_offset = greatest(F.length("text") - EXAMPLE_CHARS, lit(0))
    random_excerpt = substring(
        "text", pmod(xxhash64("text"), max_offset + 1) + 1, EXAMPLE_CHARS
    )
    fallback_excerpt = substring(
        "text", regexp_instr("text", lit(r"\p{L}")), EXAMPLE_CHARS
    )
    excerpt = when(random_excerpt.rlike(r"\p{L}"), random_excerpt).otherwise(
        fallback_excerpt
    )
    sampled_rows = (
        labelled_docs.withColumn(
            "draw", deterministic_uniform(lit(seed), "text") / sample_rates[col("lang")]
        )
        .where(col("text").isNotNull() & (col("draw") < 1))
        .select("lang", "draw", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_examples)
        .collect()
    )
    return [
        (language, text)
        for language, _, text in sorted(sampled_rows)
        if _has_letter(text)
    ]


def _fit_sgd(
    bags: list[np.ndarray], labels: np.ndarray, num_languages: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with minibatch SGD, resampling each example's subwords per step."""
    rng = np.random.default_rng(seed)
    bag_sizes = np.array([len(bag) for bag in bags])
    bag_starts = bag_sizes.cumsum() - bag_sizes
    buckets = np.concatenate(bags)
    # Initialize embeddings to zero so subwords unseen in training add nothing to the logits.
    embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM))
    output_weights = rng.normal(size=(_EMBEDDING_DIM, num_languages))
    for decay in np.linspace(1, 0, _STEPS, endpoint=False):
        batch = rng.integers(len(bags), size=_BATCH_EXAMPLES)
        offsets = rng.integers(bag_sizes[batch], size=(_BAG_SUBWORDS, _BATCH_EXAMPLES))
        sampled_buckets = buckets[bag_starts[batch] + offsets]
        hidden = embeddings[sampled_buckets].mean(axis=0)
        error = softmax(hidden @ output_weights)
        error[np.arange(_BATCH_EXAMPLES), labels[batch]] -= 1
        update = decay * _EMBEDDING_RATE / _BAG_SUBWORDS * (error @ output_weights.T)
        flat_indices = sampled_buckets[..., None] * _EMBEDDING_DIM + np.arange(
            _EMBEDDING_DIM
        )
        np.subtract.at(
            embeddings.ravel(),
            flat_indices.ravel(),
            np.tile(update.ravel(), _BAG_SUBWORDS),
        )
        output_weights -= decay * _OUTPUT_RATE * (hidden.T @ error)
    return embeddings, output_weights


def _find_common_buckets(bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Flag the most frequent buckets that cover ``_COMMON_MASS`` of each language's subwords."""
    is_common = np.zeros(2**_BUCKET_BITS, bool)
    for label in np.unique(labels):
        buckets = np.concatenate([bags[i] for i in np.flatnonzero(labels == label)])
        counts = np.bincount(buckets, minlength=len(is_common))
        counts_desc = np.sort(counts)[::-1]
        is_common |= (
            counts
            >= counts_desc[
                np.searchsorted(counts_desc.cumsum(), _COMMON_MASS * len(buckets))
            ]
        )
    return is_common


def _calibrate_model(
    model: LanguageModel, texts: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Fit the temperature and familiarity thresholds on holdout snippets of several lengths."""
    snippets = [text[-length:] for text in texts for length in _CALIBRATION_CHARS]
    labels = labels.repeat(len(_CALIBRATION_CHARS))
    valid_indices = [i for i, snippet in enumerate(snippets) if _has_letter(snippet)]
    if not valid_indices:
        return model
    logits, familiarity, subword_counts = map(
        np.array, zip(*(model._read(snippets[i]) for i in valid_indices))
    )
    median_lengths, thresholds = _fit_familiarity_thresholds(
        familiarity, subword_counts, labels[valid_indices], len(model.languages)
    )
    # Platt's label smoothing prevents overconfidence on a small calibration set.
    smoothing = 1 / (len(valid_indices) + 2)
    targets = (
        np.eye(len(model.languages))[labels[valid_indices]] * (1 - smoothing)
        + smoothing / logits.shape[1]
    )

    def loss(params: tuple[float, float]) -> float:
        probs = softmax(logits / (params[0] + params[1] / subword_counts)[:, None])
        return -(targets * np.log(probs + 1e-300)).sum()

    grid = product(np.geomspace(0.05, 20, 18), [0, *np.geomspace(1, 1000, 16)])
    temperature, short_text_coef = min(grid, key=loss)
    return replace(
        model,
        temperature=temperature,
        short_text_heat=short_text_coef,
        floor_subwords=median_lengths,
        floors=thresholds,
    )


def _fit_familiarity_thresholds(
    familiarity: np.ndarray,
    subword_counts: np.ndarray,
    labels: np.ndarray,
    num_languages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each length bin's median and the minimum familiarity by language (rows) and bin.

    A language with few examples or a large alphabet has lower familiarity even after training, so
    its own snippets may lower its threshold. Languages with no snippets get the lowest threshold.
    """
    num_bins = min(len(_CALIBRATION_CHARS), len(subword_counts))
    median_lengths = np.zeros(num_bins)
    thresholds = np.zeros((num_languages, num_bins))
    for bin_idx, indices in enumerate(
        np.array_split(np.argsort(subword_counts, kind="stable"), num_bins)
    ):
        median_lengths[bin_idx] = np.median(subword_counts[indices])
        thresholds[:, bin_idx] = np.quantile(familiarity[indices], _UNFAMILIAR_QUANTILE)
        for label in np.unique(labels[indices]):
            label_threshold = np.quantile(
                familiarity[indices[labels[indices] == label]], _UNFAMILIAR_QUANTILE
            )
            thresholds[label, bin_idx] = min(
                thresholds[label, bin_idx], label_threshold
            )
    thresholds[np.bincount(labels, minlength=num_languages) == 0] = thresholds.min()
    return median_lengths, _FAMILIARITY_SLACK * thresholds
