"""License detection: classify paragraphs by license family, then confirm by template matching.

The classifier is a sparse logistic regression on unigrams and bigrams. Its ``unknown`` class is
trained on hard negatives and a bounded sample of the corpus, and is calibrated on a holdout set.
A prediction is confirmed only if the paragraph also contains the license name and enough bigrams
from one of that family's notice templates.

The scan uses only built-in Spark expressions. A paragraph with no cue word for any family can only
be ``unknown``, so it is filtered out on read. The remaining paragraphs are joined to the weights
table, whose size is bounded by the notices rather than by the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise, product

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from storefront.llm.batches import softmax
from storefront.llm.corpus import read_table, deterministic_uniform
from storefront.llm.license_notices import (
    COPYRIGHT_LINE,
    HARD_NEGATIVES,
    LICENSE_NAME_WORDS,
    NOTICES,
)

UNKNOWN = "unknown"
MAX_BACKGROUND_PARAGRAPHS = 2_000
MAX_NGRAMS = 100_000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.5

# A line break ends a paragraph, unless it wraps a sentence that continues on the next line.
_PARAGRAPH_BREAK_PATTERN = r"(?<![\p{Ll},])(?<![\p{Ll},]\r)\n|\n(?=[ \t\r]*\n)"
# Match letters only, so years and version numbers don't affect the predicted family.
_WORD_PATTERN = r"\p{L}+"
_SPELLING_REPLACEMENT = ("licenc", "licens")
# Stop words are used as features only in bigrams with a content word.
_STOP_WORDS = frozenset(
    "a all an and any are as at be by can for from in into is it may no not of on or that the "
    "this to was with you".split()
)
_MIN_FRAGMENT_LENGTH = 8
_UNKNOWN_TOKEN = "?"

_VARIANTS, _HELD_BACK_EVERY = 30, 5
_DROPOUT = 0.1
_EXCERPT_WORDS = 20
_COPYRIGHT_SHARE = 0.25
_EPOCHS, _RATE, _SHRINK = 20, 0.3, 0.08


@dataclass(frozen=True)
class NoticeTemplate:
    """A known notice, stored as its bigrams (``pairs``) and license name tokens (``names``)."""

    family: str
    id: str
    pairs: Sequence[str]
    names: Sequence[str]


@dataclass(frozen=True)
class LicenseModel:
    """Linear n-gram model of each family's calibrated log odds relative to ``unknown``."""

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Sequence[NoticeTemplate]

    @property
    def cues(self) -> list[str]:
        """Prefilter keywords: every n-gram with a positive weight contains at least one."""
        ngrams = (ngram for ngram, weights in self.weights.items() if max(weights) > 0)
        return sorted(
            {max(filter(_is_content_word, ngram.split()), key=len) for ngram in ngrams}
        )


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background: int = MAX_BACKGROUND_PARAGRAPHS,
    seed: int = 0,
) -> LicenseModel:
    """Train on augmented ``notices`` and at most ``max_background`` paragraphs from ``docs``.

    Background paragraphs are labeled ``unknown``; any that resemble a notice are excluded.
    """
    families = sorted(notices)
    templates = []
    base_examples = [(0, _tokenize_text(text)) for text in HARD_NEGATIVES]
    for label, family in enumerate(families, 1):
        for index, words in enumerate(map(_tokenize_text, notices[family]), 1):
            bigrams, names = sorted(_extract_bigrams(words)), sorted(
                LICENSE_NAME_WORDS.intersection(words)
            )
            templates.append(
                NoticeTemplate(family, f"{family}/{index}", bigrams, names)
            )
            base_examples.append((label, words))
            if names and len(words) <= _EXCERPT_WORDS:
                base_examples.append(
                    (0, [_UNKNOWN_TOKEN if word in names else word for word in words])
                )
    rng = np.random.default_rng(seed)
    examples = [
        (
            label,
            _extract_ngrams(
                _augment_sentence(words, label > 0, rng) if variant else words
            ),
        )
        for label, words in base_examples
        for variant in range(_VARIANTS)
    ]
    vocabulary = sorted(
        {ngram for _, words in base_examples for ngram in _extract_ngrams(words)}
    )
    if len(vocabulary) > MAX_NGRAMS:
        raise ValueError(
            f"The notices hold more than {MAX_NGRAMS} words and word pairs."
        )
    examples += [
        (0, ngrams)
        for ngrams in _sample_background(docs, vocabulary, max_background, seed)
        if all(
            len(ngrams & set(t.pairs)) < MIN_SIMILARITY * len(t.pairs)
            for t in templates
        )
    ]

    features = [
        ngram for ngram in vocabulary if any(map(_is_content_word, ngram.split()))
    ]
    intercepts, *weight_rows = _fit_classifier(
        examples, features, len(families), rng
    ).tolist()
    weights = {ngram: row for ngram, row in zip(features, weight_rows) if any(row)}
    return LicenseModel(families, intercepts, weights, templates)


def find_license_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the paragraphs of ``docs`` (doc_id, text) that are classified as license notices.

    The output has doc_id, ``paragraph`` (zero-based index), ``family``, ``probability``, the
    family's closest ``template``, its ``similarity``, and a ``confirmed`` flag. Similarity is the
    number of shared bigrams as a fraction of the template's bigrams, or of the paragraph's if it is
    a shorter excerpt. It is 0 if any of the template's license name tokens is missing. Ties are
    broken in favor of the value that sorts last.

    Null and empty texts yield no notices, and long texts are not truncated. Duplicate rows count
    once. Empty input returns an empty result, and extra columns are ignored.
    """
    by_family = [
        dict(
            family=name,
            templates=[asdict(t) for t in model.templates if t.family == name],
        )
        for name in model.families
    ]
    schema = "id: string, pairs: array<string>, names: array<string>"
    templates = _build_model_table(
        docs, by_family, f"family: string, templates: array<struct<{schema}>>"
    )
    classified = _classify_paragraphs(_split_paragraphs(docs), model).join(
        templates, "family"
    )

    def score_template(template: Column) -> Column:
        num_bigrams = greatest(col("length") - 1, lit(_MIN_FRAGMENT_LENGTH))
        overlap = size(array_intersect(template["pairs"], "grams"))
        similarity = overlap / greatest(
            least(size(template["pairs"]), num_bigrams), lit(1)
        )
        has_license_name = size(array_except(template["names"], "grams")) == 0
        similarity = when(has_license_name, similarity).otherwise(0.0)
        return struct(similarity.alias("similarity"), template["id"].alias("template"))

    return classified.withColumn(
        "closest", array_max(transform("templates", score_template))
    ).select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        "closest.template",
        "closest.similarity",
        (col("closest.similarity") >= MIN_SIMILARITY).alias("confirmed"),
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Aggregate `find_license_notices` to one row per ``doc_id``, including a null ``doc_id``.

    ``license`` is the most probable confirmed family and ``confidence`` is its probability. If no
    family is confirmed, they are ``unknown`` and null. ``families`` lists all confirmed families.
    """
    notices = find_license_notices(docs, model)
    notice = col("notice")
    confirmed_match = when(
        notice["confirmed"], struct("notice.probability", "notice.family")
    )
    return (
        notices.select("doc_id", struct(notices.columns[1:]).alias("notice"))
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            coalesce(F.max(confirmed_match)["family"], lit(UNKNOWN)).alias("license"),
            F.max(confirmed_match)["probability"].alias("confidence"),
            sort_array(collect_set(confirmed_match["family"])).alias("families"),
            sort_array(collect_list(notice)).alias("notices"),
        )
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return each document's license family and detected notices."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_model(docs))


def _build_model_table(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """Build a broadcast table of model data in ``df``'s session; ``MAX_NGRAMS`` bounds its size."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return broadcast(df.sparkSession.range(1, numPartitions=1).select(inline(parsed)))


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = posexplode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph", "text"
    )
    return docs.select("doc_id", paragraphs)


def _tokenize(text: str) -> Column:
    normalized = replace(lower(text), *map(lit, _SPELLING_REPLACEMENT))
    return regexp_extract_all(normalized, lit(_WORD_PATTERN), 0)


def _ngrams(words_col: str) -> Column:
    next_words = F.slice(words_col, 2, size(words_col))
    bigrams = zip_with(
        words_col, next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    return array_union(words_col, bigrams)


def _classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return paragraphs with a probable family, with their ``length`` and known ``grams``."""
    classes = range(len(model.families))
    weights = {ngram: None for t in model.templates for ngram in (*t.pairs, *t.names)}
    # Every paragraph gets an empty sentinel n-gram to add the intercepts and count duplicate rows.
    weights |= {**model.weights, "": model.intercepts}
    rows = [dict(gram=ngram, weights=row) for ngram, row in weights.items()]
    weights_table = _build_model_table(
        paragraphs, rows, "gram: string, weights: array<double>"
    )

    num_copies = count_if(col("gram") == "")
    logits = array(*(F.sum(col("weights")[k]) / num_copies for k in classes))
    max_logit = array_max("logits")
    sum_exp = aggregate(
        "logits", exp(-max_logit), lambda acc, x: acc + exp(x - max_logit)
    )
    position_from_end = array_position(reverse("logits"), max_logit).cast("int")
    cues = model.cues
    return (
        paragraphs.where(exists(_tokenize("text"), lambda word: word.isin(cues)))
        .withColumns({"hash": xxhash64("text"), "words": _tokenize("text")})
        .withColumn("length", size("words"))
        .withColumn("gram", explode(array_append(_ngrams("words"), "")))
        .join(weights_table, "gram")
        .groupBy("doc_id", "paragraph", "hash", "length")
        .agg(logits.alias("logits"), collect_set("gram").alias("grams"))
        .where(max_logit > 0)
        .withColumn("family", element_at(lit(list(model.families)), -position_from_end))
        .withColumn("probability", F.round(1 / sum_exp, 9))
        .where(col("probability") >= MIN_PROBABILITY)
    )


def _sample_background(
    docs: DataFrame, vocabulary: list[str], max_docs: int, seed: int
) -> list[set[str]]:
    """Return the in-vocabulary n-grams of one paragraph from each of up to ``max_docs`` docs."""
    paragraphs = split("text", _PARAGRAPH_BREAK_PATTERN)
    sample_key = deterministic_uniform(lit(seed), "doc_id")
    known_ngrams = array_intersect(
        split(lit(",".join(vocabulary)), ","), _ngrams("words")
    )
    sampled = (
        docs.where(col("text").isNotNull() & (sample_key * docs.count() < max_docs))
        .select(
            sample_key.alias("draw"),
            paragraphs[pmod(F.hash("text"), size(paragraphs))].alias("text"),
        )
        .withColumn("words", _tokenize("text"))
        .select("draw", known_ngrams.alias("grams"))
        .orderBy("draw", "grams")
        .limit(max_docs)
    )
    return [set(ngrams) for _, ngrams in sampled.collect()]


def _tokenize_text(text: str) -> list[str]:
    return regex.findall(_WORD_PATTERN, text.lower().replace(*_SPELLING_REPLACEMENT))


def _extract_bigrams(words: list[str]) -> set[str]:
    return {" ".join(pair) for pair in pairwise(words) if _UNKNOWN_TOKEN not in pair}


def _extract_ngrams(words: list[str]) -> set[str]:
    return (set(words) - {_UNKNOWN_TOKEN}) | _extract_bigrams(words)


def _is_content_word(word: str) -> bool:
    return len(word) > 1 and word not in _STOP_WORDS


def _augment_sentence(
    words: list[str], is_notice: bool, rng: np.random.Generator
) -> list[str]:
    """Randomly apply left truncation, word dropout and, for notices, a copyright line prefix."""
    start = rng.integers(max(len(words) - _EXCERPT_WORDS, 0) + 1)
    augmented = [
        (
            word
            if word in LICENSE_NAME_WORDS or rng.random() >= _DROPOUT
            else _UNKNOWN_TOKEN
        )
        for word in words[start:]
    ]
    if is_notice and rng.random() < _COPYRIGHT_SHARE:
        return _tokenize_text(COPYRIGHT_LINE) + augmented
    return augmented


def _fit_classifier(
    examples: list[tuple[int, set[str]]],
    features: list[str],
    num_families: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit by L1-regularized SGD and calibrate; return an intercept row, then a row per feature."""
    ngram_to_id = {ngram: i for i, ngram in enumerate(features, 1)}
    feature_ids = [
        [0, *sorted(ngram_to_id[ngram] for ngram in ngrams if ngram in ngram_to_id)]
        for _, ngrams in examples
    ]
    one_hot_labels = np.eye(num_families + 1)[[label for label, _ in examples]]
    is_holdout = np.arange(len(examples)) % _HELD_BACK_EVERY == _HELD_BACK_EVERY - 1

    # Column 0 is the reference class (unknown). It stays at zero, so logits are relative to it.
    weights = np.zeros((len(features) + 1, num_families + 1))
    for lr in np.linspace(_RATE, 0, _EPOCHS, endpoint=False):
        for i in rng.permutation(np.flatnonzero(~is_holdout)):
            error = softmax(weights[feature_ids[i]].sum(axis=0)) - one_hot_labels[i]
            weights[feature_ids[i], 1:] -= lr * error[1:]
        weights[1:] -= np.clip(weights[1:], -_SHRINK * lr / _RATE, _SHRINK * lr / _RATE)

    logits = np.array(
        [weights[feature_ids[i]].sum(axis=0) for i in np.flatnonzero(is_holdout)]
    )

    def holdout_loss(params: tuple[float, float]) -> float:
        scaled = logits / params[0]
        scaled[:, 0] = params[1]
        return -np.log((softmax(scaled) * one_hot_labels[is_holdout]).sum(axis=1)).sum()

    temperature, unknown_logit = min(
        product(np.geomspace(0.5, 4, 13), np.linspace(-2, 2, 17)), key=holdout_loss
    )
    weights = weights[:, 1:] / temperature
    weights[0] -= unknown_logit
    return weights
