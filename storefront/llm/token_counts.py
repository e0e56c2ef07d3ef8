"""Token counting with a unigram model, using Viterbi segmentation over a trie of pre-tokens.

A unigram tokenizer (Kudo, 2018) segments a pre-token into the pieces with the highest total score.
The best segmentation of a prefix doesn't depend on what follows it, so the distinct pre-tokens of
each batch are stored in a trie and each node's forward score is computed once for all pre-tokens
sharing that prefix. A pre-token's terminal node holds its token count, and these counts are summed
per text. No text is shuffled, and token IDs are never materialized.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from storefront.llm.batches import iter_strings
from storefront.llm.corpus import read_table
from storefront.llm.unigram_trie import PieceIndex, PreTokenTrie

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
TRIE_CHARS = 100_000

_SPACE_MARKER = "\u2581"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces with their log probabilities and text normalization settings.

    An out-of-vocabulary character counts as one token per UTF-8 byte if ``byte_fallback`` is
    enabled, and as one token otherwise. Without a ``normalizer``, a space is prepended to the text
    and all spaces are replaced with U+2581, as in SentencePiece.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True
    normalizer: SentencePieceProcessor | None = None

    def normalized(self, text: str) -> str:
        if self.normalizer is not None:
            return self.normalizer.normalize(text)
        return text and f" {text}".replace(" ", _SPACE_MARKER)


def load_vocabulary(path: str) -> UnigramVocabulary:
    """Load a SentencePiece model. Only the process that builds the query needs the file.

    A unigram model provides its own scores. A BPE model has only ranks, so its piece probabilities
    are derived using Zipf's law. Token counts then come from the resulting unigram model and only
    approximate those produced by the BPE merges.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
    byte_fallback = any(map(model.is_byte, range(len(model))))
    return UnigramVocabulary(
        dict(zip(map(model.id_to_piece, ids), scores)), byte_fallback, model
    )


class TokenCounter:
    """Computes token statistics for batches of texts.

    Sorted pre-tokens are processed in chunks of about ``trie_chars`` characters, which bounds the
    memory used by each trie without affecting the results.
    """

    def __init__(
        self, vocabulary: UnigramVocabulary, trie_chars: int = TRIE_CHARS
    ) -> None:
        self._vocabulary = vocabulary
        self._trie_chars = trie_chars
        self._pieces = PieceIndex(vocabulary.scores, vocabulary.byte_fallback)
        self._pieces_span_lines = any("\n" in piece for piece in vocabulary.scores)

    def measure(self, texts: Iterable[str]) -> pa.StructArray:
        """Return the pre-token count, token count and total log probability of each text."""
        pre_tokens, pre_token_counts = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        ids_by_text = np.split(encoded.indices.to_numpy(), pre_token_counts.cumsum())[
            :-1
        ]
        counts, scores = self._terminal_values(encoded.dictionary)
        columns = {
            "n_pre_tokens": pre_token_counts,
            "n_tokens": np.array([counts[ids].sum() for ids in ids_by_text], int),
            "log_probability": np.array(
                [scores[ids].sum() for ids in ids_by_text], float
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def _pre_tokens(self, texts: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens and the number of pre-tokens in each text.

        Splits before each run of spaces, and around newlines unless a vocabulary piece has one.
        """
        encoded = [self._vocabulary.normalized(text).encode() for text in texts]
        text_offsets = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join([*encoded, bytes(3)]), np.uint8)
        first, second, third = _SPACE_MARKER.encode()
        is_boundary = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary[3:] &= ~is_boundary[:-3]
        if not self._pieces_span_lines:
            newlines = np.flatnonzero(data == ord("\n"))
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return pre_tokens, np.diff(np.searchsorted(offsets, text_offsets))

    def _terminal_values(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(pre_tokens), int)
        scores = np.zeros(len(pre_tokens))
        order = pc.sort_indices(pre_tokens).to_numpy()
        chunk_ids = (
            pc.utf8_length(pre_tokens).to_numpy()[order].cumsum() // self._trie_chars
        )
        for indices in filter(
            len, np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1)
        ):
            trie = PreTokenTrie(pre_tokens.take(indices).to_numpy(zero_copy_only=False))
            counts[indices], scores[indices] = trie.best_cuts(self._pieces)
        return counts, scores


def token_stats(text: Column | str, vocabulary: UnigramVocabulary) -> Column:
    """Return a struct of ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for a text.

    Null or empty text returns zeros. No special tokens are added, and special token strings in the
    input are treated as ordinary text.
    """
    counter = TokenCounter(vocabulary)

    @arrow_udf("n_pre_tokens long, n_tokens long, log_probability double")
    def compute_stats(texts: pa.Array) -> pa.Array:
        return counter.measure(iter_strings(texts))

    return compute_stats(text)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and the `token_stats` fields for each row of ``docs`` (doc_id, text).

    Texts and pre-tokens are never truncated. Duplicate rows and rows with a null ID are counted
    like any other, empty input returns no rows, and other columns are ignored.
    """
    stats = token_stats("text", vocabulary).alias("measures")
    return docs.select("doc_id", stats).select("doc_id", "measures.*")


def run_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document. The default vocabulary is loaded from TOKENIZER_DIR."""
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(model_path)
    )
