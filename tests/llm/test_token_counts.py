import os
from random import Random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from storefront.llm import token_counts
from storefront.llm.corpus import read_table
from storefront.llm.token_counts import TokenCounter, UnigramVocabulary
from storefront.llm.unigram_trie import PreTokenTrie
from tests.llm.corpora import documents, get_executed_plan, with_conflicting_columns
from tests.tables import assert_same_rows, rows


@pytest.fixture(scope="module")
def vocabulary():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return token_counts.load_vocabulary(
        f"{tokenizer_dir}/{token_counts.DEFAULT_VOCABULARY}"
    )


@pytest.fixture(scope="module")
def count_by_library(vocabulary):
    """Return a reference token counter that segments whole texts without pre-tokenization."""
    min_score = min(vocabulary.scores.values())
    fallback = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        Unigram([*fallback, *vocabulary.scores.items()], 0, byte_fallback=True)
    )
    return lambda text: len(tokenizer.encode(vocabulary.normalized(text or "")))


def find_best_segmentation(text: str, scores: dict[str, float]) -> tuple[float, int]:
    """Return the score and token count of the best segmentation, found by exhaustive search."""
    prefixes = (piece for piece in scores if text.startswith(piece))
    candidates = (
        (scores[piece], find_best_segmentation(text[len(piece) :], scores))
        for piece in prefixes
    )
    return max(
        (
            (prefix_score + score, count + 1)
            for prefix_score, (score, count) in candidates
        ),
        default=(0.0, 0),
    )


@pytest.mark.parametrize("trie_chars", [5, 10_000])
def test_trie_segmentation_matches_brute_force(trie_chars):
    rng = Random(1)
    pieces = ["▁", "a", "b", "▁a", "ab", "ba", "aab", "▁bb", "abab", "▁▁"]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    texts = ["".join(rng.choices("aabb ", k=rng.randint(1, 12))) for _ in range(300)]
    results = (
        TokenCounter(UnigramVocabulary(scores), trie_chars).measure(texts).to_pylist()
    )
    for text, result in zip(texts, results, strict=True):
        score, count = find_best_segmentation(f" {text}".replace(" ", "▁"), scores)
        assert (result["n_tokens"], result["log_probability"]) == (
            count,
            pytest.approx(score),
        )


def test_trie_stores_shared_prefixes_once():
    trie = PreTokenTrie(["to", "token", "tokenize", "tokens", "top"])
    assert len(trie) == 1 + len("token") + len("ize") + len("s") + len("p")


def test_handles_score_ties_and_unknown_characters():
    def measure_text(text: str, **options) -> tuple:
        vocabulary = UnigramVocabulary({"▁": -1.0, "a": -1.0, "▁a": -2.0}, **options)
        return tuple(TokenCounter(vocabulary).measure([text])[0].as_py().values())

    assert measure_text("") == (0, 0, 0.0)
    assert measure_text("a") == (1, 1, -2.0)
    assert measure_text("a€")[1] == 4
    assert measure_text("a€", byte_fallback=False)[1] == 2


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, small_dir, vocabulary, count_by_library
):
    texts = dict(rows(read_table(spark, small_dir, "documents"), "doc_id", "text"))
    result_df = token_counts.run_token_counts(spark, small_dir)
    counts = dict(rows(result_df, "doc_id", "n_tokens"))
    assert counts == {doc_id: count_by_library(text) for doc_id, text in texts.items()}
    bpe_token_count = sum(map(len, vocabulary.normalizer.encode(list(texts.values()))))
    assert sum(counts.values()) == pytest.approx(bpe_token_count, rel=0.03)
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_rows(spark, vocabulary, count_by_library):
    texts = [
        None,
        "",
        "   ",
        "a\n\n  b\t\r\n",
        "<s> \U0001f9ff\x00 汉字",
        "unspaced" * 20_000,
    ]
    records = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result_df = token_counts.count_tokens(
        with_conflicting_columns(documents(spark, records)), vocabulary
    )
    expected = [(doc_id, count_by_library(text)) for doc_id, text in records]
    assert_same_rows(rows(result_df, "doc_id", "n_tokens"), expected)
    assert rows(result_df)[:2] == [(0, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert rows(token_counts.count_tokens(documents(spark, []), vocabulary)) == []
