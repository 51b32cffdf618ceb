import math
from collections import Counter, defaultdict

import pytest
import sentencepiece

from rowproof.llm import queries
from rowproof.llm.segmentation import decode, sample_segmentations
from tests.helpers import make_df, rows
from tests.llm.helpers import make_documents_df, generate_text, with_conflicting_columns

EDGE_CASE_TEXTS = [
    "  two  spaces\n\ttab ",
    "▁ <s> <0x41> \0",
    "naïve 漢字 𒀀 🙂",
    "a" * 3000,
    generate_text(1, 40_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_sentencepiece_vocabulary()


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )


def enumerate_segmentations(
    text: str, model, vocabulary, alpha: float
) -> dict[tuple[int, ...], float]:
    """Return every segmentation of the text into the model's pieces, mapped to its probability."""

    def segment(suffix: str) -> list[tuple[int, ...]]:
        splits = [
            (model.piece_to_id(suffix[:length]), suffix[length:])
            for length in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail_ids)
                for piece_id, tail in splits
                if piece_id
                for tail_ids in segment(tail)
            ]
            if suffix
            else [()]
        )

    segmentations = segment(f" {text}".replace(" ", "▁"))
    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in segmentations
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, model, vocabulary
):
    expected = enumerate_segmentations("then, a cat", model, vocabulary, 0.5)
    actual = sample_segmentations(
        make_documents_df(spark, [(1, "then, a cat")]), vocabulary, len(expected) + 3
    ).collect()
    assert len(actual) == len(expected) > 100
    assert {tuple(row.ids): math.exp(row.log_prob) for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=0
    )
    assert {row.log_inclusion for row in actual} == {0}


def test_distribution_matches_sampling_without_replacement(spark, model, vocabulary):
    n = 6000
    probs = enumerate_segmentations("the in", model, vocabulary, 0.1)
    samples_df = sample_segmentations(
        make_documents_df(spark, [(doc_id, "the in") for doc_id in range(n)]),
        vocabulary,
        2,
        alpha=0.1,
    )
    counts, estimates = Counter(), defaultdict(float)
    for sample, ids, log_prob, log_inclusion in rows(
        samples_df, "sample", "ids", "log_prob", "log_inclusion"
    ):
        counts[sample, tuple(ids)] += 1
        estimates[tuple(ids)] += math.exp(log_prob - log_inclusion) / n
    for ids, first_draw_prob in probs.items():
        second_draw_prob = sum(
            prob * first_draw_prob / (1 - prob)
            for other_ids, prob in probs.items()
            if other_ids != ids
        )
        for sample, prob in ((1, first_draw_prob), (2, second_draw_prob)):
            assert counts[sample, ids] == pytest.approx(
                n * prob, abs=4 * math.sqrt(n * prob) + 2
            )
        assert estimates[ids] == pytest.approx(first_draw_prob, abs=0.02)
    assert sum(estimates.values()) == pytest.approx(1, abs=0.04)


def test_samples_are_distinct_and_decode_to_original_text(spark, model, vocabulary):
    samples_df = sample_segmentations(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary
    )
    decoded = rows(
        samples_df.select("doc_id", "ids", "decodes_exactly", decode("ids", vocabulary))
    )
    assert len({(doc_id, tuple(ids)) for doc_id, ids, *_ in decoded}) == 3 * len(
        EDGE_CASE_TEXTS
    )
    for doc_id, ids, decodes_exactly, text in decoded:
        assert decodes_exactly
        assert text == model.decode(ids) == EDGE_CASE_TEXTS[doc_id]


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark, vocabulary):
    records = [(doc_id, generate_text(doc_id % 3, 50)) for doc_id in range(12)]
    baseline = rows(
        sample_segmentations(make_documents_df(spark, records).coalesce(1), vocabulary)
    )
    assert (
        rows(
            sample_segmentations(
                make_documents_df(spark, records[::-1]).repartition(5), vocabulary
            )
        )
        == baseline
    )
    reseeded = rows(
        sample_segmentations(make_documents_df(spark, records), vocabulary, seed=1)
    )
    assert len({tuple(row[2]) for row in baseline + reseeded}) == 72


def test_sampling_handles_edge_case_rows(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (3, "again"), (3, "again"), (None, "no id")]
    )
    actual = rows(
        sample_segmentations(
            with_conflicting_columns(docs_df, "key", "ids", "sample"), vocabulary, 1
        )
    )
    assert actual[:2] == [(1, 1, [], 0.0, 0.0, True), (2, 1, [], 0.0, 0.0, True)]
    assert actual[2] == actual[3]
    assert [row[0] for row in actual] == [1, 2, 3, 3, None]
    assert rows(sample_segmentations(docs_df.limit(0), vocabulary)) == []


def test_decode_skips_control_tokens_and_replaces_invalid_utf8(
    spark, model, vocabulary
):
    token_id_lists = [
        [1, *model.encode("Hi there"), None, 2],
        [model.piece_to_id("<0xC3>")],
        [],
        None,
    ]
    tokens_df = make_df(spark, "place INT, ids ARRAY<INT>", enumerate(token_id_lists))
    assert rows(tokens_df.select("place", decode("ids", vocabulary))) == [
        (0, "Hi there"),
        (1, "\ufffd"),
        (2, ""),
        (3, ""),
    ]
