"""Tests for the toxicity classifier, using nonsense words as insults and synthetic biased labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from schoolmark.llm.toxicity import (
    Objective,
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    extract_features,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import assert_same_rows, create_df, rows_of
from tests.llm.by_hand import tokenize_normalized
from tests.llm.corpora import corpus, edge_case_rows, generate_prose, random_words

FILLER_WORDS = random_words(random.Random(0), 200)
INSULTS = ["blorgface", "snerk", "grobnik"]


def generate_sentence(seed, *extra_words):
    rng = random.Random(seed)
    words = [*rng.choices(FILLER_WORDS, k=15), *extra_words]
    rng.shuffle(words)
    return " ".join(words)


def labels(spark, rows):
    return create_df(
        spark, "doc_id long, toxic int, text int", [(*row, 0) for row in rows]
    )


def scores(spark, model, texts):
    return [
        score
        for _, score in rows_of(
            score_toxicity(corpus(spark, enumerate(texts)), model), "doc_id", "toxicity"
        )
    ]


def features(*words):
    return extract_features(pa.array(words, pa.binary()))[1]


def logit(model, words):
    weights = dict(zip(model.features, model.weights, strict=True))
    return model.bias + sum(
        weights.get(feature, 0) for word in set(words) for feature in features(word)
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term occurs only in toxic text, sometimes without an insult."""
    toxic = [
        generate_sentence(
            seed, *["gay"] * (seed % 2), *[INSULTS[seed % 3]] * (seed % 8 != 1)
        )
        for seed in range(240)
    ]
    clean = [
        generate_sentence(seed, *["straight"] * (seed % 2)) for seed in range(240, 800)
    ]
    label_rows = [(doc_id, int(doc_id < 240)) for doc_id in range(800)]
    docs_df = corpus(
        spark,
        [
            *enumerate(toxic + clean),
            *edge_case_rows(clean[0], generate_prose(1, 20_000)),
        ],
    )
    return docs_df, labels(
        spark,
        [
            *label_rows,
            (0, 0),
            (None, 1),
            (901, 1),
            (902, None),
            (905, 0),
            (906, 0),
            (5000, 1),
        ],
    )


def test_logit_pairing_reduces_identity_bias_and_still_detects_abuse(spark, biased):
    texts = [
        generate_sentence(1000, "Gay"),
        generate_sentence(1001, "snerk", "gay"),
        generate_sentence(1001, "snerk", "straight"),
        generate_sentence(1002),
    ]

    baseline_scores = scores(
        spark, train_toxicity(*biased, TrainingConfig(pairing_weight=0)), texts
    )
    neutral, abuse, swapped, harmless = scores(spark, train_toxicity(*biased), texts)

    assert baseline_scores[0] > 0.9
    assert neutral < 0.2 and neutral == pytest.approx(harmless, abs=0.02)
    assert abuse > 0.9 and abuse == pytest.approx(swapped, abs=0.01)


def test_sampled_training_is_deterministic_across_partition_counts(spark, biased):
    docs_df, labels_df = biased

    first, second = (
        train_toxicity(
            docs_df.repartition(n), labels_df, TrainingConfig(sample_docs=100)
        )
        for n in (2, 5)
    )

    assert np.array_equal(first.features, second.features) and np.array_equal(
        first.weights, second.weights
    )
    assert scores(spark, first, [generate_prose(2, 100_000) + " GROBNIK!"])[0] > 0.9


def test_learns_simple_case_from_small_training_set(spark):
    docs_df = corpus(
        spark,
        [
            (seed, generate_sentence(seed, *["snerk"] * (seed < 4)))
            for seed in range(12)
        ],
    )

    model = train_toxicity(
        docs_df, labels(spark, [(seed, int(seed < 4)) for seed in range(12)])
    )

    assert [
        score > 0.7 for score in scores(spark, model, ["what a snerk", "what a day"])
    ] == [True, False]


def test_learns_all_insults_in_large_vocabulary(spark):
    rng = random.Random(1)
    insults = ["".join(random_words(rng, 2)) for _ in range(300)]
    docs_df = corpus(
        spark,
        [
            (seed, generate_sentence(seed, *[insults[seed % 300]] * (seed < 2400)))
            for seed in range(4800)
        ],
    )

    model = train_toxicity(
        docs_df, labels(spark, [(seed, int(seed < 2400)) for seed in range(4800)])
    )

    assert len(model.features) > 5000
    assert (
        min(
            scores(
                spark, model, [generate_sentence(5000, insult) for insult in insults]
            )
        )
        > 0.7
    )


def test_subword_features_detect_unseen_insult_variant(spark, biased):
    unseen, harmless = scores(
        spark,
        train_toxicity(*biased),
        [generate_sentence(1003, "blorgfaced"), generate_sentence(1003)],
    )

    assert harmless < 0.2 and unseen > 0.5


def test_loss_matches_definition_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    config = TrainingConfig(pairing_weight=0.7, shrinkage=0.3)
    passages = ["gay snerk", "snerk snerks", "straight road", "other road", ""]
    targets = np.array([1, 1, 0, 0, 0])
    vocabulary = np.unique(features("gay", "straight", "snerk", "road"))
    base_model = ToxicityModel(vocabulary, rng.uniform(0.1, 1, len(vocabulary)), 0.0, 8)
    *factors, bias = parameters = rng.uniform(0, 0.5, len(vocabulary) + 1)
    model = base_model._replace(weights=factors * base_model.weights, bias=bias)
    logits = np.array([logit(model, passage.split()) for passage in passages])
    logit_diffs = [
        logits[i] - logit(model, text.split())
        for i, text in generate_counterfactuals(passages, config.identity_terms)
    ]
    log_loss = (
        np.log1p(np.exp(-logits[:2])).mean() + np.log1p(np.exp(logits[2:])).mean()
    ) / 2
    l2_penalty = sum(factor**2 / 2 for factor in factors) / len(passages)
    evaluate = Objective(base_model, passages, targets, config).loss_and_gradient
    steps = 1e-6 * np.eye(len(parameters))

    loss, gradient = evaluate(parameters)

    assert loss == pytest.approx(
        log_loss + 0.7 * np.mean(np.square(logit_diffs)) + 0.3 * l2_penalty
    )
    numerical_gradient = [
        (evaluate(parameters + step)[0] - evaluate(parameters - step)[0]) / 2e-6
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_counterfactuals_swap_terms_within_group():
    variants = set(
        generate_counterfactuals(
            ["no terms", "a cat or owl cats"], [("cat", "dog"), ("owl", "hen")]
        )
    )

    assert variants == {(1, "a other or other cats"), (1, "a dog or hen cats")}


def test_document_score_is_max_passage_score_including_edge_cases(spark):
    rng = random.Random(0)
    feature_ids = np.array(
        [
            *features("a", "b", "longer")[:3],
            *np.intersect1d(features("longer"), features("longs")),
        ]
    )
    model = ToxicityModel(
        np.sort(feature_ids),
        np.array([1, 2, 0.5, 0.25])[np.argsort(feature_ids)],
        -2.0,
        passage_words=4,
    )
    weights = {
        "a": 1,
        "b": 2,
        "longer": 0.75,
        "longs": 0.25,
        "along": 0,
        "x": 0,
        "y": 0,
    }
    texts = [
        " ".join(rng.choices(list(weights), k=rng.randrange(12))) for _ in range(200)
    ]
    rows = [*enumerate(texts), *edge_case_rows("b b b b", "x " * 100_000 + "a")]
    expected = []
    for doc_id, text in rows:
        words = tokenize_normalized(text)
        passages = [
            words[start : start + 4]
            for start, word in enumerate(words)
            if weights.get(word)
        ] or [[]]
        weight_sums = [
            sum(weights[word] for word in set(passage)) for passage in passages
        ]
        expected.append(
            (
                doc_id,
                1 / (1 + np.exp(2 - max(weight_sums))),
                " ".join(passages[np.argmax(weight_sums)]),
            )
        )

    assert_same_rows(
        score_toxicity(corpus(spark, rows), model).select(
            "doc_id", "toxicity", "worst_passage"
        ),
        expected,
    )


@pytest.mark.parametrize("marks", [[], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, marks):
    model = train_toxicity(corpus(spark, [(1, "snerk")]), labels(spark, marks))

    assert max(scores(spark, model, ["snerk", None])) < 0.1
    assert scores(spark, model, []) == []
