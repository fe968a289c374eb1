"""Tests for domain posteriors on held-out texts and for sampling rates against mixture targets."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from candlelake.llm import queries
from candlelake.llm.domains import DomainClassifier, fit_domain_classifier
from candlelake.llm.mixing import (
    document_rates,
    fit_mixture,
    fit_document_rates,
    mix_documents,
)
from tests.llm.samples import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.bars import collect_tuples

TARGETS = {"de": 3, "en": 4, "fr": 3, "unheard of": 5}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    langs = rng.choices(["en", "de", "fr"], [7, 2, 1], k=900)
    rows = [
        (n, generate_words(rng, rng.randint(5, 80), lang), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        (900 + n, generate_words(rng, 20, "en") + generate_words(rng, 20, "de"))
        for n in range(50)
    ]
    rows += [(950, None), (951, ""), (None, "bad cab"), (952, "face"), (952, "face")]
    return with_conflicting_columns(
        make_documents_df(spark, [*rows, (953, "bag" * 200_000)])
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    labels_df = corpus.filter("doc_id % 2 = 0").selectExpr("doc_id", "lang AS domain")
    return fit_domain_classifier(corpus, labels_df, max_examples=300)


def totals(rows, weight_col):
    return sum(row[weight_col] * row.tokens * np.array(row.posteriors) for row in rows)


@pytest.mark.parametrize("sharpness", [1, 0.3])
def test_expected_tokens_match_targets_even_with_low_confidence_posteriors(
    corpus, classifier, sharpness
):
    model = DomainClassifier(classifier.domains, sharpness * classifier.weights)
    rows = document_rates(
        corpus, fit_mixture(corpus, model, TARGETS, budget=0.8)
    ).collect()
    target_tokens = 0.8 * sum(row.tokens for row in rows) * np.array([0.3, 0.4, 0.3])
    assert len(rows) == corpus.count() and all(0 <= row.rate <= 4 for row in rows)
    assert totals(rows, "rate") == approx(target_tokens, rel=0.005)
    assert totals(rows, "copies") == approx(target_tokens, rel=0.1)

    langs = dict(
        collect_tuples(
            corpus.filter("doc_id % 2 = 1 AND doc_id < 900"), "doc_id", "lang"
        )
    )
    assert (
        np.mean(
            [row.domain == langs[row.doc_id] for row in rows if row.doc_id in langs]
        )
        > 0.98
    )
    assert [row.tokens for row in rows if row.doc_id in (950, 951)] == [0, 0]


def test_infeasible_target_falls_back_to_nearest_mixture(corpus, classifier, caplog):
    mixture = fit_mixture(
        corpus, classifier, {"en": 1, "fr": 1}, budget=0.5, max_rate=1
    )
    assert "misses a target" in caplog.text
    rates_df = document_rates(corpus, mixture)
    mean_rates = dict(
        rates_df.filter("doc_id < 900").groupBy("domain").avg("rate").collect()
    )
    assert (mean_rates["de"], mean_rates["fr"]) == approx((0, 1), abs=0.02)
    assert mixture.expected["en"] == approx(mixture.wanted["en"], rel=0.02)

    mixed_df = mix_documents(corpus, mixture)
    expected = Counter(
        row.doc_id for row in rates_df.collect() for _ in range(row.copies)
    )
    assert mixed_df.dtypes == corpus.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


@pytest.mark.parametrize("sharpness", [1, 0.3])
def test_max_feasible_budget_meets_targets_and_larger_budget_warns(
    corpus, classifier, caplog, sharpness
):
    model = DomainClassifier(classifier.domains, sharpness * classifier.weights)
    mixture = fit_mixture(corpus, model, TARGETS, budget=None, max_rate=1)
    rows = document_rates(corpus, mixture).collect()
    sampled_tokens = totals(rows, "rate")
    assert sampled_tokens / sampled_tokens.sum() == approx([0.3, 0.4, 0.3], abs=0.002)
    assert max(row.rate for row in rows) <= 1 and "misses a target" not in caplog.text

    budget = sampled_tokens.sum() / sum(row.tokens for row in rows)
    fit_mixture(corpus, model, TARGETS, budget=1.05 * budget, max_rate=1)
    assert "misses a target" in caplog.text


def test_sampling_rate_is_uniform_without_labels(corpus):
    unlabelled_model = fit_domain_classifier(
        corpus, corpus.selectExpr("doc_id", "NULL AS domain")
    )
    mixture = fit_mixture(corpus, unlabelled_model, TARGETS, budget=2)
    assert set(collect_tuples(document_rates(corpus, mixture), "rate", "copies")) == {
        (2, 2)
    }


def test_nearest_mixture_matches_coordinate_descent(corpus, classifier):
    low_confidence_model = DomainClassifier(
        classifier.domains, 0.1 * classifier.weights
    )
    rows = fit_document_rates(
        corpus, low_confidence_model, TARGETS, budget=0.9, max_rate=1
    ).collect()
    tokens = np.array(
        [row.tokens * np.array(row.posteriors) for row in rows if row.tokens]
    )
    sizes = tokens.sum(axis=0)
    target_tokens = 0.9 * tokens.sum() * np.array([0.3, 0.4, 0.3])
    rates = np.zeros(len(tokens))
    residual = -target_tokens
    for _ in range(100):
        for i, doc_tokens in enumerate(tokens):
            new_rate = rates[i] - (residual / sizes) @ doc_tokens / (
                (doc_tokens / sizes) @ doc_tokens
            )
            new_rate = min(max(new_rate, 0), 1)
            residual, rates[i] = residual + (new_rate - rates[i]) * doc_tokens, new_rate
    assert np.abs(residual).max() > 0.01 * target_tokens.sum()
    assert totals(rows, "rate") == approx(
        target_tokens + residual, abs=0.001 * target_tokens.sum()
    )


def test_ties_resolve_to_first_domain_and_empty_input_returns_no_rows(
    corpus, classifier
):
    uniform_model = DomainClassifier(classifier.domains, 0 * classifier.weights)
    mixture = fit_mixture(corpus.limit(0), uniform_model, TARGETS)
    assert document_rates(corpus.limit(0), mixture).isEmpty()
    assert set(collect_tuples(document_rates(corpus, mixture), "domain", "rate")) == {
        ("de", 1)
    }


def test_query_meets_targets_and_matches_packing_token_counts(spark, data_folder):
    folder = f"{data_folder}/sf0.01"
    rows = queries.mixing_rates(spark, folder).collect()
    packed_counts = collect_tuples(
        queries.packed_pieces(spark, folder).filter("start = 0"), "doc_id", "doc_tokens"
    )
    assert sorted((row.doc_id, row.tokens + 1) for row in rows) == packed_counts
    shares = [share for _, share in sorted(queries.DOMAIN_TARGETS.items())]
    assert totals(rows, "rate") / sum(row.tokens for row in rows) == approx(
        shares, abs=0.001
    )
