"""Resampling a corpus to target domain weights when documents have soft domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` adds ``r t p`` to the
expected domain totals. The per-document rates minimise the squared errors between those totals and
the targets, each normalized by domain size, subject to ``0 <= r <= max_rate``. They are fitted by
projected gradient descent. Each iteration is one aggregation over all documents, which evaluates
several step sizes and preconditioners at once and also computes a lower bound on the loss.

A step updates a rate by the dot product of the document's posteriors and one small vector. Any rate
can therefore be recomputed from the list of those vectors, so rates are never stored or joined.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    element_at,
    expr,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from candlelake.llm.domains import DomainClassifier
from candlelake.llm.frames import Batches, apply_text_udf, to_lists, to_matrix
from candlelake.llm.tokens import Tokenizer
from candlelake.llm.words import find_word_boundaries
from candlelake.workspace import pin, spilled

# A step size of 1 always reduces the loss; larger steps usually reduce it more.
_STEP_SIZES = 4.0 ** np.arange(9)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with each domain's target (``wanted``) and ``expected`` token count.

    Tokens are counted with ``tokenizer``, or as words if it is None.
    """

    classifier: DomainClassifier
    tokenizer: Tokenizer | None
    max_rate: float
    first_rate: float = 1.0
    steps: tuple[np.ndarray, ...] = ()
    wanted: Mapping[str, float] | None = None
    expected: Mapping[str, float] | None = None

    def moved(
        self, rates: np.ndarray, posteriors: np.ndarray, step: np.ndarray
    ) -> np.ndarray:
        """Apply one gradient step to ``rates`` and clip the result to ``[0, max_rate]``."""
        return np.clip(rates - np.einsum("td,d->t", posteriors, step), 0, self.max_rate)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute the sampling rates by replaying all fitted steps."""
        rates = np.full(len(posteriors), self.first_rate)
        for step in self.steps:
            rates = self.moved(rates, posteriors, step)
        return rates


def _uniform_hash(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id", "text"), lit(2**52)) / 2**52


def _score_documents(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, a uniform random ``chance``, ``tokens`` and ``posteriors`` for each row."""
    classifier = mixture.classifier
    encode = mixture.tokenizer and mixture.tokenizer.encoder(documents.sparkSession)

    def score_texts(texts: pa.Array) -> pa.Array:
        tokenize = encode or (lambda text: find_word_boundaries(text.encode())[0])
        token_counts = pa.array(
            [len(tokenize(text)) for text in texts.to_pylist()], pa.int64()
        )
        columns = [token_counts, to_lists(classifier.posteriors(texts))]
        return pa.StructArray.from_arrays(columns, ["tokens", "posteriors"])

    scores_col = apply_text_udf(
        score_texts, "tokens long, posteriors array<double>"
    ).alias("scored")
    scored_df = documents.select(
        "doc_id", _uniform_hash(seed).alias("chance"), scores_col
    )
    return scored_df.select("doc_id", "chance", "scored.*")


class _LineSearchResult(NamedTuple):
    """Domain ``totals`` and Gram matrices (``grams``) for each candidate step.

    The Gram matrices cover the posteriors of documents whose rates are not at a bound. ``least`` is
    a lower bound on the dot product of the first step with the totals of any feasible rates.
    """

    totals: np.ndarray
    grams: np.ndarray
    least: float


def _evaluate_steps(
    scored_df: DataFrame, mixture: Mixture, steps: list[np.ndarray]
) -> _LineSearchResult:
    num_domains, mixture = len(mixture.classifier.domains), replace(
        mixture, tokenizer=None
    )

    def aggregate_partition(batches: Batches) -> Batches:
        sums = np.zeros((len(steps), 1 + num_domains, num_domains))
        lower_bound = 0.0
        for batch in batches:
            posteriors = to_matrix(batch["posteriors"])
            domain_tokens = posteriors * np.c_[batch["tokens"]]
            rates = mixture.rates(posteriors)
            lower_bound += (
                mixture.max_rate * np.minimum(domain_tokens @ steps[0], 0).sum()
            )
            for step_sums, step in zip(sums, steps):
                new_rates = mixture.moved(rates, posteriors, step)
                is_free = (new_rates > 0) & (new_rates < mixture.max_rate)
                step_sums += (
                    np.vstack([new_rates, posteriors.T * is_free]) @ domain_tokens
                )
        yield pa.record_batch(
            {"cell": np.arange(sums.size + 1), "part": np.append(sums, lower_bound)}
        )

    partials_df = scored_df.select("tokens", "posteriors").mapInArrow(
        aggregate_partition, "cell long, part double"
    )
    flat_sums = (
        partials_df.groupBy("cell")
        .sum("part")
        .toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
    )
    sums = flat_sums[:-1].reshape(len(steps), 1 + num_domains, num_domains)
    return _LineSearchResult(sums[:, 0], sums[:, 1:], flat_sums[-1])


def _optimize_rates(
    scored_df: DataFrame,
    mixture: Mixture,
    gram: np.ndarray,
    target_totals: np.ndarray,
    tolerance: float,
    may_shrink: bool = False,
) -> tuple[Mixture, np.ndarray, np.ndarray] | None:
    """Descend from uniform rates until the totals are near ``target_totals`` or provably optimal.

    Returns the mixture, its expected totals and the target totals. If ``may_shrink`` is set, the
    targets are scaled down proportionally whenever they prove infeasible, and None is returned if
    they shrink to nearly zero.
    """
    corpus_totals = gram.sum(axis=0)
    requested_tokens = target_totals.sum()
    domain_sizes = np.maximum(corpus_totals, 1)
    loss_lower_bound = 0.0
    expected = mixture.first_rate * corpus_totals

    def loss(totals: np.ndarray) -> np.ndarray:
        return ((totals - target_totals) ** 2 / domain_sizes).sum(axis=-1)

    while np.abs(expected - target_totals).max() > tolerance * target_totals.sum():
        # The duality gap bounds the squared distance to the optimal feasible totals.
        if (loss(expected) - loss_lower_bound) * domain_sizes.max() <= (
            tolerance * target_totals.sum()
        ) ** 2:
            break
        residual = expected - target_totals
        gradient = residual / domain_sizes
        preconditioned = [
            np.linalg.solve(gram + np.diag(domain_sizes) / step_size, residual)
            for step_size in _STEP_SIZES
        ]
        steps = [*(step_size * gradient for step_size in _STEP_SIZES), *preconditioned]
        trials = _evaluate_steps(scored_df, mixture, steps)
        best_idx = loss(trials.totals).argmin()
        if improved := loss(trials.totals[best_idx]) < loss(expected):
            mixture = replace(mixture, steps=(*mixture.steps, steps[best_idx]))
            expected, gram = trials.totals[best_idx], trials.grams[best_idx]
        infeasibility = max(trials.least - gradient @ target_totals, 0)
        if (
            may_shrink
            and infeasibility
            and (improved or infeasibility > gradient @ residual / 2)
        ):
            target_totals = target_totals * trials.least / (gradient @ target_totals)
            if target_totals.sum() <= tolerance * requested_tokens:
                return None
        elif improved:
            loss_lower_bound = max(
                loss_lower_bound, infeasibility**2 / (gradient @ residual)
            )
        else:
            # Even a step size of 1 does not reduce the loss, so the projected gradient is zero.
            break
    return mixture, expected, target_totals


def _fit_rates(
    scored_df: DataFrame,
    mixture: Mixture,
    targets: Mapping[str, float],
    budget: float | None,
    tolerance: float,
) -> Mixture:
    if (
        min([*targets.values(), budget or 0]) < 0
        or min(mixture.max_rate, tolerance) <= 0
    ):
        raise ValueError(
            "Targets and the budget cannot be negative, nor the bounds zero."
        )
    domains = mixture.classifier.domains
    max_rate = mixture.max_rate
    interior_mixture = replace(mixture, first_rate=max_rate / 2)
    gram = _evaluate_steps(scored_df, interior_mixture, [np.zeros(len(domains))]).grams[
        0
    ]
    corpus_shares = gram.sum(axis=0) / max(gram.sum(), 1)
    weights = np.array([targets.get(domain, 0.0) for domain in domains])
    shares = weights / weights.sum() if weights.any() else corpus_shares
    max_budget = (
        max_rate * min(corpus_shares[shares > 0] / shares[shares > 0], default=0)
        or max_rate
    )

    initial_budget = max_budget if budget is None else budget
    uniform_mixture = replace(mixture, first_rate=float(min(initial_budget, max_rate)))
    args = (
        scored_df,
        uniform_mixture,
        gram,
        initial_budget * gram.sum() * shares,
        tolerance,
    )
    mixture, expected, target_totals = _optimize_rates(
        *args, may_shrink=budget is None
    ) or _optimize_rates(*args)
    if (
        max_error := np.abs(expected - target_totals).max()
    ) > tolerance * target_totals.sum():
        _log.warning("The nearest mixture misses a target by %.0f tokens.", max_error)
    target_totals, expected = (
        dict(zip(domains, totals.tolist())) for totals in (target_totals, expected)
    )
    return replace(mixture, wanted=target_totals, expected=expected)


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    tokenizer: Tokenizer | None = None,
) -> Mixture:
    """Fit sampling rates that split ``budget`` times the corpus's tokens according to ``targets``.

    Targets are relative domain weights, and a domain without one has weight zero. The weight of a
    domain unknown to the classifier is redistributed among the others; if all are unknown, the
    corpus keeps its proportions. Fitting stops when every domain is within ``tolerance`` of its
    share, with no iteration limit. Infeasible targets give the closest mixture and log a warning.
    Pass the ``tokenizer`` that will be used to pack the corpus; without one, words are counted.

    If ``budget`` is None, the largest budget at which the targets are feasible is used. If there is
    no such budget, the one that exhausts the scarcest domain is used.

    Null and empty texts have no tokens, duplicate rows all count, and other columns are ignored. A
    corpus with no tokens or no rows gets uniform rates.
    """
    unfitted = Mixture(classifier, tokenizer, max_rate)
    scored_df = _score_documents(documents, unfitted).select("tokens", "posteriors")
    with spilled(documents.sparkSession, scored_df) as scored_df:
        return _fit_rates(scored_df, unfitted, targets, budget, tolerance)


def _with_sampling_rates(scored_df: DataFrame, mixture: Mixture) -> DataFrame:
    compute_rates = replace(mixture, tokenizer=None).rates

    @arrow_udf("double")
    def rate_udf(posteriors: pa.Array) -> pa.Array:
        return pa.array(compute_rates(to_matrix(posteriors)))

    top_domain_index = expr("int(array_position(posteriors, array_max(posteriors)))")
    return scored_df.withColumn("rate", rate_udf("posteriors")).select(
        "doc_id",
        "tokens",
        element_at(lit(list(mixture.classifier.domains)), top_domain_index).alias(
            "domain"
        ),
        "posteriors",
        "rate",
        expr("int(floor(rate + chance)) AS copies"),
    )


def document_rates(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``tokens``, ``domain``, ``posteriors``, ``rate`` and ``copies`` per row.

    ``domain`` is the most likely domain, with ties broken by name, and ``copies`` is the rate after
    stochastic rounding. Every row gets a result, even if it contains nulls. Texts are never
    truncated; a null or empty text has no tokens, so its rate does not affect any total. Identical
    texts get the same rate, and duplicate rows the same number of copies. Empty input gives an
    empty result, and other columns are ignored.
    """
    return _with_sampling_rates(_score_documents(documents, mixture, seed), mixture)


def fit_document_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    tokenizer: Tokenizer | None = None,
    seed: int = 0,
) -> DataFrame:
    """Combine ``fit_mixture`` and ``document_rates``, scanning the texts only once."""
    unfitted = Mixture(classifier, tokenizer, max_rate)
    scored_df = pin(_score_documents(documents, unfitted, seed))
    return _with_sampling_rates(
        scored_df, _fit_rates(scored_df, unfitted, targets, budget, tolerance)
    )


def mix_documents(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample ``documents``, emitting each row unchanged ``copies`` times (see ``document_rates``)."""
    compute_rates = replace(mixture, tokenizer=None).rates
    classifier = mixture.classifier
    rate = apply_text_udf(
        lambda texts: pa.array(compute_rates(classifier.posteriors(texts))), "double"
    )
    copy_counts_df = documents.select(
        struct("*").alias("row"), floor(rate + _uniform_hash(seed)).alias("n")
    )
    return copy_counts_df.selectExpr("row", "explode(array_repeat(0, int(n)))").select(
        "row.*"
    )
