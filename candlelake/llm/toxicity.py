"""Lexicon-based toxicity scoring, and training of the lexicon on labelled documents."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr

from candlelake.llm.frames import sample_labelled_documents, apply_text_udf, to_lists
from candlelake.llm.lexicon import (
    PRIOR_WORDS,
    Lexicon,
    build_automaton,
    find_terms,
    normalize_texts,
    word_count,
)
from candlelake.llm.words import hash_shingles
from candlelake.operators.joins import skew_safe_join
from candlelake.workspace import temporary_pins

# Prefix lengths considered as stems, and the minimum number of toxic words that must share a stem.
STEM_LENGTHS, STEM_WORDS = range(3, 9), 3
# Minimum ratio of a candidate term's frequency in toxic texts to its frequency in clean texts.
MIN_TOXIC_RATIO = 4
# The attribution score at which a term gets half its weight, and the minimum weight to keep a term.
HALF_BLAME, LEAST_WEIGHT = 0.5, 0.001
# Minimum number of clean texts that must contain a phrase for it to become an exception.
CLEAN_COUNT_SMOOTHING = 3

_BLAME_ROUNDS, _FOLDS, _BANDS = 4, 5, 8
_DISTINCT_WORDS_SQL = "array_distinct(split(trim(text), ' '))"


def _toxicity_column(documents: DataFrame, lexicon: Lexicon) -> Column:
    weights = list(lexicon.weights.values())
    automaton = build_automaton(lexicon.weights, lexicon.exceptions)
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(automaton)

    def score_texts(texts: pa.Array) -> pa.Array:
        densities, hit_counts = [], []
        for normalized_text in normalize_texts(texts.to_pylist()):
            max_weights = {}
            for start, _, term_id in find_terms(
                broadcast_automaton.value, normalized_text
            ):
                max_weights[start] = max(
                    weights[term_id], max_weights.get(start, -np.inf)
                )
            densities.append(
                sum(max_weights.values()) / (word_count(normalized_text) + PRIOR_WORDS)
            )
            hit_counts.append(len(max_weights))
        columns = [
            pa.array(lexicon.score(np.array(densities))),
            pa.array(hit_counts, pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "hits"])

    return apply_text_udf(score_texts, "score double, hits long")


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the number of ``hits`` per row, in one pass.

    The score depends only on the text, which is scanned in full. If several terms match at the
    same position, only the highest weight counts. Null or empty text scores 0. Null ids and
    duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    scored_df = documents.select(
        "doc_id", _toxicity_column(documents, lexicon).alias("scored")
    )
    return scored_df.select("doc_id", "scored.*")


def drop_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below 0.5, preserving all columns."""
    return documents.filter(_toxicity_column(documents, lexicon)["score"] < 0.5)


def _normalize_examples(sample: DataFrame) -> DataFrame:
    """Normalize the texts and add MinHash ``bands``; near-duplicates share at least one band."""

    def preprocess_texts(texts: pa.Array) -> pa.Array:
        bands = hash_shingles(texts, 5).min_hashes(2 * _BANDS, seed=0).view(np.int64)
        columns = [pa.array(normalize_texts(texts.to_pylist())), to_lists(bands)]
        return pa.StructArray.from_arrays(columns, ["text", "bands"])

    prepared_col = apply_text_udf(
        preprocess_texts, "text string, bands array<long>"
    ).alias("prepared")
    return sample.select("doc_id", "label", prepared_col).select(
        "doc_id", "label", "prepared.*"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return one id per near-duplicate group, whose words would otherwise all appear toxic."""
    bands_df = examples.selectExpr("doc_id", "label", "explode(bands) AS band")
    band_min_ids = bands_df.groupBy("band", "label").agg(
        F.min("doc_id").alias("first_id")
    )
    doc_min_ids = (
        skew_safe_join(bands_df, band_min_ids, "band", "label")
        .groupBy("doc_id")
        .agg(F.min("first_id"))
    )
    return (
        doc_min_ids.toDF("doc_id", "first_id")
        .filter("first_id = doc_id")
        .select("doc_id")
    )


def _toxic_ratio(examples: DataFrame) -> Column:
    """Return the ratio of ``toxic`` to ``clean`` counts, normalized by each class's word count."""
    word_count_sql = f"size({_DISTINCT_WORDS_SQL})"
    toxic_word_count, clean_word_count = examples.selectExpr(
        *(
            f"1 + zeroifnull(sum({word_count_sql}) FILTER (WHERE label = {label}))"
            for label in (True, False)
        )
    ).first()
    return col("toxic") / (col("clean") + 0.5) * (clean_word_count / toxic_word_count)


def _find_candidate_terms(examples: DataFrame, toxic_ratio: Column) -> list[str]:
    """Return all words and stems that are substantially more frequent in toxic texts."""
    stem_exprs = (
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in STEM_LENGTHS
    )
    candidates_df = (
        examples.selectExpr("label", f"explode({_DISTINCT_WORDS_SQL}) AS word")
        .groupBy("word")
        .agg(expr("count_if(label) AS toxic"), expr("count_if(NOT label) AS clean"))
        .selectExpr(
            "toxic", "clean", f"explode(array(word, {', '.join(stem_exprs)})) AS term"
        )
        .filter("term != ''")
        .groupBy("term")
        .agg(
            *map(
                expr,
                ["sum(toxic) toxic", "sum(clean) clean", "count_if(toxic > 0) words"],
            )
        )
        .withColumn("ratio", toxic_ratio)
        .filter(f"toxic > 1 AND ratio >= {MIN_TOXIC_RATIO}")
        .filter(f"words >= {STEM_WORDS} OR NOT endswith(term, '*')")
    )
    return sorted(row.term for row in candidates_df.select("term").collect())


@dataclass(frozen=True)
class _TermCounts:
    """Candidate term counts per example. Each word counts only towards its longest match."""

    toxic: np.ndarray
    words: np.ndarray
    examples: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    # Per term, its id followed by its stems' ids. A missing stem has the sentinel id len(chains).
    chains: np.ndarray

    def weights(self, train_mask: np.ndarray) -> np.ndarray:
        """Compute term weights from precision and attribution on the examples in ``train_mask``.

        Each toxic text distributes one unit of attribution over its terms, favouring terms with
        high attribution from other texts. This down-weights benign words that merely co-occur
        with toxic terms.
        """
        vocab_size = len(self.chains) + 1
        entry_mask = train_mask[self.examples]
        pair_keys = (
            self.examples[entry_mask, None] * vocab_size
            + self.chains[self.terms[entry_mask]]
        )
        pair_keys, inverse = np.unique(pair_keys.ravel(), return_inverse=True)
        counts = np.bincount(
            inverse, np.repeat(self.counts[entry_mask], self.chains.shape[1])
        )
        example_ids, term_ids = np.divmod(pair_keys, vocab_size)
        is_toxic = self.toxic[example_ids] & (term_ids < vocab_size - 1)
        toxic_support = np.maximum(
            np.bincount(term_ids[is_toxic], minlength=vocab_size) - 1, 0
        )
        precision = toxic_support / np.maximum(
            np.bincount(term_ids, minlength=vocab_size) - 0.5, 1
        )

        example_ids = example_ids[is_toxic]
        term_ids = term_ids[is_toxic]
        counts = counts[is_toxic]
        attribution = np.bincount(term_ids, counts, vocab_size)
        for _ in range(_BLAME_ROUNDS):
            scores = counts * (attribution * precision**2)[term_ids]
            normalized_scores = scores / np.maximum(
                np.bincount(example_ids, scores)[example_ids], 1e-300
            )
            attribution = np.bincount(term_ids, normalized_scores, vocab_size)
        return np.sqrt(precision) * attribution / (attribution + HALF_BLAME)

    def densities(self, weights: np.ndarray) -> np.ndarray:
        max_weights = weights[self.chains].max(axis=1)[self.terms]
        weighted_sums = np.bincount(
            self.examples, max_weights * self.counts, len(self.words)
        )
        return weighted_sums / (self.words + PRIOR_WORDS)

    def threshold(self) -> float:
        """Return the density threshold that maximizes F1 under k-fold cross-validation."""
        folds = np.arange(len(self.words)) % _FOLDS
        fold_densities = [
            self.densities(self.weights(folds != fold)) for fold in range(_FOLDS)
        ]
        densities = np.choose(folds, fold_densities)
        order = np.argsort(-densities)
        densities = np.append(densities[order], 0)
        predicted_positives = np.arange(len(order)) + 1
        f1 = np.cumsum(self.toxic[order]) / (predicted_positives + self.toxic.sum())
        best_index = np.where(densities[:-1] > densities[1:], f1, 0).argmax()
        return float(densities[best_index : best_index + 2].mean()) or Lexicon.threshold


def _collect_term_counts(
    examples: DataFrame, terms: list[str], exceptions: tuple[str, ...]
) -> _TermCounts:
    automaton = build_automaton(terms, exceptions)

    def count_terms(texts: pa.Array) -> pa.Array:
        matches = (find_terms(automaton, text) for text in texts.to_pylist())
        longest_matches = (
            {start: term_id for start, _, term_id in reversed(hits)} for hits in matches
        )
        counts = [
            list(Counter(ids_by_start.values()).items())
            for ids_by_start in longest_matches
        ]
        return pa.array(
            counts, pa.list_(pa.struct({"term": pa.int32(), "count": pa.int32()}))
        )

    hits = apply_text_udf(count_terms, "array<struct<term: int, count: int>>").alias(
        "hits"
    )
    word_count_col = expr("size(split(text, ' ')) - 2 AS words")
    table = (
        examples.select("doc_id", "label", word_count_col, hits)
        .toArrow()
        .sort_by("doc_id")
    )
    hits = table["hits"].combine_chunks()
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}
    stem_chains = [
        [
            term_id,
            *(
                term_to_id.get(f"{term[:length]}*", len(terms))
                for length in STEM_LENGTHS
            ),
        ]
        for term, term_id in term_to_id.items()
    ]
    columns = (
        table["label"],
        table["words"],
        hits.value_parent_indices(),
        *hits.flatten().flatten(),
    )
    return _TermCounts(*map(np.asarray, columns), np.array(stem_chains))


def _find_exception_phrases(
    examples: DataFrame, terms: list[str], toxic_ratio: Column
) -> tuple[str, ...]:
    """Return bigrams that contain one of ``terms`` but would not qualify as terms themselves."""
    automaton = build_automaton(terms)

    def extract_phrases(text: str) -> list[str]:
        phrases = set()
        for start, _, _ in find_terms(automaton, text):
            end = text.index(" ", start + 1)
            phrases.add(text[max(text.rfind(" ", 0, start), 0) : end].strip())
            phrases.add(text[start : text.find(" ", end + 1)].strip())
        return [phrase for phrase in phrases if " " in phrase]

    def extract_batch_phrases(texts: pa.Array) -> pa.Array:
        return pa.array(map(extract_phrases, texts.to_pylist()), pa.list_(pa.string()))

    benign_phrases_df = (
        examples.select(
            "label",
            explode(apply_text_udf(extract_batch_phrases, "array<string>")).alias(
                "phrase"
            ),
        )
        .groupBy("phrase")
        .agg(expr("count_if(label) AS toxic"), expr("count_if(NOT label) AS clean"))
        .filter(f"clean >= {CLEAN_COUNT_SMOOTHING}")
        .filter(toxic_ratio < MIN_TOXIC_RATIO)
    )
    return tuple(
        sorted(row.phrase for row in benign_phrases_df.select("phrase").collect())
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: tuple[str, ...] = (),
    max_examples: int = 30_000,
    seed: int = 0,
) -> Lexicon:
    """Learn terms, weights, exception phrases and the threshold from ``labels.toxic``.

    At most ``max_examples`` labelled documents are sampled, and only their candidate term counts
    are collected to the driver. Every term and phrase with enough support is kept in normalized
    form, along with the given ``exceptions``. Rows with a null label or id are ignored. Duplicates
    and near-duplicates count as one example, an id with conflicting labels is treated as toxic,
    and examples with equal densities fall on the same side of the threshold. If there are no toxic
    examples, as with empty input, the lexicon is empty and scores every text 0.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    with temporary_pins(documents.sparkSession) as pin_temporarily:
        sample = pin_temporarily(
            _normalize_examples(
                sample_labelled_documents(documents, labels, max_examples, seed)
            )
        )
        examples = sample.join(
            broadcast(pin_temporarily(_deduplicate_examples(sample))), "doc_id"
        )
        toxic_ratio = _toxic_ratio(examples)
        if not (terms := _find_candidate_terms(examples, toxic_ratio)):
            return Lexicon({}, exceptions)
        exceptions += _find_exception_phrases(examples, terms, toxic_ratio)
        term_counts = _collect_term_counts(examples, terms, exceptions)
    weights = term_counts.weights(np.ones(len(term_counts.toxic), bool)).tolist()
    term_weights = {
        term: weight for term, weight in zip(terms, weights) if weight >= LEAST_WEIGHT
    }
    return Lexicon(term_weights, exceptions, term_counts.threshold())
