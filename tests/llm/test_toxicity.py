"""Tests for toxicity lexicon matching and training. All insults and obfuscations are synthetic."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from pytest import approx

from candlelake.llm import queries
from candlelake.llm.lexicon import Lexicon, normalize_texts
from candlelake.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.samples import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.bars import make_df, collect_tuples

LEXICON = Lexicon(
    {"slob": 1, "toad*": 0.5, "toad face": 2}, ("toadstool", "slob ice"), 0.008
)


@pytest.mark.parametrize(
    "disguise",
    [
        "SLOB",
        "s10b",
        "$lob",
        "5l08",
        "ѕlоb",
        "ｓｌｏｂ",
        "𝐬𝐥𝐨𝐛",
        "sl\u200bo\u0336b",
        "slob$$",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_texts([f"a {disguise}!"]) == normalize_texts(["a slob"])


def test_normalizes_uppercase_homoglyphs():
    assert normalize_texts(["ΗΥΜΝ ΖΟΝΕ", "ТОМАТО"]) == normalize_texts(
        ["hymn zone", "tomato"]
    )


def test_automaton_scores_match_brute_force(spark):
    rng = random.Random(6)
    vocabulary = ["slob", "slobs", "ice", "toad", "toady", "toadstool", "face", "calm"]
    texts = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(200)]

    def get_weight(word, next_word):
        if word == "toadstool" or (word, next_word) == ("slob", "ice"):
            return 0
        is_phrase = (word, next_word) == ("toad", "face")
        return 2 if is_phrase else 0.5 * word.startswith("toad") + (word == "slob")

    expected = [
        sum(map(get_weight, text, [*text[1:], ""])) / (len(text) + 100)
        for text in texts
    ]
    scored_df = score_toxicity(make_documents_df(spark, [*enumerate(texts)]), LEXICON)
    scores = [score for _, score in collect_tuples(scored_df, "doc_id", "score")]
    assert scores == approx(LEXICON.score(expected))


def test_threshold_is_inclusive_and_empty_input_returns_no_rows(spark):
    df = make_documents_df(spark, [(1, "slob")])
    lexicon = Lexicon({"slob": 1}, threshold=1 / 101)
    assert collect_tuples(score_toxicity(df, lexicon)) == [(1, 0.5, 1)]
    assert drop_toxic(df, lexicon).isEmpty()
    assert score_toxicity(make_documents_df(spark, []), lexicon).isEmpty()


def test_learned_lexicon_size_is_not_capped(spark):
    rng = random.Random(7)
    # Use three-letter words so that no two share a stem.
    insults = map("".join, product("hjkmnopqrstuvwxyzäö", repeat=3))
    vocabulary = generate_words(rng, 300)
    texts = [rng.choices(vocabulary, k=20) for _ in range(6000)]
    for insult in insults:
        for text in rng.sample(texts[::2], 3):
            text.append(insult)
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(n, 1 - n % 2) for n in range(len(texts))]
    )
    lexicon = learn_lexicon(make_documents_df(spark, [*enumerate(texts)]), labels_df)
    assert len(lexicon.weights) > 5000


def test_normalization_preserves_numbers_accents_and_empty_texts():
    assert normalize_texts(["", "5108", "né,\n ne", "!"]) == [
        " ",
        " 5108 ",
        " né ne ",
        " ",
    ]


def test_scores_are_length_normalized_and_ignore_exceptions(spark):
    cases = [
        ("you sl0b", 1, 1 / 102),
        ("slob slob", 2, 2 / 102),
        ("toady, Toad  face", 2, 2.5 / 103),
        ("slobber on a toadstool in slob ice", 0, 0),
        ("slob ice slob", 1, 1 / 103),
        ("calm " * 99_899 + "slob", 1, 1e-5),
        ("", 0, 0),
        (None, 0, 0),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, "fine"), *rows, rows[-1]])
    )
    expected = [
        (0, 0),
        *((hits, LEXICON.score(density)) for _, hits, density in cases),
        (0, 0),
    ]
    actual = collect_tuples(score_toxicity(df, LEXICON), "doc_id", "hits", "score")
    assert [row[1:] for row in actual] == [approx(row) for row in expected]
    non_toxic_df = drop_toxic(df, LEXICON)
    assert non_toxic_df.dtypes == df.dtypes
    assert collect_tuples(non_toxic_df, "doc_id") == [
        (None,),
        (3,),
        (5,),
        (6,),
        (7,),
        (7,),
    ]


def test_learns_terms_stems_and_exceptions_despite_many_toxic_duplicates(spark):
    rng = random.Random(5)
    vocabulary = generate_words(rng, 3000)
    duplicate_text = [*rng.sample(vocabulary, 60), "zonk", "zonk"]

    def generate_text(is_toxic):
        insults = ["zonk", f"snurt{rng.choice(vocabulary)}"] if is_toxic else []
        benign_phrases = ["zonk tree"] * (rng.random() < 0.05)
        words = (
            rng.choices(vocabulary, k=rng.randint(10, 90)) + insults + benign_phrases
        )
        return rng.sample(words, len(words))

    rows = [(n, generate_text(n % 7 == 0)) for n in range(900)] + [
        (-7 * n, duplicate_text) for n in range(1, 300)
    ]
    df = make_documents_df(spark, [*rows, (901, None)])
    labels = [(n, int(n % 7 == 0)) for n, _ in rows if n < 600] + [
        (901, 0),
        (700, None),
        (None, 1),
    ]
    lexicon = learn_lexicon(df, make_df(spark, "doc_id long, toxic int", labels))
    assert "zonk tree" in lexicon.exceptions
    scores = collect_tuples(score_toxicity(df, lexicon), "doc_id", "score")
    assert [n for n, score in scores if (score >= 0.5) != (n % 7 == 0)] == []


def test_predicts_holdout_labels_without_leakage(spark, data_folder):
    folder = f"{data_folder}/sf0.1"
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    scored = queries.toxicity_scores(spark, folder).toArrow().to_pandas()
    assert scored["score"].between(0, 1).all()
    held_out = scored.merge(labels).query("held_out")
    true_positives = (held_out["predicted"] & held_out["toxic"]).sum()
    assert (
        true_positives / held_out["predicted"].sum() > 0.95
        and true_positives / held_out["toxic"].sum() > 0.9
    )

    small_folder = f"{data_folder}/sf0.001"
    documents_df, labels_df = (
        queries.read_table(spark, small_folder, name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", expr(f"if({queries.HOLDOUT_CONDITION}, 1 - toxic, toxic)")
    )
    assert queries.train_toxicity_lexicon(
        documents_df, flipped_df
    ) == queries.train_toxicity_lexicon(documents_df, labels_df)
