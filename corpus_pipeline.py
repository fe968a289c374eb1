"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table folder, from which
it reads labels. All stages but the last preserve the input schema, including any extra columns.
Every stage processes texts without truncation, accepts nulls in any column, and returns empty
output for empty input. See the individual operators for tie-breaking and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession

from candlelake.llm.mixing import fit_mixture, mix_documents
from candlelake.llm.near_duplicates import drop_near_duplicates
from candlelake.llm.packing import pack_documents
from candlelake.llm.passages import remove_repeated_passages
from candlelake.llm.queries import (
    DOMAIN_TARGETS,
    train_domain_classifier,
    read_table,
    train_toxicity_lexicon,
)
from candlelake.llm.tokens import load_tokenizer
from candlelake.llm.toxicity import drop_toxic
from candlelake.workspace import pin, temporary_pins


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_lexicon(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (the smallest ID) per near-duplicate cluster, plus all texts with no words."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left empty as a result."""
    deduplicated_df = remove_repeated_passages(docs)
    return deduplicated_df.filter("removed_words = 0 OR text != ''").drop(
        "removed_words"
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target domain weights, keeping as many tokens as possible.

    All documents are kept if none is labelled. Tokens are counted as in the packing stage.
    Documents are never upsampled, as that would undo the earlier deduplication.
    """
    classifier = train_domain_classifier(docs, read_table(spark, sf_dir, "labels"))
    mixture = fit_mixture(
        docs,
        classifier,
        DOMAIN_TARGETS,
        budget=None,
        max_rate=1.0,
        tokenizer=load_tokenizer(),
    )
    return mix_documents(docs, mixture)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into 1,024-token sequences. Null text yields only EOS."""
    return pack_documents(docs, load_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in order, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_pins(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return pin(final_stage(spark, docs, sf_dir))
