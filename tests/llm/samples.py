"""Small test corpora. All texts, toxic terms and labels are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.bars import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row hash bucket score scored rated copies spans cut label start length tokens position "
    "component_id kept n_shingles region leaf cell vector rank count"
).split()

ALPHABETS = {"en": "bcdfgae", "de": "kmnpäöü", "fr": "qrstéèê", "es": "vwxyñáó"}


def generate_words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    """Generate random words from the alphabet for ``lang``. Duplicates are rare."""
    return [
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    replacements = dict(
        zip(rng.sample(range(len(words)), count), generate_words(rng, count))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows. Text may be a word list."""
    records = []
    for doc_id, text, *metadata in rows:
        text = " ".join(text) if isinstance(text, list) else text
        records.append(
            (
                doc_id,
                text,
                *[*metadata, None, None][:2],
                None if text is None else len(text),
            )
        )
    return make_df(spark, DOCUMENTS_SCHEMA, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_shingles(text: str | None, width: int = 5) -> list[tuple]:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return [tuple(words[start : start + width]) for start in starts]
