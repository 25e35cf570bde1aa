"""Helpers for building small test corpora for the text operators. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorstep.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r ",
    "x",
    "\x00\x7f",
    "ÄÖ äö 𝒳 😀 日本語 é \u0085",
    "1 2 3",
    "a\\b \"c\" 'd'",
]

# Column names that the operators also use internally.
COLLIDING_COLUMNS = "row size member leader place item draw lines text_hash later_id wanted_slot problem pattern a.b".split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) rows and add the ``COLLIDING_COLUMNS``."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def preserves_other_columns(result_df: DataFrame) -> bool:
    """Return whether the ``COLLIDING_COLUMNS`` are unchanged in every row."""
    return set(
        map(
            tuple,
            result_df.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)).collect(),
        )
    ) == {tuple(COLLIDING_COLUMNS)}


def generate_words(
    rng: random.Random, count: int, letters: str = "bdfgklmnprst", vowels: str = "aeiou"
) -> list[str]:
    """Generate random pronounceable words, with shorter words more frequent."""
    syllable_counts = rng.choices([1, 2, 3, 4], [4, 3, 2, 1], k=count)
    return [
        "".join(rng.choice(letters) + rng.choice(vowels) for _ in range(num_syllables))
        for num_syllables in syllable_counts
    ]


def generate_prose(rng: random.Random, num_sentences: int, **alphabet: str) -> str:
    """Generate sentences of random words."""
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 14), **alphabet))
        for _ in range(num_sentences)
    )
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words
