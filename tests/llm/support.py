"""Test data and helpers for the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "block component copies document draw fingerprint found ids label labels matches n_tokens"
    " offset row row_key score spans term text_key token toxic words".split()
)

# Synthetic rows covering nulls, blank text, duplicate rows, an ID shared by different texts and
# characters of every UTF-8 byte length.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\r "),
    (None, "A row without an id."),
    (None, None),
    (904, "The same row, twice."),
    (904, "The same row, twice."),
    (904, "Another text under that id."),
    (
        -905,
        "İstanbul ẞ ΣΊΣΥΦΟΣ 東京 🙂 a\xa0b\x00c\x1fd <|endoftext|> it's  two\n\nlines ",
    ),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 2
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal column names."""
    extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
    df = make_df(spark, "doc_id bigint, text string", rows)
    return df.repartition(num_partitions).withColumns(extra_columns)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame and count the occurrences of each row."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def prose(rng: random.Random, num_words: int) -> str:
    """Generate text from random synthetic words, with little word overlap between texts."""
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan before any stage has run."""
    return df._jdf.queryExecution().executedPlan().toString()
