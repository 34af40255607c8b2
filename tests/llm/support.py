"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = [
    *"row row_key digest content key count n size node shard part parts host stretch".split(),
    *"lines positions number found earlier guess rank toxic runs pieces a.b".split(),
]

LONG_TEXT = " ".join(f"w{n * n % 9973} x{n % 101}" for n in range(30_000))

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "one"),
    (9005, "Äpfel und ÄPFEL, 日本語 🙂\r\n"),
    (9006, LONG_TEXT),
    (9007, "a row that stands twice in the table, word for word"),
    (9007, "a row that stands twice in the table, word for word"),
    (9008, "one id with a first text"),
    (9008, "and the same id with a second"),
    (None, "a row without an id"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_clashing_columns(spark.createDataFrame(rows, schema).coalesce(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_NAMES])


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def random_word(rng: random.Random, syllables: str) -> str:
    return "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))


def lower_a_to_z(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
