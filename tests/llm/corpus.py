"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "ed", "st", "ly", "wh", "ou"),
    "de": ("sch", "ung", "keit", "ei", "ü", "ge", "ver", "ß", "ach", "en"),
    "ru": ("то", "ст", "но", "ен", "ов", "ни", "ра", "ка", "ли", "щи"),
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  two\tTHREE",
    "Žluťoučký\u00a0kůň 東京 😀 e\u0301 İstanbul ΟΔΟΣ\u2003x \x00\x1c\ufeff",
    "123 456 ... !!!",
    "x" * 70_000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, n_words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    weights = [1 / (rank + 1) for rank in range(len(syllables))]
    words = [
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence | pa.Array,
) -> DataFrame:
    """Build a documents DataFrame with three partitions; ``ids`` defaults to a sequence from 0."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
