"""Random text and edge-case rows for testing the training-data operators. All data is synthetic."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corpusfreq.llm.tables import SCHEMAS
from tests.helpers import make_df

# Column names that the operators use internally, and names that need quoting.
CLASHING_COLUMNS = (
    "row key text_hash shard digest size score threshold spans kept lines counts piece start "
    "length rank offset host verdict token passage words item_id component_id _salt _row a.b"
).split()


def vocabulary(size: int = 3000) -> list[str]:
    rng = random.Random(size)
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(size)
    ]


WORDS = vocabulary()
ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]


def sample_words(rng: random.Random, n: int) -> list[str]:
    return rng.choices(WORDS, ZIPF_WEIGHTS, k=n)


def generate_sentence(rng: random.Random, n: int) -> str:
    return " ".join(sample_words(rng, n)) + "."


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [rng.choice(WORDS)], [words[index], "new"]]
        )
    return words


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents that cover edge cases.

    Includes nulls, blanks, duplicate rows and IDs, unusual characters, and long texts and words.
    """
    rng = random.Random(7)
    duplicate_text = generate_sentence(rng, 90)
    null_id_text = generate_sentence(rng, 80)
    return [
        (-5, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r"),
        (3, "one"),
        (4, "ONE"),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, generate_sentence(rng, 40)),
        (None, null_id_text),
        (2**62, null_id_text),
        (None, generate_sentence(rng, 30)),
        (None, None),
        (6, "İß ſ K\u00a0x\u2028y 𝔘𝔫𝔦 漢字 \x00 e\u0301 ١٢٣ <|endoftext|>"),
        (7, "x" * 30_000),
        (8, "\n".join(generate_sentence(rng, 400) for _ in range(400))),
    ]


def documents(
    spark: SparkSession, docs: list[tuple], lang: str | None = None
) -> DataFrame:
    """Build a DataFrame with the ``documents`` schema from ``(doc_id, text)`` tuples."""
    data = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text in docs
    ]
    return make_df(spark, SCHEMAS["documents"], data)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.select("*", *(lit("theirs").alias(name) for name in extra_columns))
