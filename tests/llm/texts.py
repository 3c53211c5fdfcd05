"""Synthetic test data and helpers for the text operator tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "\t\r\n\v\f",
        "one",
        "one two",
        "a\n\na\n",
        "Ünï ÇÖDÉ İß ǅ",
        "a\u00a0b\u2003c\x1cd\x85e",
    ),
    *(
        "\x00 nul \x00",
        "🪙 通貨 🪙\U0010ffff",
        "e\u0301 \u0301",
        "<|endoftext|> </s>",
        "it's  we'll   they'D 1234567",
    ),
]

_FUNCTION_WORDS = {"en": "the of and to a in is that", "xx": "ka mo zu pe ri lo nu ta"}


def make_prose(seed: int, num_words: int = 200, language: str = "en") -> str:
    """Generate sentences of random words, about a third of which are function words of the given language."""
    rng = random.Random(seed)
    function_words = _FUNCTION_WORDS[language].split()

    def generate_word() -> str:
        random_word = "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9)))
        return rng.choice(function_words) if rng.random() < 0.35 else random_word

    lines = [
        [generate_word() for _ in range(min(12, num_words - start))]
        for start in range(0, num_words, 12)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns plus two with edge-case names, each set to its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*names, "_fields", "dotted.name")}
    )


def by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(id_column).to_pylist()
