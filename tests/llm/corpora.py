"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

# The operators' internal and output column names, plus one name that requires quoting.
CONFLICTING_COLUMNS = "key row count words tokens spans score cut first token_ids decoded kept host rule a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ñandú ÑANDÚ ñandú",
    "a\x00b a b a b",
    "𝄞 🙂 漢字 " * 30,
    "la " * 400,
]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    return create_df(spark, schema, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    return " ".join(make_word(int(vocab_size ** rng.random())) for _ in range(n_words))


def make_word(word_id: int) -> str:
    syllables = "ka lo mi né su ta ri vo pe ßu".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Enumerate ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate row and duplicate, null and extreme ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (None, texts[3]),
        (None, None),
        (-5, texts[4]),
        (2**63 - 2, texts[5]),
    ]


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
