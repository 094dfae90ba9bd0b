"""Small synthetic text corpora for tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.sources.literals import create_local_df

Document = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = "key row size count start kept shard score bytes terms text_check others overlap".split()


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("bdfgklmnps"[int(d)] + "aeiou"[int(d) % 5] for d in str(rank))
        for rank in ranks
    )


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices("qxzvw", k=7))
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty and very long text, non-ASCII text, and duplicate rows and IDs."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f "),
        (1004, "One"),
        (1005, "one\n"),
        (1006, "Ünï çödé\xa0語 😀 \x00 \x1c \x85 ſ K"),
        (1007, generate_text(-1007, 250_000)),
        (1008, generate_text(-1008, 80)),
        (1008, generate_text(-1008, 80)),
        (1008, generate_text(-1009, 80)),
        (None, generate_text(-1010, 80)),
        (None, generate_text(-1011, 80)),
        (None, None),
        (2**62, "x" * 5000),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("other")))
