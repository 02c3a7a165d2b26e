"""Small corpora for the text operator tests. All texts are synthetic."""

import random
import re
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.catalogues import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
ITEMS_SCHEMA = "item_id long, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pa ra si tö".split()
WORDS = ["".join(parts) for n in (2, 3) for parts in product(_SYLLABLES, repeat=n)]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row s count n kept score matches text_hash stratum counts quality label origin part ids "
    "length start offset piece component_id n_tokens is_long cutoffs"
).split()


def random_text(seed: int, n_words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def junk(seed: int, n_words: int = 80) -> str:
    """Generate low-quality text with excess symbols, all caps or repeated words."""
    words = random_text(seed, n_words).split()
    if seed % 3 == 0:
        return " ".join(f"{word}###" for word in words)
    if seed % 3 == 1:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " ".join(words[n // 10] for n in range(n_words))


def replace_words(text: str, n_changes: int, seed: int) -> str:
    """Replace ``n_changes`` random words in ``text`` with words that occur nowhere else."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with null or duplicate ids and texts, blank or huge texts, and unusual characters."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "x"),
        (
            -5,
            "Ærø\u00a0É 🎬\u2003 e\u0308 \x00\x1f it's  <|endoftext|>\n\n 12\u0085 \n",
        ),
        (-6, random_text(-6, 60_000)),
        (-7, "z" * 30_000),
        (-8, "the same row twice"),
        (-8, "the same row twice"),
        (-9, "one id"),
        (-9, "with two texts"),
        (None, "no id at all"),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return make_df(spark, rows, schema).repartition(3).withColumns(extra_columns)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
