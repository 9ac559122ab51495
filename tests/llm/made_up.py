"""Synthetic texts and tables for the corpus tests."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.llm.corpus import SCHEMAS
from cheatsift.runtime import create_local_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né or pa qui re sü ta ul ve wo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "one",
    "  two  spaces\tand a tab \n",
    "no\u00a0break\u2028or\u3000split\x1c\x85here",
    "nul\x00 nul\x00\x00 nul",
    "漢字だけの文章です。句点、読点，🦩🦩 e\u0301",
    "▁marked ▁▁ <s> </s> <unk> <0x41> <|endoftext|> \ufffd",
    "it's I'll we've  'd 'r 12,345.67 a.b",
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    row size n count key rate copies target weight position text_hash keep_bitmap kept found shard
    digest block class_id n_words statistics good host path rule verdict bad template part _salt
""".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words. Texts from different seeds share no long phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(map(" ".join, lines))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``CLASHING_NAMES`` columns."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CLASHING_NAMES})


def write_corpus(spark: SparkSession, out_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``out_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).write.parquet(
            f"{out_dir}/{name}.parquet"
        )
    return str(out_dir)
