"""Small test corpora and DataFrame helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.session import create_summary_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\n",
    "a",
    "It's 12.5%, isn't it?  They'll\n\n\nsee...\tWe'RE  done. ",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße e\u0301te\u0301 ǅ",
    "no\u00a0 break\u2003 em\u3000\nideographic \x85 next\x1c separator",
    "日本語のテキスト、 句読点。 한국어 ไทย 🙂👩\u200d👩\u200d👧",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>.",
    "nul\x00byte \ufeff\ufffd",
    "aaaaaaa bbbbbbbbbb " + "=" * 301,
]


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case and long texts, null and extreme IDs, and duplicate IDs and rows."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, make_random_text(100, long_words)),
        (None, make_random_text(101, 20)),
        (None, None),
        (-(2**63), make_random_text(102, 20)),
        (2**63 - 1, make_random_text(103, 20)),
        (104, make_random_text(104, 90)),
        (104, make_random_text(105, 90)),
        (106, make_random_text(106, 90)),
        (106, make_random_text(106, 90)),
    ]


def documents(
    spark: SparkSession, rows: list, conflicting_columns: str = ""
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with a dummy column per name in ``conflicting_columns``."""
    df = create_summary_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit("clash") for name in conflicting_columns.split()})


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
