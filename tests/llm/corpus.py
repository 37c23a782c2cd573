"""Small synthetic corpora for testing the text operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import create_local_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "anchor chunk count document fingerprint first hash host judgement kept key label length number offset path place "
    "recipe root row row_count score sequence_id _salt angles code digest node norm position rank start tile tokens"
).split()

# Synthetic texts that tokenizers and splitters tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "Two words",
    "It's they'RE  we'll   'd ' s",
    "a\n\nB  c\u00a0  d \u2003e \u3000 f\u0085g\x1ch",
    "aaaaaaa !!!!!!! ....... hahahahaha 00000000",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ß ﬁ e\u0301 \u0301x Å",
    "日本語のテキスト、です。 한국어 🙂👩‍👩‍👧 ٣٤٥ ½",
    "x<|endoftext|>y  <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "end. Next,word;3.14:x!?\x00\ufeff\ufffd",
    "z" * 5000,
]


def generate_prose(
    seed: int, num_words: int, syllables: str = "ba ko ti mu ren sol ve dra ni pe"
) -> str:
    """Generate synthetic text with about ten words per sentence."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def find_python_plan_nodes(df: DataFrame) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in ("Python", "Pandas", "InArrow") if name in plan]
