"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tillworks.sources.files import create_local_dataframe

# Column names the operators use themselves, which input columns could collide with.
COLLIDING_COLUMNS = """
    key row fingerprint label redacted score log_ratio n_words contaminated secrets content_digest
    n_tokens pool _salt encoded digest stratum band rank total copies node vector window words page
""".split()


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate synthetic text with the Zipf-like word frequencies of natural language."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vé po ist nor".split()
    ranks = (int(5000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  leading and trailing  \n\n",
    "nul\x00 and\x1f control\x7f",
    "İstanbul ΣΊΣΥΦΟΣ straße ǅ é ́a ﬁ Ａ",
    "日本語のテキスト、空白なし。 😀👍🏽 \U0010ffff",
    "no\xa0break  em 　wide \x85next  line",
    "▁ a▁b ▁▁",
    "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b <s> </s> <unk> <0x41>",
    "it's we're 'll 12345 3.14 ... --- a" + " " * 40 + "b",
    "a" * 3000,
]

# Edge-case texts, a text spanning many slices, duplicate texts, an exact duplicate row, a duplicate id
# and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, generate_text(330_000)),
    (-7, generate_text(60, 1)),
    (101, generate_text(60, 1)),
    (102, generate_text(70, 2)),
    (102, generate_text(70, 2)),
    (102, generate_text(80, 3)),
    (None, generate_text(90, 4)),
    (None, generate_text(60, 1)),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame of ids and texts, with extra columns to test for name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    extra_cols = {name: lit(f"my {name}") for name in COLLIDING_COLUMNS}
    return df.withColumns({"n_chars": length("text").cast("bigint"), **extra_cols})
