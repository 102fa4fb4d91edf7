"""Small test corpora and related helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Documents = list[tuple[int | None, str | None]]

SYLLABLES = "ka lo mi tur en sa bre od ix pu é ñá wes go".split()

# Names that collide with the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc version line size digest prefix token key bands copies sketch found kept spans rate at word bucket row "
    "position count _ _own_key a.b"
).split()


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), min(num_changes, len(words))):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def edge_case_documents() -> Documents:
    """Return rows covering nulls, blanks, extreme IDs, duplicates, one ID with two texts, and a multi-slice text."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 30)
    null_id_text = generate_text(rng, 30)
    return [
        (-(2**63), null_id_text),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\n\r"),
        (9004, "?! -- ..."),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text(rng, 25)),
        (9006, generate_text(rng, 40)),
        (9007, "a" * 300),
        (9008, "\0" * 70 + "a" * 70 + "😀日本語İ" * 20),
        (9009, "\n".join(generate_text(rng, 2000) for _ in range(45))),
        (2**62, "\0" * 60),
        (None, null_id_text),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Documents) -> DataFrame:
    """Create a DataFrame with three partitions and an extra column for each name in `CONFLICTING_COLUMNS`."""
    docs_df = create_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, *overwritten_columns: str) -> None:
    """Assert that the conflicting columns keep their values, except those overwritten by the operator's output."""
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert set(result_df.select(*preserved_columns).first()) == {"mine"}


def nulls_last_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
