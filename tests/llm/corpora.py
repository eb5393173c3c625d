"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import reference_connected_components, create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row item key hash checksum place first line lines removed component signature count bin group rare "
    "shard kept score n_words token_ids lang_pred piece offset"
).split()


def prose(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(1000)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 345 !!! ~ a~ ~~",
    "no break em\u0085next\x1cunit\x00nul",
    "Ünïcödé İSTANBUL ΟΔΟΣ é ́x 日本語のテキスト 👩‍🔬🔥 it's we'll",
    "before <|endoftext|> after<|startoftext|> <|ENDOFTEXT|> H\u0331a. Élan, élan.,",
    "a\n\n\nb  c   \n d\r\n\r\na\n",
    "z" * 5000,
    prose(0, 30_000),
]


def odd_documents() -> list[tuple]:
    """Return edge-case documents, including a duplicate row, a duplicate ID and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (5, prose(1, 40)),
        (None, prose(2, 40)),
        (None, None),
    ]


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Sequence, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_df(spark, rows, schema).withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def brute_force_components(
    sets: Sequence[set], threshold_pct: int, is_candidate: Callable = lambda a, b: True
) -> list[int]:
    """Return the lowest index in each set's connected component, using all-pairs Jaccard similarity."""

    def get_neighbors(a: int) -> list[int]:
        similar = (
            b
            for b, other in enumerate(sets)
            if 100 * len(sets[a] & other) >= threshold_pct * len(sets[a] | other)
        )
        return [b for b in similar if sets[a] and is_candidate(a, b)]

    component_ids = reference_connected_components(range(len(sets)), get_neighbors)
    return [component_ids[index] for index in range(len(sets))]
