"""Helpers for building small test corpora. All text is synthetic, including anything resembling PII or secrets."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buspulse.schemas import LONG, STRING, struct_of
from buspulse.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = struct_of(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
# Names that operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "input_text row_id size key tie lot turn name weight words lines marks pieces redraws doc_key verdict predicted"
    " node bucket count rows_before size_before _range odd.name"
).split()

SYLLABLES = {
    "aa": "ka ri to mu sa ne ko hi".split(),
    "bb": "str eng lich ung ber sch keit ver".split(),
    "cc": "ло ви да ну ре ста ко ми".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return create_local_dataframe(
        spark,
        [(*(*row, None, None)[:4], len(row[1] or "")) for row in rows],
        DOCUMENT_SCHEMA,
    ).coalesce(2)


def create_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def add_conflicting_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with the internal columns and an operator's ``output_columns``."""
    return docs_df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns])
        ]
    )


def assert_conflicting_columns_preserved(rows: list, *output_columns: str) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in output_columns
    )
