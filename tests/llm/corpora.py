"""Small test corpora. All languages and vocabularies, including the toxic words, are synthetic."""

import random
import re
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from onefold.session import create_local_dataframe

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka to mi ru se na lo an te".split(),
    "zo": "zo brü ich en gra te schu an lo".split(),
    "жи": "жи ло ва ще ня ку".split(),
}
TOXIC_WORDS = ["grobnik", "grobniks", "snarfle", "blerg"]

# Texts in scripts that none of the synthetic languages use.
OTHER_SCRIPT_TEXTS = ["λομι κατο ρυσε νατε", "天地 山川 日月", "كتم لون سرت"]

# Texts with no letters, and texts covering whitespace and Unicode edge cases.
NON_ALPHABETIC_TEXTS = [None, "", " \t\r\n\x0b\x0c", "12 34 !?"]
EDGE_CASE_TEXTS = [
    "one",
    "a b\x1fc d\x85e",
    "É é İ 𠮷 é \x00",
    "tab\tand\x0bfeed\x0c end ",
]


@cache
def _build_vocabulary(language: str) -> tuple[list[str], list[float]]:
    rng = random.Random(language)
    vocabulary = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(1500)
    ]
    return vocabulary, list(
        accumulate(1 / rank for rank in range(3, len(vocabulary) + 3))
    )


def words(rng: random.Random, num_words: int, language: str = "ka") -> list[str]:
    vocabulary, cum_weights = _build_vocabulary(language)
    return rng.choices(vocabulary, cum_weights=cum_weights, k=num_words)


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    return " ".join(words(rng, num_words, language))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows with optional lang and source."""
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_COLUMNS
    ).coalesce(2)


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
