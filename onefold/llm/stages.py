"""Pipeline stages from raw documents to token ids, each a function of `(spark, docs, data_dir)`.

Every stage except the last returns rows of `docs` with all input columns unchanged. The two
classifiers are trained on the labelled tables in `data_dir` and score every input row.
Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.llm import byte_bpe
from onefold.llm.language import UNDETERMINED, identify_language, train_language_model
from onefold.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from onefold.llm.near_duplicates import drop_near_duplicates
from onefold.llm.queries import SOURCE_WEIGHTS, read_table
from onefold.llm.toxicity import score_toxicity, train_toxicity_model
from onefold.sources.scratch import materialize

# A bilingual text has at least half its words in one language, so it stays well above this threshold.
MIN_LANGUAGE_SHARE = 0.4

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no known language reaching `MIN_LANGUAGE_SHARE`.

    This includes texts written mostly in an unseen script, and all texts if no training document has a `lang`.
    """
    predictions = identify_language(
        _nest_source_row(docs),
        train_language_model(read_table(spark, data_dir, "documents")),
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= MIN_LANGUAGE_SHARE
    )
    return predictions.filter(is_known_language).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts classified as toxic. Null and empty texts are scored as non-toxic."""
    model = train_toxicity_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return (
        score_toxicity(_nest_source_row(docs), model)
        .filter(~F.col("is_toxic"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest id. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target word share. Documents appear up to three times; those without words are dropped."""
    return apply_mix(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row, including duplicates, as token `ids` with checksums of the ids and decoded bytes."""
    return byte_bpe.encode_with_checksums(docs, byte_bpe.Vocabulary.load())


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the documents in `data_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a struct so that added columns cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))
