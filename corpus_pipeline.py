"""Pipeline that turns raw documents into a source-mixed, tokenized training corpus."""

from pyspark.sql import DataFrame, SparkSession

from onefold.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("toxicity", stages.drop_toxic),
    ("near_dedup", stages.keep_one_of_each_group),
    ("source_mix", stages.mix_sources),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the token ids of each document in the final mix."""
    return stages.run_stages(spark, sf_dir, STAGES)
