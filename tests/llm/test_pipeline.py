"""Test that each stage's output feeds the next, using a synthetic corpus with a case for every stage."""

import hashlib
import random
from collections import Counter

from corpus_pipeline import STAGES, run
from onefold.llm.stages import run_stages
from onefold.session import create_local_dataframe
from tests.llm.corpora import (
    TOXIC_WORDS,
    NON_ALPHABETIC_TEXTS,
    OTHER_SCRIPT_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)


def write_tables(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", *(f"'own' AS {name}" for name in ("lang_pred", "is_toxic", "row", "kept"))
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_filters_its_target_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = [*SYLLABLES] * 50
    clean = [
        (i, generate_text(rng, 80, language), language, "big" if i > 20 else None)
        for i, language in enumerate(languages)
    ]
    clean += [
        (150, generate_text(rng, 20_000), None, "big"),
        (None, generate_text(rng, 80), None, "big"),
    ]
    toxic = [
        (200 + i, f"{generate_text(rng, 80)} {' '.join(TOXIC_WORDS)}", "ka", "big")
        for i in range(30)
    ]
    mixed_text = " ".join(generate_text(rng, 40, language) for language in SYLLABLES)
    unknown_language = [
        (300 + i, text, None, "big")
        for i, text in enumerate(
            [mixed_text, *NON_ALPHABETIC_TEXTS, *OTHER_SCRIPT_TEXTS]
        )
    ]
    duplicates = [
        clean[0],
        (400, *clean[1][1:]),
        (401, f"{clean[2][1]} ло", *clean[2][2:]),
    ]
    labels = [(row[0], 0) for row in clean[:120]] + [(row[0], 1) for row in toxic[:20]]
    input_dir = write_tables(
        spark, tmp_path, clean + toxic + unknown_language + duplicates, labels
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def record_input(session, docs_df, data_dir):
            stage_inputs[name] = Counter(map(tuple, docs_df.collect()))
            return stage(session, docs_df, data_dir)

        return name, record_input

    def with_passthrough_columns(rows: list[tuple]) -> Counter:
        return Counter((*row, *["own"] * 4) for row in rows)

    tokenized = (
        run_stages(spark, input_dir, [spy_on_stage(*stage) for stage in STAGES])
        .drop("ids")
        .collect()
    )
    assert stage_inputs["toxicity"] == with_passthrough_columns(
        clean + toxic + duplicates
    )
    assert stage_inputs["near_dedup"] == with_passthrough_columns(clean + duplicates)
    assert stage_inputs["source_mix"] == with_passthrough_columns(clean)

    mix = stage_inputs["byte_bpe"]
    assert set(mix) < set(stage_inputs["source_mix"])
    assert all(count == (1 if row[3] else 3) for row, count in mix.items())
    digests = Counter(
        (row[0], hashlib.sha256(row[1].encode()).hexdigest()) for row in mix.elements()
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in tokenized) == digests


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [], [])).collect() == []
