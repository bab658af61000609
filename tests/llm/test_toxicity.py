"""Test the FTRL learner in isolation and the trained model on unseen text. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from onefold.llm import queries
from onefold.llm.toxicity import (
    FtrlProximal,
    ToxicityModel,
    TrainingConfig,
    score_toxicity,
    train_toxicity_model,
)
from onefold.llm.words import extract_letter_words
from onefold.session import create_local_dataframe
from tests.llm.corpora import (
    TOXIC_WORDS,
    NON_ALPHABETIC_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    words,
)

LABEL_COLUMNS = "doc_id long, toxic int"


def embed_phrases_in_text(rng: random.Random, *phrases: str) -> str:
    return " ".join(
        part
        for phrase in phrases
        for part in (generate_text(rng, 15), phrase, generate_text(rng, 15))
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on the toxic words plus "vex", which is toxic only shortly before "yourself"."""
    rng, examples = random.Random(0), []
    for _ in range(80):
        examples += [(embed_phrases_in_text(rng, *rng.choices(TOXIC_WORDS, k=2)), 1)]
        examples += [
            (embed_phrases_in_text(rng, *[f"vex {words(rng, 1)[0]} yourself"] * 2), 1)
        ]
        examples += [
            (embed_phrases_in_text(rng, "yourself", "vex"), 0) for _ in range(8)
        ]
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    docs += [docs[0], (-1, None), (-2, "undecided"), (None, "nameless")]
    labels += [labels[0], (-1, 0), (-2, None), (-3, 1), (None, 1)]
    return train_toxicity_model(
        create_documents_df(spark, docs).selectExpr("*", "0 AS toxic"),
        create_local_dataframe(spark, labels, LABEL_COLUMNS),
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    learner = FtrlProximal(502, TrainingConfig(alpha=0.5, l1=2))
    for label in rng.random(3000) < 0.5:
        learner.learn(
            np.append(2 + rng.choice(500, 5, replace=False), int(label)),
            np.ones(6),
            label,
        )
    weights = learner.weights()
    assert weights[0] < -3 and weights[1] > 3 and np.count_nonzero(weights[2:]) < 5


def test_skip_grams_distinguish_word_order(model):
    toxic_score, benign_score = model.probabilities(
        pa.array(["Vex qq yourself, vex zz yourself!", "Yourself yourself qq vex vex"])
    )
    assert toxic_score > 0.7 and benign_score < 0.1
    assert len(model.features) < 200


def test_flags_toxic_words_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    benign_text = generate_text(random.Random(1), 300_000)
    texts = [
        "BLERG, you snarfle!",
        f"{benign_text} grobnik blerg snarfle",
        "grobnikish grobnikery",
    ]
    texts += [benign_text, *NON_ALPHABETIC_TEXTS, *EDGE_CASE_TEXTS]
    scored_df = score_toxicity(
        create_documents_df(spark, [(None, text) for text in texts]).selectExpr(
            "*", "'x' AS toxicity"
        ),
        model,
    )
    actual = scored_df.select("toxicity", "is_toxic").collect()
    assert [is_toxic for _, is_toxic in actual] == [True] * 3 + [False] * (
        len(texts) - 3
    )
    assert all(0 <= toxicity <= 1 for toxicity, _ in actual)


def test_weak_signals_accumulate_locally_but_not_across_a_long_document():
    weak_words = [f"vex{letter}" for letter in "abcdefghijkl"]
    hashes = np.sort(extract_letter_words(pa.array(weak_words)).spellings.hashes())
    model = ToxicityModel(hashes, np.ones(len(weak_words)), intercept=-6.0)
    scattered = "".join(f"{word} {'kato ' * 12_499}" for word in weak_words)
    clustered = [
        f"{'kato ' * offset}{' '.join(weak_words)}"
        for offset in (0, 12_494, 24_988, 24_989, 24_994, 99_999)
    ]
    logits = np.array([-6, -4, *[6] * len(clustered), -6])
    assert model.probabilities(
        pa.array(["", scattered, *clustered, ""])
    ) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_model_trained_without_labels_predicts_one_half(spark):
    untrained = train_toxicity_model(
        create_documents_df(spark, [(1, "kato")]),
        create_local_dataframe(spark, [], LABEL_COLUMNS),
    )
    assert untrained.probabilities(pa.array(["kato", ""])).tolist() == [0.5, 0.5]


def test_held_out_predictions_meet_recall_and_false_positive_bounds(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    scored = [
        row
        for row in queries.document_toxicity(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in scored if labels[row.doc_id]]) >= 0.7
    assert np.mean([row.predicted for row in scored if not labels[row.doc_id]]) <= 0.02
