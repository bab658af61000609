"""Test forward-backward against brute-force enumeration and evaluate the trained model on held-out text."""

import random
from itertools import product

import numpy as np
import pytest

from onefold.llm import queries
from onefold.llm.language import (
    TrainingConfig,
    identify_language,
    detect_language_spans,
    train_language_model,
)
from onefold.llm.linear_chain import forward_backward
from tests.llm.corpora import (
    NON_ALPHABETIC_TEXTS,
    OTHER_SCRIPT_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support.spark import get_query_plan


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 40)
    ]
    rows += [
        (None, None, "nothing"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        rows[0],
    ]
    rows += [(3, f"{generate_text(rng, 60)} {OTHER_SCRIPT_TEXTS[0]}", "ka")]
    return train_language_model(
        create_documents_df(spark, rows), TrainingConfig(steps_per_language=15)
    )


def test_marginals_and_transitions_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    is_text_start = np.array([1, 0, 0, 0, 1, 0], bool)
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for path in map(np.array, product(range(3), repeat=6)):
        transition_indices = path[:-1][~is_text_start[1:]], path[1:][~is_text_start[1:]]
        weight = np.exp(
            scores[path, range(6)].sum() + transitions[transition_indices].sum()
        )
        marginals[path, range(6)] += weight
        np.add.at(transition_counts, transition_indices, weight)

    posterior = forward_backward(scores, transitions, is_text_start)
    total_weight = marginals[:, 0].sum()
    assert posterior.label_probabilities() == pytest.approx(
        marginals / total_weight, abs=1e-5
    )
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / total_weight, abs=1e-5
    )


def test_evidence_propagates_across_segments_but_not_text_boundaries():
    scores = np.zeros((2, 1000))
    is_text_start = np.isin(np.arange(1000), [0, 900])
    scores[0, 450] = 30
    actual = forward_backward(
        scores, np.eye(2) * 7, is_text_start
    ).label_probabilities()[0]
    expected_decay = 0.5 + 0.5 * np.tanh(3.5) ** np.abs(np.arange(900) - 450)
    assert actual == pytest.approx(np.append(expected_decay, [0.5] * 100), abs=1e-3)


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(1)
    texts = [generate_text(rng, 15, language) for language in SYLLABLES]
    texts += [
        texts[0].upper(),
        f"{generate_text(rng, 100_000)} {generate_text(rng, 300_000, 'zo')}",
        *NON_ALPHABETIC_TEXTS,
    ]
    docs_df = create_documents_df(
        spark, [(None, text, "wrong") for text in texts]
    ).selectExpr("*", "0 AS LANG_PRED", "7 AS `a.b`")
    labelled_df = identify_language(docs_df, model)
    predictions = labelled_df.select("lang_pred", "lang_score").collect()

    assert [language for language, _ in predictions] == [
        *SYLLABLES,
        "ka",
        "zo",
        *["und"] * len(NON_ALPHABETIC_TEXTS),
    ]
    assert [score for _, score in predictions] == pytest.approx(
        [1] * 4 + [0.75] + [0] * len(NON_ALPHABETIC_TEXTS), abs=0.05
    )
    assert labelled_df.columns[-3:] == ["a.b", "lang_pred", "lang_score"]
    plan = get_query_plan(labelled_df.filter("lang_score > 0.5"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_spans_align_with_language_switches(spark, model):
    rng = random.Random(2)
    segments = [
        (language, generate_text(rng, 20, language))
        for language in ("ka", "жи", "zo", "жи")
    ]
    text = "𝄞 " + ", ".join(segment for _, segment in segments)
    spans = detect_language_spans(
        create_documents_df(spark, [(0, None), (1, text), (2, "")]), model
    ).collect()
    assert [(span.lang, text[span.start : span.end]) for span in spans] == segments
    assert (np.diag(model.transitions) == model.transitions.max(axis=1)).all()


def test_unseen_script_does_not_contribute_to_any_language_score(spark, model):
    known_text = generate_text(random.Random(3), 40, "zo")
    unseen_script_text = "天" * 3 * len(known_text.replace(" ", ""))
    docs_df = create_documents_df(
        spark, [*enumerate([*OTHER_SCRIPT_TEXTS, f"{known_text} {unseen_script_text}"])]
    )
    predictions = (
        identify_language(docs_df, model).select("lang_pred", "lang_score").collect()
    )
    assert predictions == [("ka", 0)] * len(OTHER_SCRIPT_TEXTS) + [
        ("zo", pytest.approx(0.25, abs=0.01))
    ]

    spans = (
        detect_language_spans(docs_df, model)
        .filter(f"doc_id = {len(OTHER_SCRIPT_TEXTS)}")
        .collect()
    )
    assert [(span.lang, span.n_words, round(span.confidence)) for span in spans] == [
        ("zo", 40, 1),
        ("und", 1, 0),
    ]


def test_learns_language_with_mostly_non_alphabetic_documents(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate(SYLLABLES)
    ]
    rows += [(doc_id, str(doc_id), "zo") for doc_id in range(10, 20_000)]
    config = TrainingConfig(documents_per_language=1, steps_per_language=1)
    assert train_language_model(create_documents_df(spark, rows), config).languages == [
        *SYLLABLES
    ]


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = train_language_model(create_documents_df(spark, []))
    assert identify_language(
        create_documents_df(spark, [(1, "kato")]), untrained_model
    ).first()[-2:] == ("und", 0)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(is_correct) > 200
        and np.mean(is_correct) >= 0.98
    )
