"""Test network gradients against finite differences and evaluate the trained model on held-out text."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from onefold.llm import likelihood, queries
from onefold.llm.likelihood import (
    TrainingConfig,
    score_corpus,
    score_likelihood,
    tokenize_corpus,
    train_masked_model,
)
from onefold.llm.window_network import Architecture, WindowNetwork
from tests.llm.corpora import (
    NON_ALPHABETIC_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    split_words,
)
from tests.support.comparison import to_multiset

SMALL_ARCHITECTURE = Architecture(radius=2, embedding=8, hidden=16, digits=(4, 4, 4))


def generate_sequential_words(rng: random.Random, length: int) -> list[str]:
    """Generate a cyclic word sequence in which each word is predictable from either adjacent word."""
    start = rng.randrange(20)
    return [f"w{(start + offset) % 20}" for offset in range(length)]


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained_network = WindowNetwork.untrained(
        SMALL_ARCHITECTURE, rng.integers(0, 50, SMALL_ARCHITECTURE.tokens), seed=0
    )
    return untrained_network.with_values(
        rng.normal(0, 0.4, untrained_network.flattened().size)
    )


def test_masked_token_probabilities_sum_to_one(network):
    candidates = np.tile([5, 9, 0, 33, 2], (SMALL_ARCHITECTURE.tokens, 1))
    candidates[:, 2] = np.arange(SMALL_ARCHITECTURE.tokens)
    sequence, positions = SMALL_ARCHITECTURE.lay_out(
        candidates.ravel(), np.arange(SMALL_ARCHITECTURE.tokens + 1) * 5
    )
    assert np.exp(
        network.log_probabilities(sequence, positions[2::5])
    ).sum() == pytest.approx(1, abs=1e-5)


def test_untrained_network_matches_unigram_model():
    counts = np.arange(1, SMALL_ARCHITECTURE.tokens + 1) * 1000
    inputs = SMALL_ARCHITECTURE.lay_out(
        np.arange(SMALL_ARCHITECTURE.tokens), np.array([0, SMALL_ARCHITECTURE.tokens])
    )
    log_probs = WindowNetwork.untrained(
        SMALL_ARCHITECTURE, counts, seed=0
    ).log_probabilities(*inputs)
    assert log_probs == pytest.approx(np.log(counts / counts.sum()), abs=1e-4)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs = SMALL_ARCHITECTURE.lay_out(
        rng.integers(0, SMALL_ARCHITECTURE.tokens, 40), np.array([0, 1, 1, 25, 40])
    )
    for name, (rows, gradient) in network.gradients(*inputs).items():
        direction = gradient / np.linalg.norm(gradient)
        losses = []
        for step in (0.002, -0.002):
            perturbed = network.with_values(network.flattened())
            perturbed.parameters[name][rows] += step * direction
            losses.append(-perturbed.log_probabilities(*inputs).sum())
        assert (losses[0] - losses[1]) / 0.004 == pytest.approx(
            np.linalg.norm(gradient), rel=0.03
        ), name


def test_sharded_training_learns_bidirectional_context_and_scores_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        *(" ".join(generate_sequential_words(rng, 100)) for _ in range(600)),
        *NON_ALPHABETIC_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_documents_df(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'x' AS n_words", "'x' AS tokens"
    )
    corpus = tokenize_corpus(docs_df, SMALL_ARCHITECTURE)
    model = train_masked_model(
        corpus, TrainingConfig(shard_words=20_000, batch_size=64)
    )
    counts = Counter(word for text in texts for word in split_words(text))
    assert corpus.vocabulary.counts[:20].tolist() == [
        count for _, count in counts.most_common(20)
    ]
    assert corpus.vocabulary.counts.sum() == counts.total()

    ordered_words = generate_sequential_words(rng, 400_000)
    held_out = [
        ordered_words,
        ordered_words[:200],
        rng.sample(ordered_words[:200], 200),
        ["never", "seen", "words"],
    ]
    num_words, log_likelihoods = model.pseudo_log_likelihoods(
        *model.vocabulary.tokenize(pa.array(map(" ".join, held_out)))
    )
    long_ppl, ordered_ppl, shuffled_ppl, oov_ppl = np.exp(-log_likelihoods / num_words)
    assert long_ppl < 2 and ordered_ppl < 2 and 20 < shuffled_ppl < oov_ppl

    columns = [
        "n_words",
        "round(pseudo_log_likelihood, 2)",
        "pseudo_perplexity IS NULL",
    ]
    scores = to_multiset(score_likelihood(docs_df, model).selectExpr(*columns))
    assert scores == to_multiset(score_corpus(corpus, model).selectExpr(*columns))
    assert scores[0, 0, True] == 3 and scores.total() == len(texts)


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(passes=1), TrainingConfig(passes=3)]
)
def test_each_position_is_trained_once_across_passes(network, monkeypatch, training):
    targets = []
    monkeypatch.setattr(
        WindowNetwork,
        "train",
        lambda self, sequence, positions, *_: targets.extend(sequence[positions]),
    )
    vocabulary = likelihood.Vocabulary(
        np.zeros(0, np.uint64),
        np.zeros(0, int),
        np.ones(SMALL_ARCHITECTURE.tokens, int),
    )
    broadcast_model = SimpleNamespace(value=likelihood.TokenModel(vocabulary, network))
    shard = pa.record_batch(
        {
            "shard": [0, 0, 0],
            "tokens": [
                bytes(range(41)),
                b"",
                bytes(range(41, SMALL_ARCHITECTURE.tokens)),
            ],
        }
    )
    for pass_index in range(training.passes):
        list(likelihood._train_shard(broadcast_model, training, pass_index, shard))
    assert sorted(targets) == list(range(SMALL_ARCHITECTURE.tokens))


def generate_long_tailed_texts() -> list[str]:
    """Generate texts from same-suffix words with frequencies 1 to 120, about twice the `SMALL_ARCHITECTURE` vocabulary size."""
    words = [f"w{count}ing" for count in range(1, 121) for _ in range(count)]
    random.Random(0).shuffle(words)
    return [" ".join(words[start : start + 60]) for start in range(0, len(words), 60)]


def test_repeated_rare_word_scores_higher_than_unseen_word_with_same_suffix(spark):
    model = train_masked_model(
        tokenize_corpus(
            create_documents_df(
                spark, [(None, text) for text in generate_long_tailed_texts()]
            ),
            SMALL_ARCHITECTURE,
        )
    )
    # The last word is gibberish that does not appear in the training corpus.
    probes_df = create_documents_df(
        spark,
        [(None, f"w120ing {word} w119ing") for word in ("w40ing", "w2ing", "xqzing")],
    )
    scores = {
        row.text.split()[1]: row.pseudo_log_likelihood
        for row in score_likelihood(probes_df, model).collect()
    }
    assert scores["w40ing"] - scores["xqzing"] == pytest.approx(np.log(40), abs=1e-4)
    assert scores["w2ing"] - scores["xqzing"] == pytest.approx(np.log(2), abs=1e-4)


def test_untrained_model_scores_by_word_frequency_regardless_of_doc_ids(
    spark, as_if_large
):
    texts = [*generate_long_tailed_texts(), *["w3ing w3ing w4ing"] * 20, "w120ing", ""]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    corpus = tokenize_corpus(docs_df, SMALL_ARCHITECTURE)
    model = train_masked_model(corpus, TrainingConfig(passes=0))
    counts = Counter(word for text in texts for word in text.split())
    expected = sorted(
        sum(np.log(counts[word] / counts.total()) for word in text.split())
        for text in texts
    )
    for scored_df in (
        score_corpus(corpus, model),
        score_likelihood(docs_df, model).drop("text"),
    ):
        assert scored_df.columns == [
            "doc_id",
            "n_words",
            "pseudo_log_likelihood",
            "pseudo_perplexity",
        ]
        assert sorted(
            row.pseudo_log_likelihood for row in scored_df.collect()
        ) == pytest.approx(expected, rel=2e-4)


def test_empty_corpus_returns_usable_model_and_no_rows(spark):
    corpus = tokenize_corpus(create_documents_df(spark, []), SMALL_ARCHITECTURE)
    model = train_masked_model(corpus)
    assert score_corpus(corpus, model).collect() == []
    assert model.pseudo_log_likelihoods(*model.vocabulary.tokenize(pa.array(["a"])))[
        1
    ] == pytest.approx(-np.log(64))


def test_scores_every_word_in_sample_documents(spark, sample_dir):
    word_counts = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    }
    scored_rows = queries.document_likelihoods(spark, sample_dir).collect()
    assert {row.doc_id: row.n_words for row in scored_rows} == word_counts
    assert all(
        np.log(row.pseudo_perplexity) * row.n_words
        == pytest.approx(-row.pseudo_log_likelihood)
        for row in scored_rows
    )
