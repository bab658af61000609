"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its prefixes, suffixes, character n-grams, the full word, and the languages
whose frequent-word lexicon contains it. Transition weights between languages are learned jointly
with the feature weights. Labels are only available per document, so training concatenates spans from
different languages into synthetic code-switched sequences with a known label for every word.

The CRF can only predict languages it was trained on, and is overconfident on unseen scripts. The model
therefore also stores the training alphabet and assigns no language to out-of-alphabet words.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import (
    chain,
    list_sums,
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
)
from onefold.llm.columns import sanitize_text, with_struct_fields
from onefold.llm.linear_chain import forward_backward
from onefold.llm.tasks import Batches, map_batches, map_texts, struct_array, text_slices
from onefold.llm.words import LetterWords, Spellings, extract_letter_words
from onefold.operators.ranking import top_n_per_key

UNDETERMINED = "und"

_SLOT_BITS = 18
_MAX_NGRAM_LENGTH = 4
_PREFIX, _SUFFIX, _LEXICON = 1, 2, 3

# Each term expands to dozens of features, so features are extracted in batches of this many terms.
_TERM_BATCH_SIZE = 1024

# A language's alphabet is the most frequent letters covering this fraction of its text, which excludes occasional foreign quotes.
_ALPHABET_COVERAGE = 0.99

# Number of single-language spans per training step and per training sequence.
_RUNS_PER_STEP, _RUNS_PER_SEQUENCE = 256, 4
_MEAN_RUN_WORDS = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and training settings for the language identification model.

    Up to `documents_per_language` documents are sampled per language, or fewer if the total would
    exceed `max_documents`. Long documents are cropped to `excerpt_chars` characters at a random
    offset. Only the `max_languages` most frequent languages are kept, each adding 1 MB to the model.
    """

    documents_per_language: int = 600
    max_documents: int = 10_000
    max_languages: int = 256
    excerpt_chars: int = 1_200
    lexicon_words: int = 500
    steps_per_language: int = 30
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent words, with one entry per (word, language) pair."""

    words: np.ndarray
    languages: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with one row of hashed feature `weights` and of `transitions` per language, plus the combined alphabet."""

    languages: Sequence[str]
    alphabet: np.ndarray
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, words: LetterWords) -> np.ndarray:
        """Return the marginal probability of each language for each word."""
        batch_indices = np.array_split(
            np.arange(len(words.spellings)),
            len(words.spellings) // _TERM_BATCH_SIZE + 1,
        )
        batches = map(words.spellings.take, batch_indices)
        scores = np.hstack(
            [
                _compute_emission_scores(
                    self.weights, *_extract_features(batch, self.lexicon), len(batch)
                )
                for batch in batches
            ]
        )
        is_text_start = is_run_start(offsets_to_parent_indices(words.offsets))
        return forward_backward(
            scores.take(words.codes, axis=1), self.transitions, is_text_start
        ).label_probabilities()

    def can_read(self, words: LetterWords) -> np.ndarray:
        """Return a mask of the words that have at least half of their letters in the model's alphabet."""
        known_letter_counts = list_sums(
            np.isin(words.spellings.points, self.alphabet, kind="table"),
            words.spellings.offsets,
        )
        return (2 * known_letter_counts >= np.diff(words.spellings.offsets))[
            words.codes
        ]

    def text_shares(self, words: LetterWords) -> np.ndarray:
        """Return each language's expected fraction of a text's in-alphabet words, scaled by their coverage of the text.

        Coverage is measured in letters because some scripts do not separate words with spaces.
        """
        in_alphabet = self.can_read(words)
        lengths = np.diff(words.spellings.offsets)[words.codes]
        expected_counts = list_sums(
            (self.word_probabilities(words) * in_alphabet).T, words.offsets
        )
        coverage = list_sums(lengths * in_alphabet, words.offsets) / np.maximum(
            list_sums(lengths, words.offsets), 1
        )
        return np.minimum(
            expected_counts
            * (coverage / np.maximum(expected_counts.sum(axis=1), 1))[:, None],
            1,
        )


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded sample of documents that have a `lang` label and at least one letter.

    If there are no such documents, the model always predicts `und`.
    """
    sample = _sample_by_language(docs, training)
    words = extract_letter_words(sample["excerpt"].combine_chunks())
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    lang_indices, labels = np.unique(
        encoded_langs.indices.to_numpy()[offsets_to_parent_indices(words.offsets)],
        return_inverse=True,
    )
    languages = encoded_langs.dictionary.take(lang_indices).to_pylist() or [
        UNDETERMINED
    ]

    lexicon = _build_lexicon(words, labels, len(languages), training.lexicon_words)
    weights = np.zeros((len(languages), 1 << _SLOT_BITS), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    model = LanguageModel(
        languages,
        _build_alphabet(words, labels, len(languages)),
        lexicon,
        weights,
        transitions,
    )
    if len(languages) > 1:
        _fit_crf(model, words, labels, training)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the dominant language of the full text, and `lang_score`, its expected fraction of the words.

    Null texts and texts without letters get `und` with score 0. Words in an unseen script do not count
    toward any language, so a text with only such words is a tie at score 0. Ties resolve to the
    language that sorts first. Rows are labelled independently, with no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> pa.Array:
        fractions = broadcast_model.value.text_shares(extract_letter_words(texts))
        top_language = pa.array(broadcast_model.value.languages).take(
            fractions.argmax(axis=1)
        )
        language = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), top_language, UNDETERMINED
        )
        score = pc.if_else(pc.equal(language, UNDETERMINED), 0.0, fractions.max(axis=1))
        return struct_array(lang_pred=language, lang_score=score)

    return with_struct_fields(
        docs,
        map_texts(predict_language, "lang_pred string, lang_score double"),
        ["lang_pred", "lang_score"],
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per single-language span: `doc_id`, `start`, `end`, `lang`, `n_words` and mean `confidence`.

    Positions are zero-based code point offsets, and `end` is exclusive. Texts without words produce
    no rows. Spans in an unseen script get `und` with confidence 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def extract_spans(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            words = extract_letter_words(batch["text"])
            in_alphabet = broadcast_model.value.can_read(words)
            languages = [*broadcast_model.value.languages, UNDETERMINED]
            probs = broadcast_model.value.word_probabilities(words) * in_alphabet
            doc_indices = offsets_to_parent_indices(words.offsets)
            labels = np.where(in_alphabet, probs.argmax(axis=0), len(languages) - 1)
            span_offsets = np.append(
                np.flatnonzero(is_run_start(doc_indices) | is_run_start(labels)),
                len(labels),
            )
            first_word = span_offsets[:-1]
            last_word = span_offsets[1:] - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices[first_word]),
                    "start": words.starts[first_word],
                    "end": words.starts[last_word]
                    + np.diff(words.spellings.offsets)[words.codes[last_word]],
                    "lang": pa.array(languages).take(labels[first_word]),
                    "n_words": np.diff(span_offsets),
                    "confidence": list_sums(probs.max(axis=0), span_offsets)
                    / np.diff(span_offsets),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts_df,
        extract_spans,
        "doc_id long, start long, end long, lang string, n_words long, confidence double",
    )


def _sample_by_language(docs: DataFrame, training: TrainingConfig) -> pa.Table:
    """Return a stratified sample of `lang` and `excerpt`, taking the lowest `draw` values per language, sorted by language.

    Label counts do not read the text column, and set the sampling fractions applied before the shuffle.
    The text is then scanned once, and rescanned only if too many of a language's documents have no letters.
    """
    labelled_df = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    doc_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(training.max_languages)
    )
    target_size = max(
        min(
            training.documents_per_language,
            training.max_documents // max(len(doc_counts), 1),
        ),
        1,
    )
    fractions = {lang: (2 * target_size + 30) / count for lang, count in doc_counts}
    while True:
        sample = top_n_per_key(
            _sample_excerpts(labelled_df, fractions, training),
            ["lang"],
            ["draw"],
            target_size,
        ).toArrow()
        sample_counts = Counter(sample["lang"].to_pylist())
        undersampled = [
            lang
            for lang, fraction in fractions.items()
            if fraction < 1 and sample_counts[lang] < target_size
        ]
        if not undersampled:
            return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
        for lang in undersampled:
            fractions[lang] *= (2 * target_size + 30) / max(sample_counts[lang], 1)


def _sample_excerpts(
    labelled_df: DataFrame, fractions: dict[str, float], training: TrainingConfig
) -> DataFrame:
    """Hash-sample documents that contain a letter at their language's fraction, returning `lang`, `draw` and `excerpt`."""
    language_array, fraction_array = (
        F.array(*map(F.lit, values)) for values in (fractions, fractions.values())
    )
    fraction = F.map_from_arrays(
        language_array.cast("array<string>"), fraction_array.cast("array<double>")
    )[F.col("lang")]
    hashed_df = labelled_df.withColumn(
        "draw",
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(training.seed)), 1),
    )
    sampled_df = hashed_df.filter(
        (F.col("draw") <= fraction * 2.0**63) & F.col("text").rlike(r"\p{L}")
    )
    start = 1 + (
        F.col("draw")
        % F.greatest(F.length("text") - training.excerpt_chars + 1, F.lit(1))
    ).cast("int")
    return sampled_df.select(
        "lang",
        "draw",
        F.substring("text", start, training.excerpt_chars).alias("excerpt"),
    )


def _build_alphabet(
    words: LetterWords, labels: np.ndarray, num_languages: int
) -> np.ndarray:
    """Return the sorted code points of letters that are common in at least one language."""
    alphabets = []
    for language in range(num_languages):
        term_counts = np.bincount(
            words.codes[labels == language], minlength=len(words.spellings)
        )
        letter_counts = np.bincount(
            words.spellings.points,
            term_counts[offsets_to_parent_indices(words.spellings.offsets)],
        )
        letters = np.argsort(-letter_counts, kind="stable")
        alphabets.append(
            letters[
                lengths_to_offsets(letter_counts[letters])[:-1]
                < _ALPHABET_COVERAGE * letter_counts.sum()
            ]
        )
    return np.unique(np.concatenate(alphabets))


def _build_lexicon(
    words: LetterWords, labels: np.ndarray, num_languages: int, words_per_language: int
) -> Lexicon:
    frequent_codes = []
    for language in range(num_languages):
        codes, counts = np.unique(words.codes[labels == language], return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:words_per_language]
        frequent_codes.append(codes[top_indices[counts[top_indices] > 1]])
    hashes = words.spellings.take(np.concatenate(frequent_codes)).hashes()
    order = np.argsort(hashes, kind="stable")
    return Lexicon(
        hashes[order],
        np.repeat(
            np.arange(num_languages, dtype=np.uint64), list(map(len, frequent_codes))
        )[order],
    )


def _extract_features(
    terms: Spellings, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term index and hash bucket of every feature."""
    term_hashes = terms.hashes()
    match_starts = np.searchsorted(lexicon.words, term_hashes)
    match_counts = (
        np.searchsorted(lexicon.words, term_hashes, side="right") - match_starts
    )
    term_indices = [
        np.arange(len(terms)),
        np.repeat(np.arange(len(terms)), match_counts),
    ]
    feature_hashes = [
        term_hashes,
        chain(lexicon.languages[concat_ranges(match_starts, match_counts)], _LEXICON),
    ]

    # Extend each n-gram by one character per iteration until it reaches the end of its word.
    parent_indices = offsets_to_parent_indices(terms.offsets)
    end_positions = np.arange(len(terms.points))
    ngrams = np.zeros(len(end_positions), np.uint64)
    is_word_end = np.roll(is_run_start(parent_indices), -1)
    for _ in range(_MAX_NGRAM_LENGTH):
        ngrams = chain(ngrams, terms.points[end_positions])
        is_prefix = is_run_start(parent_indices)
        is_suffix = is_word_end[end_positions]
        term_indices += [
            parent_indices,
            parent_indices[is_prefix],
            parent_indices[is_suffix],
        ]
        feature_hashes += [
            ngrams,
            chain(ngrams[is_prefix], _PREFIX),
            chain(ngrams[is_suffix], _SUFFIX),
        ]
        parent_indices = parent_indices[~is_suffix]
        end_positions = end_positions[~is_suffix] + 1
        ngrams = ngrams[~is_suffix]
    return np.concatenate(term_indices), (
        np.concatenate(feature_hashes) >> (64 - _SLOT_BITS)
    ).view(np.int64)


def _compute_emission_scores(
    weights: np.ndarray, term_indices: np.ndarray, buckets: np.ndarray, num_terms: int
) -> np.ndarray:
    return np.array(
        [np.bincount(term_indices, row[buckets], num_terms) for row in weights],
        np.float32,
    )


def _generate_training_sequences(
    labels: np.ndarray, num_languages: int, training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions in the sample and a sequence-start mask for each training step."""
    rng = np.random.default_rng(training.seed)
    offsets = np.searchsorted(labels, np.arange(num_languages + 1))
    for _ in range(training.steps_per_language * num_languages):
        span_labels = rng.integers(num_languages, size=_RUNS_PER_STEP)
        starts = rng.integers(offsets[span_labels], offsets[span_labels + 1])
        lengths = np.minimum(
            rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP),
            offsets[span_labels + 1] - starts,
        )
        yield concat_ranges(starts, lengths), is_run_start(
            np.repeat(np.arange(_RUNS_PER_STEP) // _RUNS_PER_SEQUENCE, lengths)
        )


def _fit_crf(
    model: LanguageModel,
    words: LetterWords,
    labels: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Maximise the conditional log-likelihood in place with AdaGrad. The gradient is observed minus expected feature counts."""
    num_languages = len(model.languages)
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for positions, is_text_start in _generate_training_sequences(
        labels, num_languages, training
    ):
        unique_codes, batch_codes = np.unique(
            words.codes[positions], return_inverse=True
        )
        term_indices, buckets = _extract_features(
            words.spellings.take(unique_codes), model.lexicon
        )
        scores = _compute_emission_scores(
            model.weights, term_indices, buckets, len(unique_codes)
        )
        posterior = forward_backward(
            scores[:, batch_codes], model.transitions, is_text_start
        )

        targets = np.eye(num_languages, dtype=np.float32)[:, labels[positions]]
        active_buckets, bucket_indices = np.unique(buckets, return_inverse=True)
        errors = targets - posterior.label_probabilities()
        gradient = np.array(
            [
                np.bincount(
                    bucket_indices, np.bincount(batch_codes, error)[term_indices]
                )
                for error in errors
            ]
        )
        weight_accumulator[:, active_buckets] += gradient**2
        model.weights[:, active_buckets] += (
            training.learning_rate
            * gradient
            / np.sqrt(weight_accumulator[:, active_buckets])
        )

        # Transitions use a higher learning rate because each has a single weight, while a word has dozens.
        gradient = (targets[:, :-1] * ~is_text_start[1:]) @ targets[
            :, 1:
        ].T - posterior.expected_transitions()
        transition_accumulator += gradient**2
        model.transitions[:] += (
            5 * training.learning_rate * gradient / np.sqrt(transition_accumulator)
        )
