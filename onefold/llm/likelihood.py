"""Score documents by pseudo-log-likelihood: the sum of each masked word's log-probability given its left and right context.

The model is trained on the full corpus without sampling. The vocabulary is built from global word
counts. In each pass, every shard trains its own replica of the network on a new set of masked
words, and Spark averages the replicas' parameters.

The network predicts frequent words directly and rare words by suffix. A rare word's probability
is P(suffix | window) * count(word) / count(suffix). The word counts grow with the corpus, so they
are kept in a Spark table and joined at scoring time.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import (
    HashIndex,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from onefold.llm.columns import sanitize_text, with_struct_fields
from onefold.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    map_texts,
    assign_shard,
    struct_array,
    text_slices,
)
from onefold.llm.window_network import Architecture, WindowNetwork
from onefold.llm.words import split_on_whitespace
from onefold.operators.skew import salted_join
from onefold.session import get_shuffle_partitions
from onefold.sources.scratch import materialize

# Each task aggregates and flushes its buffered word counts once they exceed this many rows.
_COUNTS_PER_MERGE = 1_500_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the masked language model.

    Word positions are randomly split across the `passes`, so each is a training target exactly
    once. Each task trains on a shard of about `shard_words` words.
    """

    passes: int = 2
    shard_words: int = 4_000_000
    batch_size: int = 1024
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary with one token per frequent word, and an eighth of its tokens reserved as suffix buckets for rare words.

    `words` holds sorted word hashes and `word_tokens` their token IDs. `counts` holds the corpus
    frequency of each token.
    """

    words: np.ndarray
    word_tokens: np.ndarray
    counts: np.ndarray

    @property
    def token_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.counts))

    @property
    def divisors(self) -> np.ndarray:
        """Per-token probability denominators: the count plus one (for unseen words) for suffix tokens, otherwise 1."""
        return np.where(self.is_ending(np.arange(len(self.counts))), self.counts + 1, 1)

    def is_ending(self, tokens: np.ndarray) -> np.ndarray:
        return tokens >= len(self.words)

    def tokens_of(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        tokens = _get_suffix_tokens(terms, len(self.counts))
        in_vocab, vocab_indices = HashIndex(self.words).find(hashes)
        tokens[in_vocab] = self.word_tokens[vocab_indices]
        return tokens.astype(self.token_type)

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and each text's offset into it."""
        words = split_on_whitespace(texts)
        return (
            self.tokens_of(words.spellings, words.spelling_hashes())[words.codes],
            words.offsets,
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode packed token bytes into a flat array of token IDs and each text's offset into it."""
        lengths = pc.binary_length(packed).to_numpy() // self.token_type.itemsize
        return np.frombuffer(
            b"".join(packed.to_pylist()), self.token_type
        ), lengths_to_offsets(lengths)


@dataclass(frozen=True)
class TokenizedCorpus:
    """Documents tokenized for a network with the given `architecture`.

    `table` is materialized and holds each row's `doc_id`, tokens and rare words. `word_counts` holds
    the hash `word` and count `n` of every word in the corpus.
    """

    architecture: Architecture
    vocabulary: Vocabulary
    word_counts: DataFrame
    table: DataFrame


@dataclass(frozen=True)
class TokenModel:
    """The fixed-size part of the model, which is broadcast to every task."""

    vocabulary: Vocabulary
    network: WindowNetwork

    def pseudo_log_likelihoods(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and summed log-probabilities, excluding the rare-word log-count term."""
        token_log_probs = self.network.log_probabilities(
            *self.network.architecture.lay_out(tokens, offsets)
        )
        return np.diff(offsets), list_sums(
            token_log_probs - np.log(self.vocabulary.divisors)[tokens], offsets
        )


@dataclass(frozen=True)
class MaskedLanguageModel(TokenModel):
    """The full model. `word_counts` is a scratch table, so the model is only valid within the corpus's `scratch_scope`."""

    word_counts: DataFrame


def tokenize_corpus(
    docs: DataFrame, architecture: Architecture = Architecture()
) -> TokenizedCorpus:
    """Build a vocabulary from the full text of every row, including duplicates, and materialize the tokenized rows."""
    vocabulary, word_counts = build_vocabulary(docs, architecture.tokens)
    tokenized_df = materialize(
        _with_tokens(docs.select("doc_id", "text"), vocabulary).drop("text")
    )
    return TokenizedCorpus(architecture, vocabulary, word_counts, tokenized_df)


def train_masked_model(
    corpus: TokenizedCorpus, training: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Train on every document in the corpus. If the corpus has no words, all tokens are equally likely."""
    spark = corpus.table.sparkSession
    vocabulary = corpus.vocabulary
    network = WindowNetwork.untrained(
        corpus.architecture, vocabulary.counts, training.seed
    )
    num_words = int(vocabulary.counts.sum())
    num_shards = math.ceil(num_words / training.shard_words)
    hashed_df = corpus.table.select(
        F.xxhash64("doc_id", "_tokens").alias("place"), F.col("_tokens").alias("tokens")
    )
    sharded_df = hashed_df.withColumn("shard", assign_shard("place", num_shards))
    num_tasks = min(num_shards, 4 * get_shuffle_partitions(spark))
    for pass_index in range(training.passes if num_words else 0):
        broadcast_model = spark.sparkContext.broadcast(TokenModel(vocabulary, network))
        train_fn = partial(_train_shard, broadcast_model, training, pass_index)
        deltas_df = map_groups(
            sharded_df,
            ["shard"],
            ["place"],
            train_fn,
            "parameter int, change float",
            num_tasks,
        )
        delta_sums = (
            deltas_df.groupBy("parameter")
            .agg(F.sum("change").alias("change"))
            .toArrow()
        )
        params = network.flattened()
        params[delta_sums["parameter"].to_numpy()] += (
            delta_sums["change"].to_numpy() / num_words
        )
        network = network.with_values(params)
        broadcast_model.unpersist()
    return MaskedLanguageModel(vocabulary, network, corpus.word_counts)


def score_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add `n_words`, `pseudo_log_likelihood` (in nats) and `pseudo_perplexity` (lower for more typical text).

    Every word is scored. Null texts and texts without words get a log-likelihood of 0 and a null
    perplexity. Unseen words are scored as if they occurred once in the corpus. Rows are scored
    independently. They are materialized and joined to the rare-word counts, so row order may change.
    """
    return _score_tokenized_rows(
        materialize(_with_tokens(docs, model.vocabulary)), model
    )


def score_corpus(corpus: TokenizedCorpus, model: MaskedLanguageModel) -> DataFrame:
    """Return `doc_id` and the `score_likelihood` columns for the training corpus, without tokenizing it again."""
    return _score_tokenized_rows(corpus.table, model)


def _with_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add packed `_tokens`, the `_rare` words, and a `_row` ID that is only stable once the rows are materialized."""
    tokenize_fn = partial(
        _tokenize_texts, docs.sparkSession.sparkContext.broadcast(vocabulary)
    )
    token_struct = map_texts(
        tokenize_fn, "tokens binary, rare array<struct<word long, repeats int>>"
    )
    return with_struct_fields(docs, token_struct, ["_tokens", "_rare"]).withColumn(
        "_row", F.monotonically_increasing_id()
    )


def _score_tokenized_rows(df: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        TokenModel(model.vocabulary, model.network)
    )

    def score_batch(packed: pa.Array) -> pa.Array:
        num_words, log_likelihoods = broadcast_model.value.pseudo_log_likelihoods(
            *broadcast_model.value.vocabulary.unpack(packed)
        )
        return struct_array(n_words=num_words, of_tokens=log_likelihoods)

    scores = map_texts(score_batch, "n_words long, of_tokens double", F.col("_tokens"))
    scored_df = with_struct_fields(df, scores, ["n_words", "_of_tokens"]).join(
        _sum_rare_word_log_counts(df, model), "_row", "left"
    )
    log_likelihood = F.col("_of_tokens") + F.coalesce("_log_counts", F.lit(0.0))
    metrics = F.struct(log_likelihood, F.exp(-F.try_divide(log_likelihood, "n_words")))
    result_df = with_struct_fields(
        scored_df, metrics, ["pseudo_log_likelihood", "pseudo_perplexity"]
    )
    return result_df.drop("_row", "_tokens", "_rare", "_of_tokens", "_log_counts")


def _sum_rare_word_log_counts(df: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Sum the log corpus counts of the rare words in each `_row` that has any. A count of 1 contributes nothing."""
    rare_words_df = df.select("_row", F.inline("_rare"))
    joined_df = salted_join(
        rare_words_df, model.word_counts.filter("n > 1"), ["word"], "left"
    )
    return joined_df.groupBy("_row").agg(
        F.sum(F.col("repeats") * F.log("n")).alias("_log_counts")
    )


def build_vocabulary(docs: DataFrame, tokens: int) -> tuple[Vocabulary, DataFrame]:
    """Assign token IDs to the most frequent words that occur more than once, and materialize the counts of all words."""
    texts_df = docs.select(sanitize_text().alias("text"))
    partial_counts_df = map_batches(
        texts_df, partial(_count_words, tokens), "word long, ending int, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    top_words = (
        counts_df.filter("n > 1")
        .orderBy(F.desc("n"), "word")
        .limit(tokens - _num_suffix_buckets(tokens))
        .toArrow()
    )
    suffix_counts = counts_df.groupBy("ending").agg(F.sum("n").alias("n")).toArrow()

    token_counts = np.zeros(tokens, np.int64)
    token_counts[: len(top_words)] = top_words["n"].to_numpy()
    token_counts[suffix_counts["ending"].to_numpy()] = suffix_counts["n"].to_numpy()
    np.subtract.at(
        token_counts, top_words["ending"].to_numpy(), top_words["n"].to_numpy()
    )
    hashes = top_words["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order, token_counts), counts_df.select("word", "n")


def _num_suffix_buckets(tokens: int) -> int:
    return max(tokens // 8, 1)


def _get_suffix_tokens(terms: pa.Array, tokens: int) -> np.ndarray:
    """Hash each term's last two characters to a suffix token, which retains some signal about language and word class."""
    suffixes = pc.utf8_slice_codeunits(terms, -2).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, suffixes.dictionary.cast(pa.binary()).to_pylist()),
        np.int64,
    )
    return (tokens - 1 - hashes % _num_suffix_buckets(tokens)).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _count_words(tokens: int, batches: Batches) -> Batches:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by(["word", "ending"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"}).to_batches(65_536)

    buffer = []
    for batch in text_slices(batches):
        words = split_on_whitespace(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.spellings))
        hashes = words.spelling_hashes().view(np.int64)
        suffix_tokens = _get_suffix_tokens(words.spellings, tokens)
        buffer.append(
            pa.record_batch(
                {"word": hashes, "ending": suffix_tokens, "n": counts}
            ).filter(counts > 0)
        )
        if sum(map(len, buffer)) > _COUNTS_PER_MERGE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _tokenize_texts(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    """Return each text's packed tokens and its distinct out-of-vocabulary words with their term frequencies."""
    words = split_on_whitespace(texts)
    hashes = words.spelling_hashes()
    tokens = vocabulary.value.tokens_of(words.spellings, hashes)[words.codes]
    packed = pa.array(
        [doc_tokens.tobytes() for doc_tokens in np.split(tokens, words.offsets[1:-1])],
        pa.binary(),
    )

    doc_term_keys = offsets_to_parent_indices(words.offsets) * len(hashes) + words.codes
    unique_keys, term_counts = np.unique(
        doc_term_keys[vocabulary.value.is_ending(tokens)], return_counts=True
    )
    doc_indices, codes = np.divmod(unique_keys, len(hashes))
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))).astype(
        np.int32
    )
    rare_words = struct_array(
        word=hashes.view(np.int64)[codes], repeats=term_counts.astype(np.int32)
    )
    return struct_array(
        tokens=packed, rare=pa.ListArray.from_arrays(offsets, rare_words)
    )


def _train_shard(
    model: Broadcast, training: TrainingConfig, number: int, shard: pa.RecordBatch
) -> Batches:
    """Run training pass `number` on one shard and yield the parameter deltas, weighted by the shard's word count."""
    initial_params = model.value.network.flattened()
    network = model.value.network.with_values(initial_params)
    sequence, positions = network.architecture.lay_out(
        *model.value.vocabulary.unpack(shard["tokens"])
    )

    # Every pass uses the same permutation of the shard and takes a disjoint slice of it.
    rng = np.random.default_rng([training.seed, shard["shard"][0].as_py()])
    masked_positions = rng.permutation(positions)[number :: training.passes]
    network.train(
        sequence,
        masked_positions,
        training.batch_size,
        training.learning_rate / (number + 1),
    )
    deltas = (network.flattened() - initial_params) * len(positions)
    updated_indices = np.flatnonzero(deltas).astype(np.int32)
    yield pa.record_batch(
        {"parameter": updated_indices, "change": deltas[updated_indices]}
    )
