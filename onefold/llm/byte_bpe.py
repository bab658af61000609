"""Byte-level BPE over overlapping chunks: pre-tokenize in parallel, merge the chunks, then encode.

A pre-token boundary depends on all preceding text, so a chunk that is pre-tokenized independently
may start with incorrect boundaries. The pattern has no lookbehind, though: once a chunk reaches one
correct boundary, all later ones are correct. Chunks therefore overlap, and each is merged with the
previous one at a shared boundary. The token ids do not depend on the chunk size.
"""

import base64
import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.llm.arrays import lengths_to_offsets
from onefold.llm.columns import sanitize_text
from onefold.llm.pre_tokens import ENCODING, LOOKAHEAD, PreTokens, to_code_points, split
from onefold.llm.tasks import (
    Batches,
    bounded_slices,
    make_importable,
    map_batches,
    text_slices,
)
from onefold.session import get_shuffle_partitions

# No pre-token contains both a digit and a letter, so none can collide with this separator.
_SEPARATOR = "0Z"

_CHUNK_COLUMNS = "doc_id long, fingerprint long, start int, text string"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file: one base64-encoded token and its rank per line."""

    rank_file: bytes

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Vocabulary":
        """Load a rank file from `folder`, defaulting to `TOKENIZER_DIR`. Only the driver needs the file."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_file.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


@dataclass(frozen=True)
class Chunk:
    """A text slice at offset `start`, with the pre-token `lengths` from pre-tokenizing it independently."""

    start: int
    text: str
    lengths: np.ndarray


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Return `doc_id` and token `ids`, without special tokens, for every input row, including duplicates.

    Null or empty text yields no ids. A document's chunks are distributed across tasks, then regrouped
    and merged. Documents that fit in one chunk are encoded without a shuffle.
    """
    return _encode(
        docs,
        vocabulary,
        chunk_chars,
        overlap,
        _build_encoded_batch,
        "doc_id long, ids array<int>",
    )


def encode_with_checksums(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Like `encode`, but add `n_tokens` and SHA-256 checksums of the ids and the decoded bytes.

    The ids are hashed as little-endian 32-bit integers and decoded in the task that encoded them.
    """
    schema = "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _encode(
        docs, vocabulary, chunk_chars, overlap, _build_checksum_batch, schema
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. Return null if the array is null or contains a null or unknown id."""
    spark = SparkSession.active()
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    make_importable(spark)

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        token_lookup = _build_token_lookup(broadcast_vocab.value)
        sizes = pc.list_value_length(id_lists).fill_null(0)
        return pa.concat_arrays(
            [
                _decode_token_ids(token_lookup, id_lists[rows])
                for rows in bounded_slices(sizes, 1 << 19)
            ]
        )

    return decoded(ids)


def split_into_chunks(
    text: str, chunk_chars: int, overlap: int
) -> Iterator[tuple[int, str]]:
    """Yield the start offset and text of each chunk."""
    for start in range(0, max(len(text) - overlap, 1), chunk_chars):
        yield start, text[start : start + chunk_chars + overlap]


def pre_token_lengths(text: str) -> np.ndarray:
    return np.diff(split([text]).bounds).astype(np.int32)


def merge_chunks(chunks: Sequence[Chunk]) -> PreTokens:
    """Merge all chunks of a document, given in order, into the pre-tokens of its full text."""
    text = (
        "".join(
            chunk.text[: next_chunk.start - chunk.start]
            for chunk, next_chunk in pairwise(chunks)
        )
        + chunks[-1].text
    )
    last_bound = 0
    confirmed_bounds = [np.zeros(1, np.int64)]
    for chunk in chunks:
        bounds = chunk.start + lengths_to_offsets(chunk.lengths)
        end = chunk.start + len(chunk.text)
        # If the overlap has no shared boundary (e.g. inside a very long word), re-split once that pre-token ends.
        if last_bound not in bounds:
            if len(chunk.lengths) == 1 and end < len(text):
                continue
            bounds = last_bound + split([text[last_bound:end]]).bounds
        safe_end = end if end == len(text) else end - LOOKAHEAD
        confirmed_bounds.append(bounds[(bounds > last_bound) & (bounds <= safe_end)])
        last_bound = confirmed_bounds[-1].max(initial=last_bound)
    bounds = np.concatenate(confirmed_bounds)
    return PreTokens(to_code_points(text), bounds, np.array([0, len(bounds) - 1]))


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int,
    overlap: int,
    as_rows: Callable,
    schema: str,
) -> DataFrame:
    if chunk_chars < 1 or overlap < 0:
        raise ValueError(
            "A chunk needs at least one character, and an overlap cannot be negative."
        )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    needs_chunking = F.length("text") > chunk_chars + overlap

    long_texts = texts.filter(needs_chunking).select(
        "doc_id", F.xxhash64("text").alias("fingerprint"), "text"
    )
    chunks = map_batches(
        long_texts, partial(_chunk_batches, chunk_chars, overlap), _CHUNK_COLUMNS
    )
    chunks = chunks.repartition(num_partitions, "doc_id", "fingerprint", "start")
    chunks = map_batches(
        chunks, _pre_tokenize_batches, f"{_CHUNK_COLUMNS}, lengths binary"
    )
    sorted_chunks = chunks.repartition(
        num_partitions, "doc_id", "fingerprint"
    ).sortWithinPartitions("doc_id", "fingerprint", "start")
    encoded_long_texts = map_batches(
        sorted_chunks, partial(_encode_chunked, broadcast_vocab, as_rows), schema
    )
    return encoded_long_texts.union(
        map_batches(
            texts.filter(~needs_chunking),
            partial(_encode_unchunked, broadcast_vocab, as_rows),
            schema,
        )
    )


class _BpeMerger:
    """Applies BPE merges within pre-tokens, encoding a batch's distinct pre-tokens as one delimited string."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        self._mark = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "pieces",
            pat_str="(?s).+",
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self._mark},
        )

    def encode(self, pre_tokens: PreTokens) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces = pre_tokens.pieces().dictionary_encode()
        joined_pieces = _SEPARATOR.encode(ENCODING).join(
            [b"", *pieces.dictionary.to_numpy(zero_copy_only=False), b""]
        )
        delimited_ids = self._encoding.encode_to_numpy(
            joined_pieces.decode(ENCODING), allowed_special="all"
        ).astype(np.int32)
        separator_indices = np.flatnonzero(delimited_ids == self._mark)
        ids_per_distinct_piece = _to_list_array(
            lengths_to_offsets(np.diff(separator_indices) - 1),
            np.delete(delimited_ids, separator_indices),
        )
        ids_per_piece = ids_per_distinct_piece.take(pieces.indices)
        return _to_list_array(
            ids_per_piece.offsets.to_numpy()[pre_tokens.offsets], ids_per_piece.values
        )


@lru_cache(maxsize=1)
def _get_merger(vocabulary: Vocabulary) -> _BpeMerger:
    return _BpeMerger(vocabulary)


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@lru_cache(maxsize=1)
def _build_token_lookup(vocabulary: Vocabulary) -> pa.Array:
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode_token_ids(token_lookup: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_lookup))), ids, None
    )
    offsets = pa.array(
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        pa.int32(),
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, token_lookup.take(valid_ids), mask=id_lists.is_null()
        ),
        b"",
    )


def _chunk_batches(chunk_chars: int, overlap: int, batches: Batches) -> Batches:
    for batch in text_slices(batches):
        texts = enumerate(batch["text"].to_pylist())
        rows, starts, chunk_texts = zip(
            *(
                (row, *chunk)
                for row, text in texts
                for chunk in split_into_chunks(text, chunk_chars, overlap)
            )
        )
        keys = batch.select(["doc_id", "fingerprint"]).take(pa.array(rows))
        yield keys.append_column("start", pa.array(starts, pa.int32())).append_column(
            "text", pa.array(chunk_texts)
        )


def _pre_tokenize_batches(batches: Batches) -> Batches:
    for batch in text_slices(batches):
        lengths = [
            pre_token_lengths(text).tobytes() for text in batch["text"].to_pylist()
        ]
        yield batch.append_column("lengths", pa.array(lengths, pa.binary()))


def _encode_chunked(
    vocabulary: Broadcast, as_rows: Callable, batches: Batches
) -> Batches:
    rows = (row for batch in text_slices(batches) for row in batch.to_pylist())
    for (doc_id, _), doc_rows in groupby(rows, itemgetter("doc_id", "fingerprint")):
        chunks, num_copies = {}, 0
        for row in doc_rows:
            chunks[row["start"]] = Chunk(
                row["start"], row["text"], np.frombuffer(row["lengths"], np.int32)
            )
            num_copies += row["start"] == 0
        ids = _get_merger(vocabulary.value).encode(merge_chunks(list(chunks.values())))
        yield from [
            as_rows(vocabulary.value, pa.array([doc_id], pa.int64()), ids)
        ] * num_copies


def _encode_unchunked(
    vocabulary: Broadcast, as_rows: Callable, batches: Batches
) -> Batches:
    for batch in text_slices(batches):
        ids = _get_merger(vocabulary.value).encode(split(batch["text"].to_pylist()))
        yield as_rows(vocabulary.value, batch["doc_id"], ids)


def _build_encoded_batch(
    vocabulary: Vocabulary, doc_ids: pa.Array, ids: pa.ListArray
) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc_ids, "ids": ids})


def _build_checksum_batch(
    vocabulary: Vocabulary, doc_ids: pa.Array, ids: pa.ListArray
) -> pa.RecordBatch:
    flat_ids = ids.values.to_numpy().astype("<u4")
    offsets = ids.offsets.to_pylist()
    decoded = _decode_token_ids(_build_token_lookup(vocabulary), ids).to_pylist()
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(flat_ids[start:stop]).hexdigest()
                for start, stop in pairwise(offsets)
            ],
            "decoded_sha256": [
                hashlib.sha256(doc_bytes).hexdigest() for doc_bytes in decoded
            ],
        }
    )
