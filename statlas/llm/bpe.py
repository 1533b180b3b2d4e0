"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statlas.functions.names import column
from statlas.llm.batches import Kernel, apply_kernel
from statlas.llm.ragged import (
    lengths_to_offsets,
    to_list_array,
    to_string_array,
    flatten,
    utf8_bytes,
)
from statlas.llm.words import sanitise_text
from statlas.sources import filesystem

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CACHE_BYTES = 24 * 2**20
PIECES_PER_ENCODE_CALL = 256

_BYTES = np.arange(256)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_OTHER_ASCII = (_BYTES < 0x80) & ~_IS_ALPHANUMERIC
# Every non-ASCII whitespace character starts with one of these four UTF-8 lead bytes.
_MAY_START_SPACE = (_BYTES <= 0x20) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load, validate and broadcast a tokenizer file. Defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    A path without a scheme is local to the driver. A URI may point to any file system that Spark can access.
    """
    path = str(path or filesystem.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    tokenizer_json = (
        filesystem.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_supported
        or set(byte_characters()) - set(config["model"]["vocab"])
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves its text unchanged"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


def byte_characters() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """Return the bytes of each token id by inverting the byte mapping. Special tokens map to their literal text."""
    config = json.loads(tokenizer_json)
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_characters())
    }
    vocabulary = config["model"]["vocab"]
    tokens = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    tokens |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]


class Encoder:
    """Encodes arrays of texts, producing the same token ids as running `tokenizers` on each full text.

    Per-word overhead dominates the library's runtime. To reduce it, texts are split where the pre-tokenizer regex
    would always split, each distinct piece is encoded once, and the ids are gathered with Arrow.
    """

    def __init__(self, tokenizer_json: str, special_tokens: bool = False):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not special_tokens
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._whole_tokens = [
            token.content
            for token in added_tokens
            if special_tokens or not token.special
        ]
        self.token_sizes = np.array(
            [len(token) for token in token_bytes(tokenizer_json)]
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        data, text_offsets = utf8_bytes(texts)
        split_points = self._cuts(texts, data, text_offsets)
        pieces = to_string_array(data, split_points).dictionary_encode()
        ids, piece_offsets = flatten(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return ids, piece_offsets[np.searchsorted(split_points, text_offsets)]

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces in the cache, encoding and caching any misses."""
        if self._pieces.nbytes + self._piece_ids.nbytes > CACHE_BYTES:
            self._forget()
        # Arrow builds a hash table on every call, so build it on the small input and probe it with the large cache.
        piece_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = np.flatnonzero(
            piece_indices.is_valid()
        )
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode(cache_misses)]
        )
        return self._piece_ids.take(cache_indices)

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Find split points after ASCII words and before a word's leading space, skipping texts with added tokens."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = _IS_ALPHANUMERIC[data[:-1]] & _IS_OTHER_ASCII[data[1:]]
        is_split[:-2] |= (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
        for token in self._whole_tokens:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                is_split[text_offsets[row] : text_offsets[row + 1]] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in pre-tokenized batches, then use token byte lengths to regroup the ids by piece."""
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        batch_size = PIECES_PER_ENCODE_CALL
        batches = [
            strings[start : start + batch_size]
            for start in range(0, len(strings), batch_size)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_sizes[ids]), utf8_bytes(pieces)[1]
            ),
        )


def _character_offsets(
    texts: pa.Array, token_sizes: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start (inclusive) and end (exclusive) character offsets within its text."""
    data, text_offsets = utf8_bytes(texts)
    char_counts = lengths_to_offsets((data & 0xC0) != 0x80)
    byte_offsets = lengths_to_offsets(token_sizes)
    text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(row_offsets))
    return (
        char_counts[byte_offsets[:-1] + 1] - 1 - text_starts,
        char_counts[byte_offsets[1:]] - text_starts,
    )


def _make_encode_kernel(tokenizer_json: str, offsets: bool) -> Kernel:
    encoder = Encoder(tokenizer_json)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        ids, row_offsets = encoder(texts)
        spans = (
            _character_offsets(texts, encoder.token_sizes[ids], row_offsets)
            if offsets
            else ()
        )
        return [
            to_list_array(values.astype(np.int32), row_offsets)
            for values in (ids, *spans)
        ]

    return kernel


def _make_decode_kernel(tokenizer_json: str) -> Kernel:
    bytes_by_id = pa.array(
        [*token_bytes(tokenizer_json), "\N{REPLACEMENT CHARACTER}".encode()],
        pa.large_binary(),
    )
    unknown_id = len(bytes_by_id) - 1

    def kernel(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, byte_offsets = utf8_bytes(
            bytes_by_id.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        return [
            to_string_array(
                data,
                byte_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())],
            ).cast(pa.binary())
        ]

    return kernel


def _token_fields(offsets: bool) -> str:
    return "token_ids array<int>" + (
        ", token_starts array<int>, token_ends array<int>" if offsets else ""
    )


def encode(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    offsets: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Append `token_ids` and, if `offsets` is set, the character offsets `token_starts` and `token_ends`.

    Offsets are zero-based and end-exclusive; a character split across tokens is included in each token's span.
    Special tokens are not added, and any in the input are encoded as ordinary text. Null or empty text yields no
    tokens, and long text is not truncated. Returns one row per input row, including duplicates; empty input gives
    empty output.
    """
    vocabulary = load_vocabulary(docs.sparkSession, vocabulary_path)
    return apply_kernel(
        docs,
        sanitise_text(text_column),
        _token_fields(offsets),
        lambda: _make_encode_kernel(vocabulary.value, offsets),
    )


def decode(
    tokens: DataFrame,
    vocabulary_path: str | None = None,
    *,
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids and append the result as `decoded_bytes` and `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. If the ids start
    or end mid-character, the bytes are preserved and the text has U+FFFD at that position. A null or unknown id
    decodes as U+FFFD, and a null array as empty. Returns one row per input row.
    """
    vocabulary = load_vocabulary(tokens.sparkSession, vocabulary_path)
    ids = F.coalesce(column(ids_column), F.array())
    decoded_df = apply_kernel(
        tokens,
        ids,
        "decoded_bytes binary",
        lambda: _make_decode_kernel(vocabulary.value),
    )
    return decoded_df.withColumn("decoded_text", sanitise_text("decoded_bytes"))


def encode_and_decode(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    offsets: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode`, using one Python worker per task instead of two."""
    vocabulary = load_vocabulary(docs.sparkSession, vocabulary_path)

    def make_kernel() -> Kernel:
        encode_kernel = _make_encode_kernel(vocabulary.value, offsets)
        decode_kernel = _make_decode_kernel(vocabulary.value)

        def kernel(texts: pa.Array) -> list[pa.Array]:
            ids, *spans = encode_kernel(texts)
            return [ids, *spans, *decode_kernel(ids)]

        return kernel

    decoded_df = apply_kernel(
        docs,
        sanitise_text(text_column),
        f"{_token_fields(offsets)}, decoded_bytes binary",
        make_kernel,
    )
    return decoded_df.withColumn("decoded_text", sanitise_text("decoded_bytes"))
