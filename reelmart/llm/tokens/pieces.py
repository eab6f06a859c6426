"""Text encoding with a per-worker cache to avoid re-encoding repeated words.

A tokenizer first splits text into words, and no token crosses a word boundary. Splitting the text into pieces at
guaranteed word boundaries therefore does not change its encoding. Pieces repeat often, so each worker caches their
encodings, and a chunk of texts then costs little more than one lookup per piece.
"""

import os
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelmart.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets

# Factory that takes a tokenizer and returns a function encoding each piece as packed 32-bit integers.
PieceEncoder = Callable[[Tokenizer], Callable[[list[str]], list[bytes]]]

PACKED_DTYPE = np.dtype("<i4")

# Each chunk requires a full scan of the piece cache, so chunks are larger here than elsewhere.
ENCODING_CHUNK_BYTES = 2**23

_MAX_DEFINITION_BYTES = 2**26
_MAX_CACHE_BYTES = 40_000_000
_MAX_CACHED_PIECE_LENGTH = 48
_PIECES_PER_CALL = 500
_WORDS_PER_ROW = 50

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's one, two.three,four.\n\nFive  six.\n 7 890 é, été\u00a0 a\n\n  b... (c) 'll d.'s \nE"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file (up to 64 MB), so executors do not need a local copy."""
    if os.path.getsize(path) > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@dataclass(frozen=True)
class EncodedChunk:
    """The encoded values of a chunk of texts, with piece offsets into the input bytes and into `numbers`."""

    numbers: np.ndarray
    piece_bytes: np.ndarray
    piece_numbers: np.ndarray
    text_numbers: np.ndarray


class TextEncoder:
    """Encodes texts piece by piece, falling back to whole texts if splitting changes the encoding of a probe text."""

    def __init__(self, definition: str, piece_encoder: PieceEncoder) -> None:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode_pieces = piece_encoder(tokenizer)
        # Whitespace is split differently before a special token than before a word.
        special_tokens = _get_special_tokens(tokenizer)
        ambiguous_lead_bytes = [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in special_tokens),
        ]
        self._starts_word = (_BYTES > 0x20) & ~np.isin(_BYTES, ambiguous_lead_bytes)
        self._may_cut = self._survives_cuts(
            tokenizer, " \n\n ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])
        )
        self._known_pieces = self._known_encodings = pa.array([], pa.large_binary())

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> EncodedChunk:
        """Encode the UTF-8 texts of a ragged byte array."""
        split_points = self._cut(data, offsets) if self._may_cut else np.unique(offsets)
        pieces = binary_array(data, split_points).dictionary_encode()
        packed, packed_offsets = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        piece_offsets = packed_offsets // PACKED_DTYPE.itemsize
        return EncodedChunk(
            packed.view(PACKED_DTYPE),
            split_points,
            piece_offsets,
            piece_offsets[np.searchsorted(split_points, offsets)],
        )

    def _cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find split points before a space or newline preceding a word, and between a letter and a period or comma."""
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_positions] = self._starts_word[
            data[whitespace_positions + 1]
        ]
        is_boundary[text_offsets - 1] = False
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _survives_cuts(self, tokenizer: Tokenizer, text: str) -> bool:
        data, offsets = flatten_bytes(pa.array([text]))
        pieces = [
            piece.decode()
            for piece in binary_array(data, self._cut(data, offsets)).to_pylist()
        ]
        split_encoding = tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        return (
            split_encoding.ids == tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the encodings of distinct pieces, encoding only the cache misses."""
        positions = pc.index_in(self._known_pieces, value_set=pieces)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        texts = [
            piece.decode(errors="replace")
            for piece in new_pieces.to_numpy(zero_copy_only=False)
        ]
        new_encodings = pa.array(self._encode_pieces(texts), pa.large_binary())
        encodings = pa.concat_arrays(
            [self._known_encodings.filter(positions.is_valid()), new_encodings]
        )
        self._remember(new_pieces, new_encodings)
        return encodings.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, pieces: pa.Array, encodings: pa.Array) -> None:
        is_cacheable = pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_LENGTH)
        # Frequent pieces tend to be cached early, so evict the newest entries.
        is_full = (
            self._known_pieces.nbytes + self._known_encodings.nbytes > _MAX_CACHE_BYTES
        )
        n_retained = len(self._known_pieces) * 3 // 4 if is_full else None
        self._known_pieces = pa.concat_arrays(
            [self._known_pieces[:n_retained], pieces.filter(is_cacheable)]
        )
        self._known_encodings = pa.concat_arrays(
            [self._known_encodings[:n_retained], encodings.filter(is_cacheable)]
        )


@lru_cache(maxsize=1)
def text_encoder(definition: str, piece_encoder: PieceEncoder) -> TextEncoder:
    """Return this worker's encoder, whose cache is reused across tasks."""
    return TextEncoder(definition, piece_encoder)


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each row of a ragged array as packed 32-bit integers."""
    return (
        binary_array(values.astype(PACKED_DTYPE).ravel(), offsets)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def library_ids(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Return a function that encodes pieces to token ids with the tokenizers library.

    The library is twice as fast on continuous text as on single words. If tokens match their text byte for byte, plain
    words are therefore concatenated for encoding, and the word boundaries are recovered from the token lengths.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    special_tokens = _get_special_tokens(tokenizer)
    preserves_bytes = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if (
        tokenizer.normalizer
        or not preserves_bytes
        or re.search(r"\s", "".join(special_tokens))
    ):
        return lambda pieces: _encode_with_tokenizer(tokenizer, pieces, "ids", 1)
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    match_word = re.compile(
        "".join(f"(?!.+{re.escape(token)})" for token in special_tokens) + r"[ \n]\S+",
        re.S,
    ).fullmatch

    def encode_concatenated(words: list[str]) -> Iterator[bytes]:
        texts = [
            "".join(words[start : start + _WORDS_PER_ROW])
            for start in range(0, len(words), _WORDS_PER_ROW)
        ]
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        return iter(
            pack_rows(
                ids,
                np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_offsets),
            )
        )

    def encode(pieces: list[str]) -> list[bytes]:
        word_matches = list(map(match_word, pieces))
        word_encodings = encode_concatenated(list(compress(pieces, word_matches)))
        other_encodings = iter(
            _encode_with_tokenizer(
                tokenizer, list(compress(pieces, map(not_, word_matches))), "ids", 1
            )
        )
        return [
            next(word_encodings if is_word else other_encodings)
            for is_word in word_matches
        ]

    return encode


def library_spans(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Return a function that uses the tokenizers library to get each token's character span within its piece."""
    tokenizer.post_processor = None
    return lambda pieces: _encode_with_tokenizer(tokenizer, pieces, "offsets", 2)


def _get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _encode_with_tokenizer(
    tokenizer: Tokenizer, pieces: list[str], attribute: str, values_per_token: int
) -> list[bytes]:
    encodings = []
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        batch = pieces[start : start + _PIECES_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        encodings += pack_rows(
            np.array(getattr(encoding, attribute)), offsets * values_per_token
        )
    return encodings
