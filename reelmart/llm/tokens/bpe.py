"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the tokenizers library.

Text is split into words by the file's own normalizer and pre-tokenizer, so Unicode handling matches the library.
Merging (see `rank_array`) and decoding are implemented here. Neither encoding nor decoding requires a shuffle.
"""

import json
import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from reelmart.llm.batches import with_kernel_columns
from reelmart.llm.columns import to_utf8_bytes
from reelmart.llm.tokens.pieces import (
    ENCODING_CHUNK_BYTES,
    PACKED_DTYPE,
    pack_rows,
    broadcast_tokenizer,
    text_encoder,
)
from reelmart.llm.tokens.rank_array import MergeTable

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each text, matching the tokenizers library with `add_special_tokens=False`.

    The ids are an array or, if `packed`, little-endian 32-bit integers in one binary value. `round_trip` also adds
    the output of `decode` in the same pass. A special token that appears literally in a text is mapped to its id. Null
    and empty texts have no tokens, and no truncation or padding is applied. Duplicate rows are preserved, and output
    columns overwrite input columns with the same name.
    """
    definition = _validate_and_broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_batch(texts: pa.Array) -> tuple:
        encoded = text_encoder(definition.value, _WordEncoder).encode(
            *flatten_bytes(texts)
        )
        ids = (binary_array if packed else list_array)(
            encoded.numbers, encoded.text_numbers
        )
        return (
            ids,
            np.diff(encoded.text_numbers),
            *(_decode(definition, ids) if round_trip else ()),
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded string' * round_trip}"
    return with_kernel_columns(
        docs, [to_utf8_bytes(text)], encode_batch, schema, ENCODING_CHUNK_BYTES
    )


def decode(
    df: DataFrame, tokenizer_file: str, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode an array of ids or packed ids into a `decoded` text column, keeping special tokens.

    A tokenizer with a byte-level decoder restores the text; one without a decoder gives space-separated tokens.
    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    definition = _validate_and_broadcast_tokenizer(df.sparkSession, tokenizer_file)
    return with_kernel_columns(
        df, [col(token_ids)], partial(_decode, definition), "decoded string"
    )


def _decode(definition: Broadcast, lists: pa.Array) -> tuple[list[str]]:
    decode_table, separator = _build_decode_table(definition.value)
    ids, offsets = _unpack_token_ids(lists)
    unknown = np.flatnonzero((ids < 0) | (ids >= len(decode_table)))
    tokens = list_array(
        decode_table.take(np.delete(ids, unknown)),
        offsets - np.searchsorted(unknown, offsets),
    )
    return (
        [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, separator).to_pylist()
        ],
    )


class _WordEncoder:
    """Encodes text pieces by splitting them into words, mapping those to single-byte tokens and applying BPE merges."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        definition = json.loads(tokenizer.to_str())
        vocabulary = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        self._table = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        specials_by_length = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )
        self._inner_ids, self._final_ids = np.zeros(
            (2, max(_CODEPOINT_TO_BYTE) + 1), np.int64
        )
        for codepoint in _CODEPOINT_TO_BYTE:
            self._inner_ids[codepoint] = vocabulary[chr(codepoint)]
            self._final_ids[codepoint] = vocabulary[
                chr(codepoint) + (definition["model"]["end_of_word_suffix"] or "")
            ]

    def __call__(self, pieces: list[str]) -> list[bytes]:
        words = []
        piece_offsets = [0]
        special_ids_by_index = {}
        for piece in pieces:
            for part in self._special.split(piece):
                if part in self._special_ids:
                    # Use an arbitrary one-character word as a placeholder for the special token.
                    special_ids_by_index[len(words)] = self._special_ids[part]
                    words.append("!")
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            piece_offsets.append(len(words))

        offsets = lengths_to_offsets(list(map(len, words)))
        codepoints = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[codepoints]
        symbols[offsets[1:] - 1] = self._final_ids[codepoints[offsets[1:] - 1]]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        ids, offsets = self._table.merge(symbols, offsets)
        return pack_rows(ids, offsets[piece_offsets])


@lru_cache(maxsize=1)
def _build_decode_table(definition_text: str) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the token separator."""
    definition = json.loads(definition_text)
    tokens = {
        token_id: token for token, token_id in definition["model"]["vocab"].items()
    }
    tokens |= {token["id"]: token["content"] for token in definition["added_tokens"]}

    def to_bytes(token: str) -> bytes:
        is_byte_level = definition["decoder"] and all(
            ord(char) in _CODEPOINT_TO_BYTE for char in token
        )
        return (
            token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            if is_byte_level
            else token.encode()
        )

    return pa.array([to_bytes(tokens[token_id]) for token_id in range(len(tokens))]), (
        b"" if definition["decoder"] else b" "
    )


def _unpack_token_ids(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(lists.type):
        ids, offsets = flatten_lists(lists)
        return ids.fill_null(-1).to_numpy(), offsets
    packed, offsets = flatten_bytes(lists)
    return packed.view(PACKED_DTYPE), offsets // PACKED_DTYPE.itemsize


def _validate_and_broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str
) -> Broadcast:
    broadcast_definition = broadcast_tokenizer(spark, tokenizer_file)
    definition = json.loads(broadcast_definition.value)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in definition["added_tokens"])
    ]
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {definition['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )
    return broadcast_definition
