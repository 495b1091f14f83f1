"""Tokenize texts and split the token ids losslessly into chunks that fit the sequence length."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarelab.functions.columns import column
from rarelab.llm.batches import to_binary_array, from_binary_array, lengths_to_offsets
from rarelab.llm.words import segment_positions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_SLICE_BYTES = 2 << 20
# Each task caches token ids by word until the words reach this size, by which point the frequent ones are cached.
CACHE_BYTES = 8 << 20
WORDS_PER_STRING = 64
STRINGS_PER_CALL = 256
# UTF-8 lead bytes of all whitespace characters, including the ASCII separators.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def select_sanitized_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    valid_text = F.make_valid_utf8(column(text).cast("string"))
    return docs.select(
        column(key).cast("bigint").alias("doc_id"), valid_text.alias("text")
    )


class TokenChunks(NamedTuple):
    """Consecutive token chunks for a batch of texts, delimited by ``offsets`` into ``ids``. The other
    fields hold each chunk's text index, its start offset in that text, and that text's token count.
    """

    ids: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    doc_tokens: np.ndarray


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, appending ``end_id`` to each but no other special tokens.

    The file is read on the driver, by default from the ``TOKENIZER_DIR`` directory, and its content
    is serialized with the tasks. Its truncation and padding settings are ignored. Text that matches
    one of its added tokens is encoded as that token, consistent with ``tokenizers``.
    """

    def __init__(self, path: str | None = None, end_id: int = 1) -> None:
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self.end_id = end_id
        spec = json.loads(self._definition)
        self._word_leads = _word_leads(spec)
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.dtype)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null is treated as empty text."""
        texts = texts.fill_null("")
        ids, offsets = (
            self._encode_whole(texts)
            if self._word_leads is None
            else self._encode_by_word(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def pieces(self, texts: pa.Array, capacity: int) -> TokenChunks:
        """Encode each text and split it into chunks of at most ``capacity`` tokens."""
        ids, offsets = self.encode(texts)
        lengths = np.diff(offsets)
        n_chunks = -(-lengths // capacity)
        text_indices = np.repeat(np.arange(len(texts)), n_chunks)
        starts = segment_positions(n_chunks) * capacity
        return TokenChunks(
            ids,
            np.append(offsets[text_indices] + starts, len(ids)),
            text_indices,
            starts,
            lengths[text_indices],
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_token_bytes")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level token has one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self.dtype)], []
        for batch in batched(texts.to_pylist(), STRINGS_PER_CALL):
            batch_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    list(batch), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self.dtype))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``_encode_whole``, encoding each distinct word only once."""
        data, text_offsets = from_binary_array(texts, np.uint8)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_tokens = self._look_up(words.dictionary).take(words.indices)
        return (
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses. ``words`` must be distinct."""
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_distinct(new_words)])
        if self._known_words.nbytes < CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids by encoding concatenated words and splitting the result at byte offsets."""
        data, offsets = from_binary_array(words, np.uint8)
        # A text's first word has no leading space, so it cannot be appended to another word.
        is_string_start = ~self._word_starts(data)[offsets] | (
            np.diff(offsets, append=0) == 1
        )
        is_string_start[::WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_string_start]).cast(pa.large_string())
        )
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        if byte_offsets[-1] != len(data):
            raise ValueError(
                "the byte-level tokenizer has no token for some bytes of the text"
            )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(byte_offsets, offsets), ids
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking spaces that the tokenizer attaches to the next word."""
        is_word_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[spaces] = self._word_leads[data[spaces + 1]]
        return is_word_start


def _word_leads(spec: dict) -> np.ndarray | None:
    """Build a lookup table of the bytes for which a preceding space always starts a token, or None if unsupported.

    Only plain byte-level BPE is supported: any byte that cannot start whitespace or an added token qualifies.
    """
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    is_plain_bpe = (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    can_start_word = np.ones(256, bool)
    can_start_word[
        [*_WHITESPACE_LEAD_BYTES, *(ord(token["content"][0]) for token in added_tokens)]
    ] = False
    return can_start_word
