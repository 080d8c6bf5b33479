"""Encode text columns with the ``tokenizers`` library, caching the ids of each distinct word."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scoreloom.llm.batches import (
    iter_bounded_slices,
    byte_view,
    lengths_to_offsets,
    pack_binary_column,
)
from scoreloom.llm.bpe.vocabulary import detect_pre_tokenizer

# The library uses about 100 times its input size in memory, so keep each call small.
_BYTES_PER_CALL = 8 * 1024
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_MEMO_BYTES = 64 * 1024**2
# Split these off words to avoid a cache entry for every word and punctuation combination.
_PUNCTUATION = ".,;:!?"
# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "\u0120"


class TextTokenizer:
    """Encodes text with any tokenizer file, without truncation, padding or added special tokens.

    If no token can span a word and the whitespace or punctuation after it, texts are split at those
    boundaries, and only segments missing from a size-limited cache are encoded. Other tokenizers
    encode whole texts. Both paths produce the same ids.
    """

    def __init__(self, path: str) -> None:
        self._config = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._config)
        self.largest_id = max(Tokenizer.from_str(self._config).get_vocab().values())
        # A special token can delimit many segments in one call, provided it cannot overlap itself.
        special_tokens = (
            config.get("added_tokens", []) if detect_pre_tokenizer(config) else []
        )
        separators = [
            token
            for token in special_tokens
            if token["content"][0] not in token["content"][1:]
        ]
        self._separator = (
            separators[0] if separators and not config["model"].get("dropout") else None
        )
        self._folds_case = config.get("normalizer") is not None
        split_chars = set(_PUNCTUATION).difference(
            *(token["content"] for token in special_tokens)
        )
        self._ends_word = np.isin(np.arange(256), list(map(ord, split_chars)))
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._separator is None:
            return self._encode_whole(texts)
        data, text_offsets = byte_view(texts)
        split_offsets = _find_split_offsets(data, text_offsets, self._ends_word)
        words = pack_binary_column(data, split_offsets).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)]
        return ids.flatten().to_numpy(), offsets.astype(np.int64)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's ids in the cache, encoding and caching any misses.

        A full cache evicts its newer half, since frequent words tend to appear early.
        """
        while self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        cache_indices = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_ids = self._encode_new(new_words.cast(pa.string()))
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, new_words]),
            pa.concat_arrays([self._known_ids, new_ids]),
        )
        return self._known_ids.take(cache_indices)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [np.array(self._ids(text.as_py()), np.uint32) for text in texts]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            list(map(len, ids_per_text))
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, "^ [A-Za-z]+$"))
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        ids = pa.concat_arrays(
            [self._encode_apart(other_words), self._encode_plain(plain_words)]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words made of a space and ASCII letters directly with the tokenizer's model.

        Each is a single pre-token. Normalisation and pre-tokenization would take several times as
        long as the BPE merges.
        """
        if self._folds_case:
            pre_tokens = pc.ascii_lower(pc.ascii_ltrim_whitespace(words))
        else:
            pre_tokens = pc.replace_substring(words, " ", _BYTE_LEVEL_SPACE)
        tokenized = map(
            self._library.model.tokenize, pre_tokens.to_numpy(zero_copy_only=False)
        )
        ids = [[token.id for token in tokens] for tokens in tokenized]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_apart(self, words: pa.Array) -> pa.ListArray:
        """Encode separator-delimited batches of words. A word may itself contain the separator."""
        separator = self._separator["content"]
        word_batches = (
            words[word_slice].to_pylist()
            for word_slice in iter_bounded_slices(words, _BYTES_PER_CALL)
        )
        id_stream = chain.from_iterable(
            self._ids(separator.join(batch) + separator) for batch in word_batches
        )
        ids = np.fromiter(id_stream, np.uint32)
        n_separators = pc.count_substring(words, separator).to_numpy() + 1
        word_ends = np.flatnonzero(ids == self._separator["id"])[
            np.cumsum(n_separators) - 1
        ]
        offsets = lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.delete(ids, word_ends)
        )

    def _ids(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable the library's parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._config)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_split_offsets(
    data: np.ndarray, text_offsets: np.ndarray, is_word_delimiter: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which the texts can safely be split.

    These are the text boundaries, every space or line feed known not to follow whitespace, and
    every byte flagged in ``is_word_delimiter`` that follows an ASCII letter.
    """
    space_offsets = (
        np.flatnonzero(((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20))
        + 2
    )
    may_follow_whitespace = (data[space_offsets - 1] >= 0x80) & np.isin(
        data[space_offsets - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    is_split[word_ends] = is_word_delimiter[data[word_ends]]
    is_split[space_offsets[~may_follow_whitespace]] = is_split[text_offsets] = True
    return np.flatnonzero(is_split)
