"""Streaming BPE encoder and decoder. Each buffers at most one block."""

import codecs
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.batches import byte_view, lengths_to_offsets, concat_ranges
from scoreloom.llm.bpe.pieces import StreamingPreTokenizer
from scoreloom.llm.bpe.vocabulary import Vocabulary

CHUNK_CHARS = 1 << 16
BLOCK_PIECES = 1 << 19


class Encoder:
    """Encodes text incrementally, emitting each token once further input cannot change it.

    A token is stable when its piece has ended, or when the merge list's ``lookahead`` has been read
    beyond it. Regardless of word length, the only state between calls is ``pending``, the bytes
    after the last stable token, and the few characters buffered by the pre-tokenizer.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pending = b""
        self._vocabulary = vocabulary
        self._pieces = StreamingPreTokenizer(vocabulary.splitter)

    def feed(self, chunk: str, last: bool = False) -> np.ndarray:
        """Return the tokens this chunk makes stable. ``last`` flushes and resets the encoder."""
        return self._transduce(self._pieces.feed(chunk, last))[0]

    def encode_all(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts and return their tokens and offsets. Short texts share a block;
        long ones span several."""
        blocks = []
        offsets = [0]
        pieces = []
        text_ends = []

        def flush() -> None:
            tokens, piece_offsets = self._transduce(pieces)
            offsets.extend(piece_offsets[text_ends] + sum(map(len, blocks)))
            blocks.append(tokens)
            pieces.clear()
            text_ends.clear()

        for text in texts:
            for start in range(0, len(text), CHUNK_CHARS):
                end = start + CHUNK_CHARS
                pieces.extend(self._pieces.feed(text[start:end], last=end >= len(text)))
                if self._pieces.is_open or len(pieces) >= BLOCK_PIECES:
                    flush()
            text_ends.append(len(pieces))
        flush()
        return np.concatenate(blocks), np.array(offsets)

    def _transduce(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of pieces and return the stable tokens and per-piece token offsets."""
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        block = pa.array(
            [self.pending + pieces[0].encode(), *pieces[1:]], pa.large_binary()
        )
        self.pending = b""
        if not self._pieces.is_open:
            return self._whole_pieces(block)
        tokens, offsets = self._whole_pieces(block[:-1])
        tokens = np.concatenate([tokens, self._stable_start(block[-1].as_py())])
        return tokens, np.append(offsets, len(tokens))

    def _whole_pieces(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode complete pieces, applying the merges only once per distinct piece."""
        vocabulary = self._vocabulary
        dict_array = block.dictionary_encode()
        data, offsets = byte_view(dict_array.dictionary)
        symbols = vocabulary.inner_ids[data]
        final_positions = offsets[1:] - 1
        symbols[final_positions] = vocabulary.final_ids[data[final_positions]]
        tokens, offsets = vocabulary.merges.apply(symbols, offsets)
        counts = np.diff(offsets)
        special_indices = pc.index_in(
            pa.array(list(vocabulary.specials), block.type), dict_array.dictionary
        )
        for index, special_id in zip(
            special_indices.to_pylist(), vocabulary.specials.values()
        ):
            if index is not None:
                tokens[offsets[index]], counts[index] = special_id, 1
        indices = dict_array.indices.to_numpy()
        return tokens[
            concat_ranges(offsets[indices], counts[indices])
        ], lengths_to_offsets(counts[indices])

    def _stable_start(self, fragment: bytes) -> np.ndarray:
        """Return an incomplete piece's tokens that are followed by at least ``lookahead`` bytes."""
        merges = self._vocabulary.merges
        symbols = self._vocabulary.inner_ids[np.frombuffer(fragment, np.uint8)]
        tokens, _ = merges.apply(symbols, np.array([0, len(symbols)]))
        byte_offsets = lengths_to_offsets(merges.token_lengths[tokens])
        n_stable = np.count_nonzero(
            byte_offsets[1:] <= len(fragment) - merges.lookahead
        )
        self.pending = fragment[byte_offsets[n_stable] :]
        return tokens[:n_stable]


class Decoder:
    """Decodes tokens to text incrementally.

    Its state is whether the text has started, and up to three bytes of an incomplete character.
    Invalid UTF-8 becomes U+FFFD, and unknown ids are skipped. If the tokenizer file specifies no
    decoder, the output is the token strings joined by spaces, as in the tokenizers library;
    ``readable`` decodes their underlying bytes instead, with a space after each word.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        as_bytes = readable or vocabulary.decodes_bytes
        self._table = vocabulary.contents if as_bytes else vocabulary.spellings
        self._separator = b"" if as_bytes else b" "
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._has_begun = False

    def feed(self, tokens: np.ndarray, last: bool = False) -> str:
        """Return the characters these tokens complete. ``last`` flushes and resets the decoder."""
        parts = self._table[
            tokens[(tokens >= 0) & (tokens < len(self._table))]
        ].tolist()
        prefix = self._separator if self._has_begun and parts else b""
        self._has_begun = not last and (self._has_begun or bool(parts))
        return self._characters.decode(prefix + self._separator.join(parts), last)

    def decode(self, tokens: np.ndarray) -> str:
        """Decode a complete text, one block at a time."""
        block_ends = range(BLOCK_PIECES, len(tokens) + BLOCK_PIECES, BLOCK_PIECES)
        return "".join(
            self.feed(tokens[end - BLOCK_PIECES : end], end >= len(tokens))
            for end in block_ends
        )
