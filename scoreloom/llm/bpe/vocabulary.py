"""Byte-level BPE vocabularies, loaded from the JSON files of the tokenizers library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from scoreloom.llm.bpe.merges import MergeList
from scoreloom.llm.bpe.pieces import PreTokenizer

# The two supported split patterns: the first preserves whitespace, the second drops it.
_BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The (normalizer, pre-tokenizer) config that identifies each pattern in a tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_STEPS = None, {**_BYTE_LEVEL, "use_regex": True}
_WORD_STEPS = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def detect_pre_tokenizer(config: dict) -> PreTokenizer | None:
    """Return the pre-tokenizer for a tokenizer config, or ``None`` if it is unsupported."""
    steps = config.get("normalizer"), config.get("pre_tokenizer")
    added_tokens = config.get("added_tokens", [])
    has_options = any(
        token.get(option) for token in added_tokens for option in _TOKEN_OPTIONS
    )
    if steps not in (_BYTE_STEPS, _WORD_STEPS) or has_options:
        return None
    special_tokens = [token["content"] for token in added_tokens]
    split_words = steps == _WORD_STEPS
    pre_tokenizer = PreTokenizer(
        _WORD_PATTERN if split_words else _BYTE_PATTERN, split_words, special_tokens
    )
    is_unambiguous = all(
        special.split() == [special]
        and len(pre_tokenizer.split(special)) > 1
        and sum(special in other for other in special_tokens) == 1
        for special in special_tokens
    )
    return pre_tokenizer if is_unambiguous else None


@dataclass(frozen=True)
class Vocabulary:
    """Rules and lookup tables for encoding and decoding, loaded once and serialised with tasks."""

    splitter: PreTokenizer
    merges: MergeList
    specials: dict[str, int]
    # Token id of each byte value, inside a piece and at the end of a piece.
    inner_ids: np.ndarray
    final_ids: np.ndarray
    # Indexed by token id: the token string in the tokenizer file, and its decoded bytes.
    spellings: np.ndarray
    contents: np.ndarray
    decodes_bytes: bool

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, raising ``ValueError`` if the encoder cannot reproduce it exactly.

        Truncation and padding settings are ignored.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = detect_pre_tokenizer(config)
        decoder = (config.get("decoder") or {}).get("type")
        is_plain_bpe = model.get("type") == "BPE" and not any(
            map(model.get, _MODEL_OPTIONS)
        )
        if (
            pre_tokenizer is None
            or not is_plain_bpe
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _build_byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        vocab_size = 1 + max([*vocab.values(), *special_tokens.values()])
        lengths = np.zeros(vocab_size, np.int32)
        token_strings = np.full(vocab_size, b"", object)
        token_bytes = np.full(vocab_size, b"", object)
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        for token, token_id in vocab.items():
            stem = token.removesuffix(suffix)
            content = stem.translate(char_to_byte).encode("latin-1", "replace")
            lengths[token_id], token_strings[token_id] = len(content), token.encode()
            token_bytes[token_id] = content if stem == token else content + b" "
        for token, token_id in special_tokens.items():
            token_strings[token_id] = token_bytes[token_id] = token.encode()

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        return cls(
            pre_tokenizer,
            MergeList([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], lengths),
            special_tokens,
            np.array([vocab[char] for char in alphabet], np.int32),
            np.array([vocab[char + suffix] for char in alphabet], np.int32),
            token_strings,
            token_bytes,
            decodes_bytes=decoder is not None,
        )


def _build_byte_alphabet() -> list[str]:
    """Map each of the 256 bytes to a character: Latin-1 if visible, otherwise from U+0100 up."""
    replacement_chars = map(chr, range(0x100, 0x200))
    latin1_chars = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(replacement_chars)
        for c in latin1_chars
    ]
