"""Pre-tokenise streaming text into pieces (words, numbers and punctuation) for BPE merging."""

import re
import unicodedata
from collections.abc import Collection

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Latin letters and common punctuation are already in NFC, and their case and category are the same
# in every Unicode version. For any other character, fall back to the tokenizers library.
_UNCOMMON_CHAR_PATTERN = re.compile(r"[^\x00-\u024f\u2010-\u2027]")
# More input can change a piece ending this close to the chunk end, e.g. "'" and "r" become "'re".
_HOLDBACK_CHARS = 2
# Number of trailing characters of a long piece needed to resume splitting correctly.
_RESUME_CHARS = 4


class PreTokenizer:
    """A tokenizer's rules for special tokens, normalisation and splitting."""

    def __init__(
        self, pattern: str, lowercase: bool, special_tokens: Collection[str]
    ) -> None:
        self.longest_special = max(map(len, special_tokens), default=1)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._folds_case = lowercase
        self._pattern = regex.compile(pattern)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._pre_tokenizer = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )

    def normalize(self, text: str) -> str:
        if not self._folds_case:
            return text
        return (
            self._normalizer.normalize_str(text)
            if _UNCOMMON_CHAR_PATTERN.search(text)
            else text.lower()
        )

    def split(self, text: str) -> list[str]:
        if _UNCOMMON_CHAR_PATTERN.search(text):
            return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]
        return self._pattern.findall(text)


class StreamingPreTokenizer:
    """Splits chunked text, buffering only the trailing characters that more input could affect.

    A long piece is emitted in fragments: while ``is_open``, the next piece continues the last one.
    """

    def __init__(self, pre_tokenizer: PreTokenizer) -> None:
        self.is_open = False
        self._splitter = pre_tokenizer
        self._raw = ""
        self._normalized = ""

    def feed(self, chunk: str, last: bool) -> list[str]:
        """Return the pieces and special tokens that are now stable, or all of them if ``last``."""
        *segments, self._raw = self._splitter.specials.split(self._raw + chunk)
        pieces, is_open = [], False
        for text, special_token in zip(segments[::2], segments[1::2]):
            pieces += [*self._splitter.split(self._take(text)), special_token]
        split_pos = len(self._raw) if last else self._safe_cut()
        text, self._raw = self._take(self._raw[:split_pos]), self._raw[split_pos:]
        tail_pieces = self._splitter.split(text)
        if not last:
            is_open = self._hold_back(text, tail_pieces)
        if pieces or tail_pieces:
            self.is_open = is_open
        return pieces + tail_pieces if pieces else tail_pieces

    def _take(self, raw: str) -> str:
        text, self._normalized = self._normalized + self._splitter.normalize(raw), ""
        return text

    def _safe_cut(self) -> int:
        """Return the last offset that cannot split a special token or a composed character."""
        split_pos = max(0, len(self._raw) - self._splitter.longest_special)
        while split_pos and _may_compose(self._raw[split_pos]):
            split_pos -= 1
        return split_pos

    def _hold_back(self, text: str, pieces: list[str]) -> bool:
        """Move the unstable tail of ``pieces`` to the buffer; return whether a piece was split."""
        start, buffered_piece = len(text), ""
        while pieces:
            piece_start = text.rfind(pieces[-1], 0, start)
            if piece_start + len(pieces[-1]) < len(text) - _HOLDBACK_CHARS:
                break
            start, buffered_piece = piece_start, pieces.pop()
        is_long = len(buffered_piece) > 2 * _RESUME_CHARS
        if is_long:
            pieces.append(buffered_piece[:-_RESUME_CHARS])
            start += len(pieces[-1])
        self._normalized = text[start:]
        return is_long


def _may_compose(char: str) -> bool:
    """Check for a combining mark, a Hangul vowel or final, or an unassigned (maybe newer) char."""
    return (
        unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
        or 0x1160 <= ord(char) <= 0x11FF
    )
