"""Document fingerprints based on closed syncmers (Edgar, 2021).

A k-mer (``k`` consecutive bytes) is a *closed syncmer* if its minimum-hash s-mer is its first or
last one. These k-mers serve as *anchors*. Selection is context-independent, so a passage has the
same anchors wherever it appears, and an edit only affects the anchors it overlaps. Anchors are at
most ``k - s`` bytes apart, and about ``(k - s + 1) / 2`` bytes apart on average.

A fingerprint is the Base64-encoded list of anchors in text order, each stored as a four-byte hash
and a one-byte offset from the previous anchor. Computing it does not require a shuffle.
"""

import base64
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scoreloom.llm import batches
from scoreloom.llm.documents import sanitize_text
from scoreloom.llm.words import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    cumulative_count,
    sliding_minimum,
)

_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
# This byte never occurs in UTF-8.
_PADDING = b"\xff"


@dataclass(frozen=True)
class SyncmerConfig:
    """Syncmer parameters: the anchor length ``k`` and the s-mer length ``s``, in bytes."""

    k: int = 40
    s: int = 8

    def __post_init__(self) -> None:
        if not (1 <= self.s <= 8 <= self.k and 1 <= self.k - self.s <= 255):
            raise ValueError("s must be 1 to 8, k at least 8, and k - s 1 to 255")

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor hashes and the byte offset in the text of each anchor's last s-mer.

        The text is padded at both ends so that every non-empty text has anchors.
        """
        if not text:
            return np.zeros(0, np.uint32), np.zeros(0, np.intp)
        span, n_extra_bytes = self.k - self.s, 8 - self.s
        padding = _PADDING * span
        windows = sliding_uint64_view(
            padding + text.ljust(self.s, _PADDING) + padding + _PADDING * n_extra_bytes
        )
        # Invert before and after multiplying so that an all-padding s-mer gets the maximum hash.
        smer_hashes = ~(
            (~windows & (256**self.s - 1)) * GOLDEN_RATIO_64 >> 32
        ).astype(np.uint32)
        minima = sliding_minimum(smer_hashes, span + 1)
        positions = np.flatnonzero(
            (smer_hashes[:-span] == minima) | (smer_hashes[span:] == minima)
        )
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, self.k - 8, 8), self.k - 8):
            hashes = mix64(hashes + windows[positions + offset])
        return hashes.astype(np.uint32), positions


def fingerprint(
    text: Column | str, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Compute the fingerprint of the full text. Null or empty text yields an empty string."""
    return batches.make_text_udf(partial(_compute_fingerprints, syncmers), "STRING")(
        sanitize_text(text)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the fraction (0 to 1) of anchors in two fingerprints that match by position.

    The n-th occurrences of an anchor match if they have the same position, or the same shift as
    another pair, so moved passages count but isolated phrases do not. Identical fingerprints score
    1, even if empty. Nulls are treated as empty. Texts of about ``k`` bytes or fewer have so few
    anchors that a single edit may leave none in common.
    """
    return batches.make_text_udf(_compute_similarities, "DOUBLE")(left, right)


def build_anchor_table(
    docs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Return ``doc_id``, ``anchor`` and byte ``position`` per anchor, for joining passages."""
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id BIGINT, anchor BIGINT, position BIGINT"
    return batches.map_texts(texts, partial(_build_anchor_batch, syncmers), schema)


def _build_anchor_batch(
    syncmers: SyncmerConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    hashes, positions = zip(
        *map(syncmers.anchors, batch["text"].cast(pa.binary()).to_pylist())
    )
    doc_ids = batch["doc_id"].take(
        np.repeat(np.arange(len(batch)), list(map(len, hashes)))
    )
    columns = doc_ids, np.concatenate(hashes, dtype=np.int64), np.concatenate(positions)
    return pa.record_batch(list(columns), ["doc_id", "anchor", "position"])


def _compute_fingerprints(syncmers: SyncmerConfig, texts: pa.Array) -> pa.Array:
    encoded = [
        _encode_fingerprint(*syncmers.anchors(text))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(encoded, pa.string())


def _encode_fingerprint(hashes: np.ndarray, positions: np.ndarray) -> bytes:
    anchors = np.empty(len(hashes), _ANCHOR_DTYPE)
    anchors["hash"], anchors["gap"] = hashes, np.diff(positions, prepend=0)
    return base64.b64encode(anchors.tobytes())


def _decode_fingerprint(encoded: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor keys (hash combined with occurrence number) and their positions."""
    anchors = np.frombuffer(base64.b64decode(encoded), _ANCHOR_DTYPE)
    hashes = anchors["hash"].astype(np.uint64)
    return hashes << 32 | cumulative_count(hashes), np.cumsum(
        anchors["gap"], dtype=np.int64
    )


def _compute_similarities(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    pairs = zip(lefts.to_pylist(), rights.to_pylist())
    return pa.array(
        [_compute_similarity(left or "", right or "") for left, right in pairs],
        pa.float64(),
    )


def _compute_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    (a_keys, a_positions), (b_keys, b_positions) = _decode_fingerprint(
        left
    ), _decode_fingerprint(right)
    _, a_indices, b_indices = np.intersect1d(
        a_keys, b_keys, assume_unique=True, return_indices=True
    )
    shifts, counts = np.unique(
        a_positions[a_indices] - b_positions[b_indices], return_counts=True
    )
    return 2 * counts[(counts > 1) | (shifts == 0)].sum() / (len(a_keys) + len(b_keys))
