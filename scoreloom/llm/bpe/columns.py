"""BPE encoding and decoding of DataFrame columns. Each runs in a single pass without a shuffle.

Token ids are an ``ARRAY<INT>`` or, if ``packed``, a ``BINARY`` of little-endian 32-bit integers.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from scoreloom.llm import batches
from scoreloom.llm.bpe.streams import Decoder, Encoder
from scoreloom.llm.bpe.vocabulary import Vocabulary
from scoreloom.llm.documents import sanitize_text, with_struct_fields

# About one encoder block. Larger slices let the encoder take advantage of more repeated words.
_SLICE_BYTES = 5 << 19


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding ``ids`` and ``n_tokens``. Null or empty text has no tokens.

    The ids match the tokenizers library with ``add_special_tokens=False``: special tokens are not
    added, but are recognized when they appear literally in the text. ``with_decoded`` also adds the
    ``decoded`` column that ``decode`` would produce, in the same pass.
    """
    fields = {"ids": "BINARY" if packed else "ARRAY<INT>", "n_tokens": "BIGINT"}
    if with_decoded:
        fields["decoded"] = "STRING"

    def encode_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for batch in text_batches:
            for row_slice in batches.iter_bounded_slices(batch, _SLICE_BYTES):
                tokens, offsets = encoder.encode_all(batch[row_slice].to_pylist())
                columns = [
                    _build_token_column(tokens, offsets, packed),
                    pa.array(np.diff(offsets)),
                ]
                if with_decoded:
                    columns.append(_decode_tokens(decoder, tokens, offsets))
                yield pa.StructArray.from_arrays(columns, list(fields))

    return_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(
        docs, arrow_udf(encode_texts, return_type)(sanitize_text()), fields
    )


def decode(df: DataFrame, vocabulary: Vocabulary, readable: bool = False) -> DataFrame:
    """Decode the ``ids`` column (array or packed) into a ``decoded`` text column; see ``Decoder``.

    A null ``ids`` value decodes to an empty string, and null elements are skipped.
    """
    make_decoder = partial(Decoder, vocabulary, readable)

    def decode_ids(ids: pa.Array) -> pa.Array:
        if pa.types.is_list(ids.type):
            offsets = batches.lengths_to_offsets(
                ids.value_lengths().fill_null(0).to_numpy()
            )
            return _decode_tokens(
                make_decoder(), ids.flatten().fill_null(-1).to_numpy(), offsets
            )
        data, offsets = batches.byte_view(ids)
        return _decode_tokens(make_decoder(), data.view("<u4"), offsets // 4)

    return df.withColumn("decoded", arrow_udf(decode_ids, "STRING")("ids"))


def _build_token_column(
    tokens: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if packed:
        return batches.pack_binary_column(tokens.astype("<u4"), offsets)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens)


def _decode_tokens(
    decoder: Decoder, tokens: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    texts = [
        decoder.decode(tokens[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(texts, pa.string())
