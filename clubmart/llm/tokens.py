"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from clubmart.llm.batches import (
    Columns,
    map_tasks,
    sizes_to_offsets,
    concat_ranges,
    chunk_slices,
    split_words,
)

ID_TYPE = np.dtype("<u4")

# Bytes of text that a task encodes at a time, and the number of words whose token IDs it caches.
RUN_BYTES = 1 << 22
REMEMBERED_WORDS = 1 << 20

# Uncached words are tokenized in newline-delimited batches, which is cheaper than one call each.
WORDS_PER_CALL = 256

# The tokenizer uses about 200 bytes per character, so split at the first break past this length.
CHARACTERS_PER_CALL = 1 << 15


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
    breaks: re.Pattern[str] | None = None,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split every ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` token offset in the
    document, its ``length``, and ``ids`` as little-endian uint32 values. Null or empty text yields
    one piece containing only ``end_id``. Duplicate rows yield duplicate pieces, null IDs are
    preserved, other columns are ignored, and empty input returns no rows.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file. Only needed on the driver.
        by_word: Encode each distinct word once, which is much faster. Only correct for
            tokenizers that drop whitespace and never merge across it.
        breaks: Pattern after whose matches text can be split without changing its token IDs. If
            set, very long texts or words are encoded in chunks to bound memory use.
    """
    # Workers reuse broadcast values across tasks, so an encoder cached there is reused too.
    definition = Tokenizer.from_file(tokenizer_path).to_str()
    encoder_cache = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    encoder_class = _WordEncoder if by_word else _TextEncoder

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if "encoder" not in encoder_cache.value:
                encoder_cache.value["encoder"] = encoder_class(
                    encoder_cache.value["definition"], breaks
                )
            for chunk in chunk_slices(batch["text"], RUN_BYTES, batch.num_rows):
                ids, sizes = encoder_cache.value["encoder"].encode(batch["text"][chunk])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk], ids, sizes + 1, max_length
                )

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_tasks(texts_df, tokenize_batches, schema)


class _TextEncoder:
    """Encoder that tokenizes each text separately, splitting long texts at ``breaks``."""

    def __init__(self, definition: str, breaks: re.Pattern[str] | None):
        self.breaks = breaks
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        encoded = [self._ids(text.as_py()) for text in texts.cast(pa.binary())]
        return np.concatenate([np.empty(0, ID_TYPE), *encoded]), np.array(
            list(map(len, encoded))
        )

    def _ids(self, text: bytes) -> np.ndarray:
        ids = []
        for chunk in self._parts(text.decode(errors="replace")):
            (encoding,) = self.tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
        return np.concatenate(ids)

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while self.breaks and start + CHARACTERS_PER_CALL < len(text):
            match = self.breaks.search(text, start + CHARACTERS_PER_CALL)
            stop = match.end() if match else len(text)
            yield text[start:stop]
            start = stop
        yield text[start:]


class _WordEncoder(_TextEncoder):
    """Encoder that tokenizes each word on first occurrence and caches its token IDs."""

    def __init__(self, definition: str, breaks: re.Pattern[str] | None):
        super().__init__(definition, breaks)
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self.line_end = self.tokenizer.token_to_id("\n")
        self.words = pa.array([], pa.binary())
        self.ids = np.empty(0, ID_TYPE)
        self.sizes = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row_idx, codes, words = split_words(texts)
        self._forget_latest()
        word_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        is_cache_miss = cache_idx < 0
        cache_idx[is_cache_miss] = len(self.words) + np.arange(is_cache_miss.sum())
        self._learn(words.filter(is_cache_miss))

        cache_idx = cache_idx[codes]
        ids = pa.LargeListArray.from_arrays(
            sizes_to_offsets(self.sizes), self.ids
        ).take(cache_idx)
        sizes = np.bincount(row_idx, self.sizes[cache_idx], len(texts)).astype(np.int64)
        return ids.flatten().to_numpy(), sizes

    def _forget_latest(self) -> None:
        """Evict the newest entries over the cache limit, since common words tend to come first."""
        self.words, self.sizes = (
            self.words[:REMEMBERED_WORDS],
            self.sizes[:REMEMBERED_WORDS],
        )
        self.ids = self.ids[: self.sizes.sum()]

    def _learn(self, words: pa.Array) -> None:
        batches = pa.ListArray.from_arrays(
            [*range(0, len(words), WORDS_PER_CALL), len(words)], words
        )
        texts = pc.binary_join_element_wise(pc.binary_join(batches, b"\n"), b"", b"\n")
        ids, _ = super().encode(texts)
        sizes = np.diff(np.flatnonzero(ids == self.line_end), prepend=-1) - 1
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, ids[ids != self.line_end]])
        self.sizes = np.concatenate([self.sizes, sizes])


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> Columns:
    piece_counts = -(-sizes // max_length)
    row_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(sizes[row_idx] - piece_idx * max_length, max_length)
    data = ids.tobytes()
    offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).tolist()
    return {
        "doc_id": doc_ids.take(row_idx),
        "piece": piece_idx,
        "start": piece_idx * max_length,
        "length": lengths,
        "ids": [
            data[start:stop] for start, stop in zip(offsets, offsets[1:], strict=False)
        ],
    }
