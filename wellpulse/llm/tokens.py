"""Tokenisation of text batches into flat arrays of bytes or words."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellpulse.llm.arrays import mix, lengths_to_offsets, slice_by_weight, concat_ranges

# Process texts in slices of about this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 2**18
SPACE = ord(" ")


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally A-Z to a-z."""
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


CASE_SENSITIVE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
# Only ASCII letters, ASCII digits and non-ASCII characters count as word characters.
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenised texts. Text ``i`` spans tokens ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every ``width``-token window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of the given token ranges, which may overlap."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.byte_at(starts).tolist(), self.byte_at(ends).tolist(), strict=True
        )
        return pa.array([data[start:end] for start, end in byte_ranges], pa.binary())

    def without(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return each text's bytes with the given disjoint, text-relative token spans removed."""
        starts, ends = (
            self.byte_at(self.offsets[text_indices] + bound) for bound in (starts, ends)
        )
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        lengths = np.diff(self.byte_at(self.offsets))
        np.subtract.at(lengths, text_indices, ends - starts)
        return _binary_array(self.data[keep_mask], lengths_to_offsets(lengths))

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the byte offset in ``data`` of each token position."""
        raise NotImplementedError

    def codes(self) -> np.ndarray:
        """Return an integer code for each token. Equal tokens have equal codes."""
        raise NotImplementedError


class Bytes(Tokens):
    """Texts tokenised into bytes."""

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Bytes":
        """Tokenise ``texts`` into UTF-8 bytes, treating nulls as empty."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        return positions

    def codes(self) -> np.ndarray:
        return self.data


@dataclass(frozen=True)
class Words(Tokens):
    """Texts tokenised into words. In ``data`` each word is followed by exactly one space.

    ``bounds`` holds the word start offsets in ``data``. ``origins`` holds their start offsets in
    the original texts, concatenated with one separator byte after each text.
    """

    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = CASE_SENSITIVE,
    ) -> "Words":
        """Apply ``translation_table`` and split ``texts`` into words, treating nulls as empty."""
        raw = Bytes.of(texts)
        delimited = pc.binary_join_element_wise(
            _binary_array(raw.data, raw.offsets), b"", b" "
        )
        delimited = Bytes.of(delimited)
        data = np.frombuffer(
            delimited.data.tobytes().translate(translation_table), np.uint8
        )
        word_mask = data != SPACE
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_mask[ends] = True
        offsets = np.searchsorted(starts, delimited.offsets)
        return cls(
            data[word_mask], offsets, lengths_to_offsets(ends - starts + 1), starts
        )

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds[positions]

    def codes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its prefix, computed in 8-byte chunks."""
        byte_windows = read_uint64_windows(self.data)
        starts = self.bounds[:-1]
        lengths = (np.diff(self.bounds) - 1).clip(max=prefix_bytes)
        hashes = mix(
            _extract_leading_bytes(byte_windows[starts], lengths)
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = _extract_leading_bytes(
            byte_windows[starts[word_indices] + chunk_offsets],
            lengths[word_indices] - chunk_offsets,
        )
        np.add.at(hashes, word_indices, mix(chunks ^ mix(chunk_offsets)))
        return hashes

    def strings(self) -> pa.Array:
        """Return each word with its trailing space, for exact comparison."""
        return _binary_array(self.data, self.bounds)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into row slices of about ``SLICE_BYTES``, keeping each text intact."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, SLICE_BYTES
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


def _extract_leading_bytes(byte_windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return byte_windows >> (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
