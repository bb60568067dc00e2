"""Batch tokenization with the `tokenizers` library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import codecs
import re
import string
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from reelwright.llm.words import flatten_utf8, sizes_to_offsets, take_runs

_MAX_REMEMBERED = 2**20
_PIECES_PER_CHUNK = 2**15
_BYTES_PER_BLOCK = 2**18
# Whether an offset is a split point depends on at most this many bytes on either side.
_CONTEXT_BYTES = 2
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Latin, Greek and Cyrillic letters with an optional leading space, which a byte-level pre-tokenizer does not split.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"

# Byte-to-character mapping used by byte-level vocabularies. Printable bytes map to themselves.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def _is_in_charset(data: np.ndarray, charset: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in charset for byte in range(256))),
        bool,
    )


def _is_in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def _append_chunk(column: pa.ChunkedArray, arrays: list[pa.Array]) -> pa.ChunkedArray:
    """Return `column` with `arrays` appended. Existing chunks are not copied, except for an undersized last one."""
    chunks = column.chunks
    if chunks and len(chunks[-1]) < _PIECES_PER_CHUNK:
        arrays = [chunks.pop(), *arrays]
    return pa.chunked_array([*chunks, pa.concat_arrays(arrays)])


class TextEncoder:
    """Caching batch encoder that matches `Tokenizer.encode` without added special tokens, padding or truncation.

    A byte-level BPE tokenizer never merges across certain boundaries, such as before a word's
    leading space. Texts are split at those boundaries and each piece's token ids are cached. For
    any other tokenizer, texts are encoded unsplit.
    """

    def __init__(self, definition: str):
        tokenizer = self._tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._marks = "".join(
            set(string.punctuation).difference(
                *(token.content for token in added_tokens)
            )
        )
        self._may_cut = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                re.fullmatch(r"[<\[][!-~]+", token.content) for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._ids = pa.chunked_array(
            [], pa.large_string()
        ), pa.chunked_array([], _TOKEN_IDS_TYPE)

    def _is_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets in `data` that are text or piece boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and len(data):
            is_visible = _is_in_range(data, 0x21, 0x7E)
            is_space = data == ord(" ")
            is_newline = data == ord("\n")
            is_letter = _is_in_range(data | 0x20, ord("a"), ord("z"))
            # U+00C0 to U+07FF contains no whitespace, and U+00C0 to U+00FF are all letters except × and ÷.
            can_start_word = is_letter | _is_in_range(data, 0xC3, 0xDF)
            is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
            is_boundary[:-2] |= is_space[:-1] & can_start_word[1:]
            is_boundary[offsets - 1] = False
            is_boundary[1:-1] |= (
                is_visible[:-1] & (is_space | is_newline)[1:]
                | is_letter[:-1] & _is_in_charset(data, self._marks)[1:]
            )
            is_boundary[2:-1] |= (
                is_visible[:-2] & is_newline[1:-1] & (is_visible | can_start_word)[2:]
            )
        is_boundary[offsets] = True
        return is_boundary

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split offsets in `data`, scanning in blocks because the masks need nine times its memory."""
        boundaries = []
        for block_start in range(0, len(data) + 1, _BYTES_PER_BLOCK):
            low = max(block_start - _CONTEXT_BYTES, 0)
            high = block_start + _BYTES_PER_BLOCK + _CONTEXT_BYTES
            block_offsets = offsets[slice(*np.searchsorted(offsets, [low, high + 1]))]
            is_boundary = self._is_cut(data[low:high], block_offsets - low)
            boundaries.append(
                block_start
                + np.flatnonzero(is_boundary[block_start - low :][:_BYTES_PER_BLOCK])
            )
        return np.concatenate(boundaries)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        tokenize, (data, offsets) = self._tokenizer.model.tokenize, flatten_utf8(words)
        byte_level_text = codecs.charmap_decode(
            data.tobytes(), "strict", _BYTE_TO_UNICODE
        )[0]
        ids, id_offsets = array("I"), array("i", [0])
        for start, stop in pairwise(offsets.tolist()):
            ids.fromlist([token.id for token in tokenize(byte_level_text[start:stop])])
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.asarray(id_offsets), np.asarray(ids), _TOKEN_IDS_TYPE
        )

    def _ids_of(self, pieces: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return token id lists for the distinct `pieces` and each piece's index into them, caching any misses."""
        # Arrow builds a hash table from the second argument on every call, so pass the growing cache first.
        matches = pc.index_in(self._pieces, pieces, memory_pool=pa.system_memory_pool())
        hits = matches.drop_null().to_numpy()
        cached_ids = self._ids.filter(matches.is_valid())
        indices = np.full(len(pieces), -1)
        indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(indices < 0)
        is_word = (
            np.asarray(
                pc.match_substring_regex(pieces.take(misses), _SINGLE_WORD_PATTERN)
            )
            & self._may_cut
        )
        words = pieces.take(misses[is_word])
        non_words = pieces.take(misses[~is_word])
        indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            hits
        ) + np.arange(len(misses))
        non_word_ids = [
            self._tokenizer.encode(piece, add_special_tokens=False).ids
            for piece in non_words.to_pylist()
        ]
        new_ids = [self._encode_words(words), pa.array(non_word_ids, _TOKEN_IDS_TYPE)]
        self._pieces, self._ids = _append_chunk(
            self._pieces, [words, non_words]
        ), _append_chunk(self._ids, new_ids)
        return pa.concat_arrays(cached_ids.chunks + new_ids), indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the `len(texts) + 1` offsets that delimit them."""
        data, offsets = flatten_utf8(texts)
        boundaries = self._cuts(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        # Allocate hash tables with the same allocator as NumPy, so that each can reuse memory freed by the other.
        dict_encoded = pc.dictionary_encode(pieces, memory_pool=pa.system_memory_pool())
        ids, indices = self._ids_of(dict_encoded.dictionary)
        if (
            len(self._pieces) > _MAX_REMEMBERED
            or self._pieces.nbytes + self._ids.nbytes > 32 * _MAX_REMEMBERED
        ):
            self._forget()
        starts = ids.offsets.to_numpy()[indices]
        sizes = ids.value_lengths().to_numpy()[indices]
        piece_indices = dict_encoded.indices.to_numpy()
        id_offsets = sizes_to_offsets(sizes[piece_indices])[
            np.searchsorted(boundaries, offsets)
        ]
        return (
            take_runs(ids.values.to_numpy(), starts, sizes, piece_indices),
            id_offsets,
        )
