"""Token encoding with the tokenizers library, cached to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyveil.llm.words import utf8_bytes

# Per-worker cache limits: entry count and bytes per piece. A full cache uses about 150 MB.
MAX_REMEMBERED = 1_300_000
MAX_PIECE_BYTES = 32
PIECES_PER_CALL = 128

_ID = np.dtype("<u4")


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled. A byte-level tokenizer never merges across certain
    boundaries, such as the end of a word. Texts are split there and each piece's token ids are
    cached, since words repeat in a corpus. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_sizes(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their ``len(texts) + 1`` offsets."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = utf8_bytes(texts)
        split_mask = _safe_split_points(data)
        split_mask[text_offsets] = True
        splits = np.flatnonzero(split_mask)
        pieces = _split_at_offsets(data, splits).dictionary_encode()
        encoded_pieces = self._look_up(pieces.dictionary)
        ids, id_offsets = utf8_bytes(encoded_pieces.take(pieces.indices))
        return (
            ids.view(_ID),
            id_offsets[np.searchsorted(splits, text_offsets)] // _ID.itemsize,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each distinct piece's token ids as bytes, encoding any cache misses."""
        keys = pieces.to_numpy(zero_copy_only=False)
        cached = pa.array(
            map(self._remembered.get, keys), pa.large_binary(), size=len(keys)
        )
        misses = np.flatnonzero(cached.is_null())
        encoded = self._encode_pieces(pieces.take(misses))
        if free_slots := MAX_REMEMBERED - len(self._remembered):
            pairs = zip(keys[misses], encoded.to_numpy(zero_copy_only=False))
            cacheable = (pair for pair in pairs if len(pair[0]) <= MAX_PIECE_BYTES)
            self._remembered.update(islice(cacheable, free_slots))
        order = np.arange(len(keys))
        order[misses] = len(keys) + np.arange(len(misses))
        return pa.concat_arrays([cached, encoded]).take(order)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Concatenate pieces at safe split points, encode, and split the ids by byte length."""
        data, offsets = utf8_bytes(pieces)
        breaks = ~_safe_split_points(data)[offsets]
        breaks[::PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(
            _split_at_offsets(data, offsets[breaks]).cast(pa.large_string())
        )
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return _split_at_offsets(ids.view(np.uint8), id_offsets * _ID.itemsize)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return id_lists.flatten().to_numpy().astype(_ID), id_lists.offsets.to_numpy()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so its cache is reused across tasks."""
    return Encoder(definition)


def _token_sizes(definition: dict) -> np.ndarray | None:
    """Return the byte length per token id, or None if ``_safe_split_points`` may not apply."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    is_splittable = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added)
    )
    if not is_splittable:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level pre-tokenizer always splits.

    It splits between a visible character and a space or line feed, between a letter and a full stop
    or comma, and between a single line feed and a letter. The first and last offsets are unsafe.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(ord("!")) < 94
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 29
    next_byte = data[1:]
    is_line_feed = data == ord("\n")
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & ((next_byte == ord(" ")) | is_line_feed[1:])
    split_mask[1:-1] |= split_mask[:-2] & is_line_feed[:-1] & is_letter[1:]
    split_mask[1:-1] |= is_letter[:-1] & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    return split_mask


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at ``offsets`` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
