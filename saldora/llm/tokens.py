"""Batch tokenization that produces the same token ids as the ``tokenizers`` library.

A byte-level BPE never merges across the boundaries of its split pattern, and most chunks between
those boundaries are common words. Texts are therefore split at guaranteed boundaries, and each
distinct chunk is encoded once and cached. Other tokenizers encode whole texts.
"""

import json
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from saldora.llm.batches import counts_to_offsets, from_blobs, concat_ranges, to_blobs
from saldora.llm.words import is_space

# Cache size limit per Python worker, and the overhead per entry on top of its text and ids.
MEMORY_BYTES, ENTRY_BYTES = 64 << 20, 120

_ENDS_WORD = np.isin(np.arange(256), list(b'.,!?;:"#$%&()*+-/=@'))

# Latin or Cyrillic letters in UTF-8, after at most one space: a single match of the split pattern.
_ONE_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7]|[\xc4\xc5\xd0\xd1].)++")

# A byte-level model maps bytes with no visible character to code points starting at U+0100.
_REMAPPED_BYTES = {
    byte: 0x100 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_CHARACTERS = "".join(chr(_REMAPPED_BYTES.get(byte, byte)) for byte in range(256))


class CachingEncoder:
    """A tokenizer with a size-limited cache of encoded chunks.

    Broadcast the encoder so that each Python worker reuses its cache across tasks and frees it
    with the job.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json.encode()
        self._may_cut = _splits_like_byte_level_bpe(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self):
        """The model with its built-in cache disabled, as that duplicates ours and is never freed."""
        model = self._tokenizer.model
        model._resize_cache(0)
        return model

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text.

        No special tokens are added. Null is treated as an empty text.
        """
        data, offsets = from_blobs(texts, np.uint8)
        boundaries = (
            _find_split_boundaries(data, offsets)
            if self._may_cut
            else np.unique(offsets)
        )
        chunks = to_blobs(data, boundaries).dictionary_encode()
        ids, id_offsets = from_blobs(
            self._look_up(chunks.dictionary.to_numpy(False)), np.uint32
        )
        chunk_indices = chunks.indices.to_numpy()
        counts = np.diff(id_offsets).take(chunk_indices)
        ids = ids.take(concat_ranges(id_offsets.take(chunk_indices), counts))
        return ids, counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    def _look_up(self, chunks: np.ndarray) -> pa.Array:
        """Return the packed token ids of each distinct chunk, encoding any cache misses.

        A full cache evicts its newer half: common chunks are seen early, so the newer entries are
        mostly rare ones.
        """
        encoded = np.fromiter(map(self._known.get, chunks), object, len(chunks))
        misses = np.flatnonzero(np.equal(encoded, None))
        encoded[misses] = np.fromiter(
            map(self._encode_anew, chunks[misses]), object, len(misses)
        )
        self._known.update(zip(chunks[misses], encoded[misses]))
        self._known_bytes += sum(
            map(len, [*chunks[misses], *encoded[misses]])
        ) + ENTRY_BYTES * len(misses)
        if self._known_bytes > MEMORY_BYTES:
            while self._known_bytes > MEMORY_BYTES // 2:
                self._known_bytes -= sum(map(len, self._known.popitem())) + ENTRY_BYTES
        return pa.array(encoded, pa.large_binary())

    def _encode_anew(self, chunk: bytes) -> bytes:
        """Encode an uncached chunk. Single words go directly to the model, about 3x as fast."""
        if self._may_cut and _ONE_WORD.fullmatch(chunk):
            byte_level_text = chunk.decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            text = chunk.decode(errors="replace")
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def _splits_like_byte_level_bpe(config: dict) -> bool:
    """Check whether ``_find_split_boundaries`` is valid for this tokenizer and its added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}

    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        could_be_in_word = (
            token["content"].strip().isalpha() or token["content"].isspace()
        )
        would_be_split = len(_find_split_boundaries(content, [0, len(content)])) > 2
        return not (depends_on_context or could_be_in_word or would_be_split)

    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _find_split_boundaries(data: np.ndarray, offsets) -> np.ndarray:
    """Return the byte positions where the split pattern is guaranteed to start a new match.

    These are text boundaries, whitespace after a visible character, punctuation after a letter,
    and a letter after a single line feed. Only one- and two-byte characters are recognised;
    other characters just result in longer chunks.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & _ENDS_WORD[data[1:]]
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
