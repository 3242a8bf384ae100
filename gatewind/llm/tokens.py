"""Tokenizing many texts at once, by encoding each distinct word a single time."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gatewind.llm.arrays import bounded_slices, lengths_to_offsets
from gatewind.llm.tasks import iter_text_chunks

_CHUNK_BYTES = 2**18
_ENCODE_BATCH_BYTES = 2**13

# The bytes of words, and of their ids, that a worker remembers from one shard to the next.
_MAX_CACHE_BYTES = 24 * 2**20

# The kinds of byte that decide where a text may be cut. White space starts with a byte up to 0x20,
# or with one of these four.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_MARKS = b".,;:!?"
_IS_NON_SPACE_START = bytes(
    byte > 32 and byte not in _WIDE_SPACE_LEADS for byte in range(256)
)
_IS_PUNCTUATION = bytes(byte in _MARKS for byte in range(256))


class Encoder:
    """Gives the ids that a `tokenizers` definition gives, without added special tokens.

    A plain byte-level tokenizer never merges across words, so only distinct words go through it.
    Any other kind gets the whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each of some texts, which are given as valid UTF-8."""
        if not self._by_word:
            return [self._ids(text.as_py().decode()) for text in texts]
        words, counts = zip(
            *(_pre_tokenize(some) for _, some in iter_text_chunks(texts, _CHUNK_BYTES))
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        by_word = self._encode_vocabulary(words.dictionary).take(words.indices)
        first_words = lengths_to_offsets(np.concatenate(counts))[1:-1]
        return np.split(
            by_word.values.to_numpy(), by_word.offsets.to_numpy()[first_words]
        )

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.ListArray:
        # The remembered words are looked up among the shard's, which make the smaller hash table.
        uses = (
            pc.index_in(self._known_words, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        places = np.full(len(vocabulary) + 1, -1)
        places[uses] = np.arange(len(uses))
        unseen = np.flatnonzero(places[:-1] < 0)
        places[unseen] = len(uses) + np.arange(len(unseen))
        new_words = vocabulary.take(unseen)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if ids.nbytes + self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(places[:-1])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per call; the tokens' lengths tell where each word ends.

        A word that starts with its space needn't be kept apart from the one before it.
        """
        sizes = pc.binary_length(words).to_numpy()
        spelled = words.to_numpy(zero_copy_only=False)
        found = [np.empty(0, np.uint32)]
        for some in bounded_slices(sizes, _ENCODE_BATCH_BYTES):
            joined, inner = (
                b"".join(spelled[some]),
                lengths_to_offsets(sizes[some])[1:-1],
            )
            cuts = pairwise(
                [0, *inner[~_leading_space_mask(joined)[inner]].tolist(), len(joined)]
            )
            found.append(
                self._ids([joined[start:stop].decode() for start, stop in cuts])
            )
        ids = np.concatenate(found)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(sizes)
        )
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(definition)


def _pre_tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Cut only where the byte-level split pattern always does, whatever lies further off.

    That is before the last space ahead of a word, between a letter and a punctuation mark, and on
    both sides of a lone line break. Returns the words, and how many each text has.
    """
    joined = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    data = np.frombuffer(b" " + joined, np.uint8)
    before, here = data[:-1], data[1:]
    cuts = np.zeros(len(joined) + 1, bool)
    cuts[1:] = (
        (here == ord("\n"))
        & (before > 32)
        & (before < 127)
        & _next_is_non_space(joined)
    )
    cuts[:-1] |= cuts[1:] | _leading_space_mask(joined)
    cuts[:-1] |= np.frombuffer(joined.translate(_IS_PUNCTUATION), bool) & (
        (before | 32) - ord("a") < 26
    )
    cuts[offsets] = True
    bounds = np.flatnonzero(cuts)
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return words, np.diff(np.searchsorted(bounds, offsets))


def _leading_space_mask(data: bytes) -> np.ndarray:
    return (np.frombuffer(data, np.uint8) == ord(" ")) & _next_is_non_space(data)


def _next_is_non_space(data: bytes) -> np.ndarray:
    return np.frombuffer((data + b" ").translate(_IS_NON_SPACE_START), bool)[1:]


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        not definition["normalizer"]
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(map(model.get, extras))
        and all(map(_is_unsplittable_token, definition["added_tokens"]))
    )


def _is_unsplittable_token(added: dict) -> bool:
    """Whether an added token is found within one word, whatever surrounds it."""
    content = added["content"].encode()
    looks_around = added["lstrip"] or added["rstrip"] or added["single_word"]
    return content.isascii() and not (
        looks_around or set(content) & set(b" \n" + _MARKS)
    )
