"""Encode text as token ids using the ``tokenizers`` library.

Token ids are serialized as one binary value per document: unsigned 32-bit integers, little-endian.
"""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from skyledger.llm.batches import as_bytes, pack, unpack
from skyledger.llm.words import Words

ID_TYPE = np.dtype("<u4")
# Large slices amortize the cost of the word cache lookup. A typical batch fits in one slice of this size.
TOKENIZING_BYTES = 5 << 20

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 4_000
_WORD_END = "</w>"
# In UTF-8: A to Z, a to z, and U+00C0 to U+00FF excluding the multiplication and division signs.
_LATIN_1_LETTERS = r"^([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
# The pipeline config of a tokenizer that drops whitespace and never merges letters with punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Batch encoder that returns the same ids as tokenizing each full text without adding special tokens.

    If the tokenizer config shows that words are tokenized independently, each distinct word is
    tokenized once and stored in a bounded cache, which is several times faster.
    """

    def __init__(
        self, tokenizer_json: str, remembered_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._lexicon = (
            _WordTokenCache(self._tokenizer, remembered_bytes)
            if _is_word_level(config)
            else None
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the offset of each text."""
        if self._lexicon:
            words, text_offsets = _split_trailing_punctuation(Words.of(texts))
            ids, word_offsets = unpack(self._lexicon.look_up(words), ID_TYPE)
            offsets = word_offsets[text_offsets]
        else:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in _decode_strings(texts)
            )
            ids, offsets = unpack(
                pa.array([np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings]),
                ID_TYPE,
            )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


class _WordTokenCache:
    """A size-bounded cache that maps words to token ids."""

    def __init__(self, tokenizer: Tokenizer, remembered_bytes: int) -> None:
        self._tokenizer = tokenizer
        self._remembered_bytes = remembered_bytes
        self._words = self._ids = pa.array([], pa.binary())
        # For Latin-1 letters, normalization and splitting reduce to lowercasing.
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = tokenizer.get_vocab()
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        )

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing and caching any misses."""
        while self._words.nbytes + self._ids.nbytes > self._remembered_bytes:
            # Frequent words tend to be cached early, so evict the newest entries.
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        encoded = words.dictionary_encode()
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices.drop_null()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_latin1 = np.asarray(
            pc.match_substring_regex(encoded.dictionary.take(misses), _LATIN_1_LETTERS)
        )
        word_chunks = [self._words]
        id_chunks = [self._ids]
        cache_size = len(self._words)
        for indices, tokenize in (
            (misses[is_latin1], self._tokenize_plain),
            (misses[~is_latin1], self._tokenize_any),
        ):
            cache_indices[indices] = cache_size + np.arange(len(indices))
            cache_size += len(indices)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                word_chunks.append(
                    encoded.dictionary.take(indices[start : start + _WORDS_PER_CALL])
                )
                id_chunks.append(tokenize(_decode_strings(word_chunks[-1])))
        self._words, self._ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )
        return self._ids.take(cache_indices).take(encoded.indices)

    def _tokenize_plain(self, words: list[str]) -> pa.Array:
        (encoding,) = self._bare.encode_batch_fast(
            [" ".join(words).lower()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        # An out-of-vocabulary letter can leave a word without its end-of-word suffix.
        return (
            pack(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._tokenize_any(words)
        )

    def _tokenize_any(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return pack(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    # Spark allocates one core per task, so the library must not start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


def _is_word_level(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRETOKENIZERS
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[^\s.,]*>", token["content"])
            for token in config["added_tokens"]
        )
    )


def _split_trailing_punctuation(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Split a trailing period or comma after a to z into its own word, to reduce the number of distinct words."""
    data, offsets = unpack(words.values())
    last_byte = words.data[words.ends - 1]
    to_split = np.flatnonzero(
        ((last_byte == ord(".")) | (last_byte == ord(",")))
        & (words.ends - words.starts > 1)
    )
    to_split = to_split[words.data[words.ends[to_split] - 2] - np.uint8(ord("a")) < 26]
    offsets = np.insert(offsets, to_split + 1, offsets[to_split + 1] - 1)
    return pack(data, offsets), words.firsts + np.searchsorted(to_split, words.firsts)


def _decode_strings(values: pa.Array) -> list[str]:
    return [value.decode(errors="replace") for value in as_bytes(values)]
