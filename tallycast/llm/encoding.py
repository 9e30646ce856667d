"""Encode text with a Hugging Face ``tokenizers`` file, using a word cache for a severalfold speedup."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallycast.llm.arrays import to_binary_array, get_byte_buffers, sizes_to_offsets
from tallycast.llm.words import hash_ranges

_MAX_FILE_BYTES = 64 << 20
_REMEMBERED_BYTES = 24 << 20
_MISSES_BEFORE_FORGETTING = 10_000_000
_WORDS_PER_CALL = 256
# The word pattern of CLIP-style tokenizers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Step configs that guarantee a step never uses lookbehind and never merges a space into the preceding word.
_LOCAL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_BYTE_LEVEL_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_SPLIT_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# The possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition that tasks can use without access to its file.

    It is ``restartable`` if encoding can restart at any word boundary without changing the tokens. This is known to
    hold for GPT-2-style and CLIP-style tokenizers. All other tokenizers are given whole texts only.
    """

    definition: Broadcast
    restartable: bool
    id_type: np.dtype
    longest_special: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> Vocabulary:
        """Read a tokenizer JSON file of at most 64 MB from the driver's local file system and broadcast it."""
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(definition)
        max_token_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            _is_restartable(settings),
            np.dtype("<u2" if max_token_id < 1 << 16 else "<u4"),
            max(
                (len(token["content"]) for token in settings["added_tokens"]), default=0
            ),
        )

    def encoder(self) -> Encoder:
        """Return this process's cached encoder, which is reused across tasks."""
        return _get_cached_encoder(
            self.definition.value, self.restartable, self.id_type
        )


class Encoder:
    """Produces the same ids as the tokenizer, without added tokens, truncation or padding, and caches them per word.

    Texts are split into words at two kinds of boundary where a restartable tokenizer always starts a token: before
    the last space or newline of a whitespace run, and before a punctuation mark that follows a letter.
    """

    def __init__(self, definition: str, restartable: bool, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # No special tokens are added, so the only effect of a post-processor would be to trim the offsets.
        self.tokenizer.post_processor = None
        self._restartable = restartable
        self._id_type = id_type
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts_before, self._cuts_between = _build_split_tables(special_tokens)
        self._memory = _WordCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self._ids_of(texts)[1])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
        ids, offsets = self._ids_of(texts)
        return np.insert(
            ids, offsets[1:], self._id_type.type(end_id)
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(texts)
        pairs = _byte_pairs(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._restartable:
            is_boundary[:-1] = self._cuts_before.take(pairs)
            is_boundary[1:] |= self._cuts_between.take(pairs)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = get_byte_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self._id_type),
            word_offsets[np.searchsorted(boundaries, offsets)]
            // self._id_type.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words`` as one binary value each, encoding and caching any misses."""
        if self._memory.misses > _MISSES_BEFORE_FORGETTING:
            self._memory = _WordCache()
        data, offsets = get_byte_buffers(words)
        hashes = hash_ranges(data, offsets[:-1], offsets[1:])
        hit_indices, cached_ids = self._memory.recall(words, hashes)
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        is_joinable = (
            self._cuts_before[_byte_pairs(data, offsets)[offsets[miss_indices]]]
            & self._restartable
        )
        joinable_indices = miss_indices[is_joinable]
        separate_indices = miss_indices[~is_joinable]
        new_indices = np.append(joinable_indices, separate_indices)
        chunks = [
            *self._encode_joined(words.take(joinable_indices)),
            *self._encode_apart(words.take(separate_indices)),
        ]
        new_ids = pa.chunked_array(chunks, pa.large_binary()).combine_chunks()
        self._memory.learn(words.take(new_indices), hashes[new_indices], new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            pc.inverse_permutation(np.append(hit_indices, new_indices))
        )

    def _encode_joined(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode concatenated words, halving the tokenizer's work. Each must start at a boundary so that none merge."""
        for batch in batched(
            words.view(pa.large_string()).to_numpy(zero_copy_only=False),
            _WORDS_PER_CALL,
        ):
            tokens = self.tokenizer.encode("".join(batch), add_special_tokens=False)
            offsets = np.searchsorted(
                [start for start, _ in tokens.offsets],
                sizes_to_offsets(list(map(len, batch))),
            )
            yield to_binary_array(np.array(tokens.ids, self._id_type), offsets)

    def _encode_apart(self, words: pa.Array) -> Iterator[pa.Array]:
        for batch in batched(
            words.view(pa.large_string()).to_numpy(zero_copy_only=False),
            _WORDS_PER_CALL,
        ):
            tokens = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(batch) + 1))
            yield to_binary_array(np.array(tokens.ids, self._id_type), offsets)


class _WordCache:
    """Token ids cached by word hash. Common words appear early, so a full cache skips inserts instead of evicting."""

    def __init__(self):
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._entries = np.zeros(1, np.int32)
        self.misses = 0

    def recall(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the ``words`` that are cached, and their token ids."""
        order = np.argsort(hashes)
        entries = self._entries[np.searchsorted(self._hashes, hashes[order])]
        is_hit = pc.equal(self._words.take(entries), words.take(order)).to_numpy(
            zero_copy_only=False
        )
        self.misses += np.count_nonzero(~is_hit)
        return order[is_hit], self._ids.take(entries[is_hit])

    def learn(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Add new words to the cache if they fit within its size limit."""
        if (
            sum(array.nbytes for array in (self._words, self._ids, words, ids))
            <= _REMEMBERED_BYTES
        ):
            order = np.argsort(hashes)
            insert_positions = np.searchsorted(self._hashes, hashes[order])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
            self._entries = np.insert(
                self._entries, insert_positions, len(self._words) + order
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, words]
            ), pa.concat_arrays([self._ids, ids])


_get_cached_encoder = lru_cache(maxsize=1)(Encoder)


def _byte_pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each byte and the next into a uint16 as ``byte + 256 * next_byte``, using 0 past the end of a text."""
    next_bytes = np.append(data, np.uint8(0)).astype(np.uint16)
    next_bytes[offsets] = 0
    return next_bytes[1:] << 8 | data


def _build_split_tables(special_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by byte pair: whether to split before the pair, and whether between its bytes.

    A split must not fall inside a special token or in the whitespace before one, because the tokenizer treats a
    special token as the end of the preceding text.
    """
    second, first = np.divmod(np.arange(1 << 16), 256)
    excluded_next_bytes = [
        *_WHITESPACE_LEAD_BYTES,
        *(token.encode()[0] for token in special_tokens),
    ]
    punctuation_bytes = [
        ord(char) for char in string.punctuation if char not in "".join(special_tokens)
    ]
    return (
        np.isin(first, list(b" \n")) & ~np.isin(second, excluded_next_bytes),
        np.isin(first, list(string.ascii_letters.encode()))
        & np.isin(second, punctuation_bytes),
    )


def _is_restartable(settings: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            settings[stage].get(steps_key, [settings[stage]])
            if settings.get(stage)
            else []
        )

    def matches_spec(step: dict, spec: dict) -> bool:
        return all(step.get(name) == value for name, value in spec.items())

    def pre_tokenizers_match(specs: list[dict]) -> bool:
        pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
        return len(pre_tokenizers) == len(specs) and all(
            map(matches_spec, pre_tokenizers, specs)
        )

    def is_literal_token(token: dict) -> bool:
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        is_normalized = token["normalized"] and settings.get("normalizer")
        return (
            not is_context_dependent
            and not is_normalized
            and token["content"].split() == [token["content"]]
        )

    drops_spaces = pre_tokenizers_match(_WORD_SPLIT_PRE_TOKENIZERS)
    safe_normalizers = (
        [*_LOCAL_NORMALIZERS, _COLLAPSE_WHITESPACE_NORMALIZER]
        if drops_spaces
        else _LOCAL_NORMALIZERS
    )
    return (
        (drops_spaces or pre_tokenizers_match(_BYTE_LEVEL_PRE_TOKENIZERS))
        and all(
            any(matches_spec(step, spec) for spec in safe_normalizers)
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_literal_token, settings["added_tokens"]))
    )
