"""Encode text as token ids. Operators exchange a row's ids as one binary value of little-endian 32-bit integers."""

import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lumenfold.llm.arrays import (
    from_binary,
    from_list,
    lengths_to_offsets,
    to_binary,
    to_list,
)
from lumenfold.llm.corpus import Words

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 500
_PUNCTUATED = "[a-zß-öø-ÿ][.,]$"
_SPACING_PROBE = " It's  42,\tor\x0bso.\r\n\nÉté,\x0c(end) "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


@dataclass
class TextEncoder:
    """A wrapper around a `tokenizers` tokenizer that appends `end_id` to every text.

    It embeds the contents of the vocabulary file, so executors do not need a copy. If a probe shows that
    the tokenizer drops whitespace and splits off punctuation, each distinct word is encoded only once: a
    worker that receives the encoder as a broadcast caches up to `REMEMBERED_WORDS` words across tasks.
    """

    definition: str = field(repr=False)
    end_id: int
    _words: pa.Array = field(
        default_factory=lambda: pa.array([], pa.string()), init=False, repr=False
    )
    _word_ids: pa.Array = field(
        default_factory=lambda: pa.array([], pa.list_(pa.uint32())),
        init=False,
        repr=False,
    )

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "TextEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        probe = pa.array([_SPACING_PROBE])
        return np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that have the model's end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return ends_word

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return from_list(
            pa.array([np.array(row, np.uint32) for row in ids], pa.list_(pa.uint32()))
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Return the token ids of each word.

        Alphabetic words are encoded as one string, at half the cost, if end-of-word suffixes identify their boundaries.
        """
        if all(map(str.isalpha, words)) and self._ends_word.any():
            (joined,) = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(joined.ids, np.uint32)
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return to_list(ids, np.append(0, ends + 1))
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list(np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`, encoding any cache misses.

        The hash table is built from `words` because the cache is much larger.
        """
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(pc.utf8_is_alpha(words.take(misses)))]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *(self._encode_words(batch.to_pylist()) for batch in batches),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        return word_ids.take(cache_indices)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, using the cache.

        A trailing period or comma after a lowercase letter is looked up separately, leaving far fewer distinct words.
        """
        words = Words.of(texts)
        data, offsets = from_binary(words.vocabulary)
        split_offsets = np.repeat(offsets, 2)[1:]
        split_offsets[1::2] -= pc.match_substring_regex(
            words.vocabulary, _PUNCTUATED
        ).to_numpy(zero_copy_only=False)
        segments = to_binary(data, split_offsets).cast(pa.string()).dictionary_encode()
        ids, segment_offsets = from_list(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        ids, word_offsets = from_list(
            to_list(ids, segment_offsets[::2]).take(words.codes)
        )
        return ids, word_offsets[words.offsets]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = (
            self._encode_by_word if self._works_by_word else self._encode_whole
        )(texts)
        return np.insert(
            ids.astype(ID_TYPE, copy=False), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))
