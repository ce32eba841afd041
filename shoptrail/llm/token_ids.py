"""Encode full texts as token IDs using a serialised ``tokenizers`` definition."""

from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm.batches import build_list_array

EncodeFn = Callable[[pa.Array], pa.ListArray]

_WORDS_PER_CALL = 256
# Letters that need no normalisation beyond ASCII lowercasing and have no word boundary between them.
_LETTERS = "[A-Za-zß-öø-ÿ]+"
_PROBE_TEXT = " One\tof\nTHE\vbest,\fisn't\rit?  Größe été. (x-1) 12 34 $5 世界 "


class TextEncoder:
    """Encodes texts without adding special tokens, truncating or padding.

    A lowercasing BPE tokenizer with an end-of-word suffix encodes each word independently. This
    allows a fast path: each distinct word in a batch is encoded once, and plain words skip the
    normaliser, giving the same IDs many times faster. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: bytes):
        # Only the definition is serialised to tasks, which build the tokenizers lazily.
        self._definition = definition

    @cached_property
    def goes_by_word(self) -> bool:
        """Whether the tokenizer supports the per-word fast path."""
        if not getattr(self._whole.model, "end_of_word_suffix", None):
            return False
        probe = pa.array([_PROBE_TEXT])
        return self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the int32 token IDs of each text."""
        return (
            self._encode_by_word(texts)
            if self.goes_by_word
            else self._encode_whole(texts)
        )

    @cached_property
    def _whole(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _bare(self) -> Tokenizer:
        space_splitter = pre_tokenizers.CharDelimiterSplit(" ")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer = Tokenizer(self._whole.model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([space_splitter, byte_level])
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = self._whole.model.end_of_word_suffix
        tokens = map(self._whole.id_to_token, range(self._whole.get_vocab_size()))
        return np.array([token.endswith(suffix) for token in tokens])

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [_encode_text(self._whole, text) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        def encode_parts(parts: pa.Array) -> pa.ListArray:
            return self._encode_matching(parts, f"^{_LETTERS}$", self._encode_bare)

        def encode_simple_words(words: pa.Array) -> pa.ListArray:
            pretokenized = pc.replace_substring_regex(
                pc.ascii_lower(words), "[[:punct:]]+", r" \0"
            )
            return _word_by_word(pretokenized, encode_parts)

        def encode_words(words: pa.Array) -> pa.ListArray:
            return self._encode_matching(
                words, f"^{_LETTERS}[[:punct:]]*$", encode_simple_words
            )

        return _word_by_word(texts, encode_words)

    def _encode_matching(
        self, words: pa.Array, pattern: str, fast_path: EncodeFn
    ) -> pa.ListArray:
        """Encode words matching ``pattern`` with ``fast_path``, and the rest with the full tokenizer."""
        is_match = pc.match_substring_regex(words, pattern).to_numpy(
            zero_copy_only=False
        )
        encoded_groups = [
            fast_path(words.filter(is_match)),
            self._encode_whole(words.filter(~is_match)),
        ]
        reorder_indices = (
            np.where(
                is_match, np.cumsum(is_match), is_match.sum() + np.cumsum(~is_match)
            )
            - 1
        )
        return pa.concat_arrays(encoded_groups).take(reorder_indices)

    def _encode_bare(self, words: pa.Array) -> pa.ListArray:
        words = words.to_numpy(zero_copy_only=False)
        batches = np.array_split(words, len(words) // _WORDS_PER_CALL + 1)
        ids = chain.from_iterable(
            _encode_text(self._bare, " ".join(batch)) for batch in batches
        )
        ids = np.fromiter(ids, np.int32)
        return build_list_array(
            ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        )


def _word_by_word(texts: pa.Array, encode: EncodeFn) -> pa.ListArray:
    """Encode each distinct word once, then reassemble the token IDs for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    ids_per_word = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
