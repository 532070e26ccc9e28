"""Cached encoding that matches a ``tokenizers`` file's full-text output with far fewer calls."""

import os
import re
import string

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from velolake.llm.blocks import ID_LIST_TYPE, WordCache, Words

# Latin, Greek and Cyrillic letters. None of them is a combining character.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class TextEncoder:
    """Encodes text, tokenizing each distinct word only once if the tokenizer discards whitespace.

    Words of plain letters take a fast path straight to the tokenizer's model, mapped as its
    normalizer and pre-tokenizer would map them; trailing punctuation is split into its own word.
    Eligible letters and punctuation are found by probing the tokenizer. Tokenizers that do not
    discard whitespace are given the full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._drops_spaces = self._is_cut(" of the \n\t. 1", "of", "the", ".", "1")
        self._cache = WordCache(self._ids_of_words)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        has_fast_path = self._drops_spaces and tokenizer.pre_tokenizer is not None
        self._spellings = (
            self._probe()
            if has_fast_path and not any(map(str.isalpha, added_tokens))
            else {}
        )
        self._letters = frozenset(map(chr, self._spellings))
        punctuation = sorted(set(string.punctuation).difference(*added_tokens))
        self._marks = "".join(
            mark for mark in punctuation if self._is_cut(f"of{mark}", "of", mark)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without adding special tokens."""
        if not self._drops_spaces:
            return pa.array(map(self._ids, texts.to_pylist()), ID_LIST_TYPE)
        words = Words.between_spaces(texts)
        if self._letters and self._marks:
            punct_pattern = (
                f"^([{''.join(self._letters)}]+)([{re.escape(self._marks)}]+)$"
            )
            spaced_words = pc.replace_substring_regex(
                words.vocabulary, punct_pattern, r"\1 \2"
            )
            words = words.divided(pc.ascii_split_whitespace(spaced_words))
        return self._cache.ids_of(words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: list[str]) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        can_use_fast_path = self._letters.issuperset
        ids = [
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if can_use_fast_path(word)
                else self._ids(word)
            )
            for word in words
        ]
        return pa.array(ids, ID_LIST_TYPE)

    def _is_cut(self, text: str, *parts: str) -> bool:
        return self._ids(text) == [
            token_id for part in parts for token_id in self._ids(part)
        ]

    def _probe(self) -> dict[int, str]:
        """Map each letter that never splits a word to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(word: str) -> list[str]:
            normalized = word if normalizer is None else normalizer.normalize_str(word)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        letter_forms = {letter: "".join(preprocess(letter)) for letter in _LETTERS}
        return {
            ord(letter): form
            for letter, form in letter_forms.items()
            if preprocess(f"{letter}a{letter}") == [form + letter_forms["a"] + form]
        }
