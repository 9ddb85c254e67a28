"""Batch encoding of texts to token ids, tokenizing each distinct word only once."""

import json
import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.arrays import (
    Fragments,
    to_binary_array,
    blocks,
    lengths_to_offsets,
    make_byte_class,
    split_texts,
    flatten_bytes,
    in_byte_class,
)

CACHE_BYTES = 48 << 20
WORDS_PER_RUN = 64
IDS = pa.list_(pa.uint32())
LETTERS = make_byte_class(string.ascii_letters.encode())
PUNCTUATION = make_byte_class(b".,;:!?")
VISIBLE_ASCII = make_byte_class(range(0x21, 0x7F))


def get_encoder(definition: str) -> "Encoder":
    """Return the fastest encoder that matches whole-text tokenization for a `tokenizers` JSON definition."""
    return (
        WordEncoder if _supports_word_encoding(json.loads(definition)) else Encoder
    )(definition)


class Encoder:
    """Tokenizes each distinct text whole, without adding special tokens or truncating."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[Fragments, pa.ListArray]:
        """Return the text fragments and the token ids of each distinct fragment."""
        fragments = split_texts(texts, lambda data: np.zeros(len(data), bool))
        return fragments, self._ask(fragments.distinct)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [pa.array([], IDS)]
        for chunk in blocks(pc.binary_length(texts).to_numpy(), 1 << 16):
            encodings = self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(pa.array([encoding.ids for encoding in encodings], IDS))
        return pa.concat_arrays(id_chunks)


class WordEncoder(Encoder):
    """Encoder for byte-level tokenizers that splits at pre-tokenizer boundaries and keeps a bounded word cache."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[Fragments, pa.ListArray]:
        if self.known.nbytes + self.ids.nbytes > CACHE_BYTES:
            self._forget()
        words = split_texts(texts, _word_starts)
        cache_indices = (
            pc.index_in(words.distinct, self.known).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(uncached_words)
        )
        self.known = pa.concat_arrays([self.known, uncached_words])
        self.ids = pa.concat_arrays([self.ids, self._spell(uncached_words)])
        return words, self.ids.take(cache_indices)

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words, concatenating them where that gives the same ids, then split the ids by byte offset."""
        data, offsets = flatten_bytes(words)
        joins_previous = np.append(_word_starts(data), False)[offsets]
        joins_previous[::WORDS_PER_RUN] = False
        ids = self._ask(
            to_binary_array(data, offsets[~joins_previous]).cast(pa.large_string())
        ).flatten()
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids.to_numpy()]), offsets
            ),
            ids,
        )

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], IDS)


def _supports_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens_are_simple = all(
        re.fullmatch(r"[\w<|>/]+", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            map(
                definition["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            symbol in definition["model"]["vocab"] for symbol in ByteLevel.alphabet()
        )
        and added_tokens_are_simple
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag word starts: a space or `PUNCTUATION` after a Latin letter, or a space after any visible ASCII character."""
    is_letter_end = in_byte_class(data, LETTERS).copy()
    # 0xC3 is the UTF-8 lead byte of accented Latin-1 letters. Exclude the multiplication and division signs.
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_word_start = np.zeros(len(data), bool)
    is_word_start[1:] = (data[1:] == ord(" ")) & (
        is_letter_end | in_byte_class(data, VISIBLE_ASCII)
    )[:-1]
    is_word_start[1:] |= in_byte_class(data, PUNCTUATION)[1:] & is_letter_end[:-1]
    return is_word_start
