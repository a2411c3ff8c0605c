"""Encode batches of text as token ids, using a vocabulary in Hugging Face tokenizers format."""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from aislecast.llm.tasks import concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Matches short words whose characters are classified the same way in every Unicode version.
_SHORT_LATIN_PATTERN = r"^[\x{0}-\x{24F}]{0,64}$"


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Produces the same token ids as the tokenizers library, without adding special tokens.

    Plain byte-level BPE never merges across the space before a word. For such vocabularies, each
    distinct word in a batch is encoded only once, and short Latin words use tiktoken, which applies
    the same merges several times faster. Other vocabularies fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._quick = (
            _as_tiktoken(config["model"]) if _is_plain_byte_bpe(config) else None
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array."""
        if self._quick is None:
            return [np.array(self._ids(text), np.uint32) for text in texts]
        words, first_word_indices = _split_before_spaces(
            [text.encode() for text in texts]
        )
        dict_array = words.dictionary_encode()
        ids_per_word = self._ids_of_words(dict_array.dictionary)
        lengths = np.fromiter(map(len, ids_per_word), np.int64, len(ids_per_word))
        flat_ids = np.fromiter(
            chain.from_iterable(ids_per_word), np.uint32, lengths.sum()
        )
        codes = dict_array.indices.to_numpy()
        ids = flat_ids[
            concat_ranges((np.cumsum(lengths) - lengths)[codes], lengths[codes])
        ]
        return np.split(
            ids, np.append(0, np.cumsum(lengths[codes]))[first_word_indices[1:]]
        )

    def _ids_of_words(self, words: pa.Array) -> list[list[int]]:
        fast_path_mask = pc.match_substring_regex(words, _SHORT_LATIN_PATTERN)
        for token in self._added:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(words, token)
            )
        fast_encode = self._quick.encode_ordinary
        pairs = zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in (words, fast_path_mask)
            )
        )
        return [
            fast_encode(word) if use_fast_path else self._ids(word)
            for word, use_fast_path in pairs
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _split_before_spaces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split before spaces adjacent to visible ASCII; also return each text's first word index."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    is_visible = (data > 32) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 32) & (is_visible[:-2] | is_visible[2:])
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets[:-1])


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(map(_spans_whitespace, config["added_tokens"]))
    ):
        return False
    # tiktoken uses a token's id as its merge rank.
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _spans_whitespace(token: dict) -> bool:
    return bool(
        re.search(r"\s", token["content"]) or token["lstrip"] or token["rstrip"]
    )


def _as_tiktoken(model: dict) -> tiktoken.Encoding:
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    return tiktoken.Encoding(
        "words", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
