"""Exact tokenizer ids for batches of texts.

The merge table of a tokenizers library file is handed to tiktoken, which runs
the same merges several times faster and remembers nothing between texts, so a
worker's memory does not grow. Results equal those of ``Tokenizer.encode`` on the
whole text. The few texts that the quick way cannot take go to the tokenizers
library itself.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

LONG_GAP = 10_000
"""White space in a row that the quick way does not take."""

_BYTE_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_LETTERS, _NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼½¾"
_LATIN = re.compile("[\t\n\r -~\xa1-ſ]*")
_LATIN_WORDS = re.compile(rf"[{_LETTERS}]+|[{_NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^\s{_LETTERS}{_NUMBERS}]+")


def _byte_symbols() -> dict[str, int]:
    """The byte behind each character in which merge tables are written: visible ones stand for themselves."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts with one of the tokenizers library's JSON files, without special tokens."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        self._special = [t["content"] for t in layout["added_tokens"]]
        model, symbols = layout["model"], _byte_symbols()
        self._end = model["end_of_word_suffix"] or ""
        vocabulary = model["vocab"]
        ids = np.zeros(len(vocabulary) + 1, np.int32)
        ranks: dict[bytes, int] = {}

        def add(token: str) -> None:
            # the end of a word is a byte of its own, 0, which joins the byte before it first of all
            word_end = bool(self._end) and token.endswith(self._end)
            plain = token.removesuffix(self._end) if word_end else token
            ids[len(ranks)] = vocabulary[token]
            ranks[bytes(symbols[c] for c in plain) + b"\0" * word_end] = len(ranks)

        for char in sorted(symbols, key=symbols.get):
            add(char)
        if self._end:
            for char in sorted(symbols, key=symbols.get)[1:]:
                add(char + self._end)
        for merge in model["merges"]:
            add("".join(merge.split(" ") if isinstance(merge, str) else merge))
        self._ids = ids
        self._merger = tiktoken.Encoding("merges", pat_str=r"[^\x00]+\x00" if self._end else _BYTE_PIECES,
                                         mergeable_ranks=ranks, special_tokens={})

    def raw(self, text: str) -> list[int]:
        """Ids of one text straight from the tokenizer."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _one(self, text: str) -> np.ndarray:
        if any(token in text for token in self._special):
            return np.array(self.raw(text), np.int32)
        if self._end:
            if "\0" in text:
                return np.array(self.raw(text), np.int32)
            if _LATIN.fullmatch(text):
                words = _LATIN_WORDS.findall(text.lower())
            else:
                text = self.tokenizer.normalizer.normalize_str(text)
                words = [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            text = "\0".join([*words, ""])
        elif len(text) > LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
            return np.array(self.raw(text), np.int32)
        merged = self._merger.encode_ordinary(text)
        return self._ids[np.fromiter(merged, np.int32, len(merged))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, offsets: one more than texts)."""
        coded = [self._one(text) for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(c) for c in coded])]).astype(np.int64)
        return np.concatenate([np.zeros(0, np.int32), *coded]), offsets


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it stays between tasks."""
    return TextEncoder(path)


def text_slices(batch: pa.RecordBatch, column: str, max_chars: int = 1_000_000):
    """(row numbers from, to, texts) of a batch in slices of bounded text, NULL as empty."""
    texts = [t or "" for t in batch.column(column).to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i, texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts), texts[start:]
