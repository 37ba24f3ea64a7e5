"""Token ids of whole text columns, with each distinct word tokenized once per process."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tidemark.llm.words import text_bytes, word_hashes, word_starts

#: Distinct words whose ids a process keeps; beyond that it forgets the half that it met least often.
KEPT_WORDS = 1_000_000
_loaded: dict[str, "WordTokenizer"] = {}


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class WordTokenizer:
    """Ids by a tokenizer that drops white space and never joins what it separates.

    For such a tokenizer a text's ids are those of its words in a row. Upper and lower case
    A-Z must give equal ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.words = np.zeros(0, np.uint64)
        self.uses = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)
        self.flat = np.zeros(0, self.width)

    def _forget(self) -> None:
        often = np.sort(np.argpartition(-self.uses, KEPT_WORDS // 2)[: KEPT_WORDS // 2])
        starts, lengths = self.starts[often].astype(np.int64), self.lengths[often]
        self.flat = self.flat[ragged(starts, lengths.astype(np.int64))]
        # Halved, so that words which have become rare are forgotten next time.
        self.words, self.uses, self.lengths = self.words[often], self.uses[often] // 2, lengths
        self.starts = (np.cumsum(lengths) - lengths).astype(np.int32)

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        self.flat = np.concatenate([self.flat, np.fromiter((i for ids in found for i in ids), self.width, int(lengths.sum()))])
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.uses = np.insert(self.uses, at, 0)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start (one more at the end)."""
        hashes, bounds = word_hashes(texts)
        own, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.words, own)
        new = np.flatnonzero(self.words[np.minimum(at, len(self.words) - 1)] != own) if len(self.words) else np.arange(len(own))
        if len(new):
            data, offsets = text_bytes(texts)
            starts = word_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            # A word's bytes reach to the next word or text; white space in between is dropped by the tokenizer.
            stop = offsets[np.searchsorted(offsets, starts, side="right")]
            ends = np.minimum(ends, stop)
            raw = data.tobytes()
            self._learn([raw[starts[i] : ends[i]].decode() for i in first[new]], own[new])
            at = np.searchsorted(self.words, own)
        self.uses[at] += 1
        starts, lengths = self.starts[at][which].astype(np.int64), self.lengths[at][which].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.flat[ragged(starts, lengths)], total[bounds]


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer in ``path``, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
