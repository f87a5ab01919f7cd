"""Token ids of whole texts, by the ``tokenizers`` library, a batch of texts at a time."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space beside a space: such texts are not cut into words first.
_WIDE_GAP = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] | [\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Texts are encoded in runs of about so many bytes, which bounds a task's memory.
RUN_BYTES = 2_000_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordEncoder:
    """A ``tokenizers`` tokenizer that remembers the ids of words it has met.

    Random access to ``flat`` by word costs far less than merging the word's
    bytes again. The first words met are remembered, which are mostly the
    frequent ones, until they take about ``MEMORY_BYTES``; all others are
    encoded anew each time.
    """

    MEMORY_BYTES = 40_000_000
    WORD_BYTES = 170  # what one remembered word takes beside its letters
    JOINED = 20

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # A special token may hold or end a word, so texts with one are not cut into words first.
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole_texts = "|".join([_WIDE_GAP, *special])
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.rows: dict[str, int] = {}
        self.room = self.MEMORY_BYTES
        self.flat, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and lengths of texts, each encoded whole."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode`` for " " + word, several words to a call; no word holds a space."""
        joined = [" " + " ".join(words[i:i + self.JOINED]) for i in range(0, len(words), self.JOINED)]
        flat, _ = self.encode(joined)
        starts = np.flatnonzero(self.opens_word[flat])
        return flat, np.diff(np.append(starts, len(flat)))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids, lengths, and the row of each of ``words`` (distinct, each after a space)."""
        rows = np.fromiter((self.rows.get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        new = [words[i] for i in missing]
        flat, lengths = self._encode_words(new)
        rows[missing] = len(self.lengths) + np.arange(len(new))
        flat = np.concatenate([self.flat, flat])
        lengths = np.concatenate([self.lengths, lengths])
        if self.room > 0 and new:
            sizes = np.fromiter(map(len, new), np.int64, len(new)) * 4 + self.WORD_BYTES
            fits = int(np.searchsorted(np.cumsum(sizes), self.room))
            self.room = self.room - int(sizes[:fits].sum()) if fits == len(new) else 0
            self.rows.update(zip(new[:fits], rows[missing[:fits]].tolist()))
            self.lengths = lengths[:len(self.rows)].copy()
            self.flat = flat[:int(self.lengths.sum())].copy()
        return flat, lengths, rows


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept for the life of the Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def ragged_take(flat: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of the given rows of a ragged array, one row after another."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[rows]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts[rows] - (ends - taken), taken) + np.arange(total)]


def encode_texts(encoder: WordEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one text after another, and each text's number of ids.

    A byte-level vocabulary splits every text before each single space, so a
    word that comes again needs no encoding again. Texts with wider gaps or
    with a special token's string, which becomes that token, are encoded
    whole. Null counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    wide = pc.match_substring_regex(texts, encoder.whole_texts)
    whole = texts.filter(wide).to_pylist()
    pieces = pc.split_pattern(pc.if_else(wide, pa.scalar("", pa.large_string()), texts), " ")
    offsets = np.asarray(pieces.offsets, dtype=np.int64) - pieces.offsets[0].as_py()
    words = pieces.flatten().dictionary_encode()
    known = words.dictionary.to_pylist()
    index = np.asarray(words.indices, dtype=np.int64)
    flat, lengths, word_rows = encoder.encode_words(known)
    rows = word_rows[index]
    # The first word of a text has no space before it.
    heads, which = np.unique(index[offsets[:-1]], return_inverse=True)
    more, more_lengths = encoder.encode([known[i] for i in heads] + whole)
    rows[offsets[:-1]] = len(lengths) + which
    rows[offsets[:-1][wide.to_numpy(zero_copy_only=False)]] = (
        len(lengths) + len(heads) + np.arange(len(whole)))
    flat, lengths = np.concatenate([flat, more]), np.concatenate([lengths, more_lengths])
    ends = np.concatenate([[0], np.cumsum(lengths[rows])])
    return ragged_take(flat, lengths, rows), np.diff(ends[offsets])


def runs_of(batch: pa.RecordBatch, text: str = "text"):
    """Slices of a batch whose texts hold about ``RUN_BYTES`` at most, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes.astype(np.int64)) // RUN_BYTES
    edges = np.flatnonzero(np.diff(run)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)
