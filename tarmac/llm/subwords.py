"""Subword ids of whole texts, encoding each distinct word once.

The tokenizer drops white space and never joins what white space parts, so a
text's ids are its words' ids one after the other. Nor does it join ASCII
letters and punctuation or know capitals, so ``Word`` and ``word,`` share the ids
of ``word``. A worker keeps the ids of words it has met from task to task; new
words go to the ``tokenizers`` library in bulk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarmac.llm.texts import byte_table, run_positions, slices, words_of

TOKENIZER = "word_bpe_49k.json"

#: Distinct words a worker keeps before it starts afresh (about 200 MB).
KEPT_WORDS = 1_200_000

#: Words that go to the library in one call; it answers with much more than ids.
WORDS_AT_ONCE = 10_000

#: Bytes of text that are encoded at a time.
PART_BYTES = 4 << 20

#: 1 for ASCII letters; 2 for ASCII punctuation but the apostrophe, which opens
#: endings such as 's, and the bar, which special tokens have beside letters.
LETTER, MARK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "'|"]] = MARK

#: Every byte, A-Z in lower case.
SMALL = byte_table(b"")


def parted(texts: pa.Array) -> pa.Array:
    """The texts with a space between each ASCII letter and the punctuation
    next to it, and in lower case but for what may join an accent or a special
    token."""
    texts = pa.concat_arrays([texts.cast(pa.string())])  # drops a slice's offset
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    ends = np.frombuffer(offsets, np.int32)[: len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[: ends[-1]]
    kinds = KINDS[raw]
    at = np.flatnonzero((kinds[1:] ^ kinds[:-1]) == LETTER ^ MARK) + 1
    spaced = np.full(len(raw) + len(at), 32, np.uint8)
    kept = np.ones(len(spaced), bool)
    kept[at + np.arange(len(at))] = False
    small = SMALL[raw]
    np.copyto(small[:-1], raw[:-1], where=raw[1:] >= ord("|"))
    spaced[kept] = small
    moved = (ends + np.searchsorted(at, ends, side="left")).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(moved), pa.py_buffer(spaced))


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def flat_ids(coded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and how many each list has."""
    return np.fromiter(chain.from_iterable(coded), np.uint32), np.fromiter(map(len, coded), np.int64, len(coded))


class SubwordEncoder:
    """Encodes Arrow arrays of texts with a tokenizer file that drops white
    space."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = str.maketrans(ascii_letters, self.tokenizer.normalizer.normalize_str(ascii_letters))
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.kept_words = kept_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of any words, and how many each has."""
        return flat_ids([e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of ASCII letters: each is one piece, so it goes
        straight to the merges."""
        tokenize = self.tokenizer.model.tokenize
        return flat_ids([[token.id for token in tokenize(word)] for word in " ".join(words).translate(self.letters).split(" ")])

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters: encoded as one text, where every word
        ends with an id that ends a piece."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.final[ids])
        # Some letters come apart in lower case, and so do their words.
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._encoded(words)

    def _numbers(self, distinct: list[str]) -> np.ndarray:
        if len(self.known) > self.kept_words:
            self._forget()
        known = self.known
        numbers = np.fromiter(map(known.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            new = [distinct[i] for i in missing.tolist()]
            letters, others = [w for w in new if w.isalpha()], [w for w in new if not w.isalpha()]
            plain, letters = [w for w in letters if w.isascii()], [w for w in letters if not w.isascii()]
            sizes, pools = [], [self.pool]
            for words, encode in (plain, self._merged), (letters, self._joined), (others, self._encoded):
                for at in range(0, len(words), WORDS_AT_ONCE):
                    ids, counts = encode(words[at : at + WORDS_AT_ONCE])
                    sizes.append(counts)
                    pools.append(ids)
            known.update(zip(chain(plain, letters, others), range(len(known), len(known) + len(new)), strict=True))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
            self.pool = np.concatenate(pools)
            numbers[missing] = np.fromiter(map(known.__getitem__, new), np.int64, len(new))
        return numbers

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Cut batches into parts of a few megabytes of ``text``, each with its
        ids and their bounds."""
        for whole in batches:
            for batch in slices(whole, most=PART_BYTES):
                yield batch, *self.encode(batch.column("text"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and for text i the range
        ``bounds[i]:bounds[i + 1]`` of its ids. Null counts as empty."""
        words, word_bounds = words_of(parted(pc.fill_null(texts, "") if texts.null_count else texts))
        ids, bounds = self.encode_words(words)
        return ids, bounds[word_bounds]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words without white space."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        coded = words.dictionary_encode()
        numbers = self._numbers(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        starts = self.ends[numbers]
        counts = self.ends[numbers + 1] - starts
        return self.pool[run_positions(starts, counts)], np.concatenate([[0], np.cumsum(counts)])


@cache
def subword_encoder(path: str, kept_words: int = KEPT_WORDS) -> SubwordEncoder:
    """The encoder of this process, which later tasks find with its words."""
    return SubwordEncoder(path, kept_words)
