"""Token counts by byte-pair merging, without producing token ids.

A count needs only the number of merges: a piece of text starts as one symbol
per character, and every merge removes one. The merges of a piece are found
with a heap of adjacent pairs over a linked list of symbols. No vocabulary
entry has a space after another character, so the text between spaces can be
counted on its own, and a worker counts each distinct piece once.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.subwords import tokenizer_path
from tarmac.llm.texts import documents, id_and_text, slices

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

#: Distinct pieces a worker keeps before it starts afresh.
KEPT_PIECES = 2_000_000


def merge_ranks(model_path: str) -> dict[str, float]:
    """The merge rank of each vocabulary entry, lowest first, read from a
    sentencepiece BPE model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    skipped = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size()) if not any(f(i) for f in skipped)}
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ranks):
        raise ValueError("the model joins text across spaces, so pieces can't be counted apart")
    return ranks


def count_tokens(text: str, ranks: dict[str, float]) -> int:
    """Tokens of a text whose spaces are already written as ``SPACE``.

    Pops the lowest-ranked adjacent pair (the leftmost of equals) until no
    pair is a vocabulary entry. A character outside the vocabulary counts its
    UTF-8 bytes.
    """
    symbols: list[str | None] = list(text)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        joined = text[i : i + 2]
        if joined in ranks:
            heap.append((ranks[joined], i, joined))
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, joined = heapq.heappop(heap)
        first = symbols[left]
        right = after[left]
        if first is None or right >= n or first + symbols[right] != joined:
            continue  # one of the two has merged with another symbol since
        symbols[left], symbols[right] = joined, None
        merges += 1
        after[left] = following = after[right]
        if following < n:
            before[following] = left
            pair = joined + symbols[following]
            if pair in ranks:
                heapq.heappush(heap, (ranks[pair], left, pair))
        previous = before[left]
        if previous >= 0:
            pair = symbols[previous] + joined
            if pair in ranks:
                heapq.heappush(heap, (ranks[pair], previous, pair))
    extra = sum(len(s.encode()) - 1 for s in symbols if s is not None and len(s) == 1 and s not in ranks)
    return n - merges + extra


class TokenCounter:
    """Counts the tokens of whole texts, each distinct piece once."""

    def __init__(self, model_path: str, kept_pieces: int = KEPT_PIECES):
        self.ranks = merge_ranks(model_path)
        self.kept_pieces = kept_pieces
        self.known: dict[str, int] = {}

    def _piece(self, piece: str) -> int:
        count = self.known.get(piece)
        if count is None:
            count = self.known[piece] = count_tokens(piece, self.ranks)
        return count

    def count(self, texts: pa.Array) -> np.ndarray:
        if len(self.known) > self.kept_pieces:
            self.known.clear()
        out = np.zeros(len(texts), np.int64)
        # A space before every text stands for the model's opening space.
        odd = pc.match_substring_regex(texts, "^$|^ |  | $").to_numpy(zero_copy_only=False).astype(bool)
        for i in np.flatnonzero(odd):
            text = texts[int(i)].as_py()
            if text:
                out[i] = sum(map(self._piece, re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))))
        plain = np.flatnonzero(~odd)
        if len(plain):
            lists = pc.split_pattern(texts.take(pa.array(plain)), " ")
            ends = lists.offsets.to_numpy().astype(np.int64)
            coded = lists.flatten().dictionary_encode()
            counts = np.fromiter((self._piece(SPACE + p) for p in coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
            sums = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
            out[plain] = np.diff(sums[ends - ends[0]])
        return out


def with_token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether
    the tokens pass ``limit``.

    A null text counts as empty and has no tokens. Other columns are not
    read. Repeated rows stay repeated.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model_path)
        for whole in batches:
            for batch in slices(whole):
                texts = batch.column("text")
                tokens = counter.count(texts)
                sizes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), sizes, pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many tokens each document takes, and which pass the limit."""
    return with_token_counts(documents(spark, source_dir), tokenizer_path(name=MODEL))
