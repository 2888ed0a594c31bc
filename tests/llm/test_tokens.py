import os
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import packing, subwords, token_counts, token_files
from tarmac.session import shared_dir


def little_crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(subwords.tokenizer_path())


def encoded(text):
    return [*library().encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encoded_apart_equal_whole_texts(odd_texts):
    ids, bounds = subwords.SubwordEncoder(subwords.tokenizer_path(), kept_words=3).encode(pa.array(odd_texts))
    for i, text in enumerate(odd_texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == encoded(text)[:-1], text


def test_parted_words_give_the_ids_of_whole_texts():
    """Made-up strings of letters, marks, apostrophes and special tokens."""
    draw = random.Random(4)
    pieces = ["a", "don", "t", "s", "Σ", "é", "e\u0301", "=", "=\u0338", "'", "'s", "'ll", "|", "<|endoftext|>", "<|", "|>", ",", ".", "\"", "(", "12", "_", " ", "\n", "word", "’", "ß", "\u00a0", "漢"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 9))) for _ in range(4000)]
    ids, bounds = subwords.SubwordEncoder(subwords.tokenizer_path()).encode(pa.array(["x", *texts, None])[1:])
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == encoded(text)[:-1], text


def test_forms_of_a_word_are_encoded_once():
    encoder = subwords.SubwordEncoder(subwords.tokenizer_path())
    encoder.encode(pa.array(["Word word, WORD", "(word)"]))
    assert "word" in encoder.known and len(encoder.known) == 4  # and three marks


def test_capitals_and_letters_that_come_apart_give_the_ids_of_whole_texts():
    """Made-up strings of letters that change their length in lower case."""
    draw = random.Random(5)
    pieces = ["A", "H\u0331", "\u1e96", "İ", "ΑΣ", "É", "E\u0301", "ß", "ẞ", "Ǆ", "T", "|", "<|ENDOFTEXT|>", "<|endoftexT|>", " ", "ª", "漢字", "'S", "3"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 9))) for _ in range(4000)]
    ids, bounds = subwords.SubwordEncoder(subwords.tokenizer_path()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == encoded(text)[:-1], text


def test_merge_counts_equal_the_library(odd_texts):
    from sentencepiece import SentencePieceProcessor

    path = subwords.tokenizer_path(name=token_counts.MODEL)
    library = SentencePieceProcessor(model_file=path)
    known = [t or "" for t in odd_texts] + ["    indented\n\n   code  ", "the thesis theatre", "aaaaaaaaaaaaaaaaaaa"]
    assert token_counts.TokenCounter(path).count(pa.array(known)).tolist() == [len(library.encode(t)) for t in known]


def test_token_count_rows(spark, texts, odd_texts):
    path = subwords.tokenizer_path(name=token_counts.MODEL)
    rows = {r.doc_id: r for r in token_counts.with_token_counts(texts(*odd_texts, extra=True), path, limit=100).collect()}
    assert len(rows) == len(odd_texts)
    assert (rows[0].n_bytes, rows[0].n_tokens, rows[0].over_limit) == (0, 0, False)
    assert rows[12].over_limit and rows[9].n_bytes == len(odd_texts[9].encode())
    assert token_counts.with_token_counts(texts(), path).count() == 0


@pytest.mark.parametrize(
    "ids",
    [
        [], [0], [0] * 500, [1] * 130, [5, 0, 0, 0], [2**32 - 1] * 5, [0, 2**32 - 1, 1, 0],
        np.random.default_rng(1).integers(0, 50_000, 3000), 2 ** np.random.default_rng(2).integers(0, 32, 3000) - 1,
    ],
)
def test_packed_words_round_trip(ids):
    ids = np.array(ids, np.uint64)
    words = token_files.pack(ids)
    assert (token_files.unpack(words) == ids).all() and len(words) <= len(ids)


def test_ranges_of_a_file_read_alone(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 7)
    ids = np.random.default_rng(3).integers(0, 50_000, 100)
    (tmp_path / "a.ids").write_bytes(token_files.file_bytes(ids))
    source = token_files.TokenFile(f"file://{tmp_path}/a.ids")
    for start, count in [(0, 100), (0, 0), (3, 1), (6, 2), (7, 7), (13, 40), (99, 1), (100, 0)]:
        assert source.read(start, count).tolist() == ids[start : start + count].tolist()


def test_token_files_hold_every_document_in_order(spark, texts, odd_texts):
    folder = f"{shared_dir(spark)}/{os.urandom(6).hex()}"
    spans = token_files.write_token_files(texts(*odd_texts, extra=True), subwords.tokenizer_path(), folder, file_ids=50)
    start = 0
    for row in token_files.read_back(token_files.with_starts(spans), folder).orderBy("doc_id").collect():
        ids = encoded(odd_texts[row.doc_id])
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), little_crc(ids))
        start += len(ids)
    assert start == sum(len(encoded(t)) for t in odd_texts)


def test_packed_pieces_cover_every_id_once(spark, texts, odd_texts):
    rows = packing.pack_documents(texts(*odd_texts, extra=True).coalesce(2), subwords.tokenizer_path(), window=64, shard_tokens=500).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.ids_crc32 == little_crc(r.ids) and len(r.ids) == r.length > 0
    for i, text in enumerate(odd_texts):
        ids = [t for r in sorted(pieces[i], key=lambda r: r.start) for t in r.ids]
        assert ids == encoded(text) and pieces[i][0].doc_tokens == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(texts(), subwords.tokenizer_path()).count() == 0


def test_neighbours_share_rare_terms():
    groups = [np.arange(100 * g, 100 * g + 20) for g in range(1, 5)]
    docs = [np.append(groups[i % 4], 1) for i in range(24)]
    pieces = packing.pack_shard(np.concatenate(docs).astype(np.uint32), np.arange(0, 21 * 24 + 1, 21), window=126)
    for sequence in np.unique(pieces[:, 3]):
        assert len(set(pieces[pieces[:, 3] == sequence][:, 0] % 4)) == 1


def test_neighbours_are_ranked_by_all_shared_ids():
    # Made-up documents: the seed shares its 15 rarest ids with one document
    # each, and 60 more common ones with the last two.
    seed = np.arange(2, 102)
    docs = [seed, *(np.append(seed[i], np.full(30, 1000 + i)) for i in range(15)), seed[40:], seed[40:]]
    ids, bounds = np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    unused = np.arange(len(docs)) > 0
    found = list(packing.ShardIndex(ids, bounds).neighbours(0, unused))
    assert found[:2] == [16, 17] and sorted(found) == list(range(1, 18))


def test_window_takes_neighbours_until_it_is_full():
    # Made-up lengths: short neighbours beside long strangers, which raise the mean.
    docs = [np.arange(10, 110), *(np.array([10 + i, 11 + i]) for i in range(60)), *(np.full(90, 500 + i) for i in range(40))]
    pieces = packing.pack_shard(np.concatenate(docs), np.cumsum([0, *map(len, docs)]), window=220)
    assert set(pieces[pieces[:, 3] == 0][:, 0]) == set(range(61))


def test_related_documents_meet_wherever_they_lie(spark, texts):
    # Made-up documents on 20 topics, the topics spread over the whole input.
    topics = "apple river piano castle rocket garden winter camera bridge doctor engine forest guitar harbor island jacket kitchen ladder market needle".split()
    values = [f"{topics[i % 20]} " * 20 + "and so it was" for i in range(400)]
    packed = lambda frame: packing.pack_documents(frame, subwords.tokenizer_path(), window=96, shard_tokens=600).drop("ids").collect()
    rows = packed(texts(*values).repartition(7))
    assert sorted(rows) == sorted(packed(texts(*values).coalesce(1)))
    topics_of = {}
    for r in rows:
        topics_of.setdefault(r.sequence_id, set()).add(r.doc_id % 20)
    assert sum(map(len, topics_of.values())) < 1.6 * len(topics_of)


def test_copies_of_one_text_fill_several_shards(spark, texts):
    encoded = packing._encoded(packing.id_and_text(texts(*["the same made-up text"] * 500)), subwords.tokenizer_path(), "<u2")
    sharded = packing.with_shards(encoded, "<u2", np.ones(60_000), 600)
    sizes = [r["sum(tokens)"] for r in sharded.groupBy("shard").sum("tokens").collect()]
    assert len(sizes) > 4 and max(sizes) <= 600


def test_finding_shards_takes_one_worker_per_task(spark, texts):
    encoded = packing._encoded(packing.id_and_text(texts(*["made-up text", "and another"] * 9)), subwords.tokenizer_path(), "<u2")
    sharded = packing.with_shards(packing.keep_table(encoded, "ids"), "<u2", np.ones(60_000), 20)
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and sharded.select("shard").distinct().count() > 1


def test_heaviest_ids_are_the_best_two_of_each_document():
    weight = np.array([0, 0, 1.0, 3.0, 3.0, 2.0])
    docs = [[2, 5, 4, 3], [], [0, 1, 1], [2, 2, 2, 2], [5, 3, 1]]
    ids = np.concatenate(docs).astype(np.uint16)
    best = packing.heaviest_ids(ids, np.array([len(d) for d in docs]), weight)
    assert best.tolist() == [[3, 4], [0, 0], [0, 0], [2, 0], [3, 5]]
