import re
from collections import defaultdict

import pytest

from tarmac.llm.mixing import SCHEDULES, mix_documents, word_count


def wanted(sizes, weights, share, most):
    """Targets by sharing out what full sources can't give, again and again."""
    targets, open_, rest = {}, dict(weights), share * sum(sizes.values())
    while open_:
        level = rest / sum(open_.values())
        full = [s for s in open_ if level * open_[s] > most * sizes[s]]
        if not full:
            return targets | {s: level * w for s, w in open_.items()}
        for s in full:
            targets[s] = most * sizes[s]
            rest -= targets[s]
            del open_[s]
    return targets


@pytest.mark.parametrize("sources", ["a", "abc", "aaaaaaaab", "abcdefgh", "bbbbbbbbbbbc"])
def test_targets_and_positions(spark, sources):
    rows = [(i, sources[i % len(sources)] if i % 7 else None, "word " * (i * 37 % 101), i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target long")
    found = mix_documents(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(300))
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = wanted(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for r in found:
        assert r.size == len(rows[r.doc_id][2].split()) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert r.taken == sum(u.words for u in r.uses) <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    positions = [r.position for r in found if r.position is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] < 1
    assert all(r.position is None for r in found[len(positions):])


def test_sources_follow_their_schedules(spark):
    rows = [(i, "abc"[i % 3], "one two three four") for i in range(6000)]
    uses = [(u.moment, r.source, u.words) for r in mix_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect() for u in r.uses]
    for kind, source in enumerate("abc"):
        total = sum(w for _, s, w in uses if s == source)
        for phase in range(4):
            part = sum(w for m, s, w in uses if s == source and phase / 4 <= m < (phase + 1) / 4)
            assert part / total == pytest.approx(SCHEDULES[kind][phase] / sum(SCHEDULES[kind]), abs=0.01)


def test_reruns_agree_however_the_rows_lie(spark, texts, odd_texts):
    docs = texts(*odd_texts, extra=True)
    first = mix_documents(docs).collect()
    assert first == mix_documents(docs.repartition(5)).collect()
    assert {r.doc_id: r.size for r in first} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(odd_texts)}
    assert mix_documents(docs.limit(0)).count() == 0


def test_words_are_counted_in_linear_time(spark):
    blanks = spark.createDataFrame([(" " * 2_000_000 + "a",), (" " * 2_000_000,), (" a " * 300_000,)], "text string")
    assert [r.n for r in blanks.select(word_count(blanks.text).alias("n")).collect()] == [1, 0, 300_000]
