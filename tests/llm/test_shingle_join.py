import random
import re

import numpy as np
import pyarrow as pa

from tarmac.llm import shingle_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(values):
    sets = [shingles(v) for v in values]
    group = list(range(len(values)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if both and 100 * both >= 75 * (len(x) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def made_up(seed=7):
    """Texts with copies at every distance, chains of edits and a passage that
    many share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage, base = (" ".join(word() for _ in range(n)) for n in (60, 140))
    values = []
    for size in (3, 5, 6, 12, 40, 118, 131, 160, 500, 540, 700):
        text = [word() for _ in range(size)]
        for _ in range(9):
            values.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1 + size // 40, 1 + size // 30])):
                at = rng.randrange(len(text))
                text[at : at + 1] = rng.choice([[word()], [], [word(), word()]])
            text = text or ["x"]
    for _ in range(80):  # copies of one text, many of them changed too much to link
        text = base.split()
        for at in rng.sample(range(len(text)), rng.randrange(2, 9)):
            text[at] = word()
        values.append(" ".join(text))
    values += [f"{passage} {' '.join(word() for _ in range(rng.randrange(40)))}" for _ in range(70)]
    return values


def test_components_equal_brute_force(spark, texts, odd_texts):
    values = [*made_up(), *odd_texts]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.with_components(texts(*values, extra=True).repartition(3)).collect()}
    assert got == brute_force(values)


def test_empty_null_and_repeated_ids(spark, texts):
    assert shingle_join.with_components(texts()).count() == 0
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "other words here"), (5, "other words here"), (None, "alone"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(shingle_join.with_components(docs).collect(), key=str)
    assert sorted([(r.doc_id, r.component_id) for r in got], key=str) == sorted([(None, 5), (5, 5), (5, 5), (5, 5), (None, None), (7, 7)], key=str)


def test_sketches_never_differ_more_than_sets():
    rng = np.random.default_rng(2)
    pool = np.unique(rng.integers(0, 2**63, 3000).astype(np.uint64))
    shares = [(0.99, 0.99), (0.8, 0.8), (0.3, 0.3), (0.9, 0.3), (0.01, 0.9), (0.5, 0.6)]
    sets = [[pool[rng.random(len(pool)) < share] for share in both] for both in shares]
    a, b = (pa.array([shingle_join.parity_sketch(both[side]) for both in sets]) for side in (0, 1))
    for distance, (x, y) in zip(shingle_join.sketch_distances(a, b).tolist(), sets, strict=True):
        differ = len(np.setxor1d(x, y))
        assert distance <= differ and distance % 2 == differ % 2


def test_sketches_tell_large_sets_apart():
    pool = np.unique(np.random.default_rng(3).integers(0, 2**63, 30000).astype(np.uint64))
    x, y = pool[:20000], pool[4000:24000]  # similarity 2/3
    distance = shingle_join.sketch_distances(*(pa.array([shingle_join.parity_sketch(side)]) for side in (x, y)))[0]
    assert distance > 40000 / 7
