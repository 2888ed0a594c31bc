import random
import re

import numpy as np
import pyarrow as pa

from tarmac.llm import benchmark_overlap as overlap


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        for at in range(max(1, len(w) - 9)) if w else ():
            phrase = w[at : at + 10]
            for i in range(len(own) - len(phrase) + 1):
                if own[i : i + len(phrase)] == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def made_up(seed=5):
    rng = random.Random(seed)
    vocabulary = ["ab", "c", "Éa", "dd", "e1", "ff"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 9, 10, 11, 30])))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "..."), (93, items[3][1]), (94, "The end")]
    texts = []
    for _ in range(60):
        parts = [rng.choice([items[rng.randrange(12)][1], " ".join(rng.choices([*vocabulary, "zz"], k=12)), "THE, end", "…"]) for _ in range(4)]
        texts.append(rng.choice([" ", "\n", " - "]).join(parts))
    return texts, items


def test_equals_brute_force(spark, texts, odd_texts):
    values, items = made_up()
    values += [*odd_texts, values[0], " ".join(values)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = overlap.with_overlap(texts(*values, extra=True), benchmark).collect()
    assert len(rows) == len(values)
    for row in rows:
        got = row.overlap
        assert (got.n_words, got.n_hit, got["items"]) == brute_force(values[row.doc_id], items)
        if got.n_hit:
            assert len(words(got.clean_text)) <= got.n_words - got.n_hit + 0
        else:
            assert got.clean_text is None
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert {r.overlap.n_hit for r in overlap.with_overlap(texts(*odd_texts), nothing).collect()} == {0}
    assert overlap.with_overlap(texts(), benchmark).count() == 0


def test_index_locates_every_occurrence():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(0, 4, 400), 0)
    index = overlap.FMIndex(text)
    for size in (1, 2, 5):
        phrases = rng.integers(1, 6, (50, size))
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high, strict=True):
            expected = [i for i in range(len(text) - size + 1) if (text[i : i + size] == phrase).all()]
            assert sorted(index.locate(np.arange(a, max(a, b))).tolist()) == expected


def test_only_covered_words_are_cut():
    phrases = overlap.Phrases([("q", "one two three")])
    text = "Keep this. One, two THREE! And this: one two."
    _, covered, _, items = overlap.find_phrases(pa.array([text]), phrases)
    assert items == {0: {"q"}}
    assert overlap.without_words(text, covered) == "Keep this. ! And this: one two."
