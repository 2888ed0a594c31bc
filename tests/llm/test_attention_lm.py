import math
import random
import re
import zlib

import numpy as np

from tarmac.llm import attention_lm as lm
from tarmac.llm.subwords import tokenizer_path


def small_model():
    ids = np.array([i % 7 for i in range(700)])
    vocabulary = {f"t{i}": i for i in range(7)} | {f"u{i}</w>": i for i in range(7, 200)}
    return lm.train(ids, np.array([0, 300, 300, 700]), vocabulary, steps=150), ids


def test_gradients_equal_differences():
    model, _ = small_model()
    rng = np.random.default_rng(0)
    model.weights = {k: rng.normal(size=w.shape) * 0.3 for k, w in model.weights.items()}
    inputs, targets = rng.integers(0, 9, (3, 2 * lm.SPAN)), rng.integers(0, 9, (3, lm.SPAN))
    _, slopes = model.gradients(inputs, targets)
    for name, w in model.weights.items():
        at = tuple(rng.integers(0, n) for n in w.shape) if name != "embed" else (inputs[0, 3], 1)
        w[at] += 1e-5
        up = model.gradients(inputs, targets)[0]
        w[at] -= 2e-5
        down = model.gradients(inputs, targets)[0]
        w[at] += 1e-5
        assert math.isclose((up - down) / 2e-5, slopes[name][at], rel_tol=1e-2, abs_tol=1e-6), name


def test_every_id_is_scored_once_and_only_by_what_comes_before():
    bounds = np.array([0, 0, 5, 21, 37, 100])
    _, at = lm.windows_of(np.arange(100) % 9, bounds)
    assert sorted(at[at >= 0].tolist()) == list(range(105))
    model, ids = small_model()
    before, _ = model.log_probabilities(ids[:50], np.array([0, 50]))
    changed = ids[:50].copy()
    changed[30] = 9
    after, _ = model.log_probabilities(changed, np.array([0, 50]))
    assert np.allclose(before[:30], after[:30]) and not np.allclose(before[31:40], after[31:40])
    assert before[20:].mean() > -0.1  # it has learned the cycle


def test_scores_equal_brute_force_and_beat_counts(spark, texts, odd_texts):
    rng = random.Random(1)
    words = ["one", "two", "three", "four", "five"]
    values = [" ".join(words[(i + j) % 5] for j in range(rng.randrange(5, 60))) for i in range(150)] + odd_texts
    rows = {r.doc_id: r for r in lm.with_scores(texts(*values, extra=True), tokenizer_path(), steps=200, sent_words=4).collect()}
    own = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for i, t in enumerate(values)}
    out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in own}
    counts = {}
    for i, tokens in own.items():
        for t in tokens if not out[i] else ():
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for i, tokens in own.items():
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[i], len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    kept = [rows[i] for i in range(150) if out[i]]
    assert sum(r.score for r in kept) > 0.7 * sum(r.base_score for r in kept)


def test_probabilities_of_distinct_texts_sum_to_one_at_most(spark):
    # Made-up texts of one word: short training texts leave much for each.
    ids = range(20000)
    held = [i for i in ids if zlib.crc32(str(i).encode()) % 5 == 1]
    learned = [i for i in ids if i not in set(held)][:200]
    signs = [chr(c) for c in (*range(33, 65), *range(91, 127))] + ["é", "É", "\u00a0", "Ж"]
    words = [*signs, *(a + b for a in signs for b in signs[::3])]
    rows = [(i, "abc"[i % 3]) for i in learned] + list(zip(held, ["", *words], strict=False))
    scores = lm.with_scores(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path(), steps=300).where("held_out").collect()
    assert len(scores) == len(words) + 1
    assert 0.5 < sum(10**r.score for r in scores) <= 1


def test_no_documents(spark, texts):
    assert lm.with_scores(texts(), tokenizer_path(), steps=2).count() == 0


def test_model_learns_from_documents_outside_the_sample(spark, texts, monkeypatch):
    monkeypatch.setattr(lm, "SAMPLE_DOCUMENTS", 1)
    docs = texts(*["one two three four five " * 10] * 20, *["seven eight nine " * 10] * 20)
    ids = [lm.SubwordEncoder(tokenizer_path()).tokenizer.encode(w, add_special_tokens=False).ids[0] for w in ("one", "seven")]
    counts = lm._subword_counts(docs.select("text"), tokenizer_path())
    assert counts[ids].tolist() == [200, 200]
    model = lm.fitted_model(docs, tokenizer_path(), steps=5)
    assert (model.class_of[ids] > lm.FINAL).all() and len(set(model.class_of[ids])) == 2
    assert not np.array_equal(lm.train_on_all(docs, model, tokenizer_path()).weights["out"], model.weights["out"])


def test_scores_do_not_depend_on_how_many_words_are_sent(spark, texts):
    docs = texts(*(" ".join(["red", "green", "blue", "grey"][(i + j) % 4] for j in range(10 + i % 9)) for i in range(60))).coalesce(1)
    few, many = ({r.doc_id: r.score for r in lm.with_scores(docs, tokenizer_path(), steps=50, sent_words=n).collect()} for n in (1, 1000))
    assert all(math.isclose(few[i], many[i], rel_tol=1e-4) for i in many)


def test_kept_ids_equal_those_of_the_texts(spark, texts, odd_texts):
    docs = lm.with_ids(lm.id_and_text(texts(*odd_texts)), tokenizer_path())
    encoder = lm.SubwordEncoder(tokenizer_path())
    for r in docs.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), odd_texts[r.doc_id] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        coded = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert np.frombuffer(r.ids, lm.ID).tolist() == [i for ids in coded for i in ids]
        assert np.frombuffer(r.word_sizes, lm.ID).tolist() == [len(ids) for ids in coded]


def test_sums_of_rare_words_move_no_wider_rows_than_the_words(spark):
    scored = spark.createDataFrame([(1, [7, 8], [-3.0, -4.0]), (2, [7], [-3.0])], "row long, rare array<long>, attention array<double>")
    sums = lm.rare_sums(scored, spark.createDataFrame([(7, 2)], "word long, times long"), 100.0)
    assert {r.row: r.more_known for r in sums.collect()} == {1: 1, 2: 1}
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(row" in plan and "Aggregate" not in plan.rsplit("hashpartitioning(row", 1)[1]
