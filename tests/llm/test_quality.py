import re
from collections import Counter

from tarmac.llm.quality import document_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    """The counts of one text, window by window."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(spark, texts, odd_texts, tmp_path):
    """Made-up texts with repeats, next to the odd ones."""
    made_up = ["a b c a b c a b c a", "x x x x x", "one two three four\none two three four\n\n one two three four", "# a | b\n# a | b", "w " * 60 + "$5 & 6%"]
    values = [*odd_texts, *made_up]
    texts(*values).write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_quality(spark, str(tmp_path)).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == by_hand(values[r.doc_id]), values[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)
