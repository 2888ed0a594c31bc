import pytest


@pytest.fixture
def texts(spark):
    """Builds a documents table from a list of texts, ids from 0."""

    def build(*values, extra=False):
        rows = [(i, v, "en", "made-up", len(v or "")) for i, v in enumerate(values)]
        frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        return frame.selectExpr("*", "'x' as words", "1 as n_words", "0 as start", "'y' as `row`") if extra else frame

    return build


#: Made-up texts with the odd cases that every operator must take.
ODD_TEXTS = [
    None, "", " ", "\n", "one", "a  b", " lead", "trail ", "tabs\tand\x0bother\x0cbreaks\r\n", "İstanbul ŁÓDŹ ﬁ é 漢字 🙂",
    "<|endoftext|> </s> <unk> ▁x", "!!!!!!!!!!!!", "word " * 3000, "x" * 5000, "same text", "same text", "a\x00b", "don't we'll 1234",
]


@pytest.fixture
def odd_texts():
    return ODD_TEXTS
