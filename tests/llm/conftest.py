import pytest


@pytest.fixture()
def docs(spark):
    """Made-up documents with nulls, empty, long, repeated and nearly equal texts, and columns that clash with results."""
    story = " ".join(f"word{i} and then some{i % 7}" for i in range(60))
    rows = [(1, story), (2, story.upper()), (3, story + " end"), (3, story + " end"), (4, None), (5, ""), (6, " \t\n"), (7, "one"), (8, "One two"),
            (9, "Größe ÉTÉ 漢字 😀 don't  stop\n\nnow 'll "), (10, "x" * 30_000), (11, "a b " * 9_000), (None, "no key"), (None, story), (12, "größe été")]
    return spark.createDataFrame([(i, t, "en", 7, "kept") for i, t in rows], "doc_id long, text string, lang string, n_tokens int, fingerprint string")


@pytest.fixture()
def no_docs(docs):
    return docs.limit(0)
