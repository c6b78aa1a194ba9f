import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table of given texts (ids count up from 0)."""

    def make(texts, first_id=0, source="a"):
        rows = [(first_id + i, text, "en", source, None if text is None else len(text)) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
