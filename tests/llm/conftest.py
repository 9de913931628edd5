import pytest


@pytest.fixture
def documents(spark):
    """Builds a table of documents from (doc_id, text) pairs."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")

    return build
