import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with columns that clash with operators' own."""

    def make(rows, source="a"):
        full = [(i, t, "en", source, None, "x", 1) for i, t in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, chunk string, size int"
        return spark.createDataFrame(full, schema)

    return make
