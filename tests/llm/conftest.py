import pytest


@pytest.fixture
def docs(spark):
    """Documents from texts, with ids from 0, a source, and extra columns whose names operators use themselves."""

    def make(texts, ids=None, sources=None):
        rows = [(i if ids is None else ids[i], text, None if sources is None else sources[i], i, "x", -1.0)
                for i, text in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id bigint, text string, source string, size int, fingerprint string, score double")

    return make
