import pytest


@pytest.fixture
def docs(spark):
    """Documents that the test gives as (doc_id, text) or (doc_id, text, source)."""
    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "s") for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string")
    return build
