import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows, extra=""):
        schema = "doc_id long, text string, lang string, source string" + extra
        width = schema.count(",") + 1
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema)

    return build
