import pytest

DOCUMENT = "doc_id long, text string, lang string, source string"


@pytest.fixture
def documents(spark):
    """Build a document table from rows; rows of one value are texts with ids from 0."""
    def build(rows, schema=DOCUMENT):
        rows = [(i, r, "en", "s") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, schema)
    return build


@pytest.fixture
def odd_documents(documents):
    """Null, empty, blank, repeated and very long texts, null attributes and columns with clashing names."""
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, "word", None, "a"),
            (5, "one two three four five six seven. " * 3000, "en", None), (6, "été là-bas 漢字 😀", "fr", "b"),
            (7, "same text here", "en", "a"), (7, "same text here", "en", "a"), (8, "x" * 50_000, "en", "b")]
    return documents([(*r, 0, "clash") for r in rows],
                     "doc_id long, text string, lang string, source string, size int, score string")
