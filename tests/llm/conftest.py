import pytest

SCHEMA = ("doc_id bigint, text string, lang string, score double, label int, fingerprint string, "
          "words string, batch_id string, piece int, hash string")


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts or (text, lang) pairs; ids count from 1.

    Its other columns have the names that the operators use for their own.
    """
    def make(*rows):
        rows = [row if isinstance(row, tuple) else (row, None) for row in rows]
        return spark.createDataFrame(
            [(i, text, lang, 9.0, 7, "x", "y", "z", 5, "h")
             for i, (text, lang) in enumerate(rows, 1)], SCHEMA)
    return make
