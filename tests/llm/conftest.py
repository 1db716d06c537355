import pytest

# Made-up documents with the oddities of real tables: NULLs, blank and very
# long texts, equal rows, letters of several scripts, and columns whose names
# the library uses itself.
LONG = " ".join(f"word{i % 997}" for i in range(6000))
ROWS = [
    (1, "The cat sat on the mat.\nThe cat sat on the mat.", "en", "a"),
    (2, None, "en", "a"),
    (3, "", None, None),
    (4, " \t\n ", "de", "b"),
    (5, LONG, "en", "a"),
    (6, LONG, "en", "b"),
    (7, LONG + " end", None, "b"),
    (8, "Größe über Straße, 1 2 3  zwei  Leerzeichen \n\n", "de", "c"),
    (9, "日本語のテキスト и русский 🙂", "en", None),
    (10, "12345 !!! ***", "en", "c"),
    (10, "12345 !!! ***", "en", "c"),
    (11, "x", "fr", "c"),
]
SCHEMA = "doc_id long, text string, lang string, source string"
CLASHING = ("size", "start", "key", "shard_key", "one", "bucket", "slot", "language", "document", "score", "code")


@pytest.fixture(scope="session")
def odd_rows():
    return ROWS


@pytest.fixture
def odd_documents(spark):
    rows = [(*row, *range(len(CLASHING))) for row in ROWS]
    return spark.createDataFrame(rows, SCHEMA + "".join(f", {c} int" for c in CLASHING))


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
