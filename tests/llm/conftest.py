import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id words size count label ticket _ticket _bucket _result _id _digest _items shard slot n_words matches quality "
    "language toxicity token_ids leaked_spans component_id Fingerprint"
).split()


@pytest.fixture
def docs(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: table(DOCS_SCHEMA, *enumerate(texts))


@pytest.fixture
def odd_rows() -> list[tuple]:
    """Rows for the edge-case texts, followed by a duplicated row and a row with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "The same row."),
        (50, "The same row."),
        (None, "A row without an id."),
    ]


@pytest.fixture
def odd_docs(table, odd_rows):
    """DataFrame of the edge-case rows, plus a column set to "extra" for each conflicting column name."""
    return table(DOCS_SCHEMA, *odd_rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )
