import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMA, make_edge_case_rows


@pytest.fixture
def awkward(table):
    """Return the edge-case rows, with extra columns whose names collide with the operators' internal columns."""
    return table(SCHEMA, *make_edge_case_rows()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


@pytest.fixture
def empty(table):
    return table(SCHEMA)


@pytest.fixture
def texts(table):
    """Build a DataFrame of documents from texts, with sequential IDs starting at 0."""
    return lambda *values: table("doc_id bigint, text string", *enumerate(values))
