import pytest

from lumenfold.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.url_verdicts,
        queries.near_duplicate_documents,
        queries.source_divergences,
    ],
)
def test_query_matches_sql_on_sample_tables(spark, data_dir, query):
    assert assert_matches_sql(spark, query, data_dir) > 0
