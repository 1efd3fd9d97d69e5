import pytest

from statlake.llm import queries, sql
from tests.support import assert_equals_sql

STATEMENTS = {
    queries.host_quality: sql.HOST_QUALITY,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.jaccard_components: sql.JACCARD_COMPONENTS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample, query):
    assert_equals_sql(query(spark, sample.folder).toArrow(), STATEMENTS[query], sample)
