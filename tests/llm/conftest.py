"""Edge-case and empty corpus fixtures shared by the LLM operator tests."""

import pytest

from tests.llm.corpora import documents, edge_case_rows


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, edge_case_rows(), clashing=True).repartition(3).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus_dir):
    return spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [], clashing=True)
