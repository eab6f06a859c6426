import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import edge_case_documents, edge_case_items, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=edge_case_documents(),
        benchmark=edge_case_items(),
        labels=[
            (1, 1),
            (4, 0),
            (4, 1),
            (5, None),
            (None, 1),
            (7, 0),
            (8, 1),
            (9, 0),
            (99, 1),
        ],
        pages=[(doc_id, None, text) for doc_id, text in edge_case_documents()],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["medium_data", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
