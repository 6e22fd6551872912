import pytest
from pyspark.sql import SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, numbered from 0."""

    def make(texts, lang="en", source="web"):
        return spark.createDataFrame([(i, t, lang, source) for i, t in enumerate(texts)], DOCUMENT)

    return make
