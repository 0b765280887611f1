import re

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrameWriter

from tests.support.plans import assert_scalable, get_physical_plan


@pytest.fixture
def only_spark_sql(monkeypatch):
    """Assert that intermediate writes use no Python UDFs or cross joins, and return the check for final results."""

    def check_plan(df):
        assert_scalable(get_physical_plan(df))
        return df

    def checked_write(writer, path, original_write=DataFrameWriter.parquet):
        check_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    return check_plan


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    """Assert that tasks reference only library modules pickled by value, since executors may not have the library."""

    def checked_dumps(serializer, task, original_dumps=CloudPickleSerializer.dumps):
        payload = original_dumps(serializer, task)
        assert not re.findall(rb"flightops\.(?!llm)[\w.]+", payload)
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
