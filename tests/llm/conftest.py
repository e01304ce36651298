import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Small tables: fewer tasks, and no compiled code for plans that run once."""
    changed = {"spark.sql.shuffle.partitions": "3", "spark.sql.codegen.wholeStage": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)
