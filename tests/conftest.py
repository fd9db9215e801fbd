import os

import pytest

from tests.support import configured, create_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_spark_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that small inputs exercise the code paths for large ones."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.fixture
def far_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        yield
