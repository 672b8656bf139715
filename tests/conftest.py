import pytest

from ringplan.session import get_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Deliberately not UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session
