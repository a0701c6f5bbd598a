import os
import tempfile

import pytest

from tidemark.session import build_session

TABLES = ["funnels", "funnel_sessions", "funnel_subscriptions", "psp_subscriptions", "charges", "app_events",
          "ad_insights", "ad_campaigns", "ad_sets", "ads", "onboarding_replies", "tap_messages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tidemark-test-")
    s = build_session("local[4]", 8, extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")
