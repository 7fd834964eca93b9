from contextlib import ExitStack

import pytest

from onblock.session import SharedConfigDefault
from onblock.sources.parquet import OPEN_FILES_SETTING as KEY
from tests.helpers import settings


def test_default_stays_set_until_last_overlapping_job_exits(spark):
    shared_default = SharedConfigDefault(KEY)
    first_job_stack = ExitStack()
    first_job_stack.enter_context(shared_default.applied_to(spark, 5))

    with pytest.raises(OSError), shared_default.applied_to(spark, 5):
        first_job_stack.close()
        assert spark.conf.get(KEY) == "5"
        raise OSError("made-up failure")

    assert spark.conf.get(KEY, None) is None


def test_default_does_not_override_existing_session_config(spark):
    with settings(spark, {KEY: "0"}):
        with SharedConfigDefault(KEY).applied_to(spark, 5):
            assert spark.conf.get(KEY) == "0"
        assert spark.conf.get(KEY, None) == "0"
