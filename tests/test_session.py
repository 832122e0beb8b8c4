"""Tests for temporary Spark config defaults set by jobs, including jobs that share a session."""

from contextlib import ExitStack

import pytest

from skyledger.session import with_settings

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_setting_persists_until_last_context_exits(spark):
    session = spark.newSession()
    with ExitStack() as outer_stack:
        outer_stack.enter_context(with_settings(session, {MAX_FILE_WRITERS_KEY: "4"}))
        with with_settings(session, {MAX_FILE_WRITERS_KEY: "5"}):
            outer_stack.close()
            assert session.conf.get(MAX_FILE_WRITERS_KEY, None) == "4"
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_does_not_override_explicit_session_setting(spark):
    session = spark.newSession()
    session.conf.set(MAX_FILE_WRITERS_KEY, "2")
    with with_settings(session, {MAX_FILE_WRITERS_KEY: "4"}):
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "2"
    assert session.conf.get(MAX_FILE_WRITERS_KEY) == "2"


def test_setting_is_unset_on_error_independently_of_other_sessions(spark):
    session = spark.newSession()
    other_session = spark.newSession()
    with with_settings(other_session, {MAX_FILE_WRITERS_KEY: "4"}):
        with pytest.raises(RuntimeError), with_settings(
            session, {MAX_FILE_WRITERS_KEY: "5"}
        ):
            assert session.conf.get(MAX_FILE_WRITERS_KEY) == "5"
            raise RuntimeError
        assert (
            session.conf.get(MAX_FILE_WRITERS_KEY, None),
            other_session.conf.get(MAX_FILE_WRITERS_KEY),
        ) == (None, "4")
