"""Shared test helpers: small shop datasets and assertions against reference SQL."""

import pytest

pytest.register_assert_rewrite("tests.support.sql")
