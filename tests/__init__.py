"""Tests for the library. All names, results and malformed records are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.rows")
