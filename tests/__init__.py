"""Tests for the batchload library."""

import pytest

pytest.register_assert_rewrite("tests.support")
