"""Tests for reading league downloads. All file contents are synthetic."""

import os
from datetime import date

import pytest

from matchsieve.errors import MissingTableError
from matchsieve.jobs import ingest
from matchsieve.sources.inputs import read_input


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="league_files"):
        read_input(spark, tmp_path, "league_files")
