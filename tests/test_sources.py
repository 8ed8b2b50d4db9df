"""Tests for reading source CSV files. All files, including malformed ones, are synthetic."""

import gzip
import hashlib
import os

import pytest

from permitlake.feeds import CLASSES
from permitlake.sources.tables import MissingColumnsError, require_columns
from tests.support import make_raw_feed


def test_require_columns_raises_error_listing_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError,
        match="'classes' lacks required columns: class_hours, event_date",
    ):
        require_columns(
            make_raw_feed(spark, CLASSES, []).drop("event_date", "class_hours"), CLASSES
        )
