import numpy as np
import pyarrow.parquet as pq
import pytest
from lumaframe.sources.tables import (
    PAGE_SIZE_CONFIG_KEYS,
    configure_dictionary_page_size,
)


@pytest.fixture
def default_pages(spark):
    """Yield the session with the Parquet page size settings unset."""
    for key in PAGE_SIZE_CONFIG_KEYS:
        spark.conf.unset(key)
    yield spark
    for key in PAGE_SIZE_CONFIG_KEYS:
        spark.conf.unset(key)


def test_existing_page_size_setting_is_preserved(default_pages):
    default_pages.conf.set("parquet.page.size", 4096)
    configure_dictionary_page_size(default_pages, 1 << 23)
    assert [default_pages.conf.get(key) for key in PAGE_SIZE_CONFIG_KEYS] == [
        str(1 << 23),
        "4096",
    ]
