import math

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    write_data_folder,
    get_test_data_folder,
    make_prose,
)

_LARGE_HTML = f"<p>{make_prose(1, 300)} é\r\n\r\n</p>\r\n\r\n"
_PAGES = [
    (1, "HTTP://Blog.Example.NET/en/a?x=://b.org/fr/", _LARGE_HTML),
    (2, "http://example.net/En/", _LARGE_HTML),
    (3, "http://example.net", None),
    (4, "http://notexample.com/de/x", ""),
    (5, "ftp://a.b.example.com/de/#top", "small"),
    (6, "://org/fr/", "small"),
    (7, "example.net/en/", "é" * 500),
    (8, None, "é" * 500),
    (9, "", "x" * 999),
    (10, "http://É.net/a b\r\nWARC-Type: forged", "x" * 999),
    (11, "http://net:80/", _LARGE_HTML),
    (11, "http://net:80/", _LARGE_HTML),
    (12, "http://x.net/" + "p" * 100_000, make_prose(2, 200_000)),
    (None, "http://x.net?/", _LARGE_HTML),
]
_EMBEDDINGS = [
    (0, [1.0, -0.001]),
    (0, [1.0, -0.001]),
    (50, [0.0, 0.0]),
    (100, None),
    (150, [None, 1.0]),
    (1, [math.nan, 1.0]),
    (2, [-math.inf, 1.0]),
    (-50, [-3.5, 2.0]),
    (None, [9.0, 9.0]),
    *((vec_id, [0.5, 0.25]) for vec_id in range(3, 10)),
]


@pytest.fixture(scope="session")
def corpus(spark, data_set, tmp_path_factory) -> str:
    """Return the data folder for `data_set`: edge-case tables, empty tables, or an existing test data set."""
    if data_set not in ("handmade", "empty"):
        return get_test_data_folder(data_set)
    labels = [
        (11, 1, 0),
        (11, 0, 1),
        (12, None, None),
        (None, 1, 1),
        (50, 1, 0),
        (0, 0, 1),
        (404, 1, 0),
    ]
    edge_case_tables = {
        "documents": EDGE_CASE_DOCS,
        "labels": labels,
        "pages": _PAGES,
        "embeddings": _EMBEDDINGS,
    }
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"),
        **(edge_case_tables if data_set == "handmade" else {}),
    )
