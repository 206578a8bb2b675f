"""Small sample tables covering edge cases. All names, papers and pages are synthetic; some are deliberately malformed."""

from datetime import datetime, timezone
from itertools import combinations, pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from collabgraph import schemas

BIG_ID = 2**40


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_entry_xml(paper_id, *names, title="A title", extra=""):
    id_xml = f"<id>http://papers.example/abs/{paper_id}</id>" if paper_id else ""
    authors_xml = "".join(f"<author><name>{name}</name></author>" for name in names)
    return f"<entry>{id_xml}<title>{title}</title>{authors_xml}{extra}</entry>"


def make_feed_xml(
    *entries, total=None, updated="2025-01-01T19:00:00-05:00", start=None
):
    header = f"<updated>{updated}</updated>"
    header += (
        ""
        if total is None
        else f"<opensearch:totalResults>{total}</opensearch:totalResults>"
    )
    header += (
        ""
        if start is None
        else f"<opensearch:startIndex>{start}</opensearch:startIndex>"
    )
    root = '<feed xmlns="http://ns.example/atom" xmlns:opensearch="http://ns.example/opensearch">'
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{root}\n{header}{"".join(entries)}\n</feed>\n'


def _make_published_xml(timestamp):
    return f"<published>{timestamp}</published>"


_FIRST_ENTRY = make_entry_xml(
    "1v1",
    "Ann",
    "Bo",
    "Cy",
    extra=_make_published_xml("2010-01-01T00:30:00+05:30")
    + '<category term="stat.TH"/>',
)
_FEED_PAGES = [
    (1, 0, make_feed_xml(_FIRST_ENTRY, total=12)),
    (
        1,
        0,
        make_feed_xml(
            _FIRST_ENTRY,
            make_entry_xml(
                "math/2v1",
                " Bo\n",
                "Zo&#235;",
                "Bo",
                title="<![CDATA[a < b]]> &amp;\n c",
            ),
            total=13,
        ),
    ),
    (
        1,
        2,
        make_feed_xml(
            make_entry_xml("math/2v1", "Di", "Ed"),
            make_entry_xml(None, "Nobody", "Else"),
            "<entry/>",
            total=" 13 ",
        ),
    ),
    (1, 5, make_feed_xml(total=13, updated="unknown")),
    (
        1,
        5,
        make_feed_xml(
            make_entry_xml("lost", "Ann", "Ed"), make_entry_xml("cut", "Ann")
        )[:-30],
    ),
    (
        1,
        8,
        make_feed_xml(
            make_entry_xml(
                "3v1",
                "Gus",
                "",
                title=" ",
                extra="<author/><category/>"
                + _make_published_xml("2010-02-30T00:00:00Z"),
            )
        ),
    ),
    (
        2,
        0,
        make_feed_xml(
            make_entry_xml("4v1", "Hal", "Ivy"),
            make_entry_xml("1v1", "Cy", "Ann", title="Again"),
            make_entry_xml("5v1", "X", "Y"),
            total=3,
        ),
    ),
    (
        2,
        0,
        make_feed_xml(
            make_entry_xml("6v1", "Late", "Hal"),
            "<entry><id> plain-id </id></entry>",
            make_entry_xml("4v1", "Ivy"),
            total="many",
        ),
    ),
    (3, 0, None),
    (3, 0, " \t\r\n"),
    (3, 0, "Too many calls."),
    (3, 0, "<html><body><feed/></body></html>"),
    (3, 0, "<html><br></html>"),
    (3, 0, make_feed_xml(_FIRST_ENTRY) + "trailing text"),
    (3, 0, "<feed></feed><feed></feed>"),
    (3, 0, "<feed/><feed></feed>"),
    (3, 0, "<feeds/>"),
    (4, 0, "<!-- before --><!DOCTYPE feed><feed a='>'/> <!-- </after> -->"),
    (
        4,
        0,
        make_feed_xml(make_entry_xml("7v1", "Ann", "Flo") + "<!-- inside -->", total=1)
        + "<!-- </after> -->",
    ),
    (
        6,
        3,
        make_feed_xml(
            *(make_entry_xml(f"8{i}v1", "Ann", f"N{i}") for i in range(4)), total=9
        ),
    ),
    (6, 4, make_feed_xml(make_entry_xml("81v1", "Ann", "N1"), total=9)),
    (
        99,
        0,
        make_feed_xml(make_entry_xml("p0v1", "Ann", "Newcomer", title=""), total=1),
    ),
]

_AUTHOR_CHAIN = ["Flo", "K1", "K2", "K3", "K4"]
_PAPER_SPECS = [
    ("p0v1", "Graph models", "An overview", 2010, ["Ann", "Bo", "Cy"], ["stat.TH"]),
    (
        "p1v2",
        "Sparse GRAPH-based tests",
        "Beats Bi-LSTM",
        2011,
        ["Bo", None, "Ann"],
        ["stat.ML", None],
    ),
    (
        "p2v10",
        "LSTM forecasts",
        None,
        2015,
        ["Di", "Bo"],
        ["stat.ML", "stat.AP", "stat.ML"],
    ),
    ("math/3v1", "Graphical lasso on graphs", "LSTMs", 2012, ["Cy", "Di"], ["math.ST"]),
    (
        "p4v1",
        "Kernel\n bounds",
        "Rates",
        2009,
        ["Di", "Ed", "Tavrel Oskunde"],
        ["stat.TH", "math.ST"],
    ),
    ("p5", "Bayes & risk", "Naïve priors", 2016, ["Ed", "Flo"], ["math.ST"]),
    ("p6v1", "", None, None, ["Gus", "Gus"], [None, "stat.OT"]),
    ("p7v1", None, "Apart", 2022, ["Hal", "Ivy", "Hal"], ["stat.AP"]),
    ("p8v1", "A graph", "Names", 2023, ["ann", "Ann", "", "Di"], None),
    ("p9v1", "Nobody's graph", "", 2012, None, [None]),
    (None, "Graph without an id", None, 2012, ["Ghost", "Ann"], ["stat.TH"]),
    ("p0v1", "Graph models, again", "LSTM", 2013, ["Bo", "Ann", "Zed"], ["stat.ml"]),
    ("q1v1", "Phrases", None, 2014, ["TAVREL-oskunde", "Imbrith", "Velquorn"], []),
    ("q2v1", "Initials", None, None, ["Imbrith Q. Velquorn", "Ann"], ["stat.CO"]),
    (
        "q3v1",
        "A crowd",
        None,
        2020,
        [f"M{i}" for i in range(12)] + ["Ann", "Ed"],
        ["stat.ME"],
    ),
    *(
        (f"k{i}v1", "Link", None, 2018 - i, list(pair), ["stat.CO"])
        for i, pair in enumerate(pairwise(_AUTHOR_CHAIN))
    ),
]
_PAPERS = [
    (
        3 * index - 2,
        paper_id,
        title,
        summary,
        year and utc_datetime(year, 1, 1, 2),
        names,
        categories,
    )
    for index, (paper_id, title, summary, year, names, categories) in enumerate(
        _PAPER_SPECS
    )
]

AUTHOR_IDS = {
    **{
        name: author_id
        for author_id, name in enumerate(
            ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal", "Ivy", "ann"]
        )
    },
    **{
        "Tavrel Oskunde": 10,
        "": 12,
        "  ": 13,
        "Zoë Élan": 14,
        "Z. ÉLAN": 15,
        "Zed\tElan ": 16,
        "Al Elan": 17,
    },
    **{"K1": -5, "K2": BIG_ID, "K3": 21, "K4": 20},
}
_EDGES = [
    *((a, b, "p0v1", "Graph models") for a, b in [(0, 1), (0, 2), (1, 2), (0, 1)]),
    (1, 0, "p1v1", "Sparse graph tests"),
    (3, 1, "p2v9", "LSTM forecasts"),
    *((2, 3, f"math/3v{version}", "Graphical lasso") for version in (1, 2, 3)),
    (2, 0, "r0v1", None),
    (2, 0, "r0v1", None),
    (0, 2, "r1v1", ""),
    (3, 4, "p4v1", "Kernel bounds"),
    (3, 4, "p4v1", "Kernel bounds, retitled"),
    (4, 5, "p5v0", "Bayes & risk"),
    *((a, b, "p7v1", "Island") for a, b in [(7, 8), (7, 7), (8, 7)]),
    (9, 0, "r2v1", "Case study"),
    (12, 12, "r3v1", "Only a loop"),
    *((a, b, f"s{a}v1", "Around") for a, b in [(0, 10), (10, 3), (9, 77), (77, 10)]),
    *(
        (a, b, f"t{a}v1", "Spellings")
        for a, b in [(14, 1), (15, 1), (16, 1), (17, 1), (14, 15)]
    ),
    *(
        (AUTHOR_IDS[a], AUTHOR_IDS[b], f"k{a}", "Link")
        for a, b in pairwise(_AUTHOR_CHAIN)
    ),
    *((a, b, "crowd", "A crowd") for a, b in combinations([9, 5, *range(100, 110)], 2)),
]

_NAME_PAIRS = [
    *(
        ("Ann", other)
        for other in [
            "Ann",
            "Bo",
            "Di",
            "Ed",
            "Flo",
            "K4",
            "Gus",
            "Hal",
            "Zed",
            " Ann",
            "",
            None,
        ]
    ),
    *((other, "Ann") for other in ["Di", "K4", "Gus", "Hal", None]),
    ("Zed", "Zed"),
    ("Flo", "Flo"),
]
_ID_PAIRS = [
    (0, 1),
    (1, 0),
    (7, 7),
    (0, 20),
    (20, 14),
    (77, 4),
    (0, 8),
    (6, 0),
    (12, 12),
    (404, 0),
    (None, 7),
    (7, None),
]
_QUERIES = [
    "all",
    "ti:graph+AND+cat:stat.TH",
    "ti:graph+ANDNOT+cat:stat.TH",
    "all:LSTM+OR+ti:graph+OR+all:lstm",
    "au:%22tavrel+oskunde%22+OR+au:%22imbrith+velquorn%22",
    "ti:graph+OR+ti:kernel+AND+cat:stat.TH+OR+au:gus+ANDNOT+au:cy",
    "all+ANDNOT+xx:graph",
    "ti:graph+AND+ti:",
    "xx:graph+OR+all:naïve",
    "all:%22models+an%22",
    "ti:graph-based",
    "cat:stat.ml",
    "ti:graph+AND+all",
    "ti:graph+OR+",
    "",
    None,
]

TABLES = {
    "harvests": [
        (harvest_id, "cat:stat.TH+OR+ti:graph", requested, 5, utc_datetime(2025, 1, 1))
        for harvest_id, requested in [(1, -1), (2, 2), (3, 10), (4, 0), (5, -1), (6, 5)]
    ],
    "feed_pages": [
        (page_id, harvest_id, start, 5, utc_datetime(2025, 1, 1, page_id % 3), body)
        for page_id, (harvest_id, start, body) in reversed(list(enumerate(_FEED_PAGES)))
    ],
    "papers": [*reversed(_PAPERS), _PAPERS[1], _PAPERS[10]],
    "authors": [(author_id, name) for name, author_id in AUTHOR_IDS.items()],
    "collabs": _EDGES,
    "name_labels": [
        (1, "Zoë Élan", "Z. ÉLAN", True, False),
        (2, "Zoë Élan", "Al Elan", False, False),
        (3, "Ann", "ann", True, True),
        (4, "ann", "Ann", None, True),
        (5, "Ann", "K4", False, True),
        (6, "Gus", "Gus", None, False),
        (7, "Hal", "", False, True),
        (8, "Not Stored", "Ann", False, True),
    ],
    "name_requests": [
        (request_id, *pair, depth)
        for request_id, (pair, depth) in enumerate(
            product(_NAME_PAIRS, [None, -1, 0, 1, 2, 6, 7])
        )
    ],
    "id_requests": [
        (request_id, *pair, depth)
        for request_id, (pair, depth) in enumerate(product(_ID_PAIRS, [None, 0, 5]))
    ],
    "searches": [
        (search_id, query, *pagination)
        for search_id, (query, pagination) in enumerate(
            product(_QUERIES, [(None, None), (1, 2), (-3, 5000), (0, 0), (2**62, -1)])
        )
    ],
}


def write_tables(output_dir, tables: dict) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", getattr(schemas, name.upper()), rows)
    return str(output_dir)


def write_rows(path, schema, rows) -> None:
    pq.write_table(make_arrow_table(schema, rows), path)


def make_arrow_table(schema, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
