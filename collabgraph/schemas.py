"""Explicit schemas for the stored tables. Reading with them skips schema inference and widens 32-bit ids."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIMESTAMP = TimestampType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


HARVESTS = table(
    harvest_id=LONG,
    search_query=STRING,
    requested=LONG,
    batch_size=INT,
    started_at=TIMESTAMP,
)
FEED_PAGES = table(
    page_id=LONG,
    harvest_id=LONG,
    start_index=LONG,
    max_results=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)
PAPERS = table(
    seq=LONG,
    paper_id=STRING,
    title=STRING,
    summary=STRING,
    published=TIMESTAMP,
    authors=STRINGS,
    categories=STRINGS,
)
AUTHORS = table(id=LONG, name=STRING)
COLLABS = table(src=LONG, dest=LONG, paper_id=STRING, title=STRING)
NAME_LABELS = table(
    label_id=LONG, name_1=STRING, name_2=STRING, same_person=BOOLEAN, held_out=BOOLEAN
)
NAME_REQUESTS = table(
    request_id=LONG, source_name=STRING, target_name=STRING, depth_max=INT
)
ID_REQUESTS = table(request_id=LONG, source_id=LONG, target_id=LONG, depth_max=INT)
SEARCHES = table(search_id=LONG, search_query=STRING, start_index=LONG, max_results=INT)
