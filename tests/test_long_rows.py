"""Very long rows are processed in full, in time linear rather than quadratic in their length."""

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from nextbuy.operators.histories import build_session_events
from nextbuy.scratch import literal_table, spool
from nextbuy.sources.raw import parse_sessions
from nextbuy.sources.tables import SCHEMAS
from tests.support import to_sorted_rows

LONG_ROW_LENGTH = 100_000


def test_long_history_is_fully_processed(spark):
    event = {
        "event_type": "view",
        "event_info": 1,
        "event_timestamp": "2023-03-07T13:59:44.011-0400",
    }
    line = json.dumps({"user_history": [event] * LONG_ROW_LENGTH, "item_bought": 1})
    lines = spool(literal_table(spark, [(0, "train", line)], SCHEMAS["session_lines"]))
    events = build_session_events(parse_sessions(lines), None)
    totals = events.agg(F.max("pos"), count("time_diff"), count_if("in_nav"))
    assert to_sorted_rows(totals) == [
        (LONG_ROW_LENGTH, LONG_ROW_LENGTH - 1, LONG_ROW_LENGTH)
    ]
