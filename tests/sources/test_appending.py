from datetime import datetime

from cohortkit.frames import create_local_df
from cohortkit.sources.appending import append_messages, append_new, read_messages
from tests.support import NAN, assert_same_rows

MESSAGE_SCHEMA = "id bigint, sent_at timestamp_ntz"


def test_append_new_completes_partial_write_and_matches_nan_keys(spark, tmp_path):
    rows = [("a", 1.0), ("a", NAN), ("b", 1.0)]
    path = str(tmp_path / "lines")
    for batch in (rows[:2], rows, rows):
        stored_df = append_new(
            create_local_df(spark, batch, "name string, value double"),
            path,
            ["name", "value"],
        )
    assert_same_rows(stored_df, rows)


def test_append_messages_deduplicates_late_redeliveries(spark, tmp_path):
    path = str(tmp_path / "messages")
    assert read_messages(spark, path, MESSAGE_SCHEMA).isEmpty()
    messages = [
        (1, datetime(2020, 1, 31, 23, 59, 59)),
        (2, datetime(2020, 2, 1)),
        (3, datetime(2026, 3, 29, 2, 30)),
    ]
    for batch in ([], messages[:2], messages[2:], messages[:1], [], messages):
        append_messages(create_local_df(spark, batch, MESSAGE_SCHEMA), path, "id")
    assert_same_rows(read_messages(spark, path, MESSAGE_SCHEMA), messages)
