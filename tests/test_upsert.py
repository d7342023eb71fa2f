from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType

from fieldtally.operators.upsert import (
    TICKET_UPSERT,
    UpsertRule,
    compute_current_state,
    compute_upsert_changes,
)
from fieldtally.schemas import AUDIT_COLUMNS, TEXT, TIME, TableSpec
from tests.builders import LATER_RUN_TIME, RUN_TIME, parse_utc, make_dataframe
from tests.compare import assert_same_rows, collect_records, values
from tests.row_by_row import upsert_rows

NOTES_SPEC = TableSpec(
    "notes",
    {
        "key": LongType(),
        "version": TIME,
        "first": TEXT,
        "latest": TEXT,
        **dict.fromkeys(AUDIT_COLUMNS, TIME),
    },
    key=("key",),
)
INCOMING_NOTES_SPEC = replace(
    NOTES_SPEC, columns={**NOTES_SPEC.columns, "arrival": LongType()}
)

TEXTS = st.sampled_from([None, "a", "b"])
VERSIONS = st.sampled_from(
    [None, parse_utc("2026-01-01"), parse_utc("2026-01-02"), parse_utc("2026-01-03")]
)
HISTORIES = st.lists(
    st.lists(st.tuples(VERSIONS, TEXTS, TEXTS), min_size=1, max_size=6),
    min_size=40,
    max_size=60,
)


def rule(ties_overwrite: bool) -> UpsertRule:
    return UpsertRule(NOTES_SPEC, "version", ("first",), ties_overwrite)


@pytest.mark.parametrize("ties_overwrite", [False, True])
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(histories=HISTORIES, cut=st.integers(0, 5))
def test_batched_upsert_matches_row_by_row_upsert(
    spark, ties_overwrite, histories, cut
):
    rows = [
        {
            "key": key,
            "version": version,
            "first": first,
            "latest": latest,
            "arrival": arrival,
        }
        for key, history in enumerate(histories)
        for arrival, (version, first, latest) in enumerate(history)
    ]
    reference_rows = upsert_rows(
        [], rows, ["key"], "version", ["version", "latest"], ties_overwrite
    )
    expected = [
        {name: row[name] for name in NOTES_SPEC.data_columns} for row in reference_rows
    ]
    assert_same_rows(
        compute_current_state(
            make_dataframe(spark, INCOMING_NOTES_SPEC, rows[::-1]),
            rule(ties_overwrite),
            ["arrival"],
        ),
        expected,
    )

    rows_by_key = {}

    def upsert_batch(batch: list[dict]) -> list[dict]:
        current_df = make_dataframe(spark, NOTES_SPEC, rows_by_key.values())
        incoming_df = make_dataframe(spark, INCOMING_NOTES_SPEC, batch)
        changes = collect_records(
            compute_upsert_changes(
                current_df, incoming_df, rule(ties_overwrite), ["arrival"], RUN_TIME
            )
        )
        rows_by_key.update({row["key"]: row for row in changes})
        return changes

    upsert_batch([row for row in rows if row["arrival"] < cut])
    upsert_batch([row for row in rows if row["arrival"] >= cut] * 2)
    assert_same_rows(
        [
            {name: row[name] for name in NOTES_SPEC.data_columns}
            for row in rows_by_key.values()
        ],
        expected,
    )
    assert upsert_batch(rows) == []


def test_audit_timestamps_are_set_only_for_new_or_changed_rows(spark):
    note = {"version": "2026-01-01", "latest": "a"}
    existing_rows = [
        {"key": key, **note, "created_at": RUN_TIME, "last_updated": RUN_TIME}
        for key in (1, 2)
    ]
    batch = [
        {"key": 1, **note, "first": "ignored"},
        {"key": 2, **note, "latest": None},
        {"key": 3, **note},
    ]
    changes_df = compute_upsert_changes(
        make_dataframe(spark, NOTES_SPEC, existing_rows),
        make_dataframe(spark, INCOMING_NOTES_SPEC, batch),
        rule(True),
        ["arrival"],
        LATER_RUN_TIME,
    )
    assert values(changes_df, "key", *AUDIT_COLUMNS) == [
        (2, RUN_TIME, LATER_RUN_TIME),
        (3, LATER_RUN_TIME, LATER_RUN_TIME),
    ]


def test_ticket_upsert_has_nineteen_mutable_columns():
    assert len(TICKET_UPSERT.changing) == 19
