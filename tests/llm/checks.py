"""Shared assertions for the corpus tests."""

from collections import Counter

from tests.llm.samples import INTERMEDIATE_COLUMNS


def assert_all_rows_preserved(result: list[dict], input_rows: list[tuple]) -> None:
    """Assert that the result has exactly the input rows, including duplicates, with conflicting columns unchanged."""
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        input_rows
    )
    assert {row[name] for row in result for name in INTERMEDIATE_COLUMNS} == {"mine"}


def assert_column_values(result: list[dict], expected: list[dict]) -> None:
    for row, expected_row in zip(result, expected, strict=True):
        assert {name: row[name] for name in expected_row} == expected_row, row.get(
            "doc_id"
        )
