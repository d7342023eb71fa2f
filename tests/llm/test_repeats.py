import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm.prefix_free import argsort_suffixes
from fieldtally.llm.repeats import remove_repeats
from tests.compare import collect_records
from tests.llm import brute_force
from tests.llm.checks import assert_all_rows_preserved, assert_column_values
from tests.llm.samples import (
    documents,
    perturb_text,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)

BYTE_FRAGMENTS = [b"\0", b"a", b"ab", b"\xff", b"the same phrase", b"aaaaaaa"]


@settings(max_examples=200, deadline=None)
@given(
    parts=st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=40),
    phrase_bytes=st.sampled_from([1, 2, 5, 1_000]),
)
def test_prefix_free_suffix_array_matches_naive_sort(parts, phrase_bytes):
    text = b"".join(parts)
    suffix_array = argsort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), phrase_bytes
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def check(spark, rows: list[tuple], **kwargs) -> list[dict]:
    result = collect_records(
        remove_repeats(
            add_conflicting_columns(
                documents(spark, rows), "repeat_spans", "kept_bytes"
            ),
            **kwargs,
        )
    )
    assert_all_rows_preserved(result, rows)
    assert_column_values(
        result,
        brute_force.find_repeated_spans(
            [row["text"] for row in result], kwargs.get("min_bytes", 400)
        ),
    )
    return result


@pytest.mark.parametrize(
    "group_bytes", [1 << 20, 1_500], ids=["whole anchors", "salted anchors"]
)
def test_shared_passages_duplicates_and_periodic_texts(spark, group_bytes):
    shared_passage = prose(1, 90)
    ascii_text = prose(2).replace("ü", "u")
    texts = [
        *(
            f"{prose(seed, 40)} {shared_passage} {prose(seed + 100, 70)}"
            for seed in range(10, 30)
        ),
        *(perturb_text(prose(3, 400), seed, 3) for seed in range(4)),
        *(
            f"{delimiter}{ascii_text[:400]}{delimiter}{ascii_text[400:799]}{delimiter}"
            for delimiter in "<>"
        ),
        "é" + prose(4, 80) + "é",
        "©" + prose(4, 80) + "è",
        *["z" * 399, "y" * 400] * 2,
        "x" * 400,
        "w" * 401,
        "ab " * 30_000,
        prose(5, 70) + prose(6, 70) + prose(5, 70),
    ]
    check(spark, [*make_edge_case_rows(), *enumerate(texts)], group_bytes=group_bytes)


@pytest.mark.parametrize(("min_bytes", "group_bytes"), [(2, 1 << 20), (12, 300)])
def test_short_repeats_in_random_text(spark, min_bytes, group_bytes):
    rng = random.Random(min_bytes)
    alphabet = "a\0" if min_bytes > 2 else list(map(chr, range(32, 127)))
    rows = [
        (index, "".join(rng.choices(alphabet, k=rng.randrange(60))))
        for index in range(40)
    ]
    result = check(spark, rows, min_bytes=min_bytes, group_bytes=group_bytes)
    assert any(len(row["repeat_spans"]) > 1 for row in result)


def test_empty_input(spark):
    assert collect_records(remove_repeats(documents(spark, []))) == []
