"""Test the live service client with stub transports. No test opens a network connection."""

import json
from datetime import date
from unittest import mock
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from fieldtally.plans import ticket_load
from fieldtally.schemas import QUEUE_MESSAGES
from fieldtally.sinks import archive, quarantine
from fieldtally.sources.live_service import HttpsTransport, LiveService
from fieldtally.sources.ticket_service import plan_recent_requests
from tests.builders import RUN_TIME, make_dataframe, message, receipt
from tests.compare import values


def test_failed_fetches_are_retried_then_quarantined_without_blocking_load(
    spark, store, tmp_path
):
    call_log = tmp_path / "calls"
    bodies = {
        "good": json.dumps({"receipts": [receipt("R1", totalAmount=12.5)]}),
        "flaky": json.dumps({"receipts": [receipt("R2")]}),
        "quiet": '{"receipts": null}',
        "garbled": '{"receipts": [',
    }

    def stub_transport(duns, start, end):
        with call_log.open("a") as log:
            log.write(f"{duns}\n")
        if duns == "down" or (
            duns == "flaky" and call_log.read_text().count("flaky") < 3
        ):
            raise TimeoutError("made-up outage")
        return bodies[duns]

    queued = [message(duns, "fetch", {"duns": duns}) for duns in [*bodies, "down", ""]]
    messages = make_dataframe(
        spark, QUEUE_MESSAGES, [*queued, message("again", "fetch", {"duns": "good"})]
    )
    ticket_load.fetch_queued(
        store, LiveService(stub_transport, first_pause_seconds=0), messages, RUN_TIME
    )

    assert sorted(call_log.read_text().split()) == ["down"] * 3 + ["flaky"] * 3 + [
        "garbled"
    ] * 3 + ["good", "quiet"]
    assert values(store.tickets.read(), "receipt_id", "supplier_duns") == [
        ("R1", "good"),
        ("R2", "flaky"),
    ]
    responses = archive.list_responses(archive.read_pages(spark, store.archive))
    assert values(responses, "supplier_duns", "receipt_count") == [
        ("flaky", 1),
        ("good", 1),
        ("quiet", 0),
    ]
    assert values(quarantine.read(store), "reason", "content") == [
        ("fetch_failed", '{"duns":"down","start_date":"2026-05-18"}'),
        ("fetch_failed", '{"duns":"garbled","start_date":"2026-05-18"}'),
        ("missing_duns", '{"duns": ""}'),
    ]


def test_unknown_fields_are_archived_and_only_invalid_records_are_quarantined(
    spark, store
):
    first = json.dumps(receipt("R1", afeNumber="A-1"))
    second = json.dumps(receipt("R2"))
    bodies = {
        "mixed": f'{{"receipts": [{first}, "x", {second}]}}',
        "object": f'{{"receipts": {second}}}',
    }
    messages = make_dataframe(
        spark,
        QUEUE_MESSAGES,
        [message(duns, "fetch", {"duns": duns}) for duns in bodies],
    )
    ticket_load.fetch_queued(
        store, LiveService(lambda duns, start, end: bodies[duns]), messages, RUN_TIME
    )

    assert values(store.tickets.read(), "receipt_id") == ["R1", "R2"]
    assert values(quarantine.read(store), "reason", "content") == [
        ("malformed", second),
        ("not_an_object", '"x"'),
    ]
    assert values(archive.read_pages(spark, store.archive), "positions", "payload") == [
        ([], second),
        ([0, 2], f"[{first},{second}]"),
        ([1], '["x"]'),
    ]


def test_fetch_respects_concurrency_limit(spark):
    def stub_transport(duns, start, end):
        return json.dumps({"receipts": [{"itemID": TaskContext.get().partitionId()}]})

    requests = plan_recent_requests(
        spark.range(60).selectExpr("string(id) AS duns"), date(2026, 5, 25)
    )
    partition_ids = values(
        LiveService(stub_transport, concurrency=3).fetch(requests).receipts,
        "receipt.itemID",
    )
    assert (len(partition_ids), len(set(partition_ids))) == (60, 3)


@pytest.mark.parametrize("status", [200, 503])
def test_https_transport_builds_request_and_checks_status(status):
    # The URL and file names are placeholders.
    transport = HttpsTransport(
        "https://tickets.example:8443/v1/receipts", "client.pem", "client.key"
    )
    with mock.patch("ssl.create_default_context") as tls, mock.patch(
        "http.client.HTTPSConnection"
    ) as connect:
        connection = connect.return_value
        connection.getresponse.return_value = mock.Mock(
            status=status, read=lambda: '"é"'.encode()
        )
        if status == 200:
            assert transport("007", date(2026, 1, 1), date(2026, 1, 31)) == '"é"'
        else:
            with pytest.raises(OSError, match="503"):
                transport("007", date(2026, 1, 1), date(2026, 1, 31))

    tls.return_value.load_cert_chain.assert_called_once_with("client.pem", "client.key")
    connect.assert_called_once_with(
        "tickets.example:8443", timeout=20, context=tls.return_value
    )
    connection.close.assert_called_once()
    url = urlsplit(connection.request.call_args.args[1])
    query_params = {name: value for name, (value,) in parse_qs(url.query).items()}
    assert url.path == "/v1/receipts"
    assert dict(
        condition.split(" eq ") for condition in query_params["$filter"].split(" and ")
    ) == {
        "partyDUNS": "007",
        "dateCriteria": "lastActionDatetime",
        "searchDateFrom": "2026-01-01",
        "searchDateTo": "2026-01-31",
    }
    assert len(query_params["$select"].split(",")) == 22
