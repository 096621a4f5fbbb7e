"""Test pagination and retries using recorded responses and stub functions, without network access."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from siltworks.sources.rest import (
    HttpService,
    CachingService,
    RecordedService,
    RequestSettings,
    http_get,
    scan_listings,
)
from tests.helpers import assert_rows, create_df

RECORDING_SCHEMA = "url string, response_id bigint, status int, body string"


def make_page(names, goes_on=True) -> str:
    results = [{"name": name, "url": f"doc/{name}"} for name in names]
    return json.dumps(
        {"count": 1, "next": "more" if goes_on else None, "results": results}
    )


def test_request_applies_backoff_and_rate_limit():
    def run_request(*responses):
        delays, remaining = [], iter(responses)
        service = HttpService(
            RequestSettings(pause=0.25, connections=4),
            lambda *_: next(remaining),
            delays.append,
        )
        response = service.request("u")
        return response["attempts"], response["status"], response["body"], delays

    assert run_request((200, "{}")) == (1, 200, "{}", [1.0])
    assert run_request((404, "{}"), (200, '{"a": NaN}'), (200, "{}")) == (
        3,
        200,
        "{}",
        [2.0, 4.0, 1.0],
    )
    assert run_request((200, "[]"), (500, None), (None, None)) == (
        3,
        None,
        None,
        [2.0, 4.0, 1.0],
    )


def test_non_http_urls_are_rejected(tmp_path):
    (tmp_path / "local.json").write_text("{}")
    assert http_get((tmp_path / "local.json").as_uri(), RequestSettings()) == (
        None,
        "not an HTTP address",
    )


def test_recorded_responses_replay_in_order_for_at_most_three_attempts(spark):
    attempts_by_url = {
        "first": [(200, '{"n": 1}'), (200, '{"n": 2}')],
        "third": [(429, "{}"), (200, "<html>"), (200, "{}")],
        "fourth": [(None, None), (500, ""), (503, ""), (200, "{}")],
        "runs out": [(404, "")],
    }
    rows = [
        (url, 10 * n + k, *response)
        for n, (url, attempts) in enumerate(attempts_by_url.items())
        for k, response in enumerate(attempts)
    ]
    service = RecordedService(create_df(reversed(rows), RECORDING_SCHEMA))
    responses = service.fetch(
        create_df(zip([*attempts_by_url, "unrecorded"]), "url string")
    )
    assert_rows(
        responses.drop("error", "failures").withColumn(
            "waited", service.settings.waited(col("attempts"))
        ),
        [
            ("first", 1, 200, 0, '{"n": 1}', 0.0),
            ("third", 3, 200, 12, "{}", 6.0),
            ("fourth", 3, 503, None, None, 6.0),
            ("runs out", 3, None, None, None, 6.0),
            ("unrecorded", 3, None, None, None, 6.0),
        ],
    )


def test_cached_responses_are_not_refetched(spark, tmp_path):
    request_log = tmp_path / "requests.txt"

    def fake_get(url, _settings):
        with request_log.open("a") as file:
            file.write(f"{url}\n")
        return (500, None) if url == "down" else (200, json.dumps({"from": url}))

    http_service = HttpService(
        RequestSettings(backoff=(0,), pause=0, connections=2), fake_get
    )
    service = CachingService(http_service, str(tmp_path / "landed"))
    service.fetch(create_df(zip(["a", "down", "unwanted"]), "url string")).collect()
    responses = service.fetch(create_df(zip(["a", "b", "down"]), "url string"))
    for _ in range(2):
        assert_rows(
            responses.select("url", "body"),
            [("a", '{"from": "a"}'), ("b", '{"from": "b"}'), ("down", None)],
        )
    assert Counter(Path(request_log).read_text().split()) == {
        "a": 1,
        "b": 1,
        "unwanted": 1,
        "down": 4,
    }


def test_listings_end_or_abort_independently(spark):
    listings = {
        "long": [make_page([f"n{n}"], goes_on=n < 3) for n in range(5)],
        "empty page": [make_page(["a", "a"]), make_page([]), make_page(["beyond"])],
        "no list": [
            '{"next": "more", "results": {"name": "x"}}',
            make_page(["beyond"]),
        ],
        "aborts": [make_page(["b"]), "<html>", make_page(["beyond"])],
        "odd?kind=1": [
            '{"next": "", "results": [7, {"name": 7, "url": ""}]}',
            make_page(["beyond"]),
        ],
    }
    rows = [
        (
            f"{listing}{'&' if '?' in listing else '?'}limit=2&offset={2 * n}",
            n,
            200,
            body,
        )
        for listing, bodies in listings.items()
        for n, body in enumerate(bodies)
    ]
    requested_listings = create_df(zip([*listings, "long", "silent"]), "listing string")
    scan = scan_listings(
        requested_listings,
        RecordedService(create_df(rows, RECORDING_SCHEMA)),
        page_size=2,
    )
    assert_rows(
        scan.entries,
        [
            *(("long", 2 * n, 0, f"n{n}", f"doc/n{n}") for n in range(4)),
            ("empty page", 0, 0, "a", "doc/a"),
            ("empty page", 0, 1, "a", "doc/a"),
            ("aborts", 0, 0, "b", "doc/b"),
            ("odd?kind=1", 0, 0, None, None),
            ("odd?kind=1", 0, 1, None, ""),
        ],
    )
    assert_rows(scan.aborted, [("aborts", 2), ("silent", 0)])


def test_only_falsy_next_values_stop_pagination(spark):
    falsy_values = ["null", "false", "0", "-0.0", "0e3", '""', "[ ]", "{}"]
    truthy_values = ['"0"', '"false"', '"[]"', '"{}"', "[0]", "0.5"]
    rows = [
        (
            f"{value}?limit=1&offset={offset}",
            0,
            200,
            f'{{"next": {next_value}, "results": [1]}}',
        )
        for value in falsy_values + truthy_values
        for offset, next_value in enumerate([value, "null"])
    ]
    scan = scan_listings(
        create_df(zip(falsy_values + truthy_values), "listing string"),
        RecordedService(create_df(rows, RECORDING_SCHEMA)),
        1,
        2,
    )
    assert_rows(
        scan.entries.filter("page_offset = 1").select("listing"), zip(truthy_values)
    )


def test_every_failed_attempt_records_its_cause():
    responses = iter([(None, "URLError: unknown name"), (503, None), (200, "<html>")])
    response = HttpService(
        RequestSettings(), lambda *_: next(responses), lambda _: None
    ).request("u")
    causes = [
        (failure["error"], failure["status"], failure["message"])
        for failure in response["failures"]
    ]
    assert causes == [
        ("timeout", None, "URLError: unknown name"),
        ("http_status", 503, None),
        ("bad_body", 200, None),
    ]
    assert response["error"] == "bad_body"


def test_interrupted_fetch_repeats_at_most_one_chunk(spark, tmp_path):
    request_log = tmp_path / "requests.txt"

    def fake_get(url, _settings):
        with request_log.open("a") as file:
            file.write(f"{url}\n")
        if len(request_log.read_text().split()) == 38:
            raise RuntimeError("stopped")
        return 200, "{}"

    http_service = HttpService(
        RequestSettings(pause=0, connections=1, chunk=10), fake_get
    )
    service = CachingService(http_service, str(tmp_path / "landed"))
    urls = spark.range(40).selectExpr("string(id) as url")
    with pytest.raises(Exception, match="stopped"):
        service.fetch(urls)
    assert service.fetch(urls).filter("body is not null").count() == 40
    assert len(request_log.read_text().split()) == 48
