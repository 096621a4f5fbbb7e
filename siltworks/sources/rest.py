"""Fetch paginated REST collections and their documents on executors, with retries."""

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.functions.json_values import VARIANT_LEAF_TYPE, TEXT_LEAF_TYPE, as_number
from siltworks.operators.frames import (
    empty_frame,
    split_by_range,
    union_all,
    explode_range,
)
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import top_n_per_key
from siltworks.operators.ordered import SUM, aggregate_preceding
from siltworks.operators.payloads import with_parsed_json
from siltworks.scratch import pin, pin_as_table
from siltworks.sources.files import Location
from siltworks.sources.tables import repartition_for_parsing

_FAILURES = "array<struct<attempt: int, error: string, status: int, response_id: bigint, message: string>>"
RESPONSE_SCHEMA = f"url string, attempts int, status int, response_id bigint, body string, error string, failures {_FAILURES}"
_RESPONSES_PER_BATCH = 100

TIMEOUT = "timeout"
HTTP_STATUS = "http_status"
BAD_BODY = "bad_body"

# JSON-encoded values of `next` that end pagination, in addition to numeric zero.
_EMPTY_VALUES = ("null", "false", '""', "[]", "{}")


@dataclass(frozen=True)
class RequestSettings:
    """HTTP request, retry and rate limit settings.

    `pause` is the interval between requests across all connections. Responses are persisted every
    `chunk` URLs, so restarting an interrupted run refetches at most that many.
    """

    headers: Mapping[str, str] = field(
        default_factory=lambda: {"Accept": "application/json"}
    )
    timeout: float = 15.0
    backoff: tuple[float, ...] = (2.0, 4.0)
    pause: float = 0.3
    connections: int = 8
    chunk: int = 100

    @property
    def max_attempts(self) -> int:
        return len(self.backoff) + 1

    def waited(self, attempts: Column) -> Column:
        """Return the cumulative backoff, in seconds, for the given number of attempts."""
        totals = [
            lit(float(sum(self.backoff[:retries])))
            for retries in range(self.max_attempts)
        ]
        return element_at(array(*totals), attempts)


class Service(Protocol):
    """Interface for fetching JSON documents by URL."""

    @property
    def chunk(self) -> float:
        """The number of URLs to fetch before persisting the responses."""

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return one `RESPONSE_SCHEMA` row for each distinct, non-null input `url`.

        An attempt succeeds with status 200 and a well-formed JSON object; anything else is retried.
        `status` comes from the last attempt and is null on a timeout. If all attempts fail, `body` is null
        and `error` classifies the last failure: `timeout` (no response), `http_status` or
        `bad_body`. `failures` lists every failed attempt, with the network error `message` if any.
        """


def http_get(url: str, settings: RequestSettings) -> tuple[int | None, str | None]:
    """Send one GET request and return its status and body, or None and an error message if there is no response.

    URLs come from the service's own responses, so non-HTTP schemes such as `file:` are rejected.
    """
    if not url.lower().startswith(("http://", "https://")):
        return None, "not an HTTP address"
    try:
        with urlopen(
            Request(url, headers=dict(settings.headers)), timeout=settings.timeout
        ) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError) as error:
        return None, f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class HttpService:
    """A live HTTP service. Every Spark action on its result repeats the requests, so wrap it in `CachingService`."""

    settings: RequestSettings = RequestSettings()
    get: Callable[[str, RequestSettings], tuple[int | None, str | None]] = http_get
    sleep: Callable[[float], None] = time.sleep

    @property
    def chunk(self) -> float:
        return self.settings.chunk

    def fetch(self, urls: DataFrame) -> DataFrame:
        fetch_partition = partial(
            self._replies, to_arrow_schema(StructType.fromDDL(RESPONSE_SCHEMA))
        )
        return (
            urls.select("url")
            .repartition(self.settings.connections, "url")
            .mapInArrow(fetch_partition, RESPONSE_SCHEMA)
        )

    def request(self, url: str) -> dict:
        """Request one URL with retries, then sleep to stay within this connection's share of the rate limit."""
        failures = []
        for attempt, delay in enumerate((0, *self.settings.backoff), start=1):
            if delay:
                self.sleep(delay)
            status, text = self.get(url, self.settings)
            if not (error := _classify_error(status, text)):
                break
            failures.append(
                {
                    "attempt": attempt,
                    "error": error,
                    "status": status,
                    "message": None if status else text,
                }
            )
        self.sleep(self.settings.pause * self.settings.connections)
        body = None if error else text
        return {
            "url": url,
            "attempts": attempt,
            "status": status,
            "body": body,
            "error": error,
            "failures": failures,
        }

    def _replies(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                urls = batch["url"].slice(start, _RESPONSES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [self.request(url) for url in urls], schema
                )


def _classify_error(status: int | None, text: str | None) -> str | None:
    if status != 200:
        return TIMEOUT if status is None else HTTP_STATUS
    return None if _is_json_object(text) else BAD_BODY


def _is_json_object(text: str | None) -> bool:
    try:
        # Python accepts NaN and Infinity, which are invalid JSON; parsing them with int raises instead.
        return isinstance(json.loads(text or "", parse_constant=int), dict)
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses (`response_id`, `url`, `status`, `body`) in place of a live service.

    The nth attempt for a URL returns its nth recording, or times out if there is none. Replay involves
    no delays or network requests, so by default all URLs are fetched in a single chunk.
    """

    recordings: DataFrame
    settings: RequestSettings = RequestSettings()
    chunk: float = math.inf

    def fetch(self, urls: DataFrame) -> DataFrame:
        max_attempts = self.settings.max_attempts
        recorded_df = self.recordings.select(
            "url", "response_id", "status", "body"
        ).join(urls, "url", "left_semi")
        parsed_df = with_parsed_json(
            recorded_df, when(col("status") == 200, col("body")), leaves={}
        )
        validated_df = parsed_df.withColumn(
            "body", when(isnotnull("json"), col("body"))
        ).drop("json")
        is_success = col("body").isNotNull()
        attempts_df = top_n_per_key(
            validated_df, ["url"], ["response_id"], max_attempts, "attempts"
        )
        first_success = min_by(
            struct("attempts", "response_id", "body"), when(is_success, col("attempts"))
        )
        attempt_history = sort_array(
            collect_list(struct("attempts", "status", "response_id"))
        )
        outcomes_df = attempts_df.groupBy("url").agg(
            first_success.alias("answer"), attempt_history.alias("tries")
        )
        # Avoid a broadcast join: bodies are much larger than the file sizes the planner uses for its estimates.
        responses_df = urls.select("url").join(outcomes_df.hint("merge"), "url", "left")

        def build_failure(attempt: Column) -> Column:
            status, response_id = (
                try_element_at("tries", attempt)[name]
                for name in ("status", "response_id")
            )
            error = (
                when(status == 200, BAD_BODY)
                .when(status != 200, HTTP_STATUS)
                .otherwise(TIMEOUT)
            )
            return struct(attempt, error.alias("error"), status, response_id, lit(None))

        attempts = coalesce("answer.attempts", lit(max_attempts))
        attempt_numbers = sequence(lit(1), lit(max_attempts))
        failed_attempts = F.slice(
            attempt_numbers, 1, attempts - isnotnull("answer").cast("int")
        )
        return responses_df.select(
            "url",
            attempts.alias("attempts"),
            try_element_at("tries", attempts)["status"].alias("status"),
            "answer.response_id",
            "answer.body",
            when(isnull("answer"), build_failure(attempts)["error"]).alias("error"),
            transform(failed_attempts, build_failure).cast(_FAILURES).alias("failures"),
        )


@dataclass(frozen=True)
class CachingService:
    """Persists another service's responses in chunks, and fetches only URLs with no cached successful response."""

    service: Service
    location: str

    def fetch(self, urls: DataFrame) -> DataFrame:
        spark = urls.sparkSession
        cache_dir = Location(spark, self.location)
        urls, url_count = pin_as_table(urls.select("url"))
        reader = spark.read.schema(RESPONSE_SCHEMA).option("recursiveFileLookup", True)
        cached_df = empty_frame(spark, RESPONSE_SCHEMA)
        pending_df = urls
        if cache_dir.exists():
            cached_df = (
                reader.parquet(cache_dir.path)
                .where(isnotnull("body"))
                .join(urls, "url", "left_semi")
            )
            pending_df, url_count = pin_as_table(
                urls.join(cached_df, "url", "left_anti")
            )
        fetch_dir = cache_dir / f"fetch-{uuid.uuid4().hex}"
        num_chunks = max(1, math.ceil(url_count / self.service.chunk))
        if num_chunks > 1:
            pending_df = pin_as_table(
                aggregate_preceding(
                    pending_df, [], ["url"], SUM, lit(1), "place"
                ).fillna(0)
            ).rows
        for index, chunk_df in enumerate(
            split_by_range(
                pending_df,
                "place",
                [self.service.chunk * n for n in range(1, num_chunks)],
            )
        ):
            self.service.fetch(chunk_df.select("url")).write.parquet(
                (fetch_dir / f"chunk-{index}").path
            )
        return cached_df.unionByName(
            repartition_for_parsing(reader.parquet(fetch_dir.path), fetch_dir.path)
        )


def explode_failed_attempts(responses_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one row per failed attempt, with `keys` and a `gave_up` flag for requests that exhausted their retries."""
    return responses_df.select(
        *keys, inline("failures"), isnotnull("error").alias("gave_up")
    )


def build_page_url(listing_url: Column, offset: Column, page_size: int) -> Column:
    """Return the URL for one page of a collection."""
    separator = when(listing_url.contains("?"), "&").otherwise("?")
    return concat(
        listing_url, separator, lit(f"limit={page_size}&offset="), offset.cast("string")
    )


class ListingScan(NamedTuple):
    """The result of a paginated scan.

    `entries` has `listing`, `page_offset`, `position`, `name` and `url`. `aborted` has the `listing`
    and `page_offset` of every page whose failed request ended pagination. `failures` has the output of
    `explode_failed_attempts`, keyed by the same two columns, for all pages through each listing's last.
    """

    entries: DataFrame
    aborted: DataFrame
    failures: DataFrame


def scan_listings(
    listings_df: DataFrame,
    service: Service,
    page_size: int = 100,
    prefetch_pages: int = 1,
) -> ListingScan:
    """Paginate through every collection in the `listing` column, starting at offset 0.

    Pagination stops at a page with no results, after a page whose `next` is missing, null, false, zero
    or empty, or at a page whose request fails; earlier pages are always retained. The reported
    `count` is not trusted. Each round prefetches multiple pages of all unfinished listings in
    parallel, starting with `prefetch_pages` and doubling each time. Pages fetched past the last page
    are discarded.
    """
    pending_df = listings_df.select("listing").distinct()
    first_page, page_count = 0, prefetch_pages
    page_batches = []
    while True:
        pages_df = pin(
            _read_pages(
                pin(
                    _build_page_requests(pending_df, first_page, page_count, page_size)
                ),
                service,
            )
        )
        end_offsets_df = pin(
            pages_df.groupBy("listing").agg(
                F.min(when(col("is_last"), col("page_offset"))).alias("end")
            )
        )
        in_range = col("end").isNull() | (col("page_offset") <= col("end"))
        page_batches.append(
            lookup_join(pages_df, end_offsets_df, ["listing"], "inner").where(in_range)
        )
        pending_df = end_offsets_df.where(col("end").isNull()).select("listing")
        if pending_df.isEmpty():
            break
        first_page = first_page + page_count
        page_count = 2 * page_count
    all_pages_df = union_all(page_batches)
    entries_df = all_pages_df.select(
        "listing", "page_offset", posexplode("entries").alias("position", "entry")
    )
    return ListingScan(
        entries_df.select(
            "listing", "page_offset", "position", "entry.name", "entry.url"
        ),
        all_pages_df.where(isnotnull("error")).select("listing", "page_offset"),
        explode_failed_attempts(all_pages_df, "listing", "page_offset"),
    )


def _build_page_requests(
    listings_df: DataFrame, first_page: int, page_count: int, page_size: int
) -> DataFrame:
    pages_df = explode_range(
        listings_df, lit(first_page), lit(first_page + page_count - 1), "page"
    )
    offset = col("page") * page_size
    return pages_df.select(
        "listing",
        offset.alias("page_offset"),
        build_page_url(col("listing"), offset, page_size).alias("url"),
    )


def _read_pages(requests_df: DataFrame, service: Service) -> DataFrame:
    leaf_types = {
        "next": VARIANT_LEAF_TYPE,
        "results": f"array<struct<name: {TEXT_LEAF_TYPE}, url: {TEXT_LEAF_TYPE}>>",
    }
    next_page = col("json.next")
    is_empty = to_json(next_page).isin(*_EMPTY_VALUES) | as_number(
        next_page, "double"
    ).eqNullSafe(0.0)
    has_next = ~is_empty & (array_size("json.results") > 0)
    pages_df = with_parsed_json(
        service.fetch(requests_df), col("body"), leaf_types
    ).select(
        "url",
        col("json.results")
        .cast("array<struct<name: string, url: string>>")
        .alias("entries"),
        "error",
        "failures",
        (~has_next.eqNullSafe(True)).alias("is_last"),
    )
    # The planner cannot estimate the size of the responses, so prevent it from broadcasting them.
    return requests_df.hint("shuffle_hash").join(pages_df, "url").drop("url")
