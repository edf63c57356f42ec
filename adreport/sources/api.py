"""The advertising API as a source: a table of requests goes in, a table of raw pages comes out."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from adreport.operators.requests import token_parameter
from adreport.streams import CHAIN_KEY, PAGE_SCHEMA, Stream
from adreport.workers.api_client import ApiSettings, fetch_partition

FETCHED_SCHEMA = StructType([*PAGE_SCHEMA, StructField("http_status", IntegerType())])


class PageSource(Protocol):
    """What a fetch sends its requests to. It saves the pages after every ``requests_per_wave`` chains."""

    base_url: str
    token_member: str
    requests_per_wave: int | None

    def fetch(
        self, requests: DataFrame, streams: Sequence[Stream], first_page_id: int
    ) -> DataFrame:
        """The pages of each request (chain key, ``url``, ``request_token``), from that token to the end.

        A request that fails for good gives a page without a body.
        """


class LiveApi:
    """Calls the API from the executors. Every action on its pages calls it again, so write them once."""

    def __init__(self, settings: ApiSettings, requests_per_wave: int = 10_000):
        self._settings = settings
        self.requests_per_wave = requests_per_wave
        self.base_url = settings.base_url
        self.token_member = settings.token_member

    def fetch(
        self, requests: DataFrame, streams: Sequence[Stream], first_page_id: int
    ) -> DataFrame:
        schema = to_arrow_schema(FETCHED_SCHEMA)
        task = partial(
            fetch_partition,
            settings=self._settings,
            first_page_id=first_page_id,
            schema=schema,
        )
        return (
            requests.select(*CHAIN_KEY, "url", "request_token")
            .withColumn("token_parameter", token_parameter(streams))
            .repartition(self._settings.connections, *CHAIN_KEY, "request_token")
            .mapInArrow(task, FETCHED_SCHEMA)
        )
