"""Page source that replays recorded API responses without network access."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.functions.text import form_encode
from adreport.operators.chains import walk_chains
from adreport.operators.keys import join_on, latest_by_key, union_all
from adreport.operators.pages import NEXT_PAGE_FIELD, add_page_metadata
from adreport.operators.requests import DEFAULT_BASE_URL, token_parameter
from adreport.sources.api import FETCHED_SCHEMA
from adreport.streams import CHAIN_KEY, Stream

_TOKEN_VALUE_PATTERN = r"(?<=[?&](?:offset|continuation_token)=)[^&]++\z"
_IS_NON_RETRYABLE = "coalesce(status_code < 500 AND status_code != 429, false)"


def _get_final_responses(responses: DataFrame, attempts: int) -> DataFrame:
    """Return each request's first non-retryable response, falling back to that of its last attempt."""
    request_key = [*CHAIN_KEY, "token"]
    attempt = F.dense_rank().over(
        Window.partitionBy(*request_key).orderBy("response_id")
    )
    ranked_df = responses.withColumn("attempt", attempt).filter(
        F.col("attempt") <= attempts
    )
    ranked_df = ranked_df.selectExpr(
        "*",
        f"IF({_IS_NON_RETRYABLE}, {2 * attempts + 1} - attempt, attempt) AS preference",
    )
    return latest_by_key(ranked_df, request_key, ["preference"])


class RecordedApi:
    """Serves requests from a ``responses`` table with one row per run, URL and attempt.

    Each page takes the ID of its response. A request with no recorded response is treated as a connection
    failure, with the run's start time and a negative page ID.
    """

    token_member = NEXT_PAGE_FIELD
    requests_per_wave = None

    def __init__(
        self,
        responses: DataFrame,
        runs: DataFrame,
        base_url: str = DEFAULT_BASE_URL,
        attempts: int = 5,
    ):
        self._responses = responses
        self._runs = runs
        self.base_url = base_url
        self._attempts = attempts

    def _answers(self, requests: DataFrame, streams: Sequence[Stream]) -> DataFrame:
        """Return the responses in the requests' pagination chains, each with its URL-encoded ``token``."""
        next_url_prefix = F.concat(
            "url",
            F.expr("IF(contains(url, '?'), '&', '?')"),
            token_parameter(streams),
            F.lit("="),
        )
        prefixes_df = requests.withColumn("onward", next_url_prefix).selectExpr(
            *CHAIN_KEY, "stack(2, url, false, onward, true) AS (stem, has_token)"
        )
        token = F.regexp_substr("url", F.lit(_TOKEN_VALUE_PATTERN))
        url_parts = {
            "stem": F.regexp_replace("url", _TOKEN_VALUE_PATTERN, ""),
            "token": token,
            "has_token": token.isNotNull(),
        }
        return join_on(
            self._responses.withColumns(url_parts),
            prefixes_df.distinct(),
            ["run_id", "stem", "has_token"],
        )

    def fetch(
        self, requests: DataFrame, streams: Sequence[Stream], first_page_id: int
    ) -> DataFrame:
        """Traverse all pagination chains at once using only tokens, then join in the reachable pages."""
        responses = _get_final_responses(
            self._answers(requests, streams), self._attempts
        ).selectExpr(
            *CHAIN_KEY,
            "token",
            "response_id AS page_id",
            "responded_at AS fetched_at",
            "IF(status_code = 200, body, NULL) AS body",
            "status_code AS http_status",
        )
        pages = materialize(
            add_page_metadata(responses, streams=streams).select(
                *responses.columns, "next_token"
            )
        )

        request_key = [*CHAIN_KEY, "token"]
        initial_df = requests.select(
            *CHAIN_KEY,
            form_encode("request_token").alias("token"),
            F.lit(0).alias("step"),
        )
        links_df = join_on(pages.drop("body"), initial_df, request_key, "left").select(
            *CHAIN_KEY,
            "fetched_at",
            F.expr("IF(step = 0, NULL, coalesce(token, '')) AS request_token"),
            form_encode("next_token").alias("next_token"),
        )
        next_links_df = walk_chains(links_df).filter(
            "depth IS NOT NULL AND next_token IS NOT NULL"
        )
        sent_df = union_all(
            [
                initial_df,
                next_links_df.selectExpr(
                    *CHAIN_KEY, "next_token AS token", "depth + 1 AS step"
                ),
            ]
        )
        sent_df = sent_df.groupBy(*request_key).agg(F.min("step").alias("page_no"))
        sent_df = join_on(
            sent_df, self._runs.select("run_id", "started_at"), ["run_id"]
        )

        fallback_page_id = F.xxhash64(F.lit(first_page_id), *request_key).bitwiseOR(
            -(2**63)
        )
        output_cols = {
            "page_id": F.coalesce("page_id", fallback_page_id),
            "request_token": F.url_decode("token"),
            "fetched_at": F.coalesce("fetched_at", "started_at"),
            "http_status": F.coalesce("http_status", F.lit(0)),
        }
        return (
            join_on(sent_df, pages, request_key, "left")
            .withColumns(output_cols)
            .select(*FETCHED_SCHEMA.names)
        )
