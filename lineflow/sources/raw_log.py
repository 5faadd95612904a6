"""Read and parse the raw log, which stores one row per API call with its unparsed response.

A response is *usable* if the call succeeded and the entire text is valid JSON of the expected
top-level type. Feed schemas declare every leaf field as a string and cast it afterwards, so a
malformed value does not affect other fields or records.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.errors import MissingInputError
from lineflow.functions.columns import parse_exprs
from lineflow.operators.keyed import last_per_key
from lineflow.sports import MARKET_FEEDS, SPORTS, get_market_endpoints
from lineflow.tables import RAW_RESPONSES

# Columns that sort entries by arrival. ``position`` holds an entry's index at each nesting level.
ARRIVAL_ORDER = ("fetched_at", "response_id", "position")

CALL_FIELDS = ("endpoint", "params", "response", "fetched_at", "status")

REQUIRED_ENDPOINTS = (
    *get_market_endpoints(*MARKET_FEEDS),
    *(endpoint for sport in SPORTS for endpoint in sport.stats_endpoints),
)

# Endpoints with this prefix return a JSON object; all others return an array.
_OBJECT_ENDPOINT_PREFIX = "mlb_api/"


def read_landed_calls(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read API calls from JSON Lines files, adding the source ``file`` and a ``line`` sort key.

    ``line`` increases within each file. The response of a failed call is set to null, and any ID
    in the input is ignored. ``damaged`` holds the raw text of corrupt records.
    """
    fields = ", ".join(f"{name} {RAW_RESPONSES.types[name]}" for name in CALL_FIELDS)
    reader = spark.read.option("columnNameOfCorruptRecord", "damaged")
    calls = reader.json(landing_path, f"{fields}, damaged string")
    return calls.withColumns(
        {
            "response": F.expr("IF(status = 'success', response, NULL)"),
            "file": F.col("_metadata.file_path"),
            "line": F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ),
        }
    )


def request_param(name: str) -> Column:
    """Extract a request parameter as a string column."""
    return F.get_json_object("params", f"$.{name}")


def filter_by_seasons(raw: DataFrame, seasons: Collection[str]) -> DataFrame:
    """Return the calls whose ``season`` request parameter is in ``seasons``."""
    return raw.filter(request_param("season").isin(*seasons))


def filter_successful(raw: DataFrame, endpoints: Collection[str]) -> DataFrame:
    """Return the successful calls to ``endpoints``."""
    return raw.filter(F.col("endpoint").isin(*endpoints)).filter("status = 'success'")


def is_usable() -> Column:
    """Return a non-null boolean column indicating whether a call's response can be loaded."""
    is_valid_json = _is_fully_parsed(_parse_envelope())
    return (
        (F.col("status") == "success") & _has_expected_json_type() & is_valid_json
    ).eqNullSafe(True)


def with_payloads(calls: DataFrame) -> DataFrame:
    """Add a ``usable`` flag and the parsed ``payload`` (null if unusable) to successful calls.

    Feed parsers accept the result in place of raw calls and skip parsing the JSON again.
    """

    def unwrap_envelope(envelope: Column) -> Column:
        usable = (_has_expected_json_type() & _is_fully_parsed(envelope)).eqNullSafe(
            True
        )
        payload = F.when(usable, F.try_variant_get(envelope, "$[0]", "variant"))
        return F.struct(usable.alias("usable"), payload.alias("payload"))

    return calls.select(
        "*", F.inline(F.transform(F.array(_parse_envelope()), unwrap_envelope))
    )


def parse_responses(
    raw: DataFrame, endpoints: Collection[str], schema: str, params: Sequence[str] = ()
) -> DataFrame:
    """Return successful calls to ``endpoints`` with the request ``params`` and a typed ``body``.

    The body is null if the response is not usable.
    """

    def body_from_payload(payload: Column) -> Column:
        return F.struct(F.try_variant_get(payload, "$", schema).alias("body"))

    def body_from_envelope(envelope: Column) -> Column:
        body = F.when(
            _is_fully_parsed(envelope), F.try_variant_get(envelope, "$[0]", schema)
        )
        return F.struct(body.alias("body"))

    source, extract_body = (
        ("payload", body_from_payload)
        if "payload" in raw.columns
        else (_parse_envelope(), body_from_envelope)
    )
    # Parse inside a generator so that downstream filters do not each re-parse the JSON.
    body_column = F.inline(F.transform(F.array(source), extract_body))
    return filter_successful(raw, endpoints).select(
        "*", *(request_param(n).alias(n) for n in params), body_column
    )


def explode_entries(
    raw: DataFrame,
    endpoints: Collection[str],
    fields: str,
    array_field: str | None = None,
    params: Sequence[str] = (),
) -> DataFrame:
    """Explode usable responses into one row per entry, with ``fields`` in the ``entry`` struct.

    Entries come from the top-level array, or from ``array_field`` if the response is an object.
    Rows also include ``endpoint``, the arrival order columns and the request ``params``.
    """
    array_type = f"array<struct<{fields}>>"
    schema, path = (
        (f"struct<{array_field}: {array_type}>", f"body.{array_field}")
        if array_field
        else (array_type, "body")
    )
    exploded = parse_responses(raw, endpoints, schema, params).selectExpr(
        "endpoint",
        "response_id",
        "fetched_at",
        *params,
        f"posexplode({path}) AS (position, entry)",
    )
    return exploded.withColumn("position", F.array("position"))


def explode_nested(
    df: DataFrame, array_field: str, *parent_columns: Column
) -> DataFrame:
    """Select ``parent_columns``, then replace ``entry`` with each element of its ``array_field``."""
    exploded = df.select("*", *parent_columns).selectExpr(
        "* EXCEPT (entry)", f"posexplode(entry.{array_field}) AS (_index, _item)"
    )
    return exploded.selectExpr(
        "* EXCEPT (position, _index, _item)",
        "concat(position, array(_index)) AS position",
        "_item AS entry",
    )


def string_fields_ddl(*names: str) -> str:
    """Build a DDL fragment that declares each field as a string."""
    return ", ".join(f"{name}: string" for name in names)


def find_unparseable(raw: DataFrame, endpoints: Collection[str]) -> DataFrame:
    """Return quarantine rows for successful calls whose response is not usable."""
    return to_quarantine_rows(filter_successful(raw, endpoints).filter(~is_usable()))


def to_quarantine_rows(calls: DataFrame) -> DataFrame:
    """Convert calls already known to be unusable into quarantine rows."""
    empty_position = "CAST(array() AS array<int>) AS position"
    return calls.selectExpr(
        *RAW_RESPONSES.types, empty_position, "'unreadable' AS reason"
    )


def require_endpoints(raw: DataFrame, endpoints: Collection[str]) -> None:
    """Raise ``MissingInputError`` if any of ``endpoints`` has no successful call."""
    present = filter_successful(raw, endpoints).select("endpoint").distinct().collect()
    if missing := set(endpoints) - {row.endpoint for row in present}:
        raise MissingInputError(
            f"No successful response from {', '.join(sorted(missing))}"
        )


def get_latest_payloads(raw: DataFrame) -> DataFrame:
    """Return the latest successful response per request, flagging the latest per endpoint."""
    calls = raw.filter("status = 'success'").drop("status")
    order_by = ("fetched_at", "response_id")
    latest_per_endpoint = last_per_key(
        calls.select("endpoint", *order_by), ["endpoint"], order_by
    )
    return (
        last_per_key(calls, ["endpoint", "params"], order_by)
        .join(
            latest_per_endpoint.selectExpr("response_id", "true AS newest"),
            "response_id",
            "left",
        )
        .selectExpr(
            "response_id",
            "endpoint",
            "params",
            "fetched_at",
            "response",
            "newest IS NOT NULL AS newest_of_endpoint",
        )
    )


def summarize_endpoint_health(
    raw: DataFrame, required: Collection[str] = REQUIRED_ENDPOINTS
) -> DataFrame:
    """Count failed, usable and unreadable calls per endpoint.

    ``is_missing`` flags ``required`` endpoints that have no successful call.
    """
    calls = raw.select(
        "endpoint", "status", "fetched_at", is_usable().alias("readable")
    )
    required_endpoints = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(required))).alias("endpoint"),
        F.lit(True).alias("required"),
    )
    return (
        calls.unionByName(required_endpoints, allowMissingColumns=True)
        .groupBy("endpoint")
        .agg(
            *parse_exprs(
                "count(status) AS calls",
                "count_if(status != 'success') AS failed",
                "count_if(readable) AS usable",
                "count_if(status = 'success' AND NOT readable) AS unreadable",
                "max(IF(status = 'success', fetched_at, NULL)) AS last_success_at",
                "count(required) > 0 AND count_if(status = 'success') = 0 AS is_missing",
            )
        )
    )


def summarize_landing_volume(raw: DataFrame) -> DataFrame:
    """Count landed calls and payload characters per endpoint, status and UTC date."""
    return raw.groupBy(
        "endpoint", "status", F.expr("date(fetched_at) AS fetch_date")
    ).agg(
        *parse_exprs(
            "count(*) AS responses",
            "count(response) AS with_payload",
            "nvl(sum(length(response)), 0) AS payload_chars",
            "max(fetched_at) AS last_fetched_at",
        )
    )


def _parse_envelope() -> Column:
    """Parse the response wrapped in a JSON array of the form ``[response, hash]``.

    The parser stops after one value and ignores trailing content. A response cannot contain its
    own hash, so the hash is the second element only if the response is exactly one JSON value.
    """
    return F.expr("try_parse_json('[' || response || ',' || xxhash64(response) || ']')")


def _has_expected_json_type() -> Column:
    return F.when(
        F.col("endpoint").startswith(_OBJECT_ENDPOINT_PREFIX),
        F.col("response").rlike(r"\A\s*\{"),
    ).otherwise(F.col("response").rlike(r"\A\s*\["))


def _is_fully_parsed(envelope: Column) -> Column:
    return F.try_variant_get(envelope, "$[1]", "bigint") == F.xxhash64("response")
