"""Resolve WARC revisit records: restore pages that a crawl did not store again after a "304 Not Modified" response."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    concat,
    concat_ws,
    exists,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from emberfit.llm import corpus
from emberfit.operators.joins import join_salted
from emberfit.operators.ordering import distinct_in_spans, with_earlier_maximum

# The headers that a 304 response sends to update a stored response (RFC 9110, section 15.4.5), plus Age.
REFRESHED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_URL_PARTS = r"(?s)^\s*<?([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
_TRACKING_PARAMETER = "^(?i)(utm_[a-z]+|gclid|fbclid)(=|$)"
_UNRESERVED_ESCAPE = "^(?i)(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _normalize_escapes(text: Column) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase all other percent escapes."""

    def normalize_part(part: Column, index: Column) -> Column:
        hex_code = left(part, lit(2))
        rest = substr(part, lit(3))
        return (
            when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_ESCAPE),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .otherwise(concat(lit("%"), upper(hex_code), rest))
        )

    return concat_ws("", transform(split(text, "%"), normalize_part))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Scheme and host are lowercased, escapes normalised and query parameters sorted. User info, default port, fragment
    and tracking parameters are dropped, and an empty path becomes ``/``.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), "^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = array_remove(split(_normalize_escapes(query), "&"), "")
    parameters = F.filter(
        parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER)
    )
    query = regexp_replace(concat_ws("&", sort_array(parameters)), "^(?!$)", "?")
    return when(
        url.rlike(_URL_PARTS),
        concat(origin, regexp_replace(_normalize_escapes(path), "^$", "/"), query),
    )


def _get_header(headers_col: str, name: str) -> Column:
    return get(F.filter(headers_col, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _validators_match(revisit_col: str, stored_col: str) -> Column:
    """Check that ETags match (weak comparison, as for ``If-None-Match``), falling back to ``Last-Modified``.

    A revisit without validators always matches. One that has only validators the response lacks does not match.
    """
    new_etag, stored_etag = (
        regexp_replace(_get_header(col, "etag"), "^W/", "")
        for col in (revisit_col, stored_col)
    )
    new_mtime, stored_mtime = (
        _get_header(col, "last-modified") for col in (revisit_col, stored_col)
    )
    return coalesce(
        new_etag == stored_etag,
        new_mtime == stored_mtime,
        new_etag.isNull() & new_mtime.isNull(),
    )


def _merge_headers(
    revisit_col: str, stored_col: str, permitted_headers: Sequence[str]
) -> Column:
    def apply_updates(updates: Column) -> Column:
        def has_no_update(header: Column) -> Column:
            return ~exists(
                updates,
                lambda update: lower(update["name"]).eqNullSafe(lower(header["name"])),
            )

        return concat(F.filter(stored_col, has_no_update), updates)

    names = [name.lower() for name in permitted_headers]
    return corpus.let(
        F.filter(revisit_col, lambda header: lower(header["name"]).isin(names)),
        apply_updates,
    )


def _materialize_captures(records: DataFrame) -> DataFrame:
    """Materialize the full responses and not-modified revisits, each with a unique row id in ``number``."""
    warc_type = lower("type")
    status = F.col("status")
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & isnull("truncated")
        & isnotnull("payload")
    )
    has_profile = (warc_type == "revisit") & F.col("profile").contains(
        _NOT_MODIFIED_PROFILE
    )
    captures = records.filter(
        is_full
        | has_profile
        | (warc_type.isin("response", "revisit") & (status == 304))
    ).select(
        "record_id",
        "url",
        canonical_url(F.col("url")).alias("canonical_url"),
        "date",
        "refers_to",
        is_full.eqNullSafe(True).alias("is_full"),
        coalesce("headers", array()).alias("headers"),
        "payload",
        xxhash64("headers", "payload").alias("content"),
        monotonically_increasing_id().alias("number"),
    )
    return corpus.settle(captures)


def _latest_earlier_responses(captures: DataFrame) -> DataFrame:
    """Return the ``number`` of the latest earlier full response for each revisit's ``canonical_url`` and ``date``.

    Captures are first aggregated per timestamp, and a hot URL's history is split into time ranges to limit skew.
    """
    response = when(F.col("is_full"), struct("date", "record_id", "content", "number"))
    per_timestamp = corpus.settle(
        captures.dropna(subset=["canonical_url", "date"])
        .groupBy("canonical_url", "date")
        .agg(
            F.max(response).alias("response"),
            bool_or(~F.col("is_full")).alias("revisited"),
        )
    )
    bucketed = distinct_in_spans(per_timestamp, "date", ["canonical_url"])
    history = with_earlier_maximum(
        bucketed, ["canonical_url"], ["date"], "response", "latest"
    )
    return history.filter("revisited AND latest IS NOT NULL").select(
        "canonical_url", "date", "latest.number"
    )


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``warc.parse_records``, restored where possible.

    Each revisit is joined to the latest strictly earlier full response (status 200, not truncated) with the same
    canonical URL; ties are broken by the greatest ``record_id``. The output has the revisit's ``record_id``, ``url``,
    ``canonical_url`` and ``date``, the matched ``response_id`` and ``response_date``, and an ``outcome``:

    - ``no_url_or_date`` if either is null or unparseable, or ``no_earlier_response``;
    - ``refers_to_another`` if it references a different record, or ``validators_differ``;
    - otherwise ``resolved``. Only resolved rows have the response's full ``payload``, even if empty or very long, and
      its ``headers``, in which the revisit's ``permitted_headers`` replace all stored headers of the same name.

    Null headers are treated as empty. Duplicate revisits each get a row, and the joins are salted to spread the
    revisits of a hot response across tasks. Empty input returns no rows.
    """
    captures = _materialize_captures(records)
    revisits = captures.filter("NOT is_full").selectExpr(
        "record_id",
        "url",
        "canonical_url",
        "date",
        "refers_to",
        "headers AS fresh",
        "number AS own_number",
    )
    responses = captures.filter("is_full").selectExpr(
        "number",
        "record_id AS response_id",
        "date AS response_date",
        "headers AS stored",
        "payload",
    )
    # ``own_number`` makes duplicate revisits distinct, so salting spreads even a large number of them across tasks.
    with_response_key = join_salted(
        revisits, _latest_earlier_responses(captures), ["canonical_url", "date"], "left"
    )
    joined = join_salted(
        corpus.settle(with_response_key), responses, ["number"], "left"
    )
    outcome = (
        when(isnull("canonical_url") | isnull("date"), "no_url_or_date")
        .when(isnull("response_date"), "no_earlier_response")
        .when(F.col("refers_to") != F.col("response_id"), "refers_to_another")
        .when(~_validators_match("fresh", "stored"), "validators_differ")
        .otherwise("resolved")
    )
    is_resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        *[
            "record_id",
            "url",
            "canonical_url",
            "date",
            "outcome",
            "response_id",
            "response_date",
        ],
        when(is_resolved, _merge_headers("fresh", "stored", permitted_headers)).alias(
            "headers"
        ),
        when(is_resolved, F.col("payload")).alias("payload"),
    )
