"""Audience segments: select members from profiles with tags and saved requests.

A saved request is a small definition, like the text of a query.  Requests are checked
in a Spark job (:func:`validate_requests`); only the converted tags of the valid ones are
read back to build Column predicates.  All requests are then evaluated in **one** scan of
the profiles, however many they are: each profile row yields an array of the requests it
matches, which is exploded.  There is no join between requests
and members and no per-request scan.
"""

from __future__ import annotations

import json
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens import config
from memberlens.functions.tags import (
    Tag,
    matched_count,
    parse_request,
    segment_condition,
    segment_filter,
)

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("tag_count", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
)


def _as_tags(tags) -> list:
    """Tags given as a list of :class:`Tag`, or as a request body (JSON text)."""
    if isinstance(tags, str):
        chk = parse_request(tags)
        if not chk.valid:
            raise ValueError(f"invalid audience request: {chk.reason}")
        return list(chk.tags)
    return list(tags)


def segment(profiles: DataFrame, tags) -> DataFrame:
    """Profiles matching ``tags``: (any positive tag, or none given) and no exclusion.

    ``tags`` is a list of :class:`Tag` or the request body the tag page sends.
    """
    return profiles.where(segment_filter(_as_tags(tags)))


def audience(profiles: DataFrame, tags, limit: int | None = config.EXPORT_LIMIT) -> DataFrame:
    """``member_id, phone`` of the best matches, ranked by positive tags matched, then id."""
    tags = _as_tags(tags)
    ranked = segment(profiles, tags).select(
        "member_id", "phone", matched_count(tags).alias("matched_tags")
    ).orderBy(F.desc("matched_tags"), "member_id")
    if limit is not None:
        ranked = ranked.limit(limit)
    return ranked.select("member_id", "phone")


def _check_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for rid, body in zip(pdf["request_id"], pdf["body"]):
            chk = parse_request(body)
            rows.append(
                (
                    rid,
                    chk.valid,
                    chk.tag_count,
                    chk.reason,
                    json.dumps([t.to_json() for t in chk.tags]) if chk.valid else None,
                )
            )
        yield pd.DataFrame(rows, columns=[f.name for f in VALIDATION_SCHEMA.fields]).astype(
            {"tag_count": "Int32"}
        )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check every saved request: ``request_id, valid, tag_count, reason, tags``.

    ``reason`` says why a request was rejected; ``tags`` holds the converted tags of a
    valid request as JSON.  A malformed body never fails the job.
    """
    return requests.select("request_id", "body").mapInPandas(_check_batches, VALIDATION_SCHEMA)


def compiled_requests(validated: DataFrame) -> list[tuple[int, list[Tag]]]:
    """Read the converted tags of the valid requests, in request id order."""
    rows = validated.where("valid").select("request_id", "tags").orderBy("request_id").collect()
    return [(r["request_id"], [Tag.from_json(d) for d in json.loads(r["tags"])]) for r in rows]


def _match_array(compiled) -> Column:
    elems = []
    for rid, tags in compiled:
        elems.append(
            F.when(
                segment_condition(tags),
                F.struct(F.lit(rid).cast("bigint").alias("request_id"), matched_count(tags).alias("matched_tags")),
            )
        )
    return F.array_compact(F.array(*elems))


def match_requests(profiles: DataFrame, compiled, extra: list[str] | None = None) -> DataFrame:
    """``request_id, member_id, matched_tags`` (plus ``extra`` profile columns) for every match."""
    extra = list(extra or [])
    compiled = list(compiled)
    if not compiled:
        schema = "request_id bigint, member_id bigint, matched_tags int"
        empty = profiles.sparkSession.createDataFrame([], schema)
        for c in extra:
            empty = empty.withColumn(c, F.lit(None).cast(profiles.schema[c].dataType))
        return empty
    return profiles.select("member_id", *extra, F.explode(_match_array(compiled)).alias("m")).select(
        "m.request_id", "member_id", "m.matched_tags", *extra
    )


def segment_all_members(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Full audience of every valid request: ``request_id, member_id, matched_tags``."""
    return match_requests(profiles, compiled_requests(validate_requests(requests)))


def export_audience(profiles: DataFrame, requests: DataFrame, limit: int = config.EXPORT_LIMIT) -> DataFrame:
    """Best ``limit`` members per valid request as download lines.

    Returns ``request_id, rank, member_id, phone, line`` where ``line`` is
    ``[member_id,phone]``.  The rank filter lets Spark limit each request to its best
    rows within every task before the shuffle, so a request that matches every member
    still moves at most ``limit`` rows per task.
    """
    compiled = compiled_requests(validate_requests(requests))
    matches = match_requests(profiles, compiled, extra=["phone"])
    w = Window.partitionBy("request_id").orderBy(F.desc("matched_tags"), "member_id")
    ranked = matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        "member_id",
        "phone",
        F.format_string("[%s,%s]", F.col("member_id").cast("string"), F.coalesce("phone", F.lit("null"))).alias(
            "line"
        ),
    )


def audience_sizes(profiles: DataFrame, compiled) -> DataFrame:
    """``request_id, audience``: members matched per request, counted in one aggregate."""
    compiled = list(compiled)
    if not compiled:
        return profiles.sparkSession.createDataFrame([], "request_id bigint, audience bigint")
    counts = profiles.agg(*[F.count_if(segment_condition(tags)).alias(f"r{i}") for i, (_, tags) in enumerate(compiled)])
    stack = ", ".join(f"cast({rid} as bigint), r{i}" for i, (rid, _) in enumerate(compiled))
    return counts.selectExpr(f"stack({len(compiled)}, {stack}) as (request_id, audience)")


def request_validation(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Per saved request: ``request_id, valid, tag_count, audience`` (NULL audience if invalid)."""
    validated = validate_requests(requests)
    sizes = audience_sizes(profiles, compiled_requests(validated))
    return validated.join(sizes, "request_id", "left").select(
        "request_id", "valid", "tag_count", F.col("audience").cast("bigint").alias("audience")
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that fail the check, with the reason, to be set aside."""
    return validate_requests(requests).where(~F.col("valid")).select("request_id", "reason")


def audience_overlap(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Members shared by every pair of valid requests: ``request_a, request_b, size_a, size_b, shared``.

    Each member carries a 0/1 vector of the requests it matches.  Exploding the member
    once per request ``a`` it matches and summing the vector gives row ``a`` of the overlap
    matrix, without emitting member pairs or request pairs per member.
    """
    compiled = compiled_requests(validate_requests(requests))
    spark = profiles.sparkSession
    n = len(compiled)
    if not n:
        schema = "request_a bigint, request_b bigint, size_a bigint, size_b bigint, shared bigint"
        return spark.createDataFrame([], schema)
    ids = [rid for rid, _ in compiled]
    conds = [segment_condition(tags) for _, tags in compiled]
    held = F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(conds)]))
    flags = profiles.select(held.alias("held"), *[c.cast("int").alias(f"f{b}") for b, c in enumerate(conds)])
    sums = (
        flags.select(F.explode("held").alias("a"), *[f"f{b}" for b in range(n)])
        .groupBy("a")
        .agg(*[F.sum(f"f{b}").alias(f"s{b}") for b in range(n)])
    )
    pieces = ", ".join(f"{b}, s{b}" for b in range(n))
    cells = sums.selectExpr("a", f"stack({n}, {pieces}) as (b, shared)")
    cells = cells.select(F.col("a").cast("int"), F.col("b").cast("int"), F.col("shared").cast("bigint"))
    # Every ordered pair of request indexes, so that empty audiences still get their pairs.
    index = spark.range(n).select(F.col("id").cast("int").alias("i"))
    pairs = index.select(F.col("i").alias("a"), F.explode(F.sequence(F.col("i") + 1, F.lit(n - 1))).alias("b"))
    pairs = pairs.where((F.col("b") > F.col("a")) & (F.col("b") < n))
    sizes = cells.where(F.col("a") == F.col("b")).select(F.col("a").alias("i"), F.col("shared").alias("size"))
    id_arr = F.array(*[F.lit(r).cast("bigint") for r in ids])
    out = (
        pairs.join(cells, ["a", "b"], "left")
        .join(sizes.withColumnRenamed("i", "a").withColumnRenamed("size", "size_a"), "a", "left")
        .join(sizes.withColumnRenamed("i", "b").withColumnRenamed("size", "size_b"), "b", "left")
    )
    return out.select(
        F.element_at(id_arr, F.col("a") + 1).alias("request_a"),
        F.element_at(id_arr, F.col("b") + 1).alias("request_b"),
        F.coalesce("size_a", F.lit(0)).cast("bigint").alias("size_a"),
        F.coalesce("size_b", F.lit(0)).cast("bigint").alias("size_b"),
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
    )


def segment_breakdown(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Sex and channel mix of each valid request's full audience."""
    matches = match_requests(
        profiles, compiled_requests(validate_requests(requests)), extra=["sex", "channel"]
    )
    long = matches.select(
        "request_id",
        F.explode(
            F.array(
                F.struct(F.lit("sex").alias("dimension"), F.col("sex").alias("code")),
                F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("code")),
            )
        ).alias("d"),
    ).select("request_id", "d.dimension", "d.code")
    return long.groupBy("request_id", "dimension", "code").agg(F.count(F.lit(1)).alias("member_count"))
