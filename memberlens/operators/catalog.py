"""The tag page's catalog of 77 member tags, evaluated on every profile in one scan.

The catalog is generated from ``as_of``: date tags are written relative to it
(``regTime:rangeGte:as_of-3``) and converted to real dates for evaluation.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens import config
from memberlens.functions.tags import FIELDS, Tag
from memberlens.operators.profiles import PROFILES_SQL

# Money bands of the top-up and spend tags, both bounds inclusive.
MONEY_BANDS = ((10, 50), (50, 100), (100, 200), (200, 500), (500, 1000))
# Goods ids per product family.
GOODS_FAMILIES = (
    ("coffee", range(1, 5)),
    ("juice", range(5, 10)),
    ("snacks", range(10, 15)),
    ("merchandise", range(15, 20)),
)
# Delivery durations, in seconds, that count as slow.
SLOW_DELIVERY_SECONDS = (900, 1800, 2700, 3600)


@dataclass(frozen=True)
class CatalogTag:
    group: str
    text: str
    tag: Tag


def _as_date(as_of) -> _dt.date:
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def default_catalog(as_of) -> list[CatalogTag]:
    """The 77 catalog tags for shop day ``as_of`` (a date or ``yyyy-MM-dd`` text)."""
    day = _as_date(as_of)
    out: list[CatalogTag] = []

    def add(group, field, type_, value, value_text):
        camel = FIELDS[field][0]
        out.append(CatalogTag(group, f"{camel}:{type_}:{value_text}", Tag(field, type_, value)))

    def days_back(n):
        return day - _dt.timedelta(days=n)

    for s in config.SEX_CODES:
        add("sex", "sex", "match", s, str(s))
    for c in config.CHANNEL_CODES:
        add("channel", "channel", "match", c, str(c))
    add("engagement", "reg_time", "exists", None, "")
    add("engagement", "address", "match", config.INCOMPLETE_ADDRESS, str(config.INCOMPLETE_ADDRESS))
    add("engagement", "free_coupon_time", "exists", None, "")
    add("engagement", "order_count", "match", 1, "1")
    add("engagement", "order_count", "rangeGte", 2, "2")
    add("subscription", "sub_open_id", "notMatch", config.NULL_TEXT, config.NULL_TEXT)
    add("subscription", "sub_open_id", "match", config.NULL_TEXT, config.NULL_TEXT)
    for n in range(1, 8):
        add("registered_recently", "reg_time", "rangeGte", days_back(n), f"as_of-{n}")
    for n in range(1, 8):
        add("ordered_recently", "order_time", "rangeGte", days_back(n), f"as_of-{n}")
    # Coupons expire COUPON_LIFETIME_DAYS after their grant day: these look back at
    # coupons that expired 1 to 7 days ago.
    for n in range(config.COUPON_LIFETIME_DAYS + 1, config.COUPON_LIFETIME_DAYS + 8):
        add("free_coupon_expired", "free_coupon_time", "match", days_back(n), f"as_of-{n}")
    for n in range(config.COUPON_LIFETIME_DAYS + 1, config.COUPON_LIFETIME_DAYS + 8, 2):
        add("coupon_expired", "coupon_times", "match", days_back(n), f"as_of-{n}")
    for lo, hi in MONEY_BANDS:
        add("topup_band", "charge_money", "rangeBoth", (lo, hi), f"{lo}-{hi}")
    for lo, hi in MONEY_BANDS:
        add("spend_band", "order_money", "rangeBoth", (lo, hi), f"{lo}-{hi}")
    for family, goods in GOODS_FAMILIES:
        for g in goods:
            add(family, "fav_goods", "match", g, str(g))
    for s in SLOW_DELIVERY_SECONDS:
        add("slow_delivery", "over_time", "rangeGte", s, str(s))
    for f in config.FEEDBACK_CODES:
        add("feedback", "feedback", "match", f, str(f))
    return out


def _held(catalog: list[CatalogTag]) -> Column:
    """The catalog tags that a profile carries, as an array of ``tag_group, tag``."""
    return F.array_compact(
        F.array(
            *[
                F.when(c.tag.holds(), F.struct(F.lit(c.group).alias("tag_group"), F.lit(c.text).alias("tag")))
                for c in catalog
            ]
        )
    )


def assign_tags(profiles: DataFrame, catalog: list[CatalogTag]) -> DataFrame:
    """``member_id, tag_group, tag``: one row per member and catalog tag it carries."""
    held = profiles.select("member_id", F.explode(_held(catalog)).alias("t"))
    return held.select("member_id", "t.tag_group", "t.tag")


def tag_changes(before: DataFrame, after: DataFrame, catalog_before: list[CatalogTag], catalog_after: list[CatalogTag]) -> DataFrame:
    """``member_id, tag_group, tag, change``: tags that a member holds in only one of two sets of profiles.

    ``change`` is ``gained`` for a tag held only ``after`` and ``lost`` for one held only ``before``.  Tags are the same if their texts
    are.  The tags of a member are compared as two arrays, so members are joined once and unchanged tags are never rows.
    """
    old = before.select("member_id", _held(catalog_before).alias("old"))
    new = after.select("member_id", _held(catalog_after).alias("new"))
    both = new.join(old, "member_id", "full")
    none = F.array().cast(old.schema["old"].dataType)
    had, has = F.coalesce("old", none), F.coalesce("new", none)

    def only(these: Column, those: Column, change: str) -> Column:
        return F.transform(F.array_except(these, those), lambda t: F.struct(t["tag_group"], t["tag"], F.lit(change).alias("change")))

    changed = F.concat(only(has, had, "gained"), only(had, has, "lost"))
    return both.select("member_id", F.explode(changed).alias("t")).select("member_id", "t.tag_group", "t.tag", "t.change")


def _stack_counts(counts: DataFrame, catalog: list[CatalogTag], keys: list[str]) -> DataFrame:
    pieces = ", ".join(
        f"'{c.group}', '{c.text}', n{i}" for i, c in enumerate(catalog)
    )
    return counts.selectExpr(
        *keys, f"stack({len(catalog)}, {pieces}) as (tag_group, tag, member_count)"
    )


def tag_counts(profiles: DataFrame, catalog: list[CatalogTag]) -> DataFrame:
    """``tag_group, tag, member_count`` for every catalog tag, zeros included, in one aggregate."""
    counts = profiles.agg(*[F.count_if(c.tag.holds()).alias(f"n{i}") for i, c in enumerate(catalog)])
    return _stack_counts(counts, catalog, [])


def tag_counts_by_channel(profiles: DataFrame, catalog: list[CatalogTag]) -> DataFrame:
    """``channel, tag_group, tag, member_count`` for every channel present and every tag."""
    counts = profiles.groupBy("channel").agg(
        *[F.count_if(c.tag.holds()).alias(f"n{i}") for i, c in enumerate(catalog)]
    )
    return _stack_counts(counts, catalog, ["channel"])


def tag_cooccurrence(profiles: DataFrame, catalog: list[CatalogTag]) -> DataFrame:
    """``tag_a, tag_b, both`` for every unordered pair of catalog tags, zeros included.

    Each member's tags form a 0/1 vector.  Exploding the member once per tag it holds and
    summing the vector per tag yields one row of the co-occurrence matrix per tag: the
    work is linear in (members x tags held) and no pair rows are produced per member.
    """
    n = len(catalog)
    flags = profiles.select(*[c.tag.holds().cast("int").alias(f"f{i}") for i, c in enumerate(catalog)])
    held = F.array_compact(F.array(*[F.when(F.col(f"f{i}") == 1, F.lit(i)) for i in range(n)]))
    rows = (
        flags.select(F.explode(held).alias("a"), *[F.col(f"f{i}") for i in range(n)])
        .groupBy("a")
        .agg(*[F.sum(f"f{i}").alias(f"s{i}") for i in range(n)])
        .select("a", F.array(*[F.col(f"s{i}") for i in range(n)]).alias("row"))
    )
    texts = F.array(*[F.lit(c.text) for c in catalog])
    spark = profiles.sparkSession
    # All tag indexes, so that a tag no member carries still gets its zero pairs.
    spine = spark.range(n).select(F.col("id").cast("int").alias("a"))
    cells = spine.join(rows, "a", "left").select(
        "a", F.posexplode(F.coalesce("row", F.array_repeat(F.lit(0).cast("bigint"), n))).alias("b", "both")
    )
    named = cells.select(
        F.element_at(texts, F.col("a") + 1).alias("tag_a"),
        F.element_at(texts, F.col("b") + 1).alias("tag_b"),
        F.coalesce(F.col("both"), F.lit(0)).cast("bigint").alias("both"),
    )
    return named.where(F.col("tag_a") < F.col("tag_b"))


# DuckDB SQL pieces stating the catalog for as_of 2019-11-30 over the profiles ``p``:
# ``cat`` lists the 77 tags and ``held`` lists each member's tags.
_CATALOG_CTES = """
bands AS (SELECT * FROM (VALUES (10, 50), (50, 100), (100, 200), (200, 500), (500, 1000)) v(lo, hi)),
cat AS (
  SELECT 'sex' AS tag_group, 'sex:match:' || s AS tag FROM (VALUES (1), (2), (-1)) v(s)
  UNION ALL SELECT 'channel', 'channel:match:' || c FROM range(1, 6) r(c)
  UNION ALL SELECT 'engagement', t FROM (VALUES ('regTime:exists:'), ('address:match:-1'),
      ('freeCouponTime:exists:'), ('orderCount:match:1'), ('orderCount:rangeGte:2')) v(t)
  UNION ALL SELECT 'subscription', t FROM (VALUES ('subOpenId:notMatch:null'), ('subOpenId:match:null')) v(t)
  UNION ALL SELECT 'registered_recently', 'regTime:rangeGte:as_of-' || n FROM range(1, 8) r(n)
  UNION ALL SELECT 'ordered_recently', 'orderTime:rangeGte:as_of-' || n FROM range(1, 8) r(n)
  UNION ALL SELECT 'free_coupon_expired', 'freeCouponTime:match:as_of-' || n FROM range(9, 16) r(n)
  UNION ALL SELECT 'coupon_expired', 'couponTimes:match:as_of-' || n FROM (VALUES (9), (11), (13), (15)) v(n)
  UNION ALL SELECT 'topup_band', 'chargeMoney:rangeBoth:' || lo || '-' || hi FROM bands
  UNION ALL SELECT 'spend_band', 'orderMoney:rangeBoth:' || lo || '-' || hi FROM bands
  UNION ALL SELECT CASE WHEN g <= 4 THEN 'coffee' WHEN g <= 9 THEN 'juice' WHEN g <= 14 THEN 'snacks'
      ELSE 'merchandise' END, 'favGoods:match:' || g FROM range(1, 20) r(g)
  UNION ALL SELECT 'slow_delivery', 'overTime:rangeGte:' || s FROM (VALUES (900), (1800), (2700), (3600)) v(s)
  UNION ALL SELECT 'feedback', 'feedBack:match:' || f FROM range(1, 5) r(f)),
held AS (
  SELECT member_id, 'sex' AS tag_group, 'sex:match:' || sex AS tag FROM p WHERE sex IN (1, 2, -1)
  UNION ALL SELECT member_id, 'channel', 'channel:match:' || channel FROM p WHERE channel BETWEEN 1 AND 5
  UNION ALL SELECT member_id, 'engagement', 'regTime:exists:' FROM p WHERE reg_time IS NOT NULL
  UNION ALL SELECT member_id, 'engagement', 'address:match:-1' FROM p WHERE address = -1
  UNION ALL SELECT member_id, 'engagement', 'freeCouponTime:exists:' FROM p WHERE free_coupon_time IS NOT NULL
  UNION ALL SELECT member_id, 'engagement', 'orderCount:match:1' FROM p WHERE order_count = 1
  UNION ALL SELECT member_id, 'engagement', 'orderCount:rangeGte:2' FROM p WHERE order_count >= 2
  UNION ALL SELECT member_id, 'subscription', 'subOpenId:notMatch:null' FROM p
      WHERE sub_open_id IS DISTINCT FROM 'null'
  UNION ALL SELECT member_id, 'subscription', 'subOpenId:match:null' FROM p WHERE sub_open_id = 'null'
  UNION ALL SELECT member_id, 'registered_recently', 'regTime:rangeGte:as_of-' || n FROM p, range(1, 8) r(n)
      WHERE reg_time >= DATE '2019-11-30' - CAST(n AS INTEGER)
  UNION ALL SELECT member_id, 'ordered_recently', 'orderTime:rangeGte:as_of-' || n FROM p, range(1, 8) r(n)
      WHERE order_time >= DATE '2019-11-30' - CAST(n AS INTEGER)
  UNION ALL SELECT member_id, 'free_coupon_expired', 'freeCouponTime:match:as_of-' || n FROM p, range(9, 16) r(n)
      WHERE free_coupon_time = DATE '2019-11-30' - CAST(n AS INTEGER)
  UNION ALL SELECT member_id, 'coupon_expired', 'couponTimes:match:as_of-' || n
      FROM p, (VALUES (9), (11), (13), (15)) v(n)
      WHERE list_contains(coupon_times, DATE '2019-11-30' - CAST(n AS INTEGER))
  UNION ALL SELECT member_id, 'topup_band', 'chargeMoney:rangeBoth:' || lo || '-' || hi FROM p, bands
      WHERE charge_money BETWEEN lo AND hi
  UNION ALL SELECT member_id, 'spend_band', 'orderMoney:rangeBoth:' || lo || '-' || hi FROM p, bands
      WHERE order_money BETWEEN lo AND hi
  UNION ALL SELECT member_id, CASE WHEN g <= 4 THEN 'coffee' WHEN g <= 9 THEN 'juice' WHEN g <= 14 THEN 'snacks'
      ELSE 'merchandise' END, 'favGoods:match:' || g
      FROM (SELECT member_id, unnest(fav_goods) AS g FROM p) WHERE g BETWEEN 1 AND 19
  UNION ALL SELECT member_id, 'slow_delivery', 'overTime:rangeGte:' || s
      FROM p, (VALUES (900), (1800), (2700), (3600)) v(s) WHERE over_time >= s
  UNION ALL SELECT member_id, 'feedback', 'feedBack:match:' || feedback FROM p WHERE feedback BETWEEN 1 AND 4)
"""

_WITH_CATALOG = "WITH p AS (" + PROFILES_SQL + "),\n" + _CATALOG_CTES

# DuckDB SQL: each member's catalog tags.
ASSIGN_TAGS_SQL = _WITH_CATALOG + "SELECT member_id, tag_group, tag FROM held"

# DuckDB SQL: members per catalog tag, zeros included.
TAG_COUNTS_SQL = (
    _WITH_CATALOG
    + """SELECT cat.tag_group, cat.tag, count(held.member_id) AS member_count
FROM cat LEFT JOIN held ON held.tag = cat.tag GROUP BY cat.tag_group, cat.tag"""
)

# DuckDB SQL: members per catalog tag within each sign-up channel, zeros included.
TAG_COUNTS_BY_CHANNEL_SQL = (
    _WITH_CATALOG
    + """, ch AS (SELECT DISTINCT channel FROM p),
hc AS (SELECT p.channel, held.tag, count(*) AS n FROM held JOIN p ON p.member_id = held.member_id
       GROUP BY p.channel, held.tag)
SELECT ch.channel, cat.tag_group, cat.tag, coalesce(hc.n, 0) AS member_count
FROM ch CROSS JOIN cat
LEFT JOIN hc ON hc.tag = cat.tag AND hc.channel IS NOT DISTINCT FROM ch.channel"""
)

# DuckDB SQL: members carrying both tags of every unordered pair of catalog tags.
TAG_COOCCURRENCE_SQL = (
    _WITH_CATALOG
    + """, pc AS (SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n
       FROM held x JOIN held y ON x.member_id = y.member_id AND x.tag < y.tag GROUP BY 1, 2)
SELECT a.tag AS tag_a, b.tag AS tag_b, coalesce(pc.n, 0) AS both
FROM cat a JOIN cat b ON a.tag < b.tag
LEFT JOIN pc ON pc.tag_a = a.tag AND pc.tag_b = b.tag"""
)
