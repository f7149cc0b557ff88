"""Member accounts that belong to one person, found through shared phones and open ids.

Accounts are never paired with each other.  They are linked to the phone or open id they share, and the smallest member id
travels along these links: from accounts to what they share, back to all accounts with it, and by shortcuts over
accounts already known to belong together, so that long chains take few passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens import config
from memberlens.sources.sinks import cut_lineage

COUNTRY_CODE = "+86"


def phone_digits(column: str = "phone") -> Column:
    """The digits of a phone number, without surrounding white space, a leading country code and all other signs."""
    phone = F.regexp_replace(column, r"^\s+|\s+$", "")
    local = F.when(phone.startswith(COUNTRY_CODE), F.substring(phone, len(COUNTRY_CODE) + 1, 1 << 30)).otherwise(phone)
    return F.regexp_replace(local, "[^0-9]", "")


def contact_keys(members: DataFrame) -> DataFrame:
    """``member_id, key``: the phone digits and the open id of every account, each marked with its kind.

    Missing values, empty ones and the text ``null`` give no key.
    """
    digits = phone_digits()
    keys = F.array(
        F.when(digits != "", F.concat(F.lit("phone:"), digits)),
        F.when(~F.col("mp_open_id").isin("", config.NULL_TEXT), F.concat(F.lit("open:"), F.col("mp_open_id"))),
    )
    return members.select(F.col("id").alias("member_id"), F.explode(F.array_compact(keys)).alias("key"))


def linked_accounts(keys: DataFrame) -> DataFrame:
    """``member_id, person_id`` of all accounts that share a key with another one.

    ``person_id`` is the smallest member id that an account reaches.  Only the smallest id of a key is joined back to its accounts, from a stored
    table, so that Spark can split the rows of a key that very many share.
    """
    ranges = keys.groupBy("key").agg(F.min("member_id").alias("low"), F.max("member_id").alias("high"))
    shared = cut_lineage(ranges.where("low < high").select("key", "low"))
    links = cut_lineage(keys.join(shared, "key").select("member_id", "key", "low"))
    people = cut_lineage(links.groupBy("member_id").agg(F.min("low").alias("person_id")))
    links, before = links.select("member_id", "key"), None
    while True:
        # An account's person may itself belong to a person with a smaller id.
        above = people.select(F.col("member_id").alias("person_id"), F.col("person_id").alias("above"))
        people = people.join(above, "person_id", "left").select("member_id", F.coalesce("above", "person_id").alias("person_id"))
        people = cut_lineage(people)
        total = people.agg(F.sum(F.col("person_id").cast("decimal(38,0)"))).first()[0]
        if total == before:  # ids only ever get smaller
            return people
        before = total
        known = links.join(people, "member_id")
        lows = cut_lineage(known.groupBy("key").agg(F.min("person_id").alias("low")))
        people = cut_lineage(links.join(lows, "key").groupBy("member_id").agg(F.min("low").alias("person_id")))


def resolve_identities(members: DataFrame) -> DataFrame:
    """``member_id, person_id, accounts``: one row per members row.

    ``person_id`` is the smallest member id of the person's accounts and ``accounts`` their number; an account that
    shares nothing is a person of its own.
    """
    people = linked_accounts(contact_keys(members))
    rows = members.select(F.col("id").alias("member_id")).join(people, "member_id", "left")
    rows = rows.withColumn("person_id", F.coalesce("person_id", "member_id"))
    several = cut_lineage(rows.groupBy("person_id").agg(F.count("*").alias("accounts")).where("accounts > 1"))
    found = rows.join(several, "person_id", "left")
    return found.select("member_id", "person_id", F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"))


def contact_plan(matches: DataFrame, people: DataFrame) -> DataFrame:
    """``person_id, request_id, member_id, phone``: one message for each person that an audience reaches.

    ``matches`` holds ``request_id, member_id, matched_tags, phone`` of all audiences, ``people`` the result of
    :func:`resolve_identities`.  A person is contacted for the request, and at the account, with the most matched tags; ties go to the
    lowest request id, then to the lowest member id.  Accounts without phone digits are left out.
    """
    choice = F.min(F.struct((-F.col("matched_tags")).alias("order"), "request_id", "member_id", "phone")).alias("best")
    # The best request of each account first, so that accounts are joined once.
    accounts = matches.where(F.coalesce(phone_digits(), F.lit("")) != "").groupBy("member_id").agg(choice)
    named = accounts.join(people.select("member_id", "person_id"), "member_id")
    return named.groupBy("person_id").agg(F.min("best").alias("best")).select("person_id", "best.request_id", "best.member_id", "best.phone")
