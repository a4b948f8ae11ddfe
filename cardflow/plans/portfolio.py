"""The client base and its accounts in numbers: week by week, and as a release that singles nobody out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow import schemas, workspace
from cardflow.functions.text import strip_whitespace, upper_full
from cardflow.operators import history
from cardflow.operators.files import MAX_BROADCAST_CUTS
from cardflow.plans.snapshots import ACCOUNT_KEY, CLIENT_KEY, merged_accounts, merged_clients
from cardflow.sources import feed, tables

# Columns by which clients are counted, the first to be given up last.
DETAILS = ("country", "gender", "birth_year")
SMALLEST_GROUP = 10

_COUNTS = ("clients", "accounts", "active_accounts")


def _folded(text: str) -> Column:
    """A text without surrounding white space in upper case; NULL is the empty text."""
    return F.coalesce(upper_full(strip_whitespace(F.col(text))), F.lit(""))


def weekly_portfolio(clients: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Accounts, active accounts and their holders by country, as they stood at each cut.

    An account belongs to the country its client had then, or to '' without a client or country.
    Columns: ``cut_at, country, accounts, active_accounts, clients``.

    No cut's tables are built. Accounts are reduced to one change for each client and cut, each
    client's changes to what they add to or take from countries, and those are added up over time.
    """
    always = F.lit("0001-01-01 00:00:00").cast("timestamp")
    at = F.coalesce("valid_from", always).alias("at")
    by_account = Window.partitionBy(*ACCOUNT_KEY).orderBy("valid_from")
    active = F.coalesce("a", F.lit(False)).cast("long")
    before = F.lag(active).over(by_account)
    nowhere = F.lit(None).cast("struct<country: string>")
    opened = history.lifetimes(
        accounts, feed.clean_rows(lines, schemas.FINANCIAL), ACCOUNT_KEY, schemas.FINANCIAL.names
    ).select(
        "id", at, before.isNull().cast("long").alias("accounts"),
        (active - F.coalesce(before, F.lit(0))).alias("active_accounts"), nowhere.alias("place"),
    )
    moved = history.lifetimes(
        clients, feed.clean_rows(lines, schemas.CLIENTS), CLIENT_KEY, schemas.CLIENTS.names
    ).select(
        "id", at, F.lit(0).cast("long").alias("accounts"), F.lit(0).cast("long").alias("active_accounts"),
        F.struct(_folded("country").alias("country")).alias("place"),
    )
    changes = opened.unionByName(moved).groupBy("id", "at").agg(
        F.sum("accounts").alias("accounts"), F.sum("active_accounts").alias("active_accounts"), F.max("place").alias("place")
    )
    by_client = Window.partitionBy("id").orderBy("at")
    held = F.sum("accounts").over(by_client)
    states = changes.select("id", "at", F.struct(
        F.coalesce(F.last("place", ignorenulls=True).over(by_client)["country"], F.lit("")).alias("country"),
        held.alias("accounts"), F.sum("active_accounts").over(by_client).alias("active_accounts"),
        (held > 0).cast("long").alias("clients"),
    ).alias("now")).withColumn("earlier", F.lag("now").over(by_client))

    def signed(state: str, sign: int) -> Column:
        return F.struct(F.col(f"{state}.country").alias("country"), *[
            (F.col(f"{state}.{c}") * sign).alias(c) for c in _COUNTS
        ])

    steps = states.select("at", F.inline(F.array(signed("now", 1), signed("earlier", -1)))).where("accounts != 0")
    by_country = Window.partitionBy("country").orderBy("at")
    spans = steps.groupBy("country", "at").agg(*[F.sum(c).alias(c) for c in _COUNTS]).select(
        "country", "at", F.lead("at").over(by_country).alias("until"), *[F.sum(c).over(by_country).alias(c) for c in _COUNTS]
    ).where("accounts > 0")
    cuts = lines.select("cut_at").distinct()
    if cuts.count() <= MAX_BROADCAST_CUTS:
        cuts = F.broadcast(cuts)
    inside = (F.col("cut_at") >= F.col("at")) & F.coalesce(F.col("cut_at") < F.col("until"), F.lit(True))
    return spans.join(cuts, inside).select("cut_at", "country", "accounts", "active_accounts", "clients")


def account_portfolio_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekly_portfolio`` over the stored tables and all deliveries."""
    return weekly_portfolio(
        tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir), tables.feed_lines(spark, tables_dir)
    )


def statistics_release(clients: DataFrame, accounts: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Numbers of clients and accounts in groups of at least ``smallest`` clients, as detailed as that allows.

    ``clients`` has one row for each id. They are grouped by country, gender and birth year; clients
    of smaller groups are grouped again by country and gender, then by country, then all together.
    Who is left over even then is in no group, and nobody is in two. Columns: ``detail`` (how many
    columns a group was made by), those columns, ``clients, accounts, active_accounts``.
    """
    held = accounts.groupBy("id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("a").alias("active_accounts")
    )
    birth_year = F.year(F.to_utc_timestamp("birthdate", F.current_timezone()))
    people = clients.join(held, "id", "left").select(
        _folded("country").alias("country"), _folded("gender").alias("gender"), birth_year.alias("birth_year"),
        F.lit(1).alias("clients"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS[1:]],
    )
    totals = [F.sum(c).cast("long").alias(c) for c in _COUNTS]
    # A group goes on as one row, so only this first step reads clients. Written once for all steps.
    left = workspace.written(people.groupBy(*DETAILS).agg(*totals), "client-groups")
    types = dict(left.dtypes)
    released = []
    for detail in range(len(DETAILS), -1, -1):
        groups = left.groupBy(*DETAILS[:detail]).agg(*totals)
        released.append(groups.where(F.col("clients") >= smallest).select(
            F.lit(detail).alias("detail"),
            *[(F.col(c) if c in DETAILS[:detail] else F.lit(None).cast(types[c])).alias(c) for c in DETAILS], *_COUNTS,
        ))
        left = groups.where(F.col("clients") < smallest)
    out = released[0]
    for more in released[1:]:
        out = out.unionByName(more)
    return out


def client_statistics_release(spark: SparkSession, tables_dir: str, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``statistics_release`` over the client and account tables with all deliveries merged."""
    lines = tables.feed_lines(spark, tables_dir)
    clients = history.smallest_stored(tables.clients(spark, tables_dir), CLIENT_KEY, schemas.CLIENTS.names)
    accounts = history.smallest_stored(tables.accounts(spark, tables_dir), ACCOUNT_KEY, schemas.FINANCIAL.names)
    return statistics_release(merged_clients(clients, lines), merged_accounts(accounts, lines), smallest)
