"""Loading the user-group link, its event satellite and the hubs.

The link ``l_user_group_activity`` holds one row per distinct resolved
(user, group) pair; its key is a hash of the two hub keys, user key first.
The satellite ``s_auth_history`` holds every staged event of a link row,
repeats kept.  Rows whose user or group has no hub row are left out and
reported.  Every constraint the tables declare is checked before rows are
written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.audit import DEFAULT_LOAD_SRC, audit_columns, load_dt_column
from vaultline.functions.calendar import timestamp_to_date
from vaultline.functions.keys import hash_key
from vaultline.operators import quality
from vaultline.operators.vault_joins import LINK_KEY, group_keys, hub_lookup, link_key, user_keys
from vaultline.plans.storage import Warehouse

LINK_SCHEMA = (
    "hk_l_user_group_activity BIGINT, hk_user_id BIGINT, hk_group_id BIGINT, "
    "load_dt TIMESTAMP_NTZ, load_src STRING, load_date DATE"
)
SATELLITE_SCHEMA = (
    "hk_l_user_group_activity BIGINT, user_id_from BIGINT, event STRING, event_dt TIMESTAMP_NTZ, "
    "load_dt TIMESTAMP_NTZ, load_src STRING, load_date DATE"
)
LINK_COLUMNS = ("hk_l_user_group_activity", "hk_user_id", "hk_group_id", "load_dt", "load_src")
SATELLITE_COLUMNS = ("hk_l_user_group_activity", "user_id_from", "event", "event_dt", "load_dt", "load_src")
EVENT_WIDTH = 10

LoadTime = dt.datetime | str | Column | None


def resolved_pairs(staging: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Distinct (hk_user_id, hk_group_id) of staged rows whose user and group have hub rows.

    Staged rows are reduced to distinct business-key pairs before the hub
    joins, so each join sees a pair once however many events it has.
    """
    pairs = staging.select("user_id", "group_id").distinct()
    return pairs.join(user_keys(h_users), "user_id").join(group_keys(h_groups), "group_id").select(
        "hk_user_id", "hk_group_id"
    )


def link_rows(
    staging: DataFrame, h_users: DataFrame, h_groups: DataFrame, load_dt: LoadTime = None, load_src: str = DEFAULT_LOAD_SRC
) -> DataFrame:
    """Rows of the user-group link for the staged log."""
    pairs = resolved_pairs(staging, h_users, h_groups)
    keyed = pairs.select(link_key().alias(LINK_KEY), "hk_user_id", "hk_group_id")
    return audit_columns(keyed, load_src, load_dt)


def satellite_rows(
    staging: DataFrame, h_users: DataFrame, h_groups: DataFrame, load_dt: LoadTime = None, load_src: str = DEFAULT_LOAD_SRC
) -> DataFrame:
    """One satellite row per resolved staged row, repeats kept.

    The link key is the same hash of the hub keys the link load computes, so
    each row lands on its pair's link row without joining the link back.
    """
    resolved = hub_lookup(staging, h_users, h_groups).where(
        F.col("hk_user_id").isNotNull() & F.col("hk_group_id").isNotNull()
    )
    rows = resolved.select(
        link_key().alias(LINK_KEY), "user_id_from", "event", F.col("datetime").alias("event_dt")
    )
    return audit_columns(rows, load_src, load_dt)


def unresolved_rows(staging: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Staged rows a load leaves out, with the hub key that is missing."""
    return quality.missing_hub_keys(hub_lookup(staging, h_users, h_groups))


def with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", timestamp_to_date("load_dt"))


@dataclass
class VaultLoad:
    """Handles on the loaded tables and the rows that were left out."""

    warehouse: Warehouse
    link_table: str
    satellite_table: str
    unresolved: DataFrame

    def link(self) -> DataFrame:
        return self.warehouse.table(self.link_table).select(*LINK_COLUMNS)

    def satellite(self) -> DataFrame:
        return self.warehouse.table(self.satellite_table).select(*SATELLITE_COLUMNS)


def _raise_if(counts: dict[str, int], what: str) -> None:
    found = {k: v for k, v in counts.items() if v}
    if found:
        raise quality.IntegrityError(f"{what}: violations {found}")


def check_link(link: DataFrame) -> None:
    """Link rows about to be written: key unique and not NULL, hub keys present, widths kept.

    One aggregation pass: rows are grouped by link key (map-side reduced),
    and every check is a count over the groups.
    """
    per_key = link.groupBy(LINK_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("hk_user_id").isNull()).alias("_no_user"),
        F.count_if(F.col("hk_group_id").isNull()).alias("_no_group"),
        F.count_if(F.length("load_src") > 20).alias("_wide"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(LINK_KEY).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("primary_key"),
        F.coalesce(F.sum("_no_user"), F.lit(0)).alias("hk_user_id_not_null"),
        F.coalesce(F.sum("_no_group"), F.lit(0)).alias("hk_group_id_not_null"),
        F.coalesce(F.sum("_wide"), F.lit(0)).alias("load_src_width"),
    ).first()
    _raise_if(totals.asDict(), "link")


def check_satellite(sat: DataFrame, link: DataFrame) -> None:
    """Satellite rows about to be written: link key present and in the link, widths kept.

    One pass: rows are reduced per link key on the map side, the distinct
    keys meet the link's keys, and every check is a count over them.
    """
    per_key = sat.groupBy(LINK_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.length("event") > EVENT_WIDTH).alias("_wide_event"),
        F.count_if(F.length("load_src") > 20).alias("_wide_src"),
    )
    keys = link.select(LINK_KEY).distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(keys, LINK_KEY, "left")
    totals = joined.agg(
        F.coalesce(F.sum(F.when(F.col(LINK_KEY).isNull(), F.col("_n"))), F.lit(0)).alias("link_key_not_null"),
        F.coalesce(F.sum(F.when(F.col(LINK_KEY).isNotNull() & F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("link_foreign_key"),
        F.coalesce(F.sum("_wide_event"), F.lit(0)).alias("event_width"),
        F.coalesce(F.sum("_wide_src"), F.lit(0)).alias("load_src_width"),
    ).first()
    _raise_if(totals.asDict(), "satellite")


def load_stamp(load_dt: LoadTime = None) -> Column:
    """One load time for a whole load: the given value, or now to the second."""
    if load_dt is None:
        return F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
    return load_dt_column(load_dt)


def load_link(
    wh: Warehouse,
    staging: DataFrame,
    h_users: DataFrame,
    h_groups: DataFrame,
    load_dt: LoadTime = None,
    buckets: int | None = None,
    table: str = "l_user_group_activity",
) -> DataFrame:
    """Recreate the link table from staging; keys are checked before the table is published.

    The rows are computed and written once, to a new version; the checks read
    its key columns, and only then does it replace the link.  The table
    is bucketed and sorted on the link key and partitioned by load day.
    Staged rows whose user or group no hub knows are kept in
    ``<table>_unresolved``.
    """
    rows = with_load_date(link_rows(staging, h_users, h_groups, load_stamp(load_dt)))

    def check(written: DataFrame) -> None:
        check_link(written)
        hubs = {"link_user_fk": (h_users, "hk_user_id"), "link_group_fk": (h_groups, "hk_group_id")}
        _raise_if({n: written.select(k).join(hub, k, "left_anti").count() for n, (hub, k) in hubs.items()}, "link")

    wh.publish(table, rows, LINK_SCHEMA, check, ("load_date",), (LINK_KEY,), (LINK_KEY,), buckets)
    left_out = unresolved_rows(staging, h_users, h_groups)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in left_out.schema)
    wh.publish(f"{table}_unresolved", left_out, columns, lambda written: None)
    return wh.table(table).select(*LINK_COLUMNS)


def load_satellite(
    wh: Warehouse,
    staging: DataFrame,
    h_users: DataFrame,
    h_groups: DataFrame,
    link: DataFrame,
    load_dt: LoadTime = None,
    buckets: int | None = None,
    table: str = "s_auth_history",
) -> DataFrame:
    """Recreate the satellite with one row per resolved staged event, checked before publishing.

    Checked: link keys present and pointing at link rows, event and
    load_src within their widths.  Bucketed on the link key like the link,
    so the two join without a shuffle.
    """
    rows = with_load_date(satellite_rows(staging, h_users, h_groups, load_stamp(load_dt)))
    wh.publish(
        table, rows, SATELLITE_SCHEMA, lambda written: check_satellite(written, link),
        ("load_date",), (LINK_KEY,), (LINK_KEY, "event_dt"), buckets,
    )
    return wh.table(table).select(*SATELLITE_COLUMNS)


def load_vault(
    wh: Warehouse,
    staging: DataFrame,
    h_users: DataFrame,
    h_groups: DataFrame,
    load_dt: LoadTime = None,
    buckets: int | None = None,
) -> VaultLoad:
    """Link first, then satellite, with one load time for both."""
    stamp = load_stamp(load_dt)
    link = load_link(wh, staging, h_users, h_groups, stamp, buckets)
    load_satellite(wh, staging, h_users, h_groups, link, stamp, buckets)
    return VaultLoad(wh, "l_user_group_activity", "s_auth_history", wh.table("l_user_group_activity_unresolved"))


def new_hub_rows(
    staged: DataFrame,
    hub: DataFrame,
    business_key: str,
    hash_col: str,
    registration: Column | None = None,
    load_dt: LoadTime = None,
    load_src: str = DEFAULT_LOAD_SRC,
) -> DataFrame:
    """Hub rows for business keys seen in ``staged`` that ``hub`` does not hold yet.

    The new hash key depends only on the business key.  ``registration`` is an
    aggregate over the key's staged rows (NULL when not given).
    """
    keys = staged.where(F.col(business_key).isNotNull())
    agg = registration if registration is not None else F.lit(None).cast("timestamp_ntz")
    fresh = keys.groupBy(business_key).agg(agg.alias("registration_dt"))
    fresh = fresh.join(hub.select(business_key), business_key, "left_anti")
    rows = fresh.select(hash_key(business_key).alias(hash_col), business_key, "registration_dt")
    return audit_columns(rows, load_src, load_dt)


def first_create(event_col: str = "event", ts_col: str = "datetime") -> Column:
    """Earliest time of an exact ``'create'`` event, NULL if none."""
    return F.min(F.when(F.col(event_col) == "create", F.col(ts_col)))


def message_links(
    messages: DataFrame, h_dialogs: DataFrame, load_dt: LoadTime = None, load_src: str = DEFAULT_LOAD_SRC
) -> tuple[DataFrame, DataFrame]:
    """Build the group-message and user-message links from raw messages.

    ``messages`` holds ``message_id`` with the group's and author's hub keys
    (``hk_group_id``, ``hk_user_id``; NULL for a direct message or a deleted
    author).  Messages resolve to ``hk_message_id`` through the message hub;
    each link keeps one row per distinct pair, keyed by a hash of its hub keys.
    """
    resolved = messages.join(h_dialogs.select("message_id", "hk_message_id"), "message_id")
    stamp = load_stamp(load_dt)
    groups = resolved.where(F.col("hk_group_id").isNotNull()).select("hk_message_id", "hk_group_id").distinct()
    groups = groups.select(hash_key("hk_group_id", "hk_message_id").alias("hk_l_groups_dialogs"), "hk_message_id", "hk_group_id")
    authors = resolved.where(F.col("hk_user_id").isNotNull()).select("hk_user_id", "hk_message_id").distinct()
    authors = authors.select(hash_key("hk_user_id", "hk_message_id").alias("hk_l_user_message"), "hk_user_id", "hk_message_id")
    return audit_columns(groups, load_src, stamp), audit_columns(authors, load_src, stamp)
