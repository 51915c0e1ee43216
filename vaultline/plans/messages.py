"""Loading raw messages into the message hub and the links to groups and authors.

A load types the records, sets bad ones aside, takes the first record of every
message that the hub doesn't hold and appends it to the hub, and to each link
whose other side a hub knows.  All of a load's rows become visible at once when
it commits, so a load that stopped half-way has no effect, and a repeated one
finds every message in the hub and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.audit import audit_columns
from vaultline.functions.keys import hash_key
from vaultline.functions.parsing import parse_datetime, parse_integral
from vaultline.operators import quality
from vaultline.plans.ledger import CommittedTables
from vaultline.plans.vault_load import load_stamp
from vaultline.session import materialize

RECORD_FIELDS = ["message_id", "message_ts", "user_id", "group_id"]

_AUDIT = "load_dt TIMESTAMP_NTZ, load_src STRING, attempt STRING"
HUB = f"hk_message_id BIGINT, message_id BIGINT, message_ts TIMESTAMP_NTZ, {_AUDIT}"
GROUP_LINK = f"hk_l_groups_dialogs BIGINT, hk_message_id BIGINT, hk_group_id BIGINT, {_AUDIT}"
AUTHOR_LINK = f"hk_l_user_message BIGINT, hk_user_id BIGINT, hk_message_id BIGINT, {_AUDIT}"
UNKNOWN = "message_id BIGINT, message_ts TIMESTAMP_NTZ, user_id BIGINT, group_id BIGINT, new_user BOOLEAN, new_group BOOLEAN, attempt STRING"
REJECTED = "object_key STRING, record_no BIGINT, reason STRING, attempt STRING"


def type_records(records: DataFrame) -> DataFrame:
    """Records with typed fields and ``bad_field``, the first field that makes a record unusable (or NULL).

    A message needs an id and a time; author and group may be missing, but not
    unreadable.
    """
    message, _ = parse_integral("message_id")
    sent, _ = parse_datetime("message_ts")
    author, author_ok = parse_integral("user_id")
    group, group_ok = parse_integral("group_id")
    bad = F.when(message.isNull(), "message_id").when(sent.isNull(), "message_ts").when(~author_ok, "user_id").when(~group_ok, "group_id")
    return records.select(
        "object_key", "record_no", message.alias("message_id"), sent.alias("message_ts"), author.alias("user_id"), group.alias("group_id"), bad.alias("bad_field")
    )


def _keys(hub: DataFrame, business_key: str, hash_col: str) -> DataFrame:
    """One hash key for each business key, the smallest if a hub repeats it."""
    return hub.where(F.col(business_key).isNotNull()).groupBy(business_key).agg(F.min(hash_col).alias(hash_col))


class MessageVault(CommittedTables):
    """The messages that loads have added; tables that were there before stay as they are."""

    def hub(self) -> DataFrame:
        return self._dataset("hub", HUB).drop("attempt")

    def group_link(self) -> DataFrame:
        return self._dataset("group_link", GROUP_LINK).drop("attempt")

    def author_link(self) -> DataFrame:
        return self._dataset("author_link", AUTHOR_LINK).drop("attempt")

    def unknown(self) -> DataFrame:
        """Messages with an author or a group that no hub knew when they were loaded."""
        return self._dataset("unknown", UNKNOWN).drop("attempt")

    def rejected(self) -> DataFrame:
        """Records that loads left out: object_key, record_no and the field at fault."""
        return self._dataset("rejected", REJECTED).drop("attempt")

    def load(self, records: DataFrame, h_dialogs: DataFrame, h_users: DataFrame, h_groups: DataFrame, load_dt: str | None = None) -> DataFrame:
        """Load the records' new messages; returns message_id, message_ts, hk_user_id and hk_group_id of each.

        ``records`` has object_key, record_no and the fields as text.  Of records
        with one message_id, the first by object and number counts.
        """
        typed = materialize(type_records(records), "message-records")
        held = h_dialogs.select("message_id", "hk_message_id").unionByName(self.hub().select("message_id", "hk_message_id"))

        first = F.min(F.struct("object_key", "record_no", "message_ts", "user_id", "group_id")).alias("first")
        messages = typed.where("bad_field IS NULL").groupBy("message_id").agg(first).select("message_id", "first.*")
        messages = messages.join(held.select("message_id"), "message_id", "left_anti")
        messages = messages.join(_keys(h_users, "user_id", "hk_user_id"), "user_id", "left").join(_keys(h_groups, "group_id", "hk_group_id"), "group_id", "left")
        messages = messages.withColumn("hk_message_id", hash_key("message_id"))
        messages = materialize(messages.drop("object_key", "record_no"), "new-messages")
        quality.require_none(messages.join(held.select("hk_message_id"), "hk_message_id", "left_semi"), "new hk_message_id equal to an existing key")
        quality.require_none(quality.check_primary_key(messages, "hk_message_id"), "new hk_message_id unique")

        attempt, stamp = self.ledger.new_attempt(), load_stamp(load_dt)
        self._append("hub", audit_columns(messages.select("hk_message_id", "message_id", "message_ts"), load_dt=stamp), attempt)
        for name, key, own in (("group_link", "hk_l_groups_dialogs", "hk_group_id"), ("author_link", "hk_l_user_message", "hk_user_id")):
            rows = messages.where(F.col(own).isNotNull()).select(hash_key(own, "hk_message_id").alias(key), own, "hk_message_id")
            self._append(name, audit_columns(rows, load_dt=stamp), attempt)
        new_user = (F.col("user_id").isNotNull() & F.col("hk_user_id").isNull()).alias("new_user")
        new_group = (F.col("group_id").isNotNull() & F.col("hk_group_id").isNull()).alias("new_group")
        unknown = messages.select("message_id", "message_ts", "user_id", "group_id", new_user, new_group).where("new_user OR new_group")
        self._append("unknown", unknown, attempt)
        rejected = typed.where("bad_field IS NOT NULL").select("object_key", "record_no", F.col("bad_field").alias("reason"))
        self._append("rejected", rejected.join(self.rejected(), ["object_key", "record_no"], "left_anti"), attempt)
        self.ledger.commit(attempt, attempt)
        return messages.select("message_id", "message_ts", "hk_user_id", "hk_group_id")
