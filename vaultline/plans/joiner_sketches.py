"""Distinct joiners of any period, estimated from one small stored sketch per group and day.

A user who joins on several days of a period counts once, which daily counts
can't tell but merged HyperLogLog sketches can.  New rows only add sketches:
those of one group and day merge when they are read, so a late row costs no
more than a new one, and rows that come twice change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.calendar import timestamp_to_date
from vaultline.plans.ledger import CommittedTables

SCHEMA = "group_id BIGINT, day DATE, joiners BINARY, attempt STRING"
#: 2^14 registers: a standard error of 0.8 %, and at most 16 KB for a sketch; small sets are kept as lists.
LOG_REGISTERS = 14


def _estimate(sketches: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")


class JoinerSketches(CommittedTables):
    """Stored sketches of the users with an ``'add'`` row, by group and day."""

    def add(self, load_id: str, log: DataFrame) -> None:
        """Add the joins of new log rows; a load that was committed before is left out."""
        if self.ledger.is_committed(load_id):
            return
        adds = log.where((F.col("event") == "add") & F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
        daily = adds.groupBy("group_id", timestamp_to_date("datetime").alias("day"))
        attempt = self.ledger.new_attempt()
        self._append("sketches", daily.agg(F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("joiners")), attempt)
        self.ledger.commit(load_id, attempt)

    def days(self) -> DataFrame:
        return self._dataset("sketches", SCHEMA).drop("attempt")

    def between(self, first: dt.date, last: dt.date) -> DataFrame:
        """``est_joiners`` of every group that somebody joined from ``first`` to ``last``, both included."""
        return self.days().where(F.col("day").between(first, last)).groupBy("group_id").agg(_estimate("joiners").alias("est_joiners"))

    def by_month(self, lengths: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
        """For each group and month with a join, the joiners of the last ``n_months`` months up to it.

        Every month's sketch is handed on to the months whose periods it falls
        in, so one grouping answers all lengths.
        """
        month = F.trunc("day", "month").alias("month")
        monthly = self.days().groupBy("group_id", month).agg(F.hll_union_agg("joiners").alias("joiners"))
        periods = F.array(*[F.struct(F.lit(n).cast("long").alias("n_months"), F.lit(k).alias("later")) for n in lengths for k in range(n)])
        dealt = monthly.select("group_id", "month", "joiners", F.inline(periods)).select(
            "group_id", F.add_months("month", F.col("later")).alias("month"), "n_months", "joiners", (F.col("later") == 0).alias("own")
        )
        found = dealt.groupBy("group_id", "month", "n_months").agg(_estimate("joiners").alias("est_joiners"), F.max("own").alias("own"))
        return found.where("own").drop("own")
