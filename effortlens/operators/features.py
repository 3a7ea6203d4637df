"""The cleaned feature table that every analysis reads.

Survey waves are a short, fixed list of closed intervals.  Placing an answer
in its wave is a broadcast interval join against that list (checked to be
short): no shuffle, and the parsed answer time is computed once per row
rather than once per wave boundary.  The only shuffle in the feature table
is the removal of exported copies, hashed on ``response_id``, which is
uniform.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortlens.functions.parsing import normalize_id, ntz_literal

# Database numbers whose accounts moved to the refactored platform.
REFACTORED_DATABASES = [2, 6, 7, 9, 11]
# Answers before this moment belong to the legacy half of the rollout.
ROLLOUT_CUTOFF = dt.datetime(2024, 7, 1)
# The wave table is read into the plan; refuse anything that is not a short list.
MAX_WAVES = 10_000

FEATURE_COLUMNS = [
    "response_id", "score", "responded_at", "account_started_at", "wave", "wave_order",
    "site_id", "site_name", "site_type", "user_type", "addon_status", "region", "seats",
    "leads", "logins", "page_views_30d", "plan_amount", "account_age", "leads_per_seat",
    "db_number", "has_partner", "rollout_cohort",
]

MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Wave:
    name: str
    order: int
    start: dt.date
    end: dt.date


def collect_waves(waves: DataFrame) -> list[Wave]:
    """The survey waves in start order, numbered from 1.

    The wave table is tiny and fixed; its size is checked before it is read.
    """
    if waves.limit(MAX_WAVES + 1).count() > MAX_WAVES:
        raise ValueError(f"more than {MAX_WAVES} survey waves")
    rows = waves.select("wave_name", "start_date", "end_date") \
        .orderBy("start_date", "wave_name").collect()
    return [Wave(r["wave_name"], i + 1, r["start_date"], r["end_date"])
            for i, r in enumerate(rows)]


def wave_table(spark, waves: Sequence[Wave], include_end_day: bool = False) -> DataFrame:
    """The wave list as a small table of zone-less bounds, for an interval join."""
    rows = []
    taken = None  # the latest end of the waves before
    for w in waves:
        end = dt.datetime.combine(w.end, dt.time())
        if include_end_day:
            end = end + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
        rows.append((w.name, w.order, dt.datetime.combine(w.start, dt.time()).strftime("%Y-%m-%d %H:%M:%S.%f"),
                     end.strftime("%Y-%m-%d %H:%M:%S.%f"),
                     taken and taken.strftime("%Y-%m-%d %H:%M:%S.%f")))
        taken = max(taken or end, end)
    df = spark.createDataFrame(rows, "_wave string, _wave_order int, _start string, _end string, _taken string")
    return df.select("_wave", "_wave_order", F.col("_start").cast("timestamp_ntz").alias("_start"),
                     F.col("_end").cast("timestamp_ntz").alias("_end"),
                     F.col("_taken").cast("timestamp_ntz").alias("_taken"))


def place_in_waves(df: DataFrame, waves: Sequence[Wave], ts: str = "responded_at",
                   include_end_day: bool = False) -> DataFrame:
    """Add ``wave`` and ``wave_order``: the wave whose closed interval holds ``ts``, else 'Other'.

    Where waves touch or overlap, the first in start order counts: each
    wave's interval is matched only from where the earlier ones have ended.
    The wave list is broadcast; it holds a handful of rows (its size is
    checked on reading).
    """
    table = F.broadcast(wave_table(df.sparkSession, waves, include_end_day))
    cond = ((F.col(ts) >= F.col("_start")) & (F.col(ts) <= F.col("_end"))
            & (F.col("_taken").isNull() | (F.col(ts) > F.col("_taken"))))
    joined = df.join(table, cond, "left")
    return joined.withColumns({"wave": F.coalesce(F.col("_wave"), F.lit("Other")),
                               "wave_order": F.col("_wave_order").cast("int")}) \
        .drop("_wave", "_wave_order", "_start", "_end", "_taken")


def assign_waves(responses: DataFrame, waves: DataFrame) -> DataFrame:
    """Every dated answer, once, with its survey wave or 'Other'."""
    dated = responses.filter(F.col("responded_at").isNotNull()).select("response_id", "responded_at") \
        .dropDuplicates(["response_id"])
    return place_in_waves(dated, collect_waves(waves)).select("response_id", "wave", "wave_order")


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored, so one hour early is -1."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def database_number(user_ref: Column) -> Column:
    """The first run of digits followed by '-' in the user reference, else null."""
    digits = F.regexp_extract(user_ref, r"(\d+)-", 1)
    return F.when(digits != "", digits.try_cast("int"))


def partner_flag(partner: Column) -> Column:
    """'No' when the partner is missing or the text 'No', otherwise 'Yes'."""
    return F.when(F.coalesce(partner, F.lit("No")) == "No", "No").otherwise("Yes")


def rollout_cohort(db_number: Column, responded_at: Column,
                   refactored: Sequence[int] = REFACTORED_DATABASES,
                   cutoff: dt.datetime = ROLLOUT_CUTOFF) -> Column:
    """'refactored' or 'stable' platform crossed with 'legacy' or 'current' period."""
    platform = F.when(F.coalesce(db_number.isin(list(refactored)), F.lit(False)), "refactored") \
        .otherwise("stable")
    period = F.when(responded_at.isNull(), "unknown") \
        .when(responded_at < ntz_literal(cutoff), "legacy").otherwise("current")
    return F.concat(platform, F.lit("_"), period)


def feature_rows(responses: DataFrame, wave_list: Sequence[Wave], include_end_day: bool = False,
                 refactored: Sequence[int] = REFACTORED_DATABASES,
                 rollout_cutoff: dt.datetime = ROLLOUT_CUTOFF) -> DataFrame:
    """Row-by-row part of the feature table: filters, wave placement and derived columns.

    Drops unscored and undated answers, answers outside every wave and
    lender respondents (a missing user type stays).  Works on batch and
    streaming frames alike; copies are not removed here.
    """
    dated = responses.filter(F.col("score").isNotNull()
                             & F.col("responded_at").isNotNull()
                             & F.col("account_started_at").isNotNull()
                             & ~F.col("user_type").eqNullSafe(F.lit("Lender")))
    population = place_in_waves(dated, wave_list, "responded_at", include_end_day) \
        .filter(F.col("wave_order").isNotNull())
    db = database_number(F.col("user_ref"))
    return population.select(
        "response_id", "score", "responded_at", "account_started_at", "wave", "wave_order",
        normalize_id("site_id").alias("site_id"),
        "site_name", "site_type", "user_type", "addon_status", "region", "seats", "leads",
        "logins", "page_views_30d", "plan_amount",
        floor_days("account_started_at", "responded_at").alias("account_age"),
        F.try_divide(F.col("leads").cast("double"), F.col("seats").cast("double")).alias("leads_per_seat"),
        db.alias("db_number"),
        partner_flag(F.col("partner")).alias("has_partner"),
        rollout_cohort(db, F.col("responded_at"), refactored, rollout_cutoff).alias("rollout_cohort"),
    )


def build_feature_table(responses: DataFrame, waves: DataFrame,
                        include_end_day: bool = False,
                        refactored: Sequence[int] = REFACTORED_DATABASES,
                        rollout_cutoff: dt.datetime = ROLLOUT_CUTOFF) -> DataFrame:
    """Cleaned answers placed in waves, with the derived analysis columns, one row per answer.

    Input is the typed export of ``read_responses``.  Copies are identical
    rows, so the row filters run before the de-duplicating shuffle and the
    shuffle carries only surviving rows.
    """
    rows = feature_rows(responses, collect_waves(waves), include_end_day, refactored, rollout_cutoff)
    return rows.dropDuplicates(["response_id"]).select(FEATURE_COLUMNS)
