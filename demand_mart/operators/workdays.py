"""Working days from the factory calendar, and their attachment to the mart.

Calendar, plant reference and inventory dimension are small, fixed-size
tables (plants x days). They are joined by broadcast behind a size check;
the mart side is never shuffled to meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demand_mart.functions.columns import (
    CALENDAR_DATE_FORMAT, OPENING_WEEK, iso_week, pad_code, parse_date, parse_number,
)
from demand_mart.functions.joins import broadcast_if_small
from demand_mart.schemas import CALENDAR_LAYOUT, CALENDAR_LINE_LENGTH, CURRENT_VALID_TO
from demand_mart.sources.fixed_width import calendar_fields, plant_reference

# Marks a delivery day in the calendar.
DELIVERY = "J"
DAY_KEY = ("plant", "period", "period_year", "week", "date", "workday")


def factory_calendar(lines: DataFrame) -> DataFrame:
    """Plain calendar lines (blank TMA) with parsed date, period year, weekday, ISO week, workday.

    The period year is '20' and the 2-digit field, or the date's year when the
    field is blank. A day is a working day when its shift count is above 0;
    blank or unreadable shifts count as closed.
    """
    f = calendar_fields(lines).where(F.trim("tma") == "")
    date = parse_date("date", CALENDAR_DATE_FORMAT)
    return f.select(
        "plant",
        date.alias("date"),
        "period",
        F.when(F.trim("period_year") == "", F.year(date).cast("string"))
         .otherwise(F.concat(F.lit("20"), F.col("period_year"))).alias("period_year"),
        F.dayofweek(date).alias("dow"),
        iso_week(date).alias("week"),
        F.when(parse_number("shifts") > 0, 1).otherwise(0).alias("workday"),
    )


def plant_reference_lookup(ref: DataFrame, calendar_plant: str, source_plant: str,
                           usage: str) -> DataFrame:
    """Reference lines by trimmed calendar plant, source plant and usage (usage unpadded)."""
    return ref.where((F.trim("calendar_plant") == calendar_plant.strip())
                     & (F.trim("source_plant") == source_plant.strip())
                     & (F.trim("usage") == usage.strip()))


def calendar_by_usage(calendar: DataFrame, ref: DataFrame) -> DataFrame:
    """Calendar rows per demand usage, keyed by the calendar's own plant.

    A reference line applies when its demand plant equals its source plant;
    its usage is padded to two characters ('' becomes '00').
    """
    links = ref.where(F.trim("demand_plant") == F.trim("source_plant")).select(
        F.trim("calendar_plant").alias("_cal_plant"), pad_code("usage").alias("usage"))
    joined = calendar.join(broadcast_if_small(links), calendar["plant"] == F.col("_cal_plant"))
    return joined.select(*calendar.columns, "usage")


def workdays_by_week(calendar: DataFrame) -> DataFrame:
    """Working days per plant, period and ISO week, each day counted once."""
    return (calendar.dropDuplicates(list(DAY_KEY))
                    .groupBy("plant", "period", "period_year", "week")
                    .agg(F.sum("workday").cast("long").alias("workdays")))


def workdays_by_usage_week(by_usage: DataFrame) -> DataFrame:
    """Working days per plant, usage, period and ISO week; repeated reference lines count once."""
    return (by_usage.dropDuplicates(["usage", *DAY_KEY])
                    .groupBy("plant", "usage", "period", "period_year", "week")
                    .agg(F.sum("workday").cast("long").alias("workdays")))


def current_inventory(inventory: DataFrame) -> DataFrame:
    """Current stock-take dates per plant: versions valid until 9999-12-31."""
    return (inventory.where(F.col("valid_to") == F.lit(CURRENT_VALID_TO).cast("date"))
                     .select("plant", "inventory_date").distinct())


def _since_inventory(days: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    inv = broadcast_if_small(current_inventory(inventory).withColumnRenamed("plant", "_inv_plant"))
    cond = ((days["plant"] == F.col("_inv_plant"))
            & (days["date"] >= F.col("inventory_date"))
            & (days["date"] <= F.lit(as_of).cast("date")))
    return days.join(inv, cond).select(*days.columns)


def workdays_since_inventory(calendar: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Working days per plant from its current stock-take up to ``as_of``, both inclusive."""
    days = _since_inventory(calendar, inventory, as_of).dropDuplicates(list(DAY_KEY))
    return (days.groupBy("plant").agg(F.sum("workday").cast("long").alias("workdays"))
                .select("plant", F.lit(OPENING_WEEK).alias("week"), "workdays"))


def workdays_since_inventory_by_usage(by_usage: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Working days since the current stock-take per plant and usage."""
    days = _since_inventory(by_usage, inventory, as_of).dropDuplicates(["usage", *DAY_KEY])
    return (days.groupBy("plant", "usage").agg(F.sum("workday").cast("long").alias("workdays"))
                .select("plant", "usage", F.lit(OPENING_WEEK).alias("week"), "workdays"))


class WorkdaySources:
    """The four working-day counts of a calendar, reference and inventory, for one as-of date."""

    def __init__(self, lines: DataFrame, ref_lines: DataFrame, inventory: DataFrame, as_of):
        self.calendar = factory_calendar(lines)
        self.reference = plant_reference(ref_lines)
        self.by_usage = calendar_by_usage(self.calendar, self.reference)
        self.by_week = workdays_by_week(self.calendar)
        self.by_usage_week = workdays_by_usage_week(self.by_usage)
        self.since = workdays_since_inventory(self.calendar, inventory, as_of)
        self.since_by_usage = workdays_since_inventory_by_usage(self.by_usage, inventory, as_of)

    def candidates(self) -> DataFrame:
        """Counts per (plant, week) in priority order 1 to 4, one row per source row."""
        parts = [
            self.by_week.select("plant", "week", "workdays", F.lit(1).alias("priority")),
            self.by_usage_week.select("plant", "week", "workdays", F.lit(2).alias("priority")),
            self.since.select("plant", "week", "workdays", F.lit(3).alias("priority")),
            self.since_by_usage.select("plant", "week", "workdays", F.lit(4).alias("priority")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def mart_workdays(mart: DataFrame, sources: WorkdaySources) -> DataFrame:
    """Distinct (plant, week, workdays, item_id): every count of the first source with one.

    A weekly row spanning two periods therefore gets two counts; a mart row
    with no count in any source gets NULL.
    """
    cands = sources.candidates()
    best = Window.partitionBy("plant", "week")
    first = (cands.withColumn("_best", F.min("priority").over(best))
                  .where(F.col("priority") == F.col("_best"))
                  .select(F.col("plant").alias("_plant"), F.col("week").alias("_week"), "workdays"))
    rows = mart.select("plant", "week", "item_id").distinct()
    cond = (rows["plant"] == F.col("_plant")) & (rows["week"] == F.col("_week"))
    return (rows.join(broadcast_if_small(first), cond, "left")
                .select("plant", "week", "workdays", "item_id").distinct())


def mart_rows_with_workdays(mart: DataFrame, sources: WorkdaySources) -> DataFrame:
    """Every mart row once, with its working days.

    Weekly rows: the plant's working days of the week summed over periods,
    else the usage's; opening rows: days since stock-take of the plant, else
    of the usage; else NULL.
    """
    def total(df: DataFrame, keys, name: str) -> DataFrame:
        return broadcast_if_small(df.groupBy(*keys).agg(F.sum("workdays").alias(name)))

    plant_week = total(sources.by_week, ["plant", "week"], "_w1")
    usage_week = total(sources.by_usage_week, ["plant", "usage", "week"], "_w2")
    since = total(sources.since, ["plant"], "_w3")
    since_usage = total(sources.since_by_usage, ["plant", "usage"], "_w4")
    opening = F.col("week") == OPENING_WEEK
    joined = (mart.join(plant_week, ["plant", "week"], "left")
                  .join(usage_week, ["plant", "usage", "week"], "left")
                  .join(since, ["plant"], "left")
                  .join(since_usage, ["plant", "usage"], "left"))
    workdays = F.when(opening, F.coalesce("_w3", "_w4")).otherwise(F.coalesce("_w1", "_w2"))
    return joined.select(*mart.columns, workdays.alias("workdays"))


def day_calendar(lines: DataFrame, ref_lines: DataFrame) -> DataFrame:
    """One row per plant and calendar day: week, working day, delivery day and the plant's usages.

    A day is a working or delivery day if any of its plain lines says so, so
    repeated lines and their order change nothing. A plant that the reference
    assigns to no usage has an empty list.
    """
    fields = calendar_fields(lines).where(F.trim("tma") == "")
    date = parse_date("date", CALENDAR_DATE_FORMAT)
    days = (fields.select("plant", date.alias("date"), (F.coalesce(parse_number("shifts"), F.lit(0)) > 0).cast("int").alias("workday"),
                          (F.col("delivery_day") == DELIVERY).alias("delivery_day"))
                  .where(F.col("date").isNotNull())
                  .groupBy("plant", "date").agg(F.max("workday").alias("workday"), F.max("delivery_day").alias("delivery_day")))
    usages = (calendar_by_usage(days.select("plant").distinct(), plant_reference(ref_lines))
              .groupBy("plant").agg(F.array_sort(F.collect_set("usage")).alias("usages")))
    return (days.join(broadcast_if_small(usages), "plant", "left")
                .select("plant", "date", iso_week("date").alias("week"), "workday", "delivery_day",
                        F.coalesce("usages", F.array().cast("array<string>")).alias("usages")))


def demand_by_delivery_day(item_weeks: DataFrame, lines: DataFrame) -> DataFrame:
    """Each item's weekly RA demand in equal parts on the plant's delivery days of that week.

    Delivery days count whether they are working days or not. A week without
    any keeps its whole demand in one row without a date, so nothing is lost.
    """
    days = (calendar_fields(lines).where((F.trim("tma") == "") & (F.col("delivery_day") == DELIVERY))
            .select("plant", parse_date("date", CALENDAR_DATE_FORMAT).alias("date")).where(F.col("date").isNotNull()))
    by_week = days.groupBy("plant", iso_week("date").alias("week")).agg(F.collect_set("date").alias("_days"))
    share = F.col("total_ra") / F.greatest(F.size("_days"), F.lit(1))
    return (item_weeks.join(broadcast_if_small(by_week), ["plant", "week"], "left")
                      .select("plant", "run_ts", "item_id", "week", F.explode_outer("_days").alias("delivery_date"),
                              share.alias("qty_ra")))


def split_period_weeks(by_week: DataFrame) -> DataFrame:
    """Plant weeks spanning two or more periods, with their summed working days."""
    period = F.concat("period_year", "period")
    return (by_week.where(F.col("week") != "")
                   .groupBy("plant", "week")
                   .agg(F.count(F.lit(1)).alias("periods"), F.sum("workdays").alias("workdays"),
                        F.min(period).alias("first_period"), F.max(period).alias("last_period"))
                   .where(F.col("periods") > 1))


def invalid_calendar_lines(lines: DataFrame) -> DataFrame:
    """Plain calendar lines that are short, undated or carry unreadable shift counts."""
    used = ("date", "tma", "shifts")
    f = lines.select("line", *[F.substring("line", s, n).alias(name)
                               for name, s, n in CALENDAR_LAYOUT if name in used])
    f = f.where(F.trim("tma") == "")
    shifts = F.trim("shifts")
    checks = [
        ("short", F.length("line") < CALENDAR_LINE_LENGTH),
        ("date", parse_date("date", CALENDAR_DATE_FORMAT).isNull()),
        ("shifts", (shifts != "") & parse_number(shifts).isNull()),
    ]
    reasons = F.array(*[F.when(c, F.lit(n)) for n, c in checks])
    return f.select("line", F.explode(F.array_compact(reasons)).alias("reason"))


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Dates missing from a plant's calendar strictly between its first and last day.

    Each plant's distinct days are ordered once; a gap between two
    consecutive days expands to the missing dates only.
    """
    days = calendar.where(F.col("date").isNotNull()).select("plant", "date").distinct()
    w = Window.partitionBy("plant").orderBy("date")
    nxt = days.withColumn("_next", F.lead("date").over(w))
    gaps = nxt.where(F.datediff("_next", "date") > 1)
    return gaps.select(
        "plant",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"),
    )


def missing_inventory_plants(mart: DataFrame, inventory: DataFrame) -> DataFrame:
    """Mart plants without a current stock-take; expired_only when only old versions exist."""
    plants = mart.select("plant").distinct()
    current = current_inventory(inventory).select("plant").distinct()
    known = inventory.select("plant").distinct().withColumn("expired_only", F.lit(True))
    return (plants.join(current, "plant", "left_anti")
                  .join(known, "plant", "left")
                  .select("plant", F.coalesce("expired_only", F.lit(False)).alias("expired_only")))


def closed_days(calendar: DataFrame) -> DataFrame:
    """(plant, date) where the calendar has rows and every row is a non-working day."""
    return (calendar.where(F.col("date").isNotNull())
                    .groupBy("plant", "date").agg(F.max("workday").alias("_open"))
                    .where(F.col("_open") == 0).select("plant", "date"))
