"""Landing records: typing, keys, payload unpacking and the carrier dimension.

A landing record is one demand carrier in one planning run, with 217 days
of four quantities packed into a 6,076-character payload.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_mart.functions.columns import (
    START_FORMAT, join_key, load_date, load_time, pad_code, parse_date, parse_number, parse_wallclock,
)
from demand_mart.functions.joins import broadcast_if_small, small_broadcast
from demand_mart.schemas import (
    CARRIER_COLUMNS, CUMULATIVES, DAILY_COLUMNS, FIELD_WIDTH, HEADER_COLUMNS, HORIZON_DAYS,
    IDENTITY, LEAD_TIMES, LIMITS, MEASURES, PACKED_COLUMNS, PAYLOAD_LENGTH, QUANTITIES, RUN_PARTITION, RUN_TYPES,
    SLOT_WIDTH, TYPED_COLUMNS,
)

# Pads a short payload; it is no digit, so a field the payload cuts off reads as NULL.
PAD_CHAR = "#"
# Stands for a day of zeros while payloads are moved.
EMPTY_DAY = "z"
# What each digit of a field counts, and a field that is a number.
PLACES = np.array([10**i for i in reversed(range(FIELD_WIDTH))], np.float64)
NUMBER = re.compile(r" *(-?[0-9]+)(?:\r\n|\r|\n)? *")


def typed_records(raw: DataFrame) -> DataFrame:
    """Clean, type and key every landing record; repeated rows stay.

    The plant is zero-padded, the part number right-trimmed (leading blanks
    are significant) and the class trimmed. Run stamps are read as wall-clock
    time. Numbers are strict: an optional '-' and digits, else NULL. Lead
    times carry one implied decimal.
    """
    plant = pad_code("plant")
    part_no = F.rtrim("part_no")
    demand_class = F.trim("demand_class")
    carrier_id = join_key(
        plant, F.trim("usage"), F.trim(part_no), F.trim("zp8_plant"),
        F.trim("customer_plant"), F.trim("customer"), demand_class,
    )
    columns = {
        "plant": plant,
        "part_no": part_no,
        "demand_class": demand_class,
        "run_ts": parse_wallclock("run_stamp"),
        "start_date": parse_date("start_date", START_FORMAT),
        **{c: parse_number(c) / F.lit(10.0) for c in LEAD_TIMES},
        **{c: parse_number(c) for c in (*LIMITS, *CUMULATIVES)},
        "carrier_id": carrier_id,
    }
    typed = raw.withColumns(columns)
    typed = typed.withColumns({
        "carrier_run_id": join_key("carrier_id", F.trim("run_type"), "run_stamp"),
        "item_id": join_key("plant", F.trim("usage"), F.trim("part_no")),
    })
    return typed.select(*TYPED_COLUMNS)


def run_headers(typed: DataFrame) -> DataFrame:
    """The 27-column run header of each typed record, repeats kept."""
    return typed.select(*HEADER_COLUMNS)


def current_records(typed: DataFrame) -> DataFrame:
    """Records of the latest load day of each run partition (run type, stamp, plant).

    A follow-up delivery restates a whole partition, so earlier days' rows of
    a partition that arrives again are superseded, carriers missing from the
    follow-up included. The latest day per partition is a small aggregate;
    it is broadcast behind a size check and applied as a semi join, so the
    records themselves are never shuffled for it.
    """
    keyed = typed.withColumn("load_date", load_date())
    latest = small_broadcast(keyed.groupBy(*RUN_PARTITION).agg(F.max("load_date").alias("load_date")))
    return keyed.join(latest, [*RUN_PARTITION, "load_date"], "left_semi")


def load_times(current: DataFrame) -> DataFrame:
    """When each run's records were last delivered: run_type, plant, run_ts and load_ts."""
    return current.groupBy("run_type", "plant", "run_ts").agg(F.max(load_time()).alias("load_ts"))


def payload_slots(payload: Column) -> Column:
    """The 217 day slots of a payload, 28 characters each.

    The payload is split once with a regular expression instead of cutting
    868 substrings out of the whole string, whose cost grows with the square
    of the horizon. A NULL or short payload is padded, so there are always
    217 slots.
    """
    padded = F.rpad(F.coalesce(payload, F.lit("")), PAYLOAD_LENGTH, PAD_CHAR)
    return F.regexp_extract_all(padded, F.lit(f"(?s)(.{{{SLOT_WIDTH}}})"), F.lit(1))


def all_digits(payload: Column) -> Column:
    """True for a full payload of digits only, the common case of a clean delivery.

    Every field of such a payload is a plain unsigned number, so it can be
    read with a cast alone; other payloads take the strict per-field check.
    """
    return F.coalesce(payload.rlike(f"^[0-9]{{{PAYLOAD_LENGTH}}}$"), F.lit(False))


def read_field(text: Column, clean: Column) -> Column:
    """A 7-character field as a number: a cast for clean payloads, else the strict rule."""
    return F.when(clean, text.try_cast("int")).otherwise(parse_number(text))


def slot_quantities(slot: Column, clean: Column) -> dict[str, Column]:
    """The four quantities of one day slot: RA, EP, ZP8, WE."""
    return {
        f"qty_{m}": read_field(F.substring(slot, i * FIELD_WIDTH + 1, FIELD_WIDTH), clean)
        for i, m in enumerate(MEASURES)
    }


def daily_rows(typed: DataFrame, keep=()) -> DataFrame:
    """Explode each record into its 217 days: ``day`` offset, ``demand_date`` and quantities.

    ``keep`` names the record columns carried to every day.
    """
    # Record-level values are projected before the explode: next to a
    # generator they would be evaluated once per generated day.
    per_record = typed.select(
        *keep, "start_date", all_digits(F.col("payload")).alias("_clean"),
        payload_slots(F.col("payload")).alias("_slots"),
    )
    exploded = per_record.select(
        *keep, "start_date", "_clean", F.posexplode("_slots").alias("day", "slot"),
    )
    return exploded.select(
        *keep, "day",
        F.date_add("start_date", F.col("day")).alias("demand_date"),
        *[c.alias(n) for n, c in slot_quantities(F.col("slot"), F.col("_clean")).items()],
    )


def daily_quantities(typed: DataFrame) -> DataFrame:
    """217 daily rows per record (repeats included) with four integer quantities.

    Day ``i`` is ``start_date + i``; its fields sit at 1-based positions
    28i+1, 28i+8, 28i+15 and 28i+22. A field the payload does not hold in full
    is NULL; zeros stay zeros.
    """
    keep = ("carrier_run_id", "run_type", "run_stamp", "run_ts", "plant")
    return daily_rows(typed, keep).withColumn("daily_id", daily_id()).select(*DAILY_COLUMNS)


def daily_id() -> Column:
    """The key of a daily row: its carrier run and day."""
    return F.concat_ws("|", "carrier_run_id", F.date_format("demand_date", "yyyy-MM-dd"))


def packed_quantities(typed: DataFrame) -> DataFrame:
    """What :func:`daily_quantities` unpacks, still packed: one row per record, so it is cheap to move."""
    return typed.select(*PACKED_COLUMNS)


def short_payload(payload: Column) -> Column:
    """A payload with a letter for every 28 zeros in a row; :func:`full_payload` gives back the very same text.

    The first sign says whether the letter stands for zeros: it doesn't in a defective payload that holds it itself.
    """
    short = F.regexp_replace(payload, F.lit("0" * SLOT_WIDTH), F.lit(EMPTY_DAY))
    return F.when(payload.contains(EMPTY_DAY), F.concat(F.lit("="), payload)).otherwise(F.concat(F.lit("0"), short))


def full_payload(short: Column) -> Column:
    """The payload that :func:`short_payload` has shortened."""
    text = F.substring(short, 2, 2**31 - 1)
    return F.when(short.startswith("="), text).otherwise(F.replace(text, F.lit(EMPTY_DAY), F.lit("0" * SLOT_WIDTH)))


def _week_sums(payload: pa.Array, weekday: pa.Array) -> pa.Array:
    """The weekly sums of each payload, read in pieces of bounded size."""
    return pa.concat_arrays([_sum_weeks(payload.slice(i, 500), weekday.slice(i, 500)) for i in range(0, len(payload), 500)])


def _read_plain(payload: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All fields of payloads that hold digits, '-' and blanks only: their numbers, and which of them are numbers."""
    text = np.frombuffer(b"".join(payload.cast(pa.binary()).to_pylist()), np.uint8).reshape(-1, FIELD_WIDTH)
    digits = text - np.uint8(ord("0"))
    numbers = digits[:, 0].astype(np.int32)
    for i in range(1, FIELD_WIDTH):
        numbers *= 10
        numbers += digits[:, i]
    known = np.ones(len(text), bool)
    signed = np.flatnonzero((digits > 9).any(axis=1)) if digits.max(initial=0) > 9 else np.empty(0, np.int64)
    if len(signed):
        # Digits in one piece, right after the only '-' if there is one; all else is blank.
        text, digits = text[signed], digits[signed]
        digit, minus = digits <= 9, text == ord("-")
        first, last = digit.argmax(axis=1), FIELD_WIDTH - 1 - digit[:, ::-1].argmax(axis=1)
        before = minus[np.arange(len(text)), np.maximum(first - 1, 0)] & (first > 0)
        known[signed] = digit.any(axis=1) & (last - first + 1 == digit.sum(axis=1)) & (minus.sum(axis=1) == before)
        value = np.zeros(len(text), np.int32)
        for i in range(FIELD_WIDTH):
            value = np.where(digit[:, i], value * 10 + digits[:, i], value)
        numbers[signed] = np.where(known[signed], np.where(before, -value, value), 0)
    return numbers, known


def _read_defective(payload: str | None) -> tuple[list[int], list[bool]]:
    """All fields of any payload, by the rule of :func:`parse_number`; it lets a line break follow the digits."""
    text = (payload or "")[:PAYLOAD_LENGTH].ljust(PAYLOAD_LENGTH, PAD_CHAR)
    found = [NUMBER.fullmatch(text, i, i + FIELD_WIDTH) for i in range(0, PAYLOAD_LENGTH, FIELD_WIDTH)]
    return [int(m[1]) if m else 0 for m in found], [m is not None for m in found]


def _read_fields(payload: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All fields of any payloads by day: their numbers, and which of them are numbers."""
    full = pc.equal(pc.binary_length(payload), PAYLOAD_LENGTH)
    plain = pc.fill_null(pc.and_not(full, pc.match_substring_regex(payload, "[^0-9 -]")), False)
    of_plain, defective = _read_plain(payload.filter(plain)), payload.filter(pc.invert(plain)).to_pylist()
    plain, shape = plain.to_numpy(zero_copy_only=False), (-1, HORIZON_DAYS, len(MEASURES))
    days, known = (np.zeros((len(payload), *shape[1:]), x.dtype) for x in of_plain)
    days[plain], known[plain] = (x.reshape(shape) for x in of_plain)
    if defective:
        days[~plain], known[~plain] = (np.array(x).reshape(shape) for x in zip(*map(_read_defective, defective)))
    return days, known


def _week_starts(weekday: int) -> list[int]:
    """The first day of each week of a record that starts on a weekday; without a date (-1), all days are one week."""
    return [0] if weekday < 0 else [0, *range(7 - weekday, HORIZON_DAYS, 7)]


def _by_week(days: np.ndarray, first: np.ndarray, add: np.ufunc, dtype: type) -> np.ndarray:
    """Add up days; records that start on the same weekday have the same days in each week."""
    weeks = np.zeros((len(days), HORIZON_DAYS // 7 + 1, days.shape[2]), dtype)
    for day in np.unique(first):
        own, starts = first == day, _week_starts(day)
        weeks[own, :len(starts)] = add.reduceat(days[own], starts, axis=1, dtype=dtype)
    return weeks


def _sum_weeks(payload: pa.Array, weekday: pa.Array) -> pa.Array:
    first = weekday.fill_null(-1).to_numpy()
    clean = pc.fill_null(pc.equal(pc.binary_length(payload), PAYLOAD_LENGTH), False)
    text = np.frombuffer(b"".join(payload.filter(clean).cast(pa.binary()).to_pylist()), np.uint8)
    digits = text.reshape(-1, PAYLOAD_LENGTH) - np.uint8(ord("0"))
    only_digits = digits.max(axis=1) <= 9
    clean = clean.to_numpy(zero_copy_only=False).copy()
    clean[clean] = only_digits

    # Where all signs are digits, each place is added up before the places make a number.
    places = _by_week(digits[only_digits].reshape(-1, HORIZON_DAYS, SLOT_WIDTH), first[clean], np.add, np.uint16)
    sums = np.zeros((len(payload), places.shape[1], len(MEASURES)), np.int64)
    found = np.ones(sums.shape, bool)
    sums[clean] = places.reshape(*places.shape[:2], len(MEASURES), FIELD_WIDTH).astype(np.float64) @ PLACES
    if not clean.all():
        days, known = _read_fields(payload.filter(pa.array(~clean)))
        sums[~clean] = _by_week(days, first[~clean], np.add, np.int64)
        found[~clean] = _by_week(known, first[~clean], np.logical_or, np.bool_)

    weeks = np.array([len(_week_starts(day)) for day in range(-1, 7)])[first + 1]
    used = np.arange(sums.shape[1]) < weeks[:, None]
    sums, missing = sums[used], ~found[used]
    columns = [pa.array(sums[:, i], mask=missing[:, i]) for i in range(len(MEASURES))]
    offsets = pa.array(np.concatenate([[0], np.cumsum(weeks)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, list(QUANTITIES)))


def packed_weeks(packed: DataFrame) -> DataFrame:
    """The weekly sums of each record in one array: ``monday`` of the first week (NULL without a date) and ``weeks``.

    Payloads are read in bulk outside the JVM, which needn't look at their text. Only defective ones, which are few,
    are read field by field.
    """
    week_sums = F.arrow_udf(_week_sums, "array<struct<" + ", ".join(f"{q}: bigint" for q in QUANTITIES) + ">>")
    sums = week_sums("payload", F.weekday("start_date"))
    return packed.select(*[c for c in PACKED_COLUMNS if c not in ("start_date", "payload")],
                         F.date_sub("start_date", F.weekday("start_date")).alias("monday"), sums.alias("weeks"))


def _latest_carrier_row(df: DataFrame) -> DataFrame:
    """One row per carrier_id: greatest run_ts, then identity values (binary, NULL lowest)."""
    pick = F.max(F.struct("run_ts", *IDENTITY)).alias("pick")
    return (df.groupBy("carrier_id").agg(pick)
              .select(*[F.col(f"pick.{c}").alias(c) for c in IDENTITY], "carrier_id", "pick.run_ts"))


def carriers_from_records(typed: DataFrame) -> DataFrame:
    """The carrier dimension found in the records: one row per carrier key."""
    return _latest_carrier_row(typed.select(*CARRIER_COLUMNS))


def merge_carriers(found: DataFrame, known: DataFrame) -> DataFrame:
    """Upsert found carriers into a stored dimension; no carrier is ever deleted.

    Union by name, then the same pick as :func:`carriers_from_records`, so
    merging the same records twice gives the same table.
    """
    known = known.select(*[F.col(c).cast(t) for c, t in
                           zip(CARRIER_COLUMNS, ["string"] * 8 + ["timestamp_ntz"])])
    return _latest_carrier_row(found.select(*CARRIER_COLUMNS).unionByName(known))


def record_defects(typed: DataFrame) -> DataFrame:
    """One row per record and defect, repeats kept.

    Reasons: run_ts, start_date, run_type (not exactly SY, B2 or B3),
    number (a lead time, limit or cumulative unreadable), payload_null,
    payload_length (not 6,076 characters) and payload_field (a field present
    in full that is not a number).
    """
    numbers = [*LEAD_TIMES, *LIMITS, *CUMULATIVES]
    payload = F.col("payload")
    fields = F.regexp_extract_all(
        F.substring(payload, 1, PAYLOAD_LENGTH), F.lit(f"(?s)(.{{{FIELD_WIDTH}}})"), F.lit(1)
    )
    bad_field = F.exists(fields, lambda x: ~F.trim(x).rlike(r"^-?[0-9]+$"))
    checks = [
        ("run_ts", F.col("run_ts").isNull()),
        ("start_date", F.col("start_date").isNull()),
        ("run_type", ~F.coalesce(F.col("run_type").isin(*RUN_TYPES), F.lit(False))),
        ("number", F.greatest(*[F.col(c).isNull() for c in numbers])),
        ("payload_null", payload.isNull()),
        ("payload_length", payload.isNotNull() & (F.length(payload) != PAYLOAD_LENGTH)),
        ("payload_field", payload.isNotNull() & bad_field),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (typed
            .select("carrier_run_id", "plant", "run_stamp", load_date().alias("load_date"),
                    F.explode(F.array_compact(reasons)).alias("reason")))


def payload_field_errors(typed: DataFrame) -> DataFrame:
    """Per record with a non-NULL payload: unreadable and missing fields, first day affected."""
    payload = F.col("payload")
    fields = F.regexp_extract_all(
        F.substring(payload, 1, PAYLOAD_LENGTH), F.lit(f"(?s)(.{{{FIELD_WIDTH}}})"), F.lit(1)
    )
    per_day = len(MEASURES)
    total = HORIZON_DAYS * per_day
    flags = F.transform(fields, lambda x: ~F.trim(x).rlike(r"^-?[0-9]+$"))
    stats = typed.where(payload.isNotNull()).select(
        "carrier_run_id", "plant", load_date().alias("load_date"),
        F.size(F.filter(flags, lambda b: b)).alias("bad_fields"),
        (F.lit(total) - F.size(fields)).alias("missing_fields"),
        F.array_position(flags, True).alias("_first_bad"),
        F.size(fields).alias("_complete"),
    )
    first_bad_day = F.when(F.col("_first_bad") > 0, F.floor((F.col("_first_bad") - 1) / per_day))
    first_missing_day = F.when(F.col("missing_fields") > 0, F.floor(F.col("_complete") / per_day))
    return (stats.where((F.col("bad_fields") > 0) | (F.col("missing_fields") > 0))
                 .select("carrier_run_id", "plant", "load_date",
                         F.col("bad_fields").cast("int"), F.col("missing_fields").cast("int"),
                         F.least(first_bad_day, first_missing_day).cast("int").alias("first_day")))


def repeated_records(raw: DataFrame) -> DataFrame:
    """Landing rows delivered more than once, byte for byte, within the same load.

    Rows are first grouped by two hashes of all columns, which is cheap to
    shuffle; only rows whose hash occurs more than once are then grouped by
    their full content, so the payloads of unique rows never move.
    """
    cols = raw.columns
    hashed = raw.withColumns({"_h1": F.xxhash64(*cols), "_h2": F.hash(*cols)})
    candidates = (hashed.groupBy("_h1", "_h2").count().where(F.col("count") > 1)
                        .select("_h1", "_h2"))
    suspects = hashed.join(broadcast_if_small(candidates), ["_h1", "_h2"], "left_semi").drop("_h1", "_h2")
    repeats = suspects.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    plant = pad_code("plant")
    carrier_id = join_key(
        plant, F.trim("usage"), F.trim(F.rtrim("part_no")), F.trim("zp8_plant"),
        F.trim("customer_plant"), F.trim("customer"), F.trim("demand_class"),
    )
    return repeats.select(
        join_key(carrier_id, F.trim("run_type"), "run_stamp").alias("carrier_run_id"),
        plant.alias("plant"), "run_stamp", load_date().alias("load_date"),
        F.col("copies").cast("long"),
    )


def load_control_totals(typed: DataFrame) -> DataFrame:
    """Control totals per landing day and run type.

    Record counts, distinct carriers and partitions come from a narrow
    aggregate over the records; the daily quantity sums from the exploded
    days, aggregated map-side down to a handful of groups before any shuffle.
    """
    keyed = typed.withColumn("load_date", load_date())
    counts = keyed.groupBy("load_date", "run_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("carrier_id").alias("carriers"),
        F.count_distinct("run_stamp", "plant").alias("partitions"),
        F.sum(F.col("cum_ra").cast("long")).alias("cum_ra_total"),
    )
    days = daily_rows(keyed, ("load_date", "run_type"))
    sums = days.groupBy("load_date", "run_type").agg(
        *[F.sum(F.col(f"qty_{m}").cast("long")).alias(f"qty_{m}") for m in MEASURES]
    )
    return (counts.join(sums, ["load_date", "run_type"], "left")
                  .select("load_date", "run_type", "records", "carriers", "partitions",
                          *[f"qty_{m}" for m in MEASURES], "cum_ra_total"))
