"""Silver: newest report per aircraft per snapshot, typed, with bad reports removed.

Order matters. The newest report of each aircraft in a snapshot is chosen
first, from every stored row; only then are the plausibility rules applied.
If the newest report is bad the aircraft is absent from that snapshot: an
older, good report never replaces it.

The newest report is chosen with ``row_number() = 1`` per snapshot and
aircraft, which Spark runs with a partial group limit on the map side: a hot
group, such as an aircraft with many reports or a file stored many times, is
cut down to one row per map task before the shuffle. All later steps are
aggregations with partial (map-side) combination.

Rules, in the order a rejected report is attributed to them:

1. ``duplicate``   not the newest stored report of its aircraft in the snapshot
2. ``no_signal``   raw velocity and raw barometric altitude both missing
3. ``no_country``  no country once Unicode white space and ``None`` are removed
4. ``overspeed``   velocity above 350 m/s (350 itself and missing values pass)
5. ``stale``       position fix more than 900 s older than the last contact
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviolake import schemas
from aviolake.functions import clean_text, flag_or_false, parse_double, snapshot_seconds
from aviolake.sources.tables import ROW_FILE, ROW_INDEX

# Plausibility limits of the cleaning rules: the highest believable velocity
# in metres per second and the greatest believable age, in seconds, of a
# position fix relative to the aircraft's last contact.
MAX_VELOCITY_MS = 350.0
MAX_POSITION_AGE_S = 900

# The label of a report that no rule removes.
SILVER = "silver"

REASONS = ["duplicate", "no_signal", "no_country", "overspeed", "stale"]

# Raw text fields that silver or the rules read.
RAW_FIELDS = [
    "callsign", "origin_country", "time_position", "last_contact",
    "longitude", "latitude", "baro_altitude", "on_ground", "velocity",
]


def archive_vectors(state_vectors: DataFrame, *carry: str) -> DataFrame:
    """Project the archive onto what cleaning reads (and ``carry``); resolve each snapshot's time."""
    cols = [
        "file_name",
        "landed_at",
        snapshot_seconds("snapshot_time", "file_name").alias("snapshot_time"),
        "pos",
        "icao24",
        *RAW_FIELDS,
        *carry,
    ]
    if ROW_FILE in state_vectors.columns:
        cols += [ROW_FILE, ROW_INDEX]
    return state_vectors.select(*cols)


def typed_vectors(vectors: DataFrame) -> DataFrame:
    """Decode the raw text fields of every stored report.

    Done before the dedup, so the shuffle that groups an aircraft's reports
    carries doubles and booleans rather than text. Whether velocity and
    altitude were both missing in the raw feed (a JSON null, not unparseable
    text) is kept as one flag for the no-signal rule.
    """
    kept = [c for c in vectors.columns if c not in RAW_FIELDS]
    return vectors.select(
        *kept,
        (F.col("velocity").isNull() & F.col("baro_altitude").isNull()).alias("no_signal"),
        clean_text("callsign").alias("callsign"),
        clean_text("origin_country").alias("origin_country"),
        parse_double("time_position").alias("time_position"),
        parse_double("last_contact").alias("last_contact"),
        parse_double("longitude").alias("longitude"),
        parse_double("latitude").alias("latitude"),
        parse_double("baro_altitude").alias("baro_altitude"),
        flag_or_false("on_ground").alias("on_ground"),
        parse_double("velocity").alias("velocity"),
    )


def _newest_first(last_contact: Column, has_identity: bool) -> list[Column]:
    """Ordering of an aircraft's reports within a snapshot: newest first."""
    order = [last_contact.isNull(), last_contact.desc(), F.col("pos").asc()]
    if has_identity:
        order += [F.col(ROW_FILE).asc(), F.col(ROW_INDEX).asc()]
    return order


def pick_latest(vectors: DataFrame, snapshot_keys: list[str]) -> DataFrame:
    """One row per snapshot and aircraft id: the newest stored report.

    ``vectors`` are typed (:func:`typed_vectors`). Newest means the greatest
    ``last_contact``; reports without one come last; ties go to the smallest
    position in the payload, then to the first stored copy. Null ids form one
    group.

    Planned as ``row_number() = 1`` over the group, which Spark executes with
    a partial group limit before the shuffle: each map task already keeps
    only its newest report per group, so a hot group (an aircraft with many
    reports, a file stored many times) is reduced before it is exchanged.
    """
    newest = Window.partitionBy(*snapshot_keys, "icao24").orderBy(
        *_newest_first(F.col("last_contact"), ROW_FILE in vectors.columns)
    )
    return vectors.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def rejection_reason(no_signal: Column, country: Column, velocity: Column,
                     last_contact: Column, time_position: Column,
                     max_velocity: float = MAX_VELOCITY_MS, max_position_age: int = MAX_POSITION_AGE_S) -> Column:
    """The first rule a chosen report fails, or null when it is kept."""
    return (
        F.when(no_signal, F.lit("no_signal"))
        .when(country.isNull(), F.lit("no_country"))
        .when(velocity > F.lit(max_velocity), F.lit("overspeed"))
        .when((last_contact - time_position) > F.lit(max_position_age), F.lit("stale"))
    )


def annotate(latest: DataFrame, max_velocity: float = MAX_VELOCITY_MS,
             max_position_age: int = MAX_POSITION_AGE_S) -> DataFrame:
    """Attach to each chosen (typed) report the rule it fails (``reason``), in silver naming."""
    reason = rejection_reason(
        F.col("no_signal"), F.col("origin_country"), F.col("velocity"),
        F.col("last_contact"), F.col("time_position"), max_velocity, max_position_age,
    )
    whole_seconds = F.col("time_position").try_cast("bigint")
    typed = [c for c in latest.columns if c not in (
        "no_signal", "callsign", "origin_country", "time_position", "last_contact",
        "longitude", "latitude", "baro_altitude", "on_ground", "velocity")]
    return latest.select(
        *typed,
        F.col("callsign").alias("s_callsign"),
        F.col("origin_country").alias("s_country"),
        whole_seconds.alias("s_time_position"),
        F.col("longitude").alias("s_longitude"),
        F.col("latitude").alias("s_latitude"),
        F.col("baro_altitude").alias("s_baro_altitude"),
        F.col("on_ground").alias("s_on_ground"),
        F.col("velocity").alias("s_velocity"),
        reason.alias("reason"),
    )


def silver_rows(annotated: DataFrame, keys: list[str]) -> DataFrame:
    """Kept reports in the silver layout, prefixed by the snapshot ``keys``."""
    return annotated.where(F.col("reason").isNull()).select(
        *keys,
        "icao24",
        F.col("s_callsign").alias("callsign"),
        F.col("s_country").alias("origin_country"),
        F.col("s_time_position").alias("time_position"),
        F.col("s_longitude").alias("longitude"),
        F.col("s_latitude").alias("latitude"),
        F.col("s_baro_altitude").alias("baro_altitude"),
        F.col("s_on_ground").alias("on_ground"),
        F.col("s_velocity").alias("velocity"),
    )


def annotate_archive(state_vectors: DataFrame) -> DataFrame:
    """Chosen report per (file_name, icao24) of the archive with its ``reason``."""
    return annotate(pick_latest(typed_vectors(archive_vectors(state_vectors)), ["file_name"]))


def clean_states(state_vectors: DataFrame) -> DataFrame:
    """Silver from the state-vector archive; one snapshot per stored file name."""
    return silver_rows(annotate_archive(state_vectors), ["snapshot_time", "file_name"])


def dedup_latest(state_vectors: DataFrame) -> DataFrame:
    """The newest report per file and aircraft, before any rule is applied.

    Returns the chosen position, its raw ``last_contact`` text and
    ``reports``, the number of distinct positions the aircraft had. Those are
    counted apart from the choice: a count needs only a hash table, while
    carrying the chosen text through the same aggregation would sort all rows.
    """
    keys = ["file_name", "icao24"]
    newest = Window.partitionBy(*keys).orderBy(*_newest_first(parse_double("last_contact"), False))
    latest = state_vectors.select(*keys, "pos", "last_contact").withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    counted = state_vectors.groupBy(*keys).agg(F.count_distinct("pos").alias("reports"))
    same = latest["file_name"].eqNullSafe(counted["file_name"]) & latest["icao24"].eqNullSafe(counted["icao24"])
    return latest.join(counted, same).select(latest["file_name"], latest["icao24"], "pos", "last_contact", "reports")


def snapshot_stats(annotated: DataFrame, keys: list[str]) -> DataFrame:
    """One aggregation per snapshot over its chosen reports: rule counts and check inputs.

    Gives the snapshot time, the chosen reports, how many each rule removed,
    the kept (silver) rows, and over the kept rows the figures the quality
    checks need: distinct ids (null counted as one), null ids, negative
    velocities and null countries.
    """
    kept = F.col("reason").isNull()

    def count_when(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    stats = annotated.groupBy(*keys).agg(
        F.max("snapshot_time").alias("snapshot_time"),
        F.count(F.lit(1)).alias("chosen_rows"),
        *[count_when(F.col("reason") == r).alias(f"dropped_{r}") for r in REASONS[1:]],
        count_when(kept).alias("kept_rows"),
        F.count_distinct(F.when(kept, F.col("icao24"))).alias("kept_ids"),
        count_when(kept & F.col("icao24").isNull()).alias("kept_null_ids"),
        count_when(kept & (F.col("s_velocity") < 0)).alias("kept_negative_velocity"),
        count_when(kept & F.col("s_country").isNull()).alias("kept_null_country"),
    )
    return stats


def raw_counts(state_vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows per snapshot, copies included."""
    return state_vectors.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_rows"))


def funnel_from_stats(raw: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Per snapshot: stored rows, rows removed by each rule, rows kept."""
    return raw.join(stats, keys).select(
        *keys,
        "snapshot_time",
        "raw_rows",
        (F.col("raw_rows") - F.col("chosen_rows")).alias("dropped_duplicate"),
        *[f"dropped_{r}" for r in REASONS[1:]],
        "kept_rows",
    )


def cleaning_funnel(state_vectors: DataFrame) -> DataFrame:
    """Per archived file: how many stored reports each rule removed and how many were kept."""
    keys = ["file_name"]
    stats = snapshot_stats(annotate_archive(state_vectors), keys)
    return funnel_from_stats(raw_counts(state_vectors, keys), stats, keys)


def labelled_states(state_vectors: DataFrame) -> DataFrame:
    """Every stored report once: silver rows in the silver layout, rejected ones whole, each with its ``label``.

    The label is ``silver`` or the first rule the report failed. A rejected
    report has its stored fields in the struct ``raw``, a silver row has none.

    ``state_vectors`` must carry the row identity of
    :func:`aviolake.sources.tables.read_state_vectors` so stored copies can
    be told apart. The newest reports are chosen once, and each stored row is
    matched to its group's choice by that identity; the join key is unique per
    row, so no key is hot however the data is skewed.
    """
    if ROW_FILE not in state_vectors.columns:
        raise ValueError("labelled_states needs state vectors read with their row identity")
    chosen = annotate_archive(state_vectors).select(
        F.col(ROW_FILE).alias("c_file"), F.col(ROW_INDEX).alias("c_index"), "snapshot_time",
        F.coalesce("reason", F.lit(SILVER)).alias("label"),
        F.struct(*[F.col(f"s_{c}").alias(c) for c in (
            "callsign", "country", "time_position", "longitude", "latitude", "baro_altitude", "on_ground", "velocity")]).alias("s"),
    )
    raw = state_vectors.select(ROW_FILE, ROW_INDEX, F.struct(*schemas.STATE_VECTORS.fieldNames()).alias("r"))
    joined = raw.join(chosen, (F.col(ROW_FILE) == F.col("c_file")) & (F.col(ROW_INDEX) == F.col("c_index")), "left")
    kept = F.col("label") == SILVER
    typed = {"origin_country": "country"}
    return joined.select(
        snapshot_seconds("r.snapshot_time", "r.file_name").alias("snapshot_time"),
        F.col("r.file_name").alias("file_name"),
        F.when(kept, F.col("r.icao24")).alias("icao24"),
        *[F.when(kept, F.col(f"s.{typed.get(c, c)}")).alias(c) for c in schemas.SILVER_COLUMNS[3:]],
        F.coalesce("label", F.lit("duplicate")).alias("label"),
        F.when(~F.coalesce(kept, F.lit(False)), F.col("r")).alias("raw"),
    )


def rejected_states(labelled: DataFrame) -> DataFrame:
    """The reports of ``labelled`` that did not become silver, whole, with the first rule each failed (``reason``)."""
    rejected = labelled.where(F.col("raw").isNotNull())
    return rejected.select(*[F.col(f"raw.{c}").alias(c) for c in schemas.STATE_VECTORS.fieldNames()], F.col("label").alias("reason"))


def replay_quarantine(rejected: DataFrame, max_velocity: float, max_position_age: int) -> DataFrame:
    """Quarantined reports that cleaning with these limits keeps, as silver rows with ``pos`` and ``old_reason``.

    ``rejected`` are rows of :func:`rejected_states`. All rules apply again.
    Duplicates stay out: the newest report of an aircraft speaks for it
    whatever the limits are.
    """
    chosen = rejected.where(F.col("reason") != "duplicate").withColumnRenamed("reason", "old_reason")
    annotated = annotate(typed_vectors(archive_vectors(chosen, "old_reason")), max_velocity, max_position_age)
    kept = silver_rows(annotated, ["snapshot_time", "file_name", "pos", "old_reason"])
    return kept.select(*schemas.SILVER_COLUMNS, "pos", "old_reason")


def recover_countries(silver: DataFrame, rejected: DataFrame) -> DataFrame:
    """Reports rejected for a missing country, cleaned again with the country their aircraft has elsewhere in silver.

    An aircraft's home is the country that most of its silver rows name; with
    a tie it has none. Adds the report's ``pos`` and ``support``, the number of
    silver rows that name the home. Silver and quarantine are only read.
    """
    named = silver.where(F.col("icao24").isNotNull()).groupBy("icao24", "origin_country").agg(F.count(F.lit(1)).alias("support"))
    # An aircraft has as many rows here as countries, however many reports it has.
    most = F.max("support").over(Window.partitionBy("icao24"))
    homes = named.withColumn("most", most).where("support = most").groupBy("icao24").agg(
        F.count(F.lit(1)).alias("tied"), F.first("origin_country").alias("home"), F.first("support").alias("support")
    )
    lost = rejected.where(F.col("reason") == "no_country").drop("origin_country", "reason")
    found = lost.join(homes.where("tied = 1"), "icao24").withColumnRenamed("home", "origin_country")
    annotated = annotate(typed_vectors(archive_vectors(found, "support")))
    return silver_rows(annotated, ["snapshot_time", "file_name", "pos", "support"]).select(*schemas.SILVER_COLUMNS, "pos", "support")


def country_text_variants(state_vectors: DataFrame) -> DataFrame:
    """Each distinct raw country text, what cleaning makes of it, and how many rows carry it."""
    return (
        state_vectors.groupBy(F.col("origin_country").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_country", clean_text("raw_country").alias("clean_country"), "rows")
    )
