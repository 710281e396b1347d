"""Jobs over the profile listing: the flat profile dimension and profile checks.

The dimension keeps one row per record of the listing, times the combinations of its array
elements, exactly as the flattening rule gives them. The checks read the records with their
position (shard, page, slot), so repeated records stay visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropstat.operators.reshape import flatten_nested, flattened_names, token_remover
from dropstat.sources.profiles import PROFILE_RECORD_SCHEMA, listed_pages, parse_records, profile_records

USER_COLUMNS = (
    "id", "gender", "name_title", "name_first", "name_last", "email", "login_username",
    "login_uuid", "dob_date", "dob_age", "registered_date", "registered_age", "phone",
    "location_city", "location_postcode", "location_coordinates_latitude",
    "location_coordinates_longitude", "nat", "languages", "devices_kind", "devices_os", "bio",
)


def records_with_data(pages: DataFrame) -> DataFrame:
    """Listed records with their position and the full parsed record."""
    return parse_records(listed_pages(pages))


def flat_profiles(records: DataFrame, token: str = "data_", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattens the column ``record``: every nested field becomes a column named by its path joined
    with '_', with ``token`` removed wherever it occurs; arrays are exploded, a missing or empty array
    counting as one NULL element. ``keep`` names columns to carry along."""
    return flatten_nested(records.select(*keep, "record.*"), sep="_", rename=token_remover(token, anywhere=True))


def users_table(pages: DataFrame, token: str = "data_") -> DataFrame:
    """The flat profile dimension: ``flat_profiles`` of every listed record. A name collision fails
    before any job."""
    flattened_names(PROFILE_RECORD_SCHEMA, sep="_", rename=token_remover(token, anywhere=True))
    return flat_profiles(records_with_data(pages), token)


def profile_languages(pages: DataFrame) -> DataFrame:
    """One row per distinct (id, language) over all records of an id; a record without
    languages contributes (id, NULL)."""
    recs = records_with_data(pages)
    return recs.select(
        F.col("record.id").alias("id"),
        F.explode_outer("record.data.languages").alias("language"),
    ).distinct()


def device_mix(pages: DataFrame) -> DataFrame:
    """Distinct players and element mentions per (device kind, operating system)."""
    recs = records_with_data(pages)
    devices = recs.select(
        F.col("record.id").alias("id"), F.explode("record.data.devices").alias("device")
    )
    return devices.groupBy(
        F.col("device.kind").alias("kind"), F.col("device.os").alias("os")
    ).agg(F.count_distinct("id").alias("players"), F.count(F.lit(1)).alias("mentions"))


def changed_profiles(pages: DataFrame) -> DataFrame:
    """Ids with more than one record whose data objects are not all equal, with the number of
    copies and the sorted distinct non-NULL emails they carried. All keys count, also those that
    the profile schema does not name; their order does not, and a null differs from no key."""
    whole = T.StructType([T.StructField("id", T.LongType()), T.StructField("data", T.VariantType())])
    recs = parse_records(listed_pages(pages), whole).select(
        F.col("record.id").alias("id"),
        # A variant keeps an object's keys in sorted order.
        F.to_json("record.data").alias("data_json"),
        F.try_variant_get("record.data", "$.email", "string").alias("email"),
    )
    return (
        recs.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.coalesce("data_json", F.lit("null"))).alias("versions"),
            F.array_sort(F.collect_set("email")).alias("emails"),
        )
        .where((F.col("copies") > 1) & (F.col("versions") > 1))
        .select("id", "copies", "emails")
    )


def players_per_nationality(pages: DataFrame) -> DataFrame:
    """Distinct profiled players and records per nat value, NULL its own group."""
    return profile_records(pages).groupBy("nat").agg(
        F.count_distinct("id").alias("players"), F.count(F.lit(1)).alias("records")
    )


def shared_emails(pages: DataFrame) -> DataFrame:
    """Email addresses held by more than one player id after trimming outer white space and
    lower-casing."""
    normal = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    per_pair = (
        profile_records(pages)
        .where(F.col("email").isNotNull())
        .select(normal.alias("email_normal"), "id")
        .distinct()
    )
    return (
        per_pair.groupBy("email_normal")
        .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("id_count") > 1)
    )


def latest_profiles(pages: DataFrame) -> DataFrame:
    """One row per id: the newest record by page fetch time, then shard, page and slot, with
    the number of versions seen. The order is total, so any arrival order gives one answer."""
    recs = records_with_data(pages)
    ranked = recs.select(
        F.col("record.id").alias("id"),
        F.struct(
            F.col("fetched_at"), F.col("shard"), F.col("page"), F.col("slot"),
            F.col("record.data.email").alias("email"),
            F.col("record.data.nat").alias("nat"),
            F.col("record.data.name.first").alias("name_first"),
            F.col("record.data.name.last").alias("name_last"),
        ).alias("v"),
    )
    newest = ranked.groupBy("id").agg(F.max("v").alias("v"), F.count(F.lit(1)).alias("versions"))
    return newest.select(
        "id", "v.email", "v.nat", "v.name_first", "v.name_last", "v.fetched_at", "versions"
    )


def players_without_profile(moves: DataFrame, pages: DataFrame) -> DataFrame:
    """Player ids of the move log with no profile record, with their games and rows."""
    ids = profile_records(pages).select(F.col("id").alias("pid")).distinct()
    per_player = (
        moves.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.count_distinct("game_id").alias("games"), F.count(F.lit(1)).alias("moves"))
    )
    return per_player.join(ids, per_player["player_id"] == ids["pid"], "left_anti")


def profiles_without_games(moves: DataFrame, pages: DataFrame) -> DataFrame:
    """Profile ids that never appear as a player of the move log, with their record count."""
    copies = profile_records(pages).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    players = moves.where(F.col("player_id").isNotNull()).select("player_id").distinct()
    return copies.join(players, copies["id"] == players["player_id"], "left_anti")
