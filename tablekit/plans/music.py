"""Music catalog jobs: players with bands (every join type), players with guitars, and counts per guitar and band.

Players name one band by id and a list of guitars by id. The band joins
are key equi-joins; the guitar joins are array-membership joins turned
into equi-joins on the exploded, de-duplicated array (see
``tablekit.operators.joins``), so no pair of rows is compared blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.operators.joins import (
    anti_join_nulls_apart,
    explode_members,
    join_array_member,
    join_pairs,
    join_pairs_array_full,
    join_renamed,
)
from tablekit.operators.records import declared
from tablekit.sources import files

PLAYER_NAMES = {"id": "player_id", "name": "player_name"}
BAND_NAMES = {"id": "band_id", "name": "band_name"}
PLAYER_BAND_COLUMNS = (
    "player_id", "player_name", "guitars", "band", "band_id", "band_name", "hometown", "year",
)


def players_with_bands(players: DataFrame, bands: DataFrame, how: str) -> DataFrame:
    """Players and bands matched on band id, with clashing names renamed per side.

    Bands without players come from a join of their own: Spark can split a
    popular band's players in an inner or left join, not in a right or full one.
    """
    keeping = {"right": "inner", "full": "left"}.get(how, how)
    joined = join_renamed(players, bands, "band", "id", keeping, PLAYER_NAMES, BAND_NAMES).select(*PLAYER_BAND_COLUMNS)
    if keeping == how:
        return joined
    taken = players.select(F.col("band").alias("taken")).distinct()
    alone = bands.join(taken, bands["id"] == F.col("taken"), "left_anti").withColumnsRenamed(BAND_NAMES)
    return joined.unionByName(alone, allowMissingColumns=True).select(*PLAYER_BAND_COLUMNS)


def players_in_known_band(players: DataFrame, bands: DataFrame) -> DataFrame:
    """Players whose band exists (semi join)."""
    return players.join(bands, players["band"] == bands["id"], "left_semi")


def players_without_known_band(players: DataFrame, bands: DataFrame) -> DataFrame:
    """Players whose band is null or names no band (NOT EXISTS semantics)."""
    return anti_join_nulls_apart(players, bands, "band", "id")


def player_band_pairs(players: DataFrame, bands: DataFrame) -> DataFrame:
    """Whole player and band records paired where the player's band matches."""
    return join_pairs(players, bands, "band", "id", "inner")


def player_guitar_matches(players: DataFrame, guitars: DataFrame) -> DataFrame:
    """Each player with each guitar whose id is in the player's list (once per id)."""
    matched = join_array_member(players, guitars.withColumnRenamed("id", "guitar_id"), "guitars", "guitar_id")
    return matched.select("id", "name", "guitars", "band", "guitar_id", "model", "make", "guitarType")


def player_guitar_full_pairs(players: DataFrame, guitars: DataFrame) -> DataFrame:
    """Full outer pairing of player and guitar records by array membership."""
    return join_pairs_array_full(players, guitars, "id", "guitars", "id")


def guitar_player_counts(players: DataFrame, guitars: DataFrame) -> DataFrame:
    """Every guitar with the number of distinct players whose list names it (0 if none).

    The (guitar, player) pairs are de-duplicated and counted with partial
    aggregation, so a popular guitar is combined in every task before the
    shuffle; guitars join the counts, so unplayed ones get 0.
    """
    pairs = (
        explode_members(players.select("id", "guitars"), "guitars", "guitar_id")
        .where(F.col("guitar_id").isNotNull())
        .select("guitar_id", F.col("id").alias("player_id"))
    )
    counts = pairs.groupBy("guitar_id").agg(F.count_distinct("player_id").alias("n_players"))
    return guitars.join(counts, guitars["id"] == counts["guitar_id"], "left").select(
        guitars["id"].alias("guitar_id"), "model", "make", "guitarType",
        F.coalesce(F.col("n_players"), F.lit(0)).cast("long").alias("n_players"),
    )


def band_sizes(players: DataFrame, bands: DataFrame) -> DataFrame:
    """Every band with its number of players (0 if none); players of unknown bands are left out."""
    counts = players.where(F.col("band").isNotNull()).groupBy("band").agg(F.count(F.lit(1)).alias("n_players"))
    return bands.join(counts, bands["id"] == counts["band"], "left").select(
        bands["id"].alias("band_id"), bands["name"].alias("band_name"),
        F.coalesce(F.col("n_players"), F.lit(0)).cast("long").alias("n_players"),
    )


def load_typed_players(spark: SparkSession, path) -> DataFrame:
    """Guitar players from JSON lines; id and name are required."""
    schema = declared(tables.GUITAR_PLAYERS, ["id", "name"])
    return files.read_json_records(spark, path, schema, required=["id", "name"])


# ---------------------------------------------------------------- jobs


def _pb(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.load(spark, sf_dir, "guitar_players"), tables.load(spark, sf_dir, "bands")


def band_inner_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players joined to their bands."""
    return players_with_bands(*_pb(spark, sf_dir), "inner")


def band_left_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players with their band, players without a known band kept."""
    return players_with_bands(*_pb(spark, sf_dir), "left")


def band_right_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bands with their players, bands without players kept."""
    return players_with_bands(*_pb(spark, sf_dir), "right")


def band_full_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players and bands matched where possible, both unmatched sides kept."""
    return players_with_bands(*_pb(spark, sf_dir), "full")


def with_band_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players whose band exists."""
    return players_in_known_band(*_pb(spark, sf_dir))


def without_band_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players whose band is missing or unknown."""
    return players_without_known_band(*_pb(spark, sf_dir))


def band_pairs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Player and band record pairs."""
    return player_band_pairs(*_pb(spark, sf_dir))


def guitar_matches_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each player with each guitar in their list."""
    return player_guitar_matches(tables.load(spark, sf_dir, "guitar_players"), tables.load(spark, sf_dir, "guitars"))


def guitar_player_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct players per guitar."""
    return guitar_player_counts(tables.load(spark, sf_dir, "guitar_players"), tables.load(spark, sf_dir, "guitars"))


def band_sizes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players per band."""
    return band_sizes(*_pb(spark, sf_dir))


def guitar_full_pairs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer pairs of players and guitars by array membership."""
    return player_guitar_full_pairs(tables.load(spark, sf_dir, "guitar_players"), tables.load(spark, sf_dir, "guitars"))


# ------------------------------------------------- reference SQL (DuckDB)

_PB_SELECT = """
SELECT p.id AS player_id, p.name AS player_name, p.guitars, p.band,
       b.id AS band_id, b.name AS band_name, b.hometown, b.year
FROM guitar_players p {how} JOIN bands b ON p.band = b.id
"""
GUITARIST_BAND_INNER_SQL = _PB_SELECT.format(how="INNER")
GUITARIST_BAND_LEFT_SQL = _PB_SELECT.format(how="LEFT")
GUITARIST_BAND_RIGHT_SQL = _PB_SELECT.format(how="RIGHT")
GUITARIST_BAND_FULL_SQL = _PB_SELECT.format(how="FULL")
GUITARISTS_WITH_BAND_SQL = """
SELECT * FROM guitar_players p WHERE EXISTS (SELECT 1 FROM bands b WHERE b.id = p.band)
"""
GUITARISTS_WITHOUT_BAND_SQL = """
SELECT * FROM guitar_players p WHERE NOT EXISTS (SELECT 1 FROM bands b WHERE b.id = p.band)
"""
GUITARIST_GUITAR_MATCHES_SQL = """
SELECT p.id, p.name, p.guitars, p.band, g.id AS guitar_id, g.model, g.make, g.guitarType
FROM guitar_players p JOIN guitars g ON list_contains(p.guitars, g.id)
"""
_PLAYER_STRUCT = "{'id': p.id, 'name': p.name, 'guitars': p.guitars, 'band': p.band}"
_BAND_STRUCT = "{'id': b.id, 'name': b.name, 'hometown': b.hometown, 'year': b.year}"
_GUITAR_STRUCT = "{'id': g.id, 'model': g.model, 'make': g.make, 'guitarType': g.guitarType}"
GUITARIST_BAND_PAIRS_SQL = f"""
SELECT {_PLAYER_STRUCT} AS _1, {_BAND_STRUCT} AS _2
FROM guitar_players p JOIN bands b ON p.band = b.id
"""
GUITARIST_GUITAR_FULL_PAIRS_SQL = f"""
WITH m AS (SELECT p.id AS pid, g.id AS gid FROM guitar_players p JOIN guitars g ON list_contains(p.guitars, g.id))
SELECT {_PLAYER_STRUCT} AS _1, {_GUITAR_STRUCT} AS _2
FROM guitar_players p JOIN guitars g ON list_contains(p.guitars, g.id)
UNION ALL
SELECT {_PLAYER_STRUCT}, NULL FROM guitar_players p WHERE p.id NOT IN (SELECT pid FROM m)
UNION ALL
SELECT NULL, {_GUITAR_STRUCT} FROM guitars g WHERE g.id NOT IN (SELECT gid FROM m)
"""
GUITAR_PLAYER_COUNTS_SQL = """
SELECT g.id AS guitar_id, g.model, g.make, g.guitarType,
       (SELECT count(DISTINCT p.id) FROM guitar_players p WHERE list_contains(p.guitars, g.id)) AS n_players
FROM guitars g
"""
BAND_SIZES_SQL = """
SELECT b.id AS band_id, b.name AS band_name,
       (SELECT count(*) FROM guitar_players p WHERE p.band = b.id) AS n_players
FROM bands b
"""
