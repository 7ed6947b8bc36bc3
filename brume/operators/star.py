"""The city, instant and reading star: dimensions, key joins and upserts.

Each merge is a pure function ``(target, source) -> new target``: a join of the
target with the source on the natural key (null-safe where a key part may be
null), choosing by a source-present flag, so that an incoming NULL overwrites a
value. Rows the source lacks pass through unchanged; nothing is deleted. New
rows get ids from ``rank_rows`` after the target's largest id, in natural-key
order, so a replay inserts nothing and keeps every id.

Join strategies are left to the planner and adaptive execution: the city
dimension is small and is broadcast at run time when its measured size allows;
the time dimension and the facts grow with the data and are shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume import schemas
from brume.functions.timefmt import calendar_columns, weekday_columns
from brume.operators.numbering import rank_rows
from brume.schemas import MEASURES

FACT_VALUES = ["aqi", *MEASURES]
READING_VALUES = ["latitude", "longitude", "aqi", *MEASURES]


def empty_table(spark, name: str) -> DataFrame:
    """An empty star table with its fixed schema."""
    return spark.createDataFrame([], schemas.STAR_TABLES[name])


def load_source(clean: DataFrame, order: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a city, one per (ville, pays, instant) with nulls equal.

    ``clean``: typed clean rows (instant as TIMESTAMP). When ``order`` columns are
    given (``file_name``, ``line_no`` for an export), the greatest row per key wins.
    """
    located = clean.filter(F.col("ville").isNotNull())
    cols = [f.name for f in schemas.CLEAN_TYPED.fields]
    if not order:
        return located.select(*cols)
    keys = ["ville", "pays", "timestamp_utc"]
    payload = [c for c in cols if c not in keys]
    winner = F.max(F.struct(*order, *payload)).alias("_w")
    return located.groupBy(*keys).agg(winner).select(
        *[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in cols]
    )


def unlocated_rows(clean: DataFrame) -> DataFrame:
    """Clean rows without a city: kept in the clean table, left out of the star."""
    return clean.filter(F.col("ville").isNull())


def distinct_locations(source: DataFrame) -> DataFrame:
    """One row per (ville, pays) with the coordinates of its latest reading."""
    latest = F.max(F.struct("timestamp_utc", "latitude", "longitude")).alias("_l")
    return source.filter(F.col("ville").isNotNull()).groupBy("ville", "pays").agg(latest).select(
        "ville", "pays",
        F.col("_l.latitude").alias("latitude"),
        F.col("_l.longitude").alias("longitude"),
        F.col("_l.timestamp_utc").alias("last_seen"),
    )


def time_attributes(instants: DataFrame) -> DataFrame:
    """Calendar attributes of each instant (column ``timestamp_utc``), in dimension order."""
    cal = calendar_columns("timestamp_utc")
    wd = weekday_columns("timestamp_utc")
    return instants.select(
        "timestamp_utc", cal["date"].alias("date"), cal["heure"].alias("heure"),
        wd["jour_semaine"].alias("jour_semaine"), wd["est_weekend"].alias("est_weekend"),
        cal["mois"].alias("mois"), cal["annee"].alias("annee"),
    )


def build_time_dimension(source: DataFrame) -> DataFrame:
    """One row per distinct observed second with its calendar attributes (no id)."""
    return time_attributes(source.select("timestamp_utc").filter(F.col("timestamp_utc").isNotNull()).distinct())


def _max_id(df: DataFrame, col: str) -> int:
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


class Merge:
    """A merge's new target, the rows it inserts, and its key counts.

    New rows are numbered only when ``inserted`` or ``table`` is first used, so
    a caller that needs only the counts never assigns ids.
    """

    def __init__(self, kept: DataFrame, fresh: DataFrame, order: list, id_column: str, start: int,
                 columns: list[str], counts: DataFrame):
        self._kept, self._fresh, self._order = kept, fresh, order
        self._id, self._start, self._columns = id_column, start, columns
        self._inserted: DataFrame | None = None
        self.counts = counts

    @property
    def inserted(self) -> DataFrame:
        if self._inserted is None:
            numbered = rank_rows(self._fresh, self._order, self._id, start=self._start)
            self._inserted = numbered.select(*self._columns)
        return self._inserted

    @property
    def table(self) -> DataFrame:
        return self._kept.select(*self._columns).unionByName(self.inserted)

    @property
    def new_keys(self) -> DataFrame:
        return self._fresh


def _key_counts(joined: DataFrame, src, tgt, source_key: list) -> DataFrame:
    """One row: source keys absent from the target, present in it, and untouched target rows."""
    return joined.agg(
        F.count_if(~tgt).alias("new"),
        F.count_distinct(F.when(tgt & src, F.struct(*source_key))).alias("matched"),
        F.count_if(tgt & ~src).alias("untouched"),
    )


def upsert_locations(target: DataFrame, locations: DataFrame) -> Merge:
    """Inserts new (nom, pays); a match takes the source coordinates and keeps its id."""
    t = target.alias("t")
    s = locations.select("ville", "pays", "latitude", "longitude").withColumn("_src", F.lit(True)).alias("s")
    cond = F.col("t.nom").eqNullSafe(F.col("s.ville")) & F.col("t.pays").eqNullSafe(F.col("s.pays"))
    joined = t.join(s, cond, "full")
    src = F.col("s._src").isNotNull()
    tgt = F.col("t.ville_id").isNotNull() | F.col("t.nom").isNotNull()
    kept = joined.filter(tgt).select(
        F.col("t.ville_id").alias("ville_id"), F.col("t.nom").alias("nom"), F.col("t.pays").alias("pays"),
        F.when(src, F.col("s.latitude")).otherwise(F.col("t.latitude")).alias("latitude"),
        F.when(src, F.col("s.longitude")).otherwise(F.col("t.longitude")).alias("longitude"),
    )
    fresh = joined.filter(~tgt).select(
        F.col("s.ville").alias("nom"), F.col("s.pays").alias("pays"),
        F.col("s.latitude").alias("latitude"), F.col("s.longitude").alias("longitude"),
    )
    return Merge(kept, fresh, [F.col("nom").asc(), F.col("pays").asc_nulls_last()], "ville_id",
                 _max_id(target, "ville_id"), schemas.DIM_VILLE.fieldNames(),
                 _key_counts(joined, src, tgt, [F.col("s.ville"), F.col("s.pays")]))


def insert_new_times(target: DataFrame, instants: DataFrame, last_id: int | None = None) -> Merge:
    """Inserts unseen instants with their attributes; existing rows never change.

    New ids follow ``last_id``, or the target's greatest id when it isn't given.
    """
    src_keys = instants.select("timestamp_utc").filter(F.col("timestamp_utc").isNotNull()).distinct()
    # Instants compress to a few bytes, and tasks sized by bytes would hold millions of them in memory.
    tasks = int(target.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = target.repartition(tasks, "timestamp_utc").alias("t")
    s = src_keys.withColumn("_src", F.lit(True)).alias("s")
    joined = t.join(s, F.col("t.timestamp_utc") == F.col("s.timestamp_utc"), "full")
    src = F.col("s._src").isNotNull()
    tgt = F.col("t.temps_id").isNotNull() | F.col("t.timestamp_utc").isNotNull()
    fresh = time_attributes(joined.filter(~tgt).select(F.col("s.timestamp_utc").alias("timestamp_utc")))
    return Merge(target, fresh, [F.col("timestamp_utc").asc()], "temps_id",
                 _max_id(target, "temps_id") if last_id is None else last_id,
                 schemas.DIM_TEMPS.fieldNames(), _key_counts(joined, src, tgt, [F.col("s.timestamp_utc")]))


def join_location_key(source: DataFrame, dim_ville: DataFrame) -> DataFrame:
    """Adds ``ville_id`` by (ville = nom, pays) with nulls matching; the greatest id wins."""
    keys = dim_ville.groupBy("nom", "pays").agg(F.max("ville_id").alias("ville_id")).alias("d")
    s = source.alias("s")
    cond = F.col("s.ville").eqNullSafe(F.col("d.nom")) & F.col("s.pays").eqNullSafe(F.col("d.pays"))
    cols = [f.name for f in schemas.CLEAN_TYPED.fields]
    return s.join(keys, cond, "inner").select(F.col("d.ville_id"), *[F.col(f"s.{c}").alias(c) for c in cols])


def join_time_key(keyed: DataFrame, dim_temps: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``temps_id`` by exact instant and projects the eleven fact columns, and ``carry`` from the dimension."""
    times = dim_temps.select("temps_id", "timestamp_utc", *carry)
    return keyed.join(times, "timestamp_utc", "inner").select("ville_id", "temps_id", *FACT_VALUES, *carry)


def upsert_facts(target: DataFrame, facts: DataFrame) -> Merge:
    """Inserts new (ville_id, temps_id); a match takes all nine source values and keeps its id."""
    t = target.alias("t")
    s = facts.select("ville_id", "temps_id", *FACT_VALUES).withColumn("_src", F.lit(True)).alias("s")
    cond = (F.col("t.ville_id") == F.col("s.ville_id")) & (F.col("t.temps_id") == F.col("s.temps_id"))
    joined = t.join(s, cond, "full")
    src = F.col("s._src").isNotNull()
    tgt = F.col("t.fact_id").isNotNull() | F.col("t.ville_id").isNotNull()
    kept = joined.filter(tgt).select(
        F.col("t.fact_id").alias("fact_id"), F.col("t.ville_id").alias("ville_id"),
        F.col("t.temps_id").alias("temps_id"),
        *[F.when(src, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in FACT_VALUES],
    )
    fresh = joined.filter(~tgt).select(
        F.col("s.ville_id").alias("ville_id"), F.col("s.temps_id").alias("temps_id"),
        *[F.col(f"s.{c}").alias(c) for c in FACT_VALUES],
    )
    return Merge(kept, fresh, [F.col("ville_id").asc(), F.col("temps_id").asc()], "fact_id",
                 _max_id(target, "fact_id"), schemas.FACT_AQI.fieldNames(),
                 _key_counts(joined, src, tgt, [F.col("s.ville_id"), F.col("s.temps_id")]))


def star_readings(dim_ville: DataFrame, dim_temps: DataFrame, fact: DataFrame,
                  nan_as_null: bool = False) -> DataFrame:
    """One row per fact joined to its city and instant; facts without both are left out."""
    values = [
        (F.when(F.isnan(F.col(f"f.{m}")), F.lit(None).cast("double")).otherwise(F.col(f"f.{m}"))
         if nan_as_null else F.col(f"f.{m}")).alias(m)
        for m in MEASURES
    ]
    f, v, t = fact.alias("f"), dim_ville.alias("v"), dim_temps.alias("t")
    return (
        f.join(v, F.col("f.ville_id") == F.col("v.ville_id"))
        .join(t, F.col("f.temps_id") == F.col("t.temps_id"))
        .select(
            "f.fact_id", "f.ville_id", "f.temps_id", "v.nom", "v.pays", "v.latitude", "v.longitude",
            "t.timestamp_utc", "t.date", "t.heure", "t.jour_semaine", "t.est_weekend", "t.mois", "t.annee",
            "f.aqi", *values,
        )
    )
