"""Data quality: completeness, duplicates, anomalies, volumes, constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ferrolens.sources import sql_views as views
from ferrolens.sources.schemas import CLUSTERS, TRAJETS, VILLES

UNKNOWN_SOURCE = "(inconnu)"


def _column_nulls(df: DataFrame, table: str) -> DataFrame:
    """NULL counts of every column of one table in a single scan."""
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                    for i, c in enumerate(names)])
    cells = F.array(*[F.struct(F.lit(c).alias("colonne"), F.col(f"_n{i}").alias("nb_nuls"))
                      for i, c in enumerate(names)])
    long = wide.select("_rows", F.explode(cells).alias("c"))
    return long.select(F.lit(table).alias("source_table"), F.col("c.colonne").alias("colonne"),
                       F.col("c.nb_nuls").cast("long").alias("nb_nuls"),
                       F.col("_rows").cast("long").alias("nb_lignes"),
                       F.coalesce(F.try_divide((F.col("_rows") - F.col("c.nb_nuls"))
                                               .cast("double"), F.col("_rows")), F.lit(1.0))
                       .alias("taux_complet"))


def completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and completeness rate of every column of every given table.

    An empty string or NaN is not NULL; an empty table is complete (1.0).
    """
    parts = [_column_nulls(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("source_table", F.col("nb_nuls").desc(), "colonne")


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Non-NULL trip ids found on more than one row, with their row counts."""
    return (trips.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("nb")).where(F.col("nb") > 1))


def anomalies(trips: DataFrame, villes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Six anomaly counts with a label and a severity, largest first."""
    # One scan of the trips: counts per trip id (partially aggregated before
    # the shuffle), then summed; ids on several rows give the duplicate groups.
    per_id = trips.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("departure_citycode").isNull()).alias("dep"),
        F.count_if(F.col("arrival_citycode").isNull()).alias("arr"),
        F.count_if(F.col("distance_km").isNull()).alias("dist"))
    t = per_id.agg(F.coalesce(F.sum("dep"), F.lit(0)).alias("dep"),
                   F.coalesce(F.sum("arr"), F.lit(0)).alias("arr"),
                   F.coalesce(F.sum("dist"), F.lit(0)).alias("dist"),
                   F.count_if(F.col("trip_id").isNotNull() & (F.col("n") > 1)).alias("dups"))
    loose = clusters.agg(F.count_if(F.col("citycode").isNull()))
    unplaced = villes.agg(F.count_if(F.col("lat_insee").isNull() | F.col("lon_insee").isNull()))

    def item(kind: str, label: str, nb: Column, severity: str) -> Column:
        return F.struct(F.lit(kind).alias("type"), F.lit(label).alias("libelle"),
                        nb.cast("long").alias("nb"), F.lit(severity).alias("severite"))
    rows = t.select(F.explode(F.array(
        item("trip_id_dupliques", "Codes de trajet présents plusieurs fois",
             F.col("dups"), "warn"),
        item("depart_non_resolu", "Départs sans code de commune", F.col("dep"), "warn"),
        item("arrivee_non_resolue", "Arrivées sans code de commune", F.col("arr"), "warn"),
        item("distance_manquante", "Longueur du trajet inconnue", F.col("dist"), "info"),
        item("cluster_non_rattache", "Points de fragilité hors des communes connues", loose.scalar(), "info"),
        item("ville_sans_coordonnees", "Communes impossibles à placer sur la carte", unplaced.scalar(),
             "error"))).alias("a"))
    return rows.select("a.*").orderBy(F.col("nb").desc(), F.col("type").asc())


def volume_by_source(trips: DataFrame, limit: int | None = None) -> DataFrame:
    """Trips per feed source, a NULL source labelled, largest first."""
    out = (trips.groupBy(F.coalesce(F.col("source"), F.lit(UNKNOWN_SOURCE)).alias("cle"))
           .agg(F.count(F.lit(1)).alias("nb")).orderBy(F.col("nb").desc(), F.col("cle").asc()))
    return out.limit(limit) if limit else out


def _key_violations(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One-row counts of rows sharing a key with another row and of NULL keys."""
    shared = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0))))
    nulls = df.agg(F.count_if(F.col(key).isNull()))
    return shared, nulls


def constraint_violations(trajets: DataFrame, villes: DataFrame,
                          clusters: DataFrame) -> DataFrame:
    """Rows breaking a key, a not-null rule, a length bound or the cluster link.

    Exactly seven rows ``source_table, rule, nb``; publishing must stop when
    any count is positive (see :func:`assert_publishable`).
    """
    v_shared, v_nulls = _key_violations(villes, "citycode")
    c_shared, c_nulls = _key_violations(clusters, "row_id")
    t_shared, t_nulls = _key_violations(trajets, "id")
    v = villes.agg(
        F.count_if(F.col("citycode").isNull() | F.col("city_name").isNull()).alias("nn"),
        F.count_if((F.length("citycode") > 10) | (F.length("code_dept") > 3)
                   | (F.length("code_region") > 3) | (F.length("premier_depart_matin") > 8)
                   | (F.length("dernier_depart_ville") > 8)).alias("len"))
    c_nn = clusters.agg(F.count_if(F.col("row_id").isNull() | F.col("city_name").isNull()
                                   | F.col("cluster").isNull()))
    orphans = (clusters.where(F.col("citycode").isNotNull()).select("citycode")
               .join(villes.where(F.col("citycode").isNotNull()).select("citycode").distinct(),
                     "citycode", "left_anti").agg(F.count(F.lit(1))))

    def item(table: str, rule: str, nb: Column) -> Column:
        return F.struct(F.lit(table).alias("source_table"), F.lit(rule).alias("rule"),
                        nb.cast("long").alias("nb"))
    rows = v.select(F.explode(F.array(
        item("villes", "primary_key", v_shared.scalar() + v_nulls.scalar()),
        item("villes", "not_null", F.col("nn")),
        item("villes", "length", F.col("len")),
        item("clusters", "primary_key", c_shared.scalar() + c_nulls.scalar()),
        item("clusters", "not_null", c_nn.scalar()),
        item("clusters", "foreign_key", orphans.scalar()),
        item("trajets", "primary_key", t_shared.scalar() + t_nulls.scalar()))).alias("r"))
    return rows.select("r.*")


def assert_publishable(violations: DataFrame) -> None:
    """Raise when any constraint count is positive (seven rows are collected)."""
    bad = [(r.source_table, r.rule, r.nb) for r in violations.collect() if r.nb]
    if bad:
        detail = ", ".join(f"{t}.{r}={n}" for t, r, n in bad)
        raise ValueError(f"constraint violations block publishing: {detail}")


# --- the same audits in plain SQL over the raw tables, for checking ---

def _completeness_sql() -> str:
    parts = []
    for table, schema, source in (("trajets", TRAJETS, "resolved"), ("villes", VILLES, "communes"),
                                  ("clusters", CLUSTERS, "clusters")):
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS source_table, '{f.name}' AS colonne, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nb_nuls, count(*) AS nb_lignes, "
                f"CASE WHEN count(*) = 0 THEN 1.0 ELSE "
                f"(count(*) - count(*) FILTER (WHERE {f.name} IS NULL)) / count(*) END "
                f"AS taux_complet FROM {source}")
    return views.ALL_LOADED + "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + \
        ")\nORDER BY source_table, nb_nuls DESC, colonne"


COMPLETENESS_SQL = _completeness_sql()

DUPLICATE_TRIP_IDS_SQL = views.TRIPS + """
SELECT trip_id, count(*) AS nb FROM trips WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING count(*) > 1"""

ANOMALIES_SQL = views.ALL_LOADED + """, counts AS (
  SELECT 'trip_id_dupliques' AS type, 'warn' AS severite,
         (SELECT count(*) FROM (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL
                                GROUP BY trip_id HAVING count(*) > 1)) AS nb
  UNION ALL SELECT 'depart_non_resolu', 'warn',
         (SELECT count(*) FROM resolved WHERE departure_citycode IS NULL)
  UNION ALL SELECT 'arrivee_non_resolue', 'warn',
         (SELECT count(*) FROM resolved WHERE arrival_citycode IS NULL)
  UNION ALL SELECT 'distance_manquante', 'info',
         (SELECT count(*) FROM resolved WHERE distance_km IS NULL)
  UNION ALL SELECT 'cluster_non_rattache', 'info',
         (SELECT count(*) FROM clusters WHERE citycode IS NULL)
  UNION ALL SELECT 'ville_sans_coordonnees', 'error',
         (SELECT count(*) FROM communes WHERE lat_insee IS NULL OR lon_insee IS NULL))
SELECT type, nb, severite FROM counts ORDER BY nb DESC, type"""

VOLUME_BY_SOURCE_SQL = views.TRIPS + """
SELECT coalesce(source, '(inconnu)') AS cle, count(*) AS nb FROM trips GROUP BY 1
ORDER BY nb DESC, cle"""


def _key_sql(table: str, key: str) -> str:
    return (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) + "
            f"(SELECT count(*) FROM {table} WHERE {key} IS NULL)")


CONSTRAINT_VIOLATIONS_SQL = views.ALL_LOADED + f"""
SELECT 'villes' AS source_table, 'primary_key' AS rule, {_key_sql('communes', 'citycode')} AS nb
UNION ALL SELECT 'villes', 'not_null',
  (SELECT count(*) FROM communes WHERE citycode IS NULL OR city_name IS NULL)
UNION ALL SELECT 'villes', 'length',
  (SELECT count(*) FROM communes WHERE length(citycode) > 10 OR length(code_dept) > 3
     OR length(code_region) > 3 OR length(premier_depart_matin) > 8
     OR length(dernier_depart_ville) > 8)
UNION ALL SELECT 'clusters', 'primary_key', {_key_sql('clusters', 'row_id')}
UNION ALL SELECT 'clusters', 'not_null',
  (SELECT count(*) FROM clusters WHERE row_id IS NULL OR city_name IS NULL OR cluster IS NULL)
UNION ALL SELECT 'clusters', 'foreign_key',
  (SELECT count(*) FROM clusters c WHERE c.citycode IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM communes v WHERE v.citycode = c.citycode))
UNION ALL SELECT 'trajets', 'primary_key', {_key_sql('resolved', 'id')}"""
