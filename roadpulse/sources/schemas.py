"""Explicit schemas of the raw inputs and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

ROAD_EDGES = T.StructType([
    T.StructField("u", T.LongType()),
    T.StructField("v", T.LongType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("highway", T.ArrayType(T.StringType())),
    T.StructField("name", T.ArrayType(T.StringType())),
    T.StructField("lanes", T.ArrayType(T.StringType())),
    T.StructField("length", T.DoubleType()),
    T.StructField("geometry", T.ArrayType(T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]))),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("id_reponse", T.LongType()),
    T.StructField("recu_le", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("payload", T.StringType()),
])

# The JSON body of a saved weather response: parallel hourly arrays.
WEATHER_BODY = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
        T.StructField("rain", T.ArrayType(T.DoubleType())),
        T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
        T.StructField("windspeed_10m", T.ArrayType(T.DoubleType())),
        T.StructField("weathercode", T.ArrayType(T.DoubleType())),
        T.StructField("visibility", T.ArrayType(T.DoubleType())),
        T.StructField("cloudcover", T.ArrayType(T.DoubleType())),
    ])),
])

TRAFFIC_READINGS = T.StructType([
    T.StructField("id_lecture", T.LongType()),
    T.StructField("date_heure", T.TimestampNTZType()),
    T.StructField("code_segment", T.StringType()),
    T.StructField("volume_vehicules", T.IntegerType()),
    T.StructField("indice_congestion", T.DoubleType()),
    T.StructField("vitesse_moyenne_kmh", T.DoubleType()),
    T.StructField("flag_incident", T.BooleanType()),
    T.StructField("lot_id", T.StringType()),
    T.StructField("recu_le", T.TimestampNTZType()),
])

_COORD = T.DecimalType(10, 7)

DIM_LIEU = T.StructType([
    T.StructField("id_lieu", T.LongType()),
    T.StructField("code_segment", T.StringType()),
    T.StructField("nom_segment", T.StringType()),
    T.StructField("axe_principal", T.StringType()),
    T.StructField("quartier", T.StringType()),
    T.StructField("arrondissement", T.StringType()),
    T.StructField("commune", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("pays", T.StringType()),
    T.StructField("latitude_debut", _COORD),
    T.StructField("longitude_debut", _COORD),
    T.StructField("latitude_fin", _COORD),
    T.StructField("longitude_fin", _COORD),
    T.StructField("latitude_centre", _COORD),
    T.StructField("longitude_centre", _COORD),
    T.StructField("longueur_km", T.DecimalType(8, 3)),
    T.StructField("nombre_voies", T.ShortType()),
    T.StructField("type_route", T.StringType()),
    T.StructField("capacite_vehicules_h", T.IntegerType()),
    T.StructField("a_feux_circulation", T.BooleanType()),
    T.StructField("a_rond_point", T.BooleanType()),
    T.StructField("est_pont", T.BooleanType()),
    T.StructField("est_axe_critique", T.BooleanType()),
    T.StructField("zone_type", T.StringType()),
    T.StructField("date_debut_validite", T.DateType()),
    T.StructField("date_fin_validite", T.DateType()),
    T.StructField("est_actif", T.BooleanType()),
    T.StructField("version", T.ShortType()),
    T.StructField("source_donnee", T.StringType()),
    T.StructField("date_chargement", T.TimestampNTZType()),
])

FAIT_EMBOUTEILLAGE = T.StructType([
    T.StructField("id_fait", T.LongType()),
    T.StructField("id_temps", T.LongType()),
    T.StructField("id_lieu", T.LongType()),
    T.StructField("id_vehicule", T.LongType()),
    T.StructField("id_evenement", T.LongType()),
    T.StructField("id_trajet", T.LongType()),
    T.StructField("id_capteur", T.LongType()),
    T.StructField("volume_vehicules", T.IntegerType()),
    T.StructField("volume_pce", T.DecimalType(10, 2)),
    T.StructField("densite_vehicules_km", T.DecimalType(10, 3)),
    T.StructField("vitesse_moyenne_kmh", T.DecimalType(8, 2)),
    T.StructField("vitesse_libre_kmh", T.DecimalType(8, 2)),
    T.StructField("indice_congestion", T.DecimalType(8, 4)),
    T.StructField("niveau_service", T.StringType()),
    T.StructField("longueur_bouchon_km", T.DecimalType(8, 3)),
    T.StructField("temps_parcours_min", T.DecimalType(8, 2)),
    T.StructField("temps_reference_min", T.DecimalType(8, 2)),
    T.StructField("delai_supplementaire_min", T.DecimalType(8, 2)),
    T.StructField("flag_incident", T.BooleanType()),
    T.StructField("flag_donnee_manquante", T.BooleanType()),
    T.StructField("date_chargement", T.TimestampNTZType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

# Columns of the fact that must never be null.
FACT_OPTIONAL_COLUMNS = ("id_trajet", "densite_vehicules_km", "batch_id", "ts")

SCHEMAS = {
    "road_edges": ROAD_EDGES,
    "weather_payloads": WEATHER_PAYLOADS,
    "traffic_readings": TRAFFIC_READINGS,
    "dim_lieu": DIM_LIEU,
    "fait_embouteillage": FAIT_EMBOUTEILLAGE,
}
