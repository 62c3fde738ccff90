"""Fixed schemas and readers of the scorer's tables.

Every reader takes an explicit path and applies a fixed schema, so a file whose
columns drift fails at read time instead of silently changing a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw metadata fields of one asset listing, in table order.
CATALOG_FIELDS = [
    "uid", "name", "description", "type", "category", "tags", "owner", "audience",
    "approval_status", "publication_stage", "row_count", "column_count",
    "created_date", "publication_date", "last_metadata_updated_date",
    "last_data_updated_date", "update_frequency", "license", "license_url",
    "attribution", "attribution_link", "contact_email", "domain", "permalink",
    "download_count", "visits",
    "info_entidad_sector", "info_entidad_orden", "info_cobertura_geografica",
    "info_idioma", "info_periodo_inicio", "info_periodo_fin", "info_fuente",
    "info_metodologia", "info_unidad_medida", "info_nivel_desagregacion",
    "info_responsable", "info_cargo_responsable", "info_correo_responsable",
    "info_telefono", "info_direccion", "info_palabras_clave", "info_version",
    "info_estado_dato", "info_clasificacion_acceso", "info_base_legal",
    "info_datos_personales", "info_formato_origen", "info_sistema_origen",
    "info_url_documentacion", "info_fecha_revision", "info_observaciones",
    "info_referencia_espacial", "info_granularidad_temporal", "info_conjunto_padre",
    "info_prioridad", "info_frecuencia_revision", "info_cobertura_temporal",
    "info_poblacion_objetivo", "info_tema", "info_notas_calidad",
]

CATALOG_SCHEMA = T.StructType(
    [T.StructField("uid", T.StringType(), False),
     T.StructField("listing_seq", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in CATALOG_FIELDS[1:]]
)

PAGE_FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("uid", T.StringType(), False),
    T.StructField("page_offset", T.LongType(), False),
    T.StructField("page_limit", T.IntegerType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])

# Responses of the catalog resource itself: pages of asset listings.
CATALOG_PAGES_SCHEMA = T.StructType([f for f in PAGE_FETCHES_SCHEMA.fields if f.name != "uid"])

SCORE_COLUMNS = [
    "completeness", "credibility", "freshness", "traceability", "availability",
    "conformity", "understandability", "portability", "consistency", "accuracy",
    "uniqueness",
]

HISTORY_SCHEMA = T.StructType(
    [T.StructField("uid", T.StringType(), False),
     T.StructField("owner", T.StringType(), True),
     T.StructField("category", T.StringType(), True),
     T.StructField("name", T.StringType(), True),
     T.StructField("row_count", T.StringType(), True),
     T.StructField("updated_on", T.DateType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in SCORE_COLUMNS]
    + [T.StructField("run_date", T.DateType(), True)]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

AUDIT_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType(), False),
    T.StructField("message", T.StringType(), True),
])

# The report: six descriptors of a dataset, then the eleven scores.
REPORT_SCHEMA = T.StructType(
    [T.StructField("uid", T.StringType(), False),
     T.StructField("owner", T.StringType(), True),
     T.StructField("category", T.StringType(), True),
     T.StructField("name", T.StringType(), True),
     T.StructField("declared_rows", T.LongType(), True),
     T.StructField("updated_on", T.DateType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in SCORE_COLUMNS]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_page_fetches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)


class Tables:
    """The scorer's input tables inside one folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("asset_catalog"))

    def fetches(self) -> DataFrame:
        return read_page_fetches(self.spark, self.path("page_fetches"))

    def next_fetches(self) -> DataFrame:
        return read_page_fetches(self.spark, self.path("next_fetches"))

    def catalog_pages(self) -> DataFrame:
        return self.spark.read.schema(CATALOG_PAGES_SCHEMA).parquet(self.path("catalog_pages"))

    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("score_history"))

    def audit(self) -> DataFrame:
        return read_audit(self.spark, self.path("audit_log"))
