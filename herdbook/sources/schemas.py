"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

PEDIGREE_DOCS = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("root_pos", T.LongType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("doc", T.StringType()),
])

REGISTRY = T.StructType([
    T.StructField("animal_id", T.LongType()),
    T.StructField("RGN", T.StringType()),
    T.StructField("RGD", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("dataNascimento", T.TimestampNTZType()),
    T.StructField("paiId", T.StringType()),
    T.StructField("maeId", T.StringType()),
])

FLAT_RECORDS = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("RGN", T.StringType()),
    T.StructField("RGD", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("dataNascimento", T.StringType()),
    T.StructField("paiId", T.StringType()),
    T.StructField("maeId", T.StringType()),
])

BATCH_MANIFEST = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("association", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

# Staging rows: the flat record fields after cleaning, plus the resolved identifier.
STAGING_COLUMNS = ["RGN", "RGD", "nome", "sexo", "dataNascimento", "paiId", "maeId", "identificador"]
REGISTRY_COLUMNS = [f.name for f in REGISTRY.fields]

# Columns of a divergence row, in report order.
DIVERGENCE_COLUMNS = [
    "Identificador", "nome", "DataNascimento_Banco", "Sexo_Banco", "DataNascimento_Importacao",
    "Sexo_Importacao", "Divergencia_DataNascimento", "Divergencia_Sexo", "CamposDivergentes",
]
