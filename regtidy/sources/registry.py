"""The registration tables and their explicit schemas.

Raw registration forms (``ficha_raw``) always go through an explicit 35-column
schema so a changed export fails loudly instead of silently changing types.
Registry versions (``cadastro_*``) are read with the schema they were stored with,
because comparing versions is about finding exactly those schema differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, F64, I64 = T.StringType(), T.DateType(), T.TimestampNTZType(), T.DoubleType(), T.LongType()

# The raw registration form, in export order.
RAW_FORM_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id_paciente", S),
    ("sexo", S),
    ("obito", S),
    ("bairro", S),
    ("raca_cor", S),
    ("ocupacao", S),
    ("religiao", S),
    ("luz_eletrica", S),
    ("data_cadastro", TS),
    ("escolaridade", S),
    ("nacionalidade", S),
    ("renda_familiar", S),
    ("data_nascimento", D),
    ("em_situacao_de_rua", S),
    ("frequenta_escola", S),
    ("meios_transporte", S),
    ("doencas_condicoes", S),
    ("identidade_genero", S),
    ("meios_comunicacao", S),
    ("orientacao_sexual", S),
    ("possui_plano_saude", S),
    ("em_caso_doenca_procura", S),
    ("situacao_profissional", S),
    ("vulnerabilidade_social", S),
    ("data_atualizacao_cadastro", TS),
    ("familia_beneficiaria_auxilio_brasil", S),
    ("crianca_matriculada_creche_pre_escola", S),
    ("altura", F64),
    ("peso", F64),
    ("pressao_sistolica", F64),
    ("pressao_diastolica", F64),
    ("n_atendimentos_atencao_primaria", I64),
    ("n_atendimentos_hospital", I64),
    ("updated_at", TS),
    ("tipo", S),
]

RAW_FORM_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FORM_COLUMNS])

# Registry extract (the common ancestor's layout).
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField(n, t, True)
        for n, t in [
            ("id_paciente", S),
            ("ordem", I64),
            ("sexo", S),
            ("bairro", S),
            ("raca_cor", S),
            ("escolaridade", S),
            ("religiao", S),
            ("renda_familiar", S),
            ("data_nascimento", D),
            ("altura", F64),
            ("peso", F64),
            ("pressao_sistolica", F64),
            ("n_atendimentos_hospital", I64),
            ("observacao", S),
            ("updated_at", TS),
        ]
    ]
)

CHANGE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", I64, True),
        T.StructField("id_paciente", S, True),
        T.StructField("acao", S, True),
        T.StructField("alterado_em", TS, True),
        T.StructField("recebido_em", TS, True),
        T.StructField("origem", S, True),
        T.StructField(
            "valores",
            T.ArrayType(T.StructType([T.StructField("coluna", S, True), T.StructField("valor", S, True)])),
            True,
        ),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_id", I64, True),
        T.StructField("nome", S, True),
        T.StructField("formato", S, True),
        T.StructField("recebido_em", TS, True),
        T.StructField("conteudo", S, True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table of a data folder, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_raw_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ficha_raw", RAW_FORM_SCHEMA)


def read_registry(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """One registry version: ``pai`` (parent), ``local`` or ``remoto``."""
    return read_table(spark, data_dir, f"cadastro_{version}")


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ficha_alteracoes", CHANGE_FEED_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "remessa_arquivos", DELIVERY_SCHEMA)
