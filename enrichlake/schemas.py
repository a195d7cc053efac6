"""Fixed schemas of the warehouse tables and of the landed feed pages.

Column names and label values are Portuguese, as in the source system, whose names the tables keep.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "id_enriquecimento"

FEED_PAGES_DDL = (
    "fetch_id bigint, batch_id bigint, fetcher string, fetched_at timestamp_ntz, "
    "request_page int, request_limit int, http_status int, "
    "meta struct<page:int, limit:int, total_items:bigint, total_pages:int, "
    "has_next:boolean, has_previous:boolean>, "
    "data array<string>, error_body string"
)

# The eight fields of a job record, in table order.
JOB_FIELDS = [
    "id_enriquecimento",
    "id_workspace",
    "nome_workspace",
    "total_contatos",
    "tipo_contato",
    "status_processamento",
    "data_criacao",
    "data_atualizacao",
]

BRONZE_DDL = (
    "id_enriquecimento string, id_workspace string, nome_workspace string, total_contatos int, "
    "tipo_contato string, status_processamento string, "
    "data_criacao timestamp_ntz, data_atualizacao timestamp_ntz, "
    "payload_original string, processado_gold boolean, "
    "dw_ingested_at timestamp_ntz, dw_updated_at timestamp_ntz"
)

GOLD_DDL = (
    "id_enriquecimento string, id_workspace string, nome_workspace string, total_contatos int, "
    "tipo_contato string, status_processamento string, "
    "data_criacao timestamp_ntz, data_atualizacao timestamp_ntz, "
    "duracao_processamento_minutos decimal(10,2), tempo_por_contato_minutos decimal(10,4), "
    "processamento_sucesso boolean, categoria_tamanho_job string, "
    "necessita_reprocessamento boolean, data_atualizacao_dw timestamp_ntz"
)

RUN_LOG_DDL = (
    "id string, workflow_name string, status string, "
    "timestamp_inicio timestamp_ntz, timestamp_fim timestamp_ntz, "
    "quantidade_processada int, quantidade_erros int, mensagem_erro string, detalhes string"
)

QUARANTINE_DDL = (
    "fetch_id bigint, pos int, batch_id bigint, payload_original string, reasons array<string>"
)


_S, _I, _L, _B, _TS = StringType(), IntegerType(), LongType(), BooleanType(), TimestampNTZType()


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in pairs])


FEED_PAGES = _fields(
    ("fetch_id", _L), ("batch_id", _L), ("fetcher", _S), ("fetched_at", _TS),
    ("request_page", _I), ("request_limit", _I), ("http_status", _I),
    ("meta", _fields(("page", _I), ("limit", _I), ("total_items", _L), ("total_pages", _I),
                     ("has_next", _B), ("has_previous", _B))),
    ("data", ArrayType(_S, True)), ("error_body", _S),
)
_JOB = [
    ("id_enriquecimento", _S), ("id_workspace", _S), ("nome_workspace", _S), ("total_contatos", _I),
    ("tipo_contato", _S), ("status_processamento", _S), ("data_criacao", _TS), ("data_atualizacao", _TS),
]
BRONZE = _fields(*_JOB, ("payload_original", _S), ("processado_gold", _B), ("dw_ingested_at", _TS), ("dw_updated_at", _TS))
GOLD = _fields(
    *_JOB,
    ("duracao_processamento_minutos", DecimalType(10, 2)), ("tempo_por_contato_minutos", DecimalType(10, 4)),
    ("processamento_sucesso", _B), ("categoria_tamanho_job", _S), ("necessita_reprocessamento", _B),
    ("data_atualizacao_dw", _TS),
)
RUN_LOG = _fields(
    ("id", _S), ("workflow_name", _S), ("status", _S), ("timestamp_inicio", _TS), ("timestamp_fim", _TS),
    ("quantidade_processada", _I), ("quantidade_erros", _I), ("mensagem_erro", _S), ("detalhes", _S),
)
QUARANTINE = _fields(("fetch_id", _L), ("pos", _I), ("batch_id", _L), ("payload_original", _S), ("reasons", ArrayType(_S, True)))

BRONZE_COLUMNS = BRONZE.fieldNames()
GOLD_COLUMNS = GOLD.fieldNames()
RUN_LOG_COLUMNS = RUN_LOG.fieldNames()

# Table name -> schema, as the layer tables are stored.
LAYER_SCHEMAS = {
    "feed_pages": FEED_PAGES,
    "bronze_jobs": BRONZE,
    "gold_jobs": GOLD,
    "run_log": RUN_LOG,
}
