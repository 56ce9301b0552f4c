"""Explicit schemas and key columns of the datasets shared between jobs.

Schema inference is never used: it turns the ticker ``007`` into a number and lets one badly named
directory fail an entire scan. Column names are the Portuguese ones that analysts already query.
"""

DAY_COLUMN = "data_pregao"

# An index is identified by its storage bucket.
SNAPSHOT_KEY = ["bucket", DAY_COLUMN]
HOLDING_KEY = ["bucket", "ticker"]
FETCH_KEY = ["bucket", "fetched_at"]

# The rolling metrics of a day cover that day and the six calendar days before it.
LOOKBACK_DAYS = 7

# Refinement run states: published successfully, or still in progress. Any other state is a failure.
SUCCEEDED = "SUCCEEDED"
RUNNING = "RUNNING"

# Maps the portfolio service's field names, in their original spelling, to raw column names.
FEED_FIELDS = {
    "cod": "codigo",
    "asset": "acao",
    "type": "tipo",
    "part": "participacao",
    "theoricalQty": "qtd_teorica",
}
RAW_VALUE_COLUMNS = list(FEED_FIELDS.values())
RAW_COLUMNS = ["bucket", "dt", "file_name", "landed_at", *RAW_VALUE_COLUMNS]

# Maps raw column names to their names in the refined table.
BUSINESS_NAMES = {
    "codigo": "ticker",
    "acao": "nome_empresa",
    "tipo": "tipo_acao",
    "participacao": "percentual_part",
}

RAW_SCHEMA = """
    bucket STRING, dt STRING, file_name STRING, landed_at TIMESTAMP_NTZ,
    codigo STRING, acao STRING, tipo STRING, participacao STRING, qtd_teorica STRING
"""

# Raw rows with parsed numeric columns; ``stored_as`` records how the source file stored them.
HISTORY_SCHEMA = """
    bucket STRING, dt STRING, file_name STRING, landed_at TIMESTAMP_NTZ,
    codigo STRING, acao STRING, tipo STRING, participacao DOUBLE, qtd_teorica BIGINT, stored_as STRING
"""

REFINED_SCHEMA = """
    bucket STRING, data_pregao DATE, ticker STRING, nome_empresa STRING, tipo_acao STRING,
    percentual_part DOUBLE, qtd_teorica BIGINT, dt DATE,
    media_movel_part_7d DOUBLE, volatilidade_part_7d DOUBLE,
    total_qtd_por_tipo BIGINT, contagem_papeis_tipo BIGINT
"""

INPUT_SCHEMAS = {
    "raw_snapshots": RAW_SCHEMA,
    "snapshot_redeliveries": RAW_SCHEMA,
    "portfolio_pages": """
        page_id BIGINT, bucket STRING, fetched_at TIMESTAMP_NTZ, page_number INT, http_status INT, body STRING
    """,
    "object_notifications": "delivery_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "refine_runs": """
        run_id BIGINT, bucket STRING, job_date STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,
        state STRING, retry_of BIGINT, error_text STRING
    """,
    "lake_objects": "bucket STRING, object_key STRING, size_bytes BIGINT, last_modified TIMESTAMP_NTZ",
    "index_buckets": "bucket STRING, index_code STRING, enrolled_on DATE, retired_on DATE",
    "market_calendar": "cal_date DATE, is_session BOOLEAN",
}
