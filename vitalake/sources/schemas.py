"""Declared schemas of the raw insurer extracts.

Every input is read with one of these, never with inference, so a changed column
type fails the read instead of silently shifting the downstream tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CERTIFICATES = _struct(
    ("id", _L), ("nombre", _S), ("email", _S), ("edad", _I), ("ciudad", _S),
    ("fecha_nacimiento", _S), ("numero_certificado", _L), ("sexo", _S),
)

TERMS = _struct(
    ("id", _L), ("certificate_number", _L), ("fecha_inicio_vigencia", _S), ("fecha_fin_periodo", _S),
)

CONSULTATIONS = _struct(
    ("id", _L), ("certificate_number", _L), ("fecha_consulta", _S), ("specialty", _S),
    ("placed_by", _S), ("closure", _S), ("recorded_at", _TS),
)

# The claims extract: every column is text as delivered, except the certificate number.
CLAIM_TEXT_COLUMNS = [
    "SINIESTRO", "STATE", "CIE10", "DIAGNOSIS", "FECHA_OCURRIDO", "FECHA_PAGO",
    "FECHA_PRIMERGASTO", "OCURRIDO", "PAGOS", "COASEGURO", "IVAREC", "DEDUCIBLE",
    "CAUSA", "CVE_MES", "MES_CONT", "TIPO_PAGO", "CLASF_PROV",
]
CLAIMS = _struct(*[(c, _S) for c in CLAIM_TEXT_COLUMNS], ("NumCertificado", _L))

PATHOLOGIES = _struct(("id", _L), ("code", _S), ("name", _S))

MODEL_REPLIES = _struct(("consulta_id", _L), ("reply", _S), ("error", _S), ("replied_at", _TS))

CODED_NOTES = _struct(("consulta_id", _L), ("cie10_code", _S), ("coder_id", _S), ("coded_at", _TS))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "certificates": CERTIFICATES,
    "terms": TERMS,
    "consultations": CONSULTATIONS,
    "claims": CLAIMS,
    "pathologies": PATHOLOGIES,
    "model_replies": MODEL_REPLIES,
    "coded_notes": CODED_NOTES,
}

# The five warehouse inputs, in load order.
BRONZE_SOURCES = ["certificates", "terms", "consultations", "claims", "pathologies"]
