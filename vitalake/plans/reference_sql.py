"""DuckDB SQL stating what the queries return, used by the test suite as an independent check.

The SQL runs over views named after the raw tables (certificates, terms, consultations,
claims, pathologies, model_replies, coded_notes). It uses the default parameters: as_of
2025-10-01 and the run timestamp at midnight UTC of that day. Each constant is named
for the query whose rows it states.
"""

from __future__ import annotations

from vitalake.functions.naming import snake_case
from vitalake.sources.schemas import RAW_SCHEMAS

RUN_TS = "TIMESTAMP '2025-10-01 00:00:00'"
AS_OF_YEAR = 2025


def claim_date(col: str) -> str:
    """The claim date rule: whole-number serials 1..2958465, else d/M/yyyy, else null."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN "
        f"(CASE WHEN TRY_CAST({t} AS BIGINT) BETWEEN 1 AND 2958465 "
        f"THEN DATE '1899-12-30' + CAST({t} AS INTEGER) END) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)"
    )


def amount(col: str) -> str:
    """Amount text: trim, drop '.', ',' as decimal point, decimal(18,2)."""
    return f"TRY_CAST(replace(replace(trim({col}), '.', ''), ',', '.') AS DECIMAL(18,2))"


def normal_code(col: str) -> str:
    t = f"upper(trim({col}))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[A-Z][0-9]{{2}}') OR regexp_full_match({t}, '[A-Z][0-9]{{2}}\\.[0-9A-Z]{{1,4}}') "
        f"THEN {t} WHEN regexp_full_match({t}, '[A-Z][0-9]{{3,6}}') THEN substr({t}, 1, 3) || '.' || substr({t}, 4) END)"
    )


def iso(col: str) -> str:
    return f"CAST({col} AS DATE)"


SILVER_MEMBERS = f"""
SELECT id AS member_id, nombre AS full_name, email,
       CAST({AS_OF_YEAR} - year({iso('fecha_nacimiento')}) AS BIGINT) AS age, ciudad AS city,
       {iso('fecha_nacimiento')} AS birth_date, numero_certificado AS certificate_number, sexo AS gender,
       {RUN_TS} AS _ingested_at, 'certificates.parquet' AS _source_file
FROM certificates
"""

SILVER_CLAIMS = f"""
SELECT SINIESTRO AS claim_id, STATE AS state, CIE10 AS cie10_code, DIAGNOSIS AS diagnosis,
       {claim_date('FECHA_OCURRIDO')} AS occurrence_date, {claim_date('FECHA_PAGO')} AS payment_date,
       CAUSA AS cause, TIPO_PAGO AS payment_type, CLASF_PROV AS provider_classification,
       NumCertificado AS certificate_number, {RUN_TS} AS _ingested_at, 'claims.parquet' AS _source_file
FROM claims
"""

SILVER_TERMS = f"""
SELECT id AS term_id, certificate_number AS member_id, {iso('fecha_inicio_vigencia')} AS start_date,
       {iso('fecha_fin_periodo')} AS end_date,
       CAST(date_diff('day', {iso('fecha_inicio_vigencia')}, {iso('fecha_fin_periodo')}) AS BIGINT) AS duration_days,
       {RUN_TS} AS _ingested_at, 'terms.parquet' AS _source_file
FROM terms
"""

SILVER_VISITS = f"""
SELECT id AS consulta_id, certificate_number AS member_id, {iso('fecha_consulta')} AS consultation_date,
       specialty, placed_by AS doctor_id, closure AS closure_json,
       {RUN_TS} AS _ingested_at, 'consultations.parquet' AS _source_file
FROM consultations
"""


def _ws_trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def reply_body(reply: str) -> str:
    t = _ws_trim(reply)
    inner = (
        f"(CASE WHEN contains({t}, '```json') THEN split_part(substr({t}, instr({t}, '```json') + 7), '```', 1) "
        f"WHEN contains({t}, '```') THEN split_part(substr({t}, instr({t}, '```') + 3), '```', 1) ELSE {t} END)"
    )
    return _ws_trim(inner)


def body_columns(reply: str = "reply", error: str = "error") -> str:
    """SELECT-list fragment adding ``_body`` (fence-stripped reply) and ``_obj`` (one JSON object)."""
    body = f"CASE WHEN {error} IS NULL AND {reply} IS NOT NULL THEN {reply_body(reply)} END"
    return (
        f"{body} AS _body, "
        f"CASE WHEN ({body}) IS NOT NULL AND starts_with({body}, '{{') AND ends_with({body}, '}}') "
        f"AND json_valid({body}) THEN json_type({body}) = 'OBJECT' ELSE false END AS _obj"
    )


def parsed_reply_select(reply: str = "reply", error: str = "error", label: str = "model extraction") -> str:
    """SELECT-list fragment computing the four parsed fields from the ``body_columns`` columns."""
    failed = f"({error} IS NOT NULL OR {reply} IS NULL)"
    ok = f"(NOT {failed} AND _obj)"
    conf_text = "json_extract_string(_body, '$.confidence')"
    conf = (f"(CASE WHEN json_type(_body, '$.confidence') IS NULL THEN 70 "
            f"WHEN regexp_full_match({conf_text}, '-?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(TRY_CAST({conf_text} AS DECIMAL(20,1)) AS INTEGER) END)")
    return (
        f"CASE WHEN {ok} THEN json_extract_string(_body, '$.diagnosis_text') END AS extracted_diagnosis, "
        f"CASE WHEN {ok} THEN json_extract_string(_body, '$.cie10_code') END AS extracted_cie10, "
        f"CAST(CASE WHEN {ok} THEN {conf} ELSE 0 END AS INTEGER) AS confidence_score, "
        f"CASE WHEN {failed} THEN coalesce({error}, 'no reply from the model') "
        f"WHEN NOT _obj THEN 'reply is not a single JSON object' ELSE '{label}' END AS extraction_reasoning"
    )


LATEST_REPLIES = """
SELECT consulta_id, reply, error, replied_at FROM model_replies
QUALIFY row_number() OVER (PARTITION BY consulta_id ORDER BY replied_at DESC) = 1
"""

PARSE_REPLIES = f"""
WITH b AS (SELECT *, {body_columns()} FROM model_replies)
SELECT consulta_id, replied_at, {parsed_reply_select()} FROM b
"""

INFER_DIAGNOSES = f"""
WITH v AS (SELECT consulta_id, member_id, consultation_date, specialty FROM ({SILVER_VISITS}) WHERE closure_json IS NOT NULL),
r AS ({LATEST_REPLIES}),
b AS (SELECT v.*, r.reply, r.error, {body_columns('r.reply', 'r.error')} FROM v LEFT JOIN r USING (consulta_id))
SELECT consulta_id, member_id, consultation_date, specialty, {parsed_reply_select()}, {RUN_TS} AS _extracted_at FROM b
"""

EXTRACTION_SUMMARY = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE extracted_cie10 IS NOT NULL AND extracted_cie10 <> '') AS with_code,
       count(*) FILTER (WHERE confidence_score > 70) AS high_confidence
FROM ({INFER_DIAGNOSES})
"""

SILVER_DIAGNOSES = f"""
SELECT id AS diagnosis_id, code AS cie10_code, name AS diagnosis_name, {RUN_TS} AS _ingested_at,
       'pathologies.parquet' AS _source_file FROM pathologies
"""


def bronze(table: str) -> str:
    """A raw table with its lineage columns."""
    return f"SELECT *, {RUN_TS} AS _ingested_at, '{table}.parquet' AS _source_file FROM {table}"


INGEST_CERTIFICATES = bronze("certificates")
INGEST_TERMS = bronze("terms")
INGEST_CONSULTATIONS = bronze("consultations")
INGEST_CLAIMS = bronze("claims")
INGEST_PATHOLOGIES = bronze("pathologies")

LOAD_BRONZE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{t}.parquet' AS source_file, count(*) AS row_count, {RUN_TS} AS ingested_at FROM {t}"
    for t in ("certificates", "terms", "consultations", "claims", "pathologies"))


def age_band(col: str) -> str:
    return (f"CASE WHEN {col} < 65 THEN '<65' WHEN {col} BETWEEN 65 AND 74 THEN '65-74' "
            f"WHEN {col} BETWEEN 75 AND 84 THEN '75-84' ELSE '85+' END")


def band(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'unknown' WHEN {col} > 80 THEN 'high' "
            f"WHEN {col} >= 50 THEN 'medium' ELSE 'low' END")


DIM_MEMBERS = f"""
SELECT member_id AS member_key, member_id, certificate_number, full_name, email, age,
       {age_band('age')} AS age_group, birth_date, city, gender, {RUN_TS} AS _ingested_at
FROM ({SILVER_MEMBERS})
"""

INTERACTION_EVENTS = f"""
WITH m AS (SELECT member_id, certificate_number FROM ({SILVER_MEMBERS})),
v AS ({SILVER_VISITS}), c AS ({SILVER_CLAIMS}), t AS ({SILVER_TERMS})
SELECT 'CONSULTA' AS interaction_type, CAST(v.consulta_id AS VARCHAR) AS interaction_id, v.member_id,
       m.certificate_number, v.consultation_date AS interaction_date, v.specialty, v.doctor_id,
       CAST(NULL AS VARCHAR) AS cie10_code, CAST(NULL AS VARCHAR) AS claim_id, v.closure_json
FROM v LEFT JOIN m ON v.member_id = m.member_id
UNION ALL
SELECT 'SINIESTRO', c.claim_id, m.member_id, c.certificate_number, c.occurrence_date, NULL, NULL,
       c.cie10_code, c.claim_id, NULL
FROM c LEFT JOIN m ON c.certificate_number = m.certificate_number
UNION ALL
SELECT 'INICIO_MEMBRESIA', CAST(t.term_id AS VARCHAR), t.member_id, m.certificate_number, t.start_date,
       NULL, NULL, NULL, NULL, NULL
FROM t LEFT JOIN m ON t.member_id = m.member_id
"""

FACT_CLINICAL_INTERACTIONS = f"""
SELECT row_number() OVER (ORDER BY interaction_date NULLS LAST, interaction_id NULLS LAST, interaction_type,
         member_id NULLS LAST, certificate_number NULLS LAST, specialty NULLS LAST, doctor_id NULLS LAST,
         cie10_code NULLS LAST, claim_id NULLS LAST, closure_json NULLS LAST) AS interaction_key,
       interaction_type, interaction_id, member_id, certificate_number, interaction_date, specialty, doctor_id,
       cie10_code, claim_id, closure_json, {RUN_TS} AS _ingested_at,
       CAST(year(interaction_date) AS BIGINT) AS year, CAST(month(interaction_date) AS BIGINT) AS month,
       CAST(dayofweek(interaction_date) AS BIGINT) AS day_of_week
FROM ({INTERACTION_EVENTS})
"""


def completed_age(birth: str, on: str) -> str:
    return (f"(year({on}) - year({birth}) - CASE WHEN month({on}) < month({birth}) OR "
            f"(month({on}) = month({birth}) AND day({on}) < day({birth})) THEN 1 ELSE 0 END)")


def _dim_diagnoses(true_age: bool) -> str:
    claim_age = completed_age("m.birth_date", "c.occurrence_date") if true_age else "m.age"
    inf_age = completed_age("m.birth_date", "i.consultation_date") if true_age else "m.age"
    return f"""
WITH m AS (SELECT member_id, certificate_number, age, birth_date FROM ({SILVER_MEMBERS})),
cat AS (SELECT DISTINCT code AS cie10_code, name AS diagnosis_name FROM pathologies WHERE code IS NOT NULL),
occ AS (
  SELECT c.cie10_code, m.member_id, {claim_age} AS age, c.occurrence_date AS d
  FROM ({SILVER_CLAIMS}) c LEFT JOIN m ON c.certificate_number = m.certificate_number WHERE c.cie10_code IS NOT NULL
  UNION ALL
  SELECT i.extracted_cie10, i.member_id, {inf_age}, i.consultation_date
  FROM ({INFER_DIAGNOSES}) i LEFT JOIN m ON i.member_id = m.member_id WHERE i.extracted_cie10 IS NOT NULL),
st AS (SELECT cie10_code, count(DISTINCT member_id) AS p, count(member_id) AS o, sum(age) AS s, count(age) AS n,
              min(age) AS mn, max(age) AS mx, min(d) AS fd, max(d) AS ld FROM occ GROUP BY cie10_code)
SELECT row_number() OVER (ORDER BY cat.cie10_code, cat.diagnosis_name) AS diagnosis_key, cat.cie10_code,
       cat.diagnosis_name, substr(cat.cie10_code, 1, 1) AS cie10_category,
       CAST(coalesce(p, 0) AS BIGINT) AS total_patients, CAST(coalesce(o, 0) AS BIGINT) AS total_occurrences,
       CAST(CASE WHEN n > 0 THEN ((20 * s + n) // (2 * n)) / 10.0 END AS DOUBLE) AS avg_age_at_diagnosis,
       CAST(mn AS BIGINT) AS min_age_at_diagnosis, CAST(mx AS BIGINT) AS max_age_at_diagnosis,
       fd AS first_occurrence_date, ld AS last_occurrence_date, {RUN_TS} AS _created_at
FROM cat LEFT JOIN st ON cat.cie10_code = st.cie10_code
"""


DIM_DIAGNOSES = _dim_diagnoses(False)
DIM_DIAGNOSES_TRUE_AGE = _dim_diagnoses(True)

CATALOG_CONTEXT = """
WITH e AS (SELECT DISTINCT code, name FROM pathologies WHERE code IS NOT NULL ORDER BY code, name LIMIT 50)
SELECT coalesce(string_agg('- ' || code || ': ' || name, chr(10) ORDER BY code, name), '') AS context,
       CAST(count(*) AS INTEGER) AS entries FROM e
"""

VALIDATE_INFERRED = f"""
SELECT {band('confidence_score')} AS confidence_band,
       coalesce(extracted_cie10 IN (SELECT code FROM pathologies WHERE code IS NOT NULL), false) AS in_catalog,
       count(*) AS extractions
FROM ({INFER_DIAGNOSES}) WHERE extracted_cie10 IS NOT NULL AND extracted_cie10 <> '' GROUP BY 1, 2
"""

INFERRED_BY_VISIT = f"SELECT DISTINCT * FROM ({INFER_DIAGNOSES})"

UPSERT_INFERRED_DIAGNOSES = INFERRED_BY_VISIT

EXTRACTION_AGREEMENT = f"""
WITH j AS (SELECT i.*, c.cie10_code AS coder FROM ({INFERRED_BY_VISIT}) i JOIN coded_notes c USING (consulta_id))
SELECT {band('confidence_score')} AS confidence_band, count(*) AS labelled,
       count(*) FILTER (WHERE extracted_cie10 <> '' AND extracted_cie10 = coder) AS exact_matches,
       count(*) FILTER (WHERE extracted_cie10 <> '' AND substr(extracted_cie10, 1, 3) = substr(coder, 1, 3)) AS category_matches,
       count(*) FILTER (WHERE extracted_cie10 <> '' AND extracted_cie10 = coder) / count(*) AS exact_rate
FROM j GROUP BY 1
"""

CONFIDENCE_CALIBRATION = f"""
WITH j AS (SELECT i.*, c.cie10_code AS coder FROM ({INFERRED_BY_VISIT}) i JOIN coded_notes c USING (consulta_id)
           WHERE confidence_score IS NOT NULL)
SELECT CAST(least(floor(confidence_score / 10) * 10, 90) AS INTEGER) AS bucket, count(*) AS labelled,
       avg(confidence_score) AS mean_confidence,
       avg(CASE WHEN extracted_cie10 = coder THEN 1.0 ELSE 0.0 END) AS exact_rate
FROM j GROUP BY 1
"""

SPECIALTY_DIAGNOSIS_MIX = f"""
WITH c AS (SELECT upper(trim(specialty)) AS specialty, substr(upper(trim(extracted_cie10)), 1, 3) AS category
           FROM ({INFERRED_BY_VISIT}) WHERE extracted_cie10 IS NOT NULL AND upper(trim(extracted_cie10)) <> ''),
g AS (SELECT specialty, category, count(*) AS visits FROM c GROUP BY 1, 2)
SELECT specialty, category, visits, visits / sum(visits) OVER (PARTITION BY specialty) AS share FROM g
"""

CHECK_UNIQUE = """
SELECT 'certificates' AS table_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM certificates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'terms', CAST(id AS VARCHAR), count(*) FROM terms WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'consultations', CAST(id AS VARCHAR), count(*) FROM consultations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'claims', SINIESTRO, count(*) FROM claims WHERE SINIESTRO IS NOT NULL GROUP BY SINIESTRO HAVING count(*) > 1
UNION ALL SELECT 'pathologies', CAST(id AS VARCHAR), count(*) FROM pathologies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'model_replies', CAST(consulta_id AS VARCHAR), count(*) FROM model_replies WHERE consulta_id IS NOT NULL GROUP BY consulta_id HAVING count(*) > 1
UNION ALL SELECT 'coded_notes', CAST(consulta_id AS VARCHAR), count(*) FROM coded_notes WHERE consulta_id IS NOT NULL GROUP BY consulta_id HAVING count(*) > 1
"""


def _orphans(child: str, col: str, parent: str, key: str) -> str:
    return (f"SELECT '{child}.{col}' AS relationship, CAST({col} AS BIGINT) AS key_value, count(*) AS child_rows "
            f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) "
            f"GROUP BY {col}")


CHECK_RELATIONSHIPS = " UNION ALL ".join([
    _orphans("terms", "certificate_number", "certificates", "id"),
    _orphans("consultations", "certificate_number", "certificates", "id"),
    _orphans("claims", "NumCertificado", "certificates", "numero_certificado"),
    _orphans("model_replies", "consulta_id", "consultations", "id"),
    _orphans("coded_notes", "consulta_id", "consultations", "id"),
])

CHECK_NON_EMPTY = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {t}"
    for t in ("certificates", "terms", "consultations", "claims", "pathologies", "model_replies", "coded_notes"))

CHECK_ACCEPTED_VALUES = """
SELECT 'certificates' AS table_name, 'sexo' AS column_name, sexo AS value, count(*) AS rows FROM certificates
WHERE sexo IS NOT NULL AND sexo NOT IN ('M', 'F') GROUP BY sexo
UNION ALL SELECT 'claims', 'CAUSA', CAUSA, count(*) FROM claims
WHERE CAUSA IS NOT NULL AND CAUSA NOT IN ('ENFERMEDAD', 'ACCIDENTE') GROUP BY CAUSA
UNION ALL SELECT 'claims', 'TIPO_PAGO', TIPO_PAGO, count(*) FROM claims
WHERE TIPO_PAGO IS NOT NULL AND TIPO_PAGO NOT IN ('PAGO DIRECTO', 'REEMBOLSO') GROUP BY TIPO_PAGO
"""

CHECK_BUSINESS_RULES = f"""
SELECT 'term_start_before_end' AS rule, count(*) FILTER (WHERE NOT (start_date < end_date)) AS failures,
       count(*) FILTER (WHERE NOT (start_date < end_date)) = 0 AS passed FROM ({SILVER_TERMS})
UNION ALL
SELECT 'member_age_at_least_65', count(*) FILTER (WHERE NOT (age >= 65)),
       count(*) FILTER (WHERE NOT (age >= 65)) = 0 FROM ({SILVER_MEMBERS})
"""

VALID_TERMS = f"""
SELECT member_id, start_date, end_date FROM ({SILVER_TERMS})
WHERE member_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date
"""

COVERAGE_SPELLS = f"""
WITH r AS (SELECT *, max(end_date) OVER (PARTITION BY member_id ORDER BY start_date, end_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM ({VALID_TERMS})),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach THEN 1 ELSE 0 END)
                 OVER (PARTITION BY member_id ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS sp FROM r),
s AS (SELECT member_id, min(start_date) AS spell_start, max(end_date) AS spell_end, count(*) AS terms
      FROM g GROUP BY member_id, sp)
SELECT member_id, row_number() OVER (PARTITION BY member_id ORDER BY spell_start) AS spell_no, spell_start,
       spell_end, terms FROM s
"""

COVERAGE_GAPS = f"""
WITH s AS ({COVERAGE_SPELLS}),
l AS (SELECT member_id, lag(spell_end) OVER (PARTITION BY member_id ORDER BY spell_no) AS gap_start,
             spell_start AS gap_end FROM s)
SELECT member_id, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) AS BIGINT) AS gap_days
FROM l WHERE gap_start IS NOT NULL
"""

CLAIMS_OUTSIDE_COVERAGE = f"""
WITH c AS (SELECT claim_id, certificate_number, occurrence_date FROM ({SILVER_CLAIMS}) WHERE occurrence_date IS NOT NULL),
m AS (SELECT member_id, certificate_number FROM ({SILVER_MEMBERS})), t AS ({VALID_TERMS})
SELECT c.claim_id, m.member_id, c.occurrence_date FROM c JOIN m ON c.certificate_number = m.certificate_number
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.member_id = m.member_id AND c.occurrence_date >= t.start_date
                  AND c.occurrence_date < t.end_date)
"""

RENEWAL_COHORTS = f"""
WITH p AS (SELECT member_id, min(start_date) AS f, count(DISTINCT start_date) AS n FROM ({SILVER_TERMS})
           WHERE member_id IS NOT NULL AND start_date IS NOT NULL GROUP BY member_id)
SELECT CAST(year(f) AS INTEGER) AS cohort_year, count(*) AS members, count(*) FILTER (WHERE n >= 2) AS renewed,
       count(*) FILTER (WHERE n >= 2) / count(*) AS renewal_rate FROM p GROUP BY 1
"""

MEMBER_STATUS = f"""
WITH a AS (SELECT member_id, count(DISTINCT term_id) AS n FROM ({SILVER_TERMS})
           WHERE start_date <= DATE '2025-10-01' AND DATE '2025-10-01' < end_date GROUP BY member_id)
SELECT m.member_id, m.certificate_number, coalesce(a.n, 0) > 0 AS is_active, CAST(coalesce(a.n, 0) AS BIGINT) AS active_terms
FROM ({SILVER_MEMBERS}) m LEFT JOIN a ON m.member_id = a.member_id
"""

LAGS = f"""
SELECT provider_classification, CAST(date_diff('day', occurrence_date, payment_date) AS BIGINT) AS lag
FROM ({SILVER_CLAIMS}) WHERE occurrence_date IS NOT NULL AND payment_date IS NOT NULL
"""

PAYMENT_LAG_STATS = f"""
SELECT provider_classification, count(*) AS claims, avg(lag) AS mean_lag,
       CAST(quantile_cont(lag, 0.5) AS DOUBLE) AS median_lag, max(lag) AS max_lag,
       avg(CASE WHEN lag > 90 THEN 1.0 ELSE 0.0 END) AS late_share
FROM ({LAGS}) GROUP BY provider_classification
"""

LATE_CLAIMS = f"""
WITH c AS (SELECT CVE_MES, CASE WHEN regexp_full_match(CVE_MES, '[0-9]{{6}}') THEN
             CAST(substr(CVE_MES, 1, 4) AS BIGINT) * 12 + CAST(substr(CVE_MES, 5, 2) AS BIGINT) END
             - (year({claim_date('FECHA_OCURRIDO')}) * 12 + month({claim_date('FECHA_OCURRIDO')})) AS m FROM claims)
SELECT CVE_MES AS accounting_month, count(*) AS booked, count(*) FILTER (WHERE m >= 3) AS late,
       CAST(max(m) AS BIGINT) AS max_months_late FROM c GROUP BY CVE_MES
"""

TOP_CODES_BY_STATE = """
WITH g AS (SELECT STATE AS state, CIE10 AS cie10_code, count(*) AS claims FROM claims WHERE CIE10 IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY claims DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5
"""

CLAIM_WINNERS = f"""
SELECT * FROM (
  SELECT SINIESTRO AS claim_id, STATE AS state, CIE10 AS cie10_code, DIAGNOSIS AS diagnosis,
         {claim_date('FECHA_OCURRIDO')} AS occurrence_date, {claim_date('FECHA_PAGO')} AS payment_date,
         CAUSA AS cause, TIPO_PAGO AS payment_type, CLASF_PROV AS provider_classification,
         NumCertificado AS certificate_number, CVE_MES AS accounting_month, OCURRIDO, PAGOS, COASEGURO, DEDUCIBLE
  FROM claims WHERE SINIESTRO IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY accounting_month DESC NULLS LAST,
                           payment_date DESC NULLS LAST, PAGOS DESC NULLS LAST, state DESC NULLS LAST,
                           cie10_code DESC NULLS LAST, diagnosis DESC NULLS LAST, occurrence_date DESC NULLS LAST,
                           cause DESC NULLS LAST, payment_type DESC NULLS LAST,
                           provider_classification DESC NULLS LAST, certificate_number DESC NULLS LAST,
                           OCURRIDO DESC NULLS LAST, COASEGURO DESC NULLS LAST, DEDUCIBLE DESC NULLS LAST) = 1
"""

DEDUPLICATE_CLAIMS = f"""
SELECT claim_id, state, cie10_code, diagnosis, occurrence_date, payment_date, cause, payment_type,
       provider_classification, certificate_number, accounting_month FROM ({CLAIM_WINNERS})
"""

PROVIDER_MONTHLY_PAID = f"""
SELECT provider_classification, accounting_month, count(*) AS claims,
       CAST(sum({amount('PAGOS')}) AS DECIMAL(18,2)) AS paid, CAST(sum({amount('OCURRIDO')}) AS DECIMAL(18,2)) AS incurred
FROM ({CLAIM_WINNERS}) GROUP BY 1, 2
"""

CLAIM_UTILIZATION = f"""
SELECT provider_classification, CAST(year(occurrence_date) AS INTEGER) AS occurrence_year, count(*) AS claims,
       CAST(sum({amount('OCURRIDO')}) AS DECIMAL(18,2)) AS incurred, CAST(sum({amount('PAGOS')}) AS DECIMAL(18,2)) AS paid,
       CAST(sum({amount('COASEGURO')}) AS DECIMAL(18,2)) AS coinsurance,
       CAST(sum({amount('DEDUCIBLE')}) AS DECIMAL(18,2)) AS deductible
FROM ({CLAIM_WINNERS}) GROUP BY 1, 2
"""

ORPHAN_CLAIMS = f"""
WITH c AS (SELECT CLASF_PROV AS provider_classification,
                  CASE WHEN NumCertificado IS NULL THEN 'null_certificate'
                       WHEN NumCertificado NOT IN (SELECT numero_certificado FROM certificates WHERE numero_certificado IS NOT NULL)
                       THEN 'unknown_certificate' END AS reason, PAGOS FROM claims)
SELECT provider_classification, reason, count(*) AS claim_rows, CAST(sum({amount('PAGOS')}) AS DECIMAL(18,2)) AS paid
FROM c WHERE reason IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_CERTIFICATES = """
WITH h AS (SELECT numero_certificado, list_sort(list(DISTINCT id)) AS member_ids FROM certificates
           WHERE numero_certificado IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2)
SELECT h.numero_certificado, CAST(len(member_ids) AS BIGINT) AS members, member_ids,
       (SELECT count(*) FROM claims c WHERE c.NumCertificado = h.numero_certificado) AS claim_rows FROM h
"""

_CHAPTER = ("CASE WHEN n IS NULL THEN NULL WHEN substr(n, 1, 1) IN ('A', 'B') THEN 'infectious' "
            "WHEN substr(n, 1, 1) IN ('C', 'D') THEN 'neoplasms' WHEN substr(n, 1, 1) = 'E' THEN 'endocrine' "
            "WHEN substr(n, 1, 1) = 'I' THEN 'circulatory' WHEN substr(n, 1, 1) = 'J' THEN 'respiratory' "
            "WHEN substr(n, 1, 1) = 'M' THEN 'musculoskeletal' WHEN substr(n, 1, 1) = 'Z' THEN 'risk_factors' "
            "ELSE 'other' END")

CLASSIFY_CODES = f"""
WITH g AS (SELECT CIE10 AS raw_code, count(*) AS rows FROM claims WHERE CIE10 IS NOT NULL GROUP BY 1),
n AS (SELECT *, upper(trim(raw_code)) AS t, {normal_code('raw_code')} AS n FROM g)
SELECT raw_code,
       CASE WHEN regexp_full_match(t, '[A-Z][0-9]{{2}}') THEN 'category'
            WHEN regexp_full_match(t, '[A-Z][0-9]{{2}}\\.[0-9A-Z]{{1,4}}') THEN 'dotted'
            WHEN regexp_full_match(t, '[A-Z][0-9]{{3,6}}') THEN 'undotted' ELSE 'invalid' END AS code_format,
       n AS normalized_code, {_CHAPTER} AS chapter_group, rows FROM n
"""

NORMALIZED_CODE_MATCHING = f"""
WITH cat AS (SELECT DISTINCT code FROM pathologies WHERE code IS NOT NULL),
c AS (SELECT CASE WHEN CIE10 IS NULL THEN 'null' WHEN CIE10 IN (SELECT code FROM cat) THEN 'exact'
                  WHEN {normal_code('CIE10')} IN (SELECT code FROM cat) THEN 'normalized' ELSE 'unmatched' END AS s
      FROM claims)
SELECT s AS match_status, count(*) AS rows FROM c GROUP BY 1
"""

AGE_AT_EVENT = f"""
SELECT c.claim_id, m.member_id, c.occurrence_date, m.birth_date,
       CAST({completed_age('m.birth_date', 'c.occurrence_date')} AS BIGINT) AS age_at_event
FROM ({SILVER_CLAIMS}) c JOIN ({SILVER_MEMBERS}) m ON c.certificate_number = m.certificate_number
"""

DIAGNOSIS_INCIDENCE = f"""
WITH p AS (SELECT c.cie10_code, count(DISTINCT m.member_id) AS patients
           FROM ({SILVER_CLAIMS}) c JOIN ({SILVER_MEMBERS}) m ON c.certificate_number = m.certificate_number
           WHERE c.cie10_code IS NOT NULL GROUP BY 1),
t AS (SELECT count(DISTINCT member_id) AS members FROM ({SILVER_MEMBERS}))
SELECT cie10_code, patients, members, patients * 1000.0 / members AS incidence_per_1000 FROM p, t WHERE patients > 0
"""

AGE_BAND_UTILIZATION = f"""
WITH d AS ({DIM_MEMBERS}),
c AS (SELECT certificate_number, count(*) AS n FROM ({CLAIM_WINNERS}) WHERE certificate_number IS NOT NULL GROUP BY 1)
SELECT age_group, upper(trim(gender)) AS gender, count(*) AS members, CAST(coalesce(sum(n), 0) AS BIGINT) AS claims,
       coalesce(sum(n), 0) / count(*) AS claims_per_member
FROM d LEFT JOIN c ON d.certificate_number = c.certificate_number GROUP BY 1, 2
"""

MEMBER_360 = f"""
WITH d AS ({DIM_MEMBERS}),
t AS (SELECT member_id, count(DISTINCT term_id) AS n, min(start_date) AS f, max(start_date) AS l FROM ({SILVER_TERMS}) GROUP BY 1),
v AS (SELECT member_id, count(DISTINCT consulta_id) AS n, min(consultation_date) AS f, max(consultation_date) AS l
      FROM ({SILVER_VISITS}) GROUP BY 1),
c AS (SELECT certificate_number, count(DISTINCT claim_id) AS n, min(occurrence_date) AS f, max(occurrence_date) AS l
      FROM ({SILVER_CLAIMS}) GROUP BY 1),
s AS ({MEMBER_STATUS})
SELECT d.member_id, d.age_group, coalesce(t.n, 0) AS terms, coalesce(v.n, 0) AS visits, coalesce(c.n, 0) AS claims,
       least(t.f, v.f, c.f) AS first_event_date, greatest(t.l, v.l, c.l) AS last_event_date, s.is_active
FROM d LEFT JOIN t ON d.member_id = t.member_id LEFT JOIN v ON d.member_id = v.member_id
LEFT JOIN c ON d.certificate_number = c.certificate_number LEFT JOIN s ON d.member_id = s.member_id
"""

SEASONALITY = f"""
SELECT interaction_type, CAST(year(interaction_date) AS BIGINT) AS year, CAST(quarter(interaction_date) AS BIGINT) AS quarter,
       CAST(month(interaction_date) AS BIGINT) AS month, count(*) AS interactions
FROM ({INTERACTION_EVENTS}) GROUP BY ALL
"""

PATIENT_JOURNEY = f"""
WITH f AS ({FACT_CLINICAL_INTERACTIONS})
SELECT member_id, interaction_key, interaction_type, interaction_date,
       row_number() OVER w AS event_seq, lag(interaction_type) OVER w AS prev_interaction_type,
       CAST(date_diff('day', lag(interaction_date) OVER w, interaction_date) AS BIGINT) AS days_since_prev
FROM f WHERE member_id IS NOT NULL
WINDOW w AS (PARTITION BY member_id ORDER BY interaction_date NULLS LAST, interaction_key)
"""

DEDUPLICATE_CONSULTATIONS = f"""
SELECT DISTINCT consulta_id, member_id, consultation_date, specialty, doctor_id, closure_json FROM ({SILVER_VISITS})
"""

DOCTOR_WORKLOAD = f"""
SELECT doctor_id, CAST(date_trunc('month', consultation_date) AS DATE) AS month, count(DISTINCT consulta_id) AS visits,
       count(DISTINCT member_id) AS patients, count(DISTINCT upper(trim(specialty))) AS specialties
FROM ({DEDUPLICATE_CONSULTATIONS}) GROUP BY 1, 2
"""

VISIT_TO_CLAIM_CONVERSION = f"""
WITH v AS (SELECT consulta_id, member_id, consultation_date, upper(trim(specialty)) AS specialty
           FROM ({DEDUPLICATE_CONSULTATIONS})),
c AS (SELECT m.member_id, w.occurrence_date FROM ({CLAIM_WINNERS}) w
      JOIN ({SILVER_MEMBERS}) m ON w.certificate_number = m.certificate_number WHERE w.occurrence_date IS NOT NULL),
x AS (SELECT v.*, EXISTS (SELECT 1 FROM c WHERE c.member_id = v.member_id
                          AND c.occurrence_date BETWEEN v.consultation_date AND v.consultation_date + 30) AS conv FROM v)
SELECT specialty, count(DISTINCT consulta_id) AS visits, count(DISTINCT consulta_id) FILTER (WHERE conv) AS converted,
       count(DISTINCT consulta_id) FILTER (WHERE conv) / count(DISTINCT consulta_id) AS rate FROM x GROUP BY 1
"""

REPEAT_CLAIMS_30D = f"""
WITH w AS (SELECT claim_id, certificate_number, cie10_code, occurrence_date FROM ({CLAIM_WINNERS})
           WHERE certificate_number IS NOT NULL AND cie10_code IS NOT NULL AND occurrence_date IS NOT NULL),
p AS (SELECT a.claim_id, a.certificate_number, a.cie10_code, a.occurrence_date, b.claim_id AS prior_claim_id,
             CAST(date_diff('day', b.occurrence_date, a.occurrence_date) AS BIGINT) AS days_since_prior
      FROM w a JOIN w b ON a.certificate_number = b.certificate_number AND a.cie10_code = b.cie10_code
      AND b.occurrence_date BETWEEN a.occurrence_date - 30 AND a.occurrence_date
      AND (b.occurrence_date < a.occurrence_date OR b.claim_id < a.claim_id))
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY days_since_prior, prior_claim_id) = 1
"""

COMORBIDITY_PAIRS = f"""
WITH h AS (SELECT DISTINCT m.member_id, substr({normal_code('w.cie10_code')}, 1, 3) AS cat
           FROM ({CLAIM_WINNERS}) w JOIN ({SILVER_MEMBERS}) m ON w.certificate_number = m.certificate_number
           WHERE {normal_code('w.cie10_code')} IS NOT NULL)
SELECT a.cat AS category_a, b.cat AS category_b, count(*) AS members
FROM h a JOIN h b ON a.member_id = b.member_id AND a.cat < b.cat GROUP BY 1, 2 HAVING count(*) >= 5
"""

APPROX_PATIENTS_PER_CODE_EXACT = """
SELECT CIE10 AS cie10_code, count(*) AS rows, count(DISTINCT NumCertificado) AS est_certificates
FROM claims WHERE CIE10 IS NOT NULL GROUP BY 1
"""

QUARANTINE_CLAIMS = f"""
WITH c AS (SELECT *, NumCertificado IN (SELECT numero_certificado FROM certificates WHERE numero_certificado IS NOT NULL) AS known,
                  {claim_date('FECHA_OCURRIDO')} AS o, {claim_date('FECHA_PAGO')} AS p FROM claims)
SELECT SINIESTRO AS claim_id, 'bad_occurrence_date' AS reason, FECHA_OCURRIDO AS raw_value FROM c WHERE o IS NULL
UNION ALL SELECT SINIESTRO, 'bad_payment_date', FECHA_PAGO FROM c WHERE p IS NULL
UNION ALL SELECT SINIESTRO, 'missing_code', CIE10 FROM c WHERE CIE10 IS NULL OR trim(CIE10) = ''
UNION ALL SELECT SINIESTRO, 'unknown_certificate', CAST(NumCertificado AS VARCHAR) FROM c WHERE NumCertificado IS NULL OR NOT known
UNION ALL SELECT SINIESTRO, 'paid_before_occurred', FECHA_PAGO FROM c WHERE o IS NOT NULL AND p IS NOT NULL AND p < o
"""


def _coverage(name: str, left: str, key: str, member_key: str) -> str:
    return (f"SELECT '{name}' AS join_name, count(*) AS left_rows, count(*) FILTER (WHERE coalesce(k.n, 0) = 0) AS unmatched_rows, "
            f"count(*) FILTER (WHERE k.n >= 2) AS multi_matched_rows FROM ({left}) l LEFT JOIN "
            f"(SELECT {member_key} AS k, count(*) AS n FROM ({SILVER_MEMBERS}) WHERE {member_key} IS NOT NULL GROUP BY 1) k "
            f"ON l.{key} = k.k")


KEY_COVERAGE = " UNION ALL ".join([
    _coverage("visits_members", SILVER_VISITS, "member_id", "member_id"),
    _coverage("claims_members", SILVER_CLAIMS, "certificate_number", "certificate_number"),
    _coverage("terms_members", SILVER_TERMS, "member_id", "member_id"),
    _coverage("inferred_members", INFER_DIAGNOSES, "member_id", "member_id"),
])

RECONCILE_COUNTS = f"""
WITH e AS (SELECT interaction_type, count(*) AS n FROM ({INTERACTION_EVENTS}) GROUP BY 1),
s AS (SELECT 'CONSULTA' AS t, (SELECT count(*) FROM consultations) AS n
      UNION ALL SELECT 'INICIO_MEMBRESIA', (SELECT count(*) FROM terms)
      UNION ALL SELECT 'SINIESTRO', (SELECT count(*) FROM claims))
SELECT 'interactions_' || s.t AS check_name, s.n AS source_rows, coalesce(e.n, 0) AS target_rows,
       coalesce(e.n, 0) - s.n AS difference FROM s LEFT JOIN e ON s.t = e.interaction_type
UNION ALL
SELECT 'claim_codes_in_catalog', count(*),
       count(*) FILTER (WHERE CIE10 IN (SELECT code FROM pathologies WHERE code IS NOT NULL)),
       count(*) FILTER (WHERE CIE10 IN (SELECT code FROM pathologies WHERE code IS NOT NULL)) - count(*)
FROM claims WHERE CIE10 IS NOT NULL
"""


CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM {t}"
    for t, schema in RAW_SCHEMAS.items() for c in schema.fieldNames())

STANDARDIZE_CLAIM_COLUMNS = "SELECT " + ", ".join(
    f'"{c}" AS {snake_case(c)}' for c in RAW_SCHEMAS["claims"].fieldNames()) + " FROM claims"

APPROX_FREQUENT_CODES = """
WITH g AS (SELECT CVE_MES AS accounting_month, CIE10 AS cie10_code, count(*) AS est_rows FROM claims
           WHERE CIE10 IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, sum(est_rows) OVER (PARTITION BY accounting_month) AS month_rows FROM g)
SELECT accounting_month, cie10_code, est_rows, CAST(month_rows AS BIGINT) AS month_rows FROM m
WHERE est_rows >= month_rows * 0.05
"""

_LAYER_TABLES = {
    "certificates": "certificates", "terms": "terms", "consultations": "consultations", "claims": "claims",
    "pathologies": "pathologies", "silver_members": "sm", "silver_terms": "st", "silver_consultations": "sv",
    "silver_claims": "sc", "silver_diagnoses": "sd", "fact_clinical_interactions": "fact",
    "dim_members": "dm", "dim_diagnoses": "dd",
}


def _quality_report() -> str:
    from vitalake.plans.quality import LAYER_CHECKS

    parts = []
    for layer, table, col, check in LAYER_CHECKS:
        t = _LAYER_TABLES[table]
        if check == "not_null":
            failures = f"(SELECT count(*) FROM {t} WHERE \"{col}\" IS NULL)"
        elif check == "unique":
            failures = (f"(SELECT count(*) FROM (SELECT \"{col}\" FROM {t} WHERE \"{col}\" IS NOT NULL "
                        f"GROUP BY 1 HAVING count(*) > 1))")
        else:
            failures = (f"(SELECT count(*) FROM {t} WHERE {col} IS NOT NULL AND {col} NOT IN "
                        f"(SELECT member_id FROM dm WHERE member_id IS NOT NULL))")
        parts.append(f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{col}' AS column_name, "
                     f"'{check}' AS check_name, CAST({failures} AS BIGINT) AS failures")
    return (f"WITH sm AS ({SILVER_MEMBERS}), st AS ({SILVER_TERMS}), sv AS ({SILVER_VISITS}), sc AS ({SILVER_CLAIMS}), "
            f"sd AS ({SILVER_DIAGNOSES}), fact AS ({FACT_CLINICAL_INTERACTIONS}), dm AS ({DIM_MEMBERS}), "
            f"dd AS ({DIM_DIAGNOSES}), r AS ({' UNION ALL '.join(parts)}) SELECT *, failures = 0 AS passed FROM r")


QUALITY_REPORT = _quality_report()
FULL_REFRESH = QUALITY_REPORT

ENFORCE_QUALITY_POLICY = f"""
WITH r AS ({QUALITY_REPORT}),
l AS (SELECT layer, count(*) FILTER (WHERE NOT passed) AS failed_checks FROM r GROUP BY layer)
SELECT layer, failed_checks, CASE WHEN layer = 'silver' THEN 'warn' ELSE 'error' END AS severity,
       CASE WHEN failed_checks = 0 THEN 'pass' WHEN layer = 'silver' THEN 'warn' ELSE 'fail' END AS verdict FROM l
"""

MEMBER_IDENTITY_RESOLUTION = """
WITH RECURSIVE l AS (
  SELECT id AS node, 'c:' || CAST(numero_certificado AS VARCHAR) AS value FROM certificates
  WHERE id IS NOT NULL AND numero_certificado IS NOT NULL
  UNION SELECT id, 'e:' || lower(trim(email)) FROM certificates WHERE id IS NOT NULL AND email IS NOT NULL),
e AS (SELECT DISTINCT a.node AS x, b.node AS y FROM l a JOIN l b ON a.value = b.value),
r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
c AS (SELECT n.id AS member_id, coalesce(min(r.y), n.id) AS cluster_id
      FROM (SELECT DISTINCT id FROM certificates WHERE id IS NOT NULL) n LEFT JOIN r ON r.x = n.id GROUP BY n.id)
SELECT member_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""

EXPAND_CLOSURE_NOTES = f"""
WITH v AS (SELECT consulta_id, {_ws_trim('closure_json')} AS t FROM ({SILVER_VISITS}) WHERE closure_json IS NOT NULL),
o AS (SELECT consulta_id, t, CASE WHEN starts_with(t, '{{') AND ends_with(t, '}}') AND json_valid(t)
                               THEN json_type(t) = 'OBJECT' ELSE false END AS is_obj FROM v),
k AS (SELECT consulta_id, CASE WHEN is_obj THEN t END AS j FROM o),
s AS (SELECT consulta_id, j,
        CASE WHEN j IS NULL THEN 0
             WHEN regexp_full_match(json_extract_string(j, '$.version'), '-?[0-9]+(\\.0+)?')
                  AND TRY_CAST(TRY_CAST(json_extract_string(j, '$.version') AS DECIMAL(20,1)) AS INTEGER) = 2
                  AND json_type(j, '$.nota') = 'OBJECT' THEN 2
             WHEN json_type(j, '$.motivo') IS NOT NULL THEN 1 ELSE 0 END AS note_version FROM k)
SELECT consulta_id, CAST(note_version AS INTEGER) AS note_version,
       CASE note_version WHEN 1 THEN json_extract_string(j, '$.motivo') WHEN 2 THEN json_extract_string(j, '$.nota.motivo_consulta') END AS reason,
       CASE note_version WHEN 1 THEN json_extract_string(j, '$.exploracion') WHEN 2 THEN json_extract_string(j, '$.nota.hallazgos') END AS findings,
       CASE note_version WHEN 1 THEN json_extract_string(j, '$.plan')
            WHEN 2 THEN array_to_string(CAST(json_extract(j, '$.nota.indicaciones') AS VARCHAR[]), '; ') END AS plan,
       CASE note_version WHEN 2 THEN json_extract_string(j, '$.nota.impresion') END AS impression
FROM s
"""

STREAM_DAILY_CONSULTATIONS = """
SELECT d AS visit_date, upper(trim(specialty)) AS specialty, count(DISTINCT id) AS visits
FROM (SELECT *, CAST(try_strptime(fecha_consulta, '%Y-%m-%d') AS DATE) AS d FROM consultations)
WHERE d IS NOT NULL AND recorded_at <= CAST(d AS TIMESTAMP) + INTERVAL 90 DAY GROUP BY 1, 2
"""

STREAM_NOTE_EXTRACTION = f"""
SELECT consulta_id, member_id, consultation_date, specialty, extracted_diagnosis, extracted_cie10, confidence_score
FROM ({INFERRED_BY_VISIT})
"""

UPSERT_INFERRED_DIAGNOSES = f"""
WITH cut AS (SELECT max(f) AS c FROM (SELECT consulta_id, min(replied_at) AS f FROM model_replies GROUP BY 1)),
v AS (SELECT DISTINCT consulta_id, member_id, consultation_date, specialty FROM ({SILVER_VISITS})
      WHERE closure_json IS NOT NULL),
r AS ({LATEST_REPLIES}),
b AS (SELECT v.*, r.reply, r.error, r.replied_at, {body_columns('r.reply', 'r.error')} FROM v LEFT JOIN r USING (consulta_id))
SELECT consulta_id, member_id, consultation_date, specialty, {parsed_reply_select()},
       CASE WHEN replied_at > (SELECT c FROM cut) THEN {RUN_TS} + INTERVAL 1 DAY ELSE {RUN_TS} END AS _extracted_at
FROM b
"""

CLAIM_COVERAGE_CONTEXT = f"""
WITH c AS (SELECT claim_id, certificate_number, occurrence_date FROM ({SILVER_CLAIMS}) WHERE occurrence_date IS NOT NULL),
m AS (SELECT member_id, certificate_number FROM ({SILVER_MEMBERS})), s AS ({COVERAGE_SPELLS}),
cm AS (SELECT c.claim_id, m.member_id, c.occurrence_date FROM c JOIN m ON c.certificate_number = m.certificate_number)
SELECT cm.claim_id, cm.member_id, cm.occurrence_date, s.spell_no, s.spell_start,
       CAST(date_diff('day', s.spell_start, cm.occurrence_date) AS BIGINT) AS days_into_spell
FROM cm LEFT JOIN s ON s.member_id = cm.member_id AND cm.occurrence_date >= s.spell_start AND cm.occurrence_date < s.spell_end
"""

PROVIDER_PAID_TREND = f"""
WITH g AS (SELECT provider_classification, accounting_month, count(*) AS claims,
                  CAST(sum({amount('PAGOS')}) AS DECIMAL(18,2)) AS paid FROM ({CLAIM_WINNERS}) GROUP BY 1, 2),
w AS (SELECT *, sum(CAST(paid * 100 AS HUGEINT)) OVER r AS cents, count(paid) OVER r AS n,
                  lag(paid) OVER (PARTITION BY provider_classification ORDER BY accounting_month) AS prev
           FROM g WINDOW r AS (PARTITION BY provider_classification ORDER BY accounting_month
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT provider_classification, accounting_month, claims, paid,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(20,0)) * 0.01 END
           AS paid_3m_avg,
       CAST(paid - prev AS DECIMAL(18,2)) AS paid_change
FROM w
"""

CLAIMS_INGEST_RECONCILIATION = """
SELECT coalesce(m.accounting_month, c.accounting_month) AS accounting_month, coalesce(files, 0) AS files,
       CAST(coalesce(announced, 0) AS BIGINT) AS announced_rows, coalesce(received, 0) AS received_rows,
       CAST(coalesce(announced, 0) - coalesce(received, 0) AS BIGINT) AS missing_rows,
       coalesce(files, 0) > 0 AND coalesce(announced, 0) = coalesce(received, 0) AS is_complete
FROM (SELECT accounting_month, count(*) AS files, sum(row_count) AS announced FROM claims_manifest GROUP BY 1) m
FULL JOIN (SELECT CVE_MES AS accounting_month, count(*) AS received FROM claims GROUP BY 1) c
  ON m.accounting_month = c.accounting_month
"""

PROVIDER_COST_OUTLIERS = f"""
WITH p AS (SELECT provider_classification, accounting_month, claim_id, {amount('PAGOS')} AS paid
           FROM ({CLAIM_WINNERS}) WHERE {amount('PAGOS')} > 0),
t AS (SELECT provider_classification, median(CAST(paid AS DOUBLE)) AS typical_paid FROM p GROUP BY 1),
m AS (SELECT provider_classification, accounting_month, CAST(sum(paid) AS DECIMAL(18,2)) AS month_paid FROM p GROUP BY 1, 2)
SELECT provider_classification, accounting_month, claim_id, paid, typical_paid,
       CAST(paid AS DOUBLE) / typical_paid AS times_typical, month_paid
FROM p JOIN t USING (provider_classification) JOIN m USING (provider_classification, accounting_month)
WHERE paid > 10 * CAST(typical_paid AS DECIMAL(21,3))
"""

MEMBER_COST_CONCENTRATION = f"""
WITH c AS (SELECT year(occurrence_date) AS year, certificate_number, sum({amount('PAGOS')}) AS cost FROM ({CLAIM_WINNERS})
           WHERE occurrence_date IS NOT NULL AND {amount('PAGOS')} IS NOT NULL
             AND certificate_number IN (SELECT numero_certificado FROM certificates) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY cost DESC) AS place,
             count(*) OVER (PARTITION BY year) AS n, sum(cost) OVER (PARTITION BY year) AS total FROM c)
SELECT CAST(year AS INTEGER) AS year, top_percent, count(*) AS members, CAST(min(cost) AS DECIMAL(18,2)) AS min_cost,
       CAST(sum(cost) AS DECIMAL(18,2)) AS paid,
       CASE WHEN any_value(total) <> 0 THEN CAST(sum(cost) AS DOUBLE) / CAST(any_value(total) AS DOUBLE) END AS paid_share
FROM r, (VALUES (1), (5), (10), (20)) v(top_percent) WHERE place <= (n * top_percent + 99) // 100 GROUP BY year, top_percent
"""

CLAIM_EVENTS = f"""
SELECT claim_id, m.id AS member_id, certificate_number, cie10_code, occurrence_date AS interaction_date,
       year(occurrence_date) AS year, month(occurrence_date) AS month, dayofweek(occurrence_date) AS day_of_week
FROM ({SILVER_CLAIMS}) LEFT JOIN certificates m ON numero_certificado = certificate_number
"""

CLAIM_HISTORY = f"""
WITH v AS ({CLAIM_WINNERS.replace("PARTITION BY claim_id ORDER BY accounting_month DESC NULLS LAST,",
                                  "PARTITION BY claim_id, accounting_month ORDER BY")}),
p AS (SELECT *, {amount('PAGOS')} AS amount FROM v)
SELECT claim_id, row_number() OVER w AS version, accounting_month AS valid_from, lead(accounting_month) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY claim_id) AS is_current, payment_date, amount AS paid,
       amount - lag(amount) OVER w AS paid_change
FROM p WINDOW w AS (PARTITION BY claim_id ORDER BY accounting_month NULLS FIRST)
"""

CARE_EPISODES = f"""
WITH e AS (
  SELECT certificate_number AS member_id, {iso('fecha_consulta')} AS d, 1 AS visit, 0 AS claim, 0 AS paid
  FROM (SELECT DISTINCT id, certificate_number, fecha_consulta FROM consultations)
  WHERE certificate_number IN (SELECT id FROM certificates)
  UNION ALL
  SELECT m.id, occurrence_date, 0, 1, {amount('PAGOS')} FROM ({CLAIM_WINNERS}) JOIN certificates m ON numero_certificado = certificate_number),
s AS (SELECT *, coalesce(d - lag(d) OVER (PARTITION BY member_id ORDER BY d) > 30, true) AS starts FROM e WHERE d IS NOT NULL),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY member_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS episode_no FROM s)
SELECT member_id, episode_no, min(d) AS start_date, max(d) AS end_date, sum(visit) AS visits, sum(claim) AS claims,
       coalesce(sum(paid), 0) AS paid FROM n GROUP BY 1, 2
"""

OUTSTANDING_CLAIMS_ESTIMATE = f"""
WITH w AS ({CLAIM_WINNERS.replace("FROM claims WHERE", "FROM claims WHERE CVE_MES < '202510' AND")}),
p AS (
  SELECT date_trunc('quarter', occurrence_date) AS q, {amount('PAGOS')} AS paid,
         date_diff('quarter', occurrence_date, CAST(strptime(accounting_month, '%Y%m') AS DATE)) AS k FROM w),
c AS (SELECT q, k, sum(paid) AS paid FROM p WHERE paid IS NOT NULL AND k >= 0 GROUP BY ALL),
t AS (
  SELECT a.q, date_diff('quarter', a.q, DATE '2025-07-01') AS age, k.k, coalesce((SELECT sum(paid) FROM c WHERE c.q = a.q AND c.k <= k.k), 0) AS total
  FROM (SELECT DISTINCT q FROM c) a, (SELECT unnest(range(0, 400)) AS k) k WHERE k.k <= date_diff('quarter', a.q, DATE '2025-07-01')),
f AS (
  SELECT a.k, CASE WHEN sum(a.total) = 0 THEN 1 ELSE sum(b.total)::DOUBLE / sum(a.total)::DOUBLE END AS factor
  FROM t a JOIN t b ON a.q = b.q AND b.k = a.k + 1 GROUP BY a.k),
e AS (
  SELECT q, total, total::DOUBLE * coalesce((SELECT product(factor) FROM f WHERE f.k >= age), 1) AS expected FROM t WHERE k = age)
SELECT CAST(q AS DATE) AS occurrence_quarter, total AS paid, expected AS expected_total,
       CAST(round(expected - total::DOUBLE) AS DECIMAL(18,0)) AS outstanding FROM e
"""

SEED_COLUMNS = {
    "certificates": "id nombre* email* edad ciudad* fecha_nacimiento* numero_certificado sexo*",
    "terms": "id certificate_number fecha_inicio_vigencia* fecha_fin_periodo*",
    "consultations": "id certificate_number fecha_consulta* specialty* placed_by* closure* recorded_at",
    "claims": "SINIESTRO* STATE* CIE10* DIAGNOSIS* FECHA_OCURRIDO* FECHA_PAGO* FECHA_PRIMERGASTO* OCURRIDO* PAGOS* COASEGURO* "
              "IVAREC* DEDUCIBLE* CAUSA* CVE_MES* MES_CONT* TIPO_PAGO* CLASF_PROV* NumCertificado",
    "pathologies": "id code* name*",
}

# Text columns carry a star; their empty texts are null in a delimited file.
LOAD_SEED_FILES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c.rstrip('*')}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count, "
    f"count(DISTINCT v) AS distinct_values, {'coalesce(sum(length(v)), 0)' if c.endswith('*') else 'NULL'} AS characters "
    f"FROM (SELECT {'nullif(' + c[:-1] + ', \'\')' if c.endswith('*') else c} AS v FROM {table})"
    for table, columns in SEED_COLUMNS.items() for c in columns.split())

COST_PER_MEMBER_MONTH = f"""
WITH d AS (
  SELECT member_id, year(fecha_nacimiento::DATE) AS born,
         unnest(range(spell_start, least(spell_end, DATE '2025-10-01'), INTERVAL 1 DAY))::DATE AS day
  FROM ({COVERAGE_SPELLS}) JOIN certificates ON id = member_id),
c AS (
  SELECT claim_id, occurrence_date AS day, any_value({amount('PAGOS')}) AS paid, min(d.member_id) AS member_id
  FROM ({CLAIM_WINNERS}) JOIN certificates ON numero_certificado = certificate_number
  JOIN d ON d.member_id = id AND d.day = occurrence_date GROUP BY 1, 2),
e AS (
  SELECT day, born, 1 AS covered, 0 AS claim, 0 AS paid FROM d UNION ALL
  SELECT day, year(fecha_nacimiento::DATE), 0, 1, paid FROM c JOIN certificates ON id = member_id WHERE paid IS NOT NULL),
g AS (
  SELECT date_trunc('month', day)::DATE AS month,
         CASE WHEN year(day) - born < 65 THEN '<65' WHEN year(day) - born < 75 THEN '65-74'
              WHEN year(day) - born < 85 THEN '75-84' ELSE '85+' END AS age_group,
         sum(covered) AS covered_days, sum(claim) AS claims, sum(paid) AS paid FROM e GROUP BY ALL)
SELECT *, paid::DOUBLE / (covered_days / day(last_day(month))) AS paid_per_member_month FROM g
"""

PURGE_EXPIRED_MEMBERS = f"""
WITH d AS (
  SELECT member_id, unnest([start_date, end_date]) AS day FROM ({SILVER_TERMS}) UNION ALL
  SELECT member_id, consultation_date FROM ({SILVER_VISITS}) UNION ALL
  SELECT id, occurrence_date FROM ({SILVER_CLAIMS}) JOIN certificates ON numero_certificado = certificate_number),
x AS (SELECT member_id FROM d JOIN certificates ON id = member_id GROUP BY 1 HAVING max(day) < DATE '2024-10-01'),
v AS (SELECT id FROM consultations WHERE certificate_number IN (FROM x)),
r AS (
  SELECT 'certificates' AS table_name, id IN (FROM x) AS gone FROM certificates UNION ALL
  SELECT 'terms', certificate_number IN (FROM x) FROM terms UNION ALL
  SELECT 'consultations', certificate_number IN (FROM x) FROM consultations UNION ALL
  SELECT 'claims', NumCertificado IN (SELECT numero_certificado FROM certificates WHERE id IN (FROM x))
         AND NumCertificado NOT IN (SELECT numero_certificado FROM certificates WHERE id NOT IN (FROM x)) FROM claims UNION ALL
  SELECT 'model_replies', consulta_id IN (FROM v) FROM model_replies UNION ALL
  SELECT 'coded_notes', consulta_id IN (FROM v) FROM coded_notes)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_removed,
       count(*) - count(*) FILTER (gone) AS rows_after FROM r GROUP BY 1
"""
