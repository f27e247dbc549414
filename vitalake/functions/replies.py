"""Reading the code-assigning model's replies with JVM-side expressions only.

A reply is accepted when, after removing an optional Markdown code fence, it is exactly
one strict JSON object (double quotes, no trailing text). The object's keys
``diagnosis_text``, ``cie10_code`` and ``confidence`` become columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LABEL = "model extraction"
DEFAULT_CONFIDENCE = 70
NO_REPLY_NOTE = "no reply from the model"
UNPARSEABLE_NOTE = "reply is not a single JSON object"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end_of_reply"
_JSON_FENCE = "```json"
_FENCE = "```"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, newlines included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _after(text: Column, marker: str) -> Column:
    """Text after the first ``marker`` up to the next plain fence, or to the end."""
    rest = F.substring(text, F.instr(text, marker) + len(marker), 1 << 30)
    return F.split_part(rest, F.lit(_FENCE), F.lit(1))


def reply_body(reply: Column) -> Column:
    """Trimmed reply with an optional ```json or ``` fence removed.

    Replies are short; for long texts stage the trimmed text in its own column first.
    """
    text = strip_whitespace(reply)
    body = (
        F.when(text.contains(_JSON_FENCE), _after(text, _JSON_FENCE))
        .when(text.contains(_FENCE), _after(text, _FENCE))
        .otherwise(text)
    )
    return strip_whitespace(body)


def whole_number(text: Column) -> Column:
    """Integer value of a JSON number or numeric text without a fraction ('85', '85.0'); else null."""
    return F.when(text.rlike(r"^-?[0-9]+(\.0+)?$"), text.try_cast("decimal(20,1)").try_cast("int"))


def with_json_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the ``map<string,string>`` of column ``text`` when it is exactly one JSON
    object, else null. Parsing happens once per row, in its own projection.

    The text is parsed as the first element of an array whose second and last element is a
    marker. The parser stops at the end of the first complete value, so only a text that is one
    object from end to end lets it reach the marker.
    """
    marked = F.concat(F.lit("["), F.col(text), F.lit(f', {{"{_END}": "1"}}]'))
    staged = df.withColumn("_jo_arr", F.from_json(marked, "array<map<string,string>>", _STRICT_JSON))
    body, parsed = F.col(text), F.col("_jo_arr")
    whole = body.startswith("{") & body.endswith("}") & (F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END].isNotNull()
    return staged.withColumn(out, F.when(whole, F.get(parsed, F.lit(0)))).drop("_jo_arr")


RESULT_FIELDS = ["extracted_diagnosis", "extracted_cie10", "confidence_score", "extraction_reasoning"]


def with_parsed_reply(df: DataFrame, reply: str = "reply", error: str = "error", label: str = DEFAULT_LABEL) -> DataFrame:
    """Add extracted_diagnosis, extracted_cie10, confidence_score and extraction_reasoning.

    A non-null error or a null reply is a failure carrying the error text; a reply that is
    not one JSON object is a failure with a note. Failures have null text and code and
    confidence 0. A missing confidence key gives 70; a null or non-whole confidence is null.

    The body and the parsed object are separate projections: each is used by several
    fields, and Catalyst keeps a projection whose expensive expression would otherwise be
    repeated, so every reply is parsed once. A filter on the result placed directly on top
    would be pushed below these projections and repeat the parse; store the rows first
    when filtering on them.
    """
    failed = F.col(error).isNotNull() | F.col(reply).isNull()
    staged = df.withColumn("_rp_failed", failed).withColumn(
        "_rp_body", F.when(~F.col("_rp_failed"), reply_body(F.col(reply))))
    staged = with_json_object(staged, "_rp_body", "_rp_obj")
    obj = F.col("_rp_obj")
    ok = ~F.col("_rp_failed") & obj.isNotNull()
    confidence = F.when(~F.map_contains_key(obj, "confidence"), F.lit(DEFAULT_CONFIDENCE)).otherwise(
        whole_number(obj["confidence"]))
    return staged.withColumns({
        "extracted_diagnosis": F.when(ok, obj["diagnosis_text"]),
        "extracted_cie10": F.when(ok, obj["cie10_code"]),
        "confidence_score": F.when(ok, confidence).otherwise(F.lit(0)).cast("int"),
        "extraction_reasoning": F.when(F.col("_rp_failed"), F.coalesce(F.col(error), F.lit(NO_REPLY_NOTE)))
        .when(obj.isNull(), F.lit(UNPARSEABLE_NOTE)).otherwise(F.lit(label)),
    }).drop("_rp_failed", "_rp_body", "_rp_obj")
