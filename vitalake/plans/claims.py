"""Claims analytics: deduplication and upserts, money, payment lags, codes and repeats."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.amounts import AMOUNT_TYPE, parse_amount
from vitalake.functions.codes import chapter_group, code_category, code_format, normalize_code
from vitalake.functions.dates import claim_date, month_index, yyyymm_index
from vitalake.functions.naming import snake_case
from vitalake.operators.dedup import latest_by_key
from vitalake.operators.quantiles import exact_quantiles
from vitalake.plans.silver import claim_columns, silver_frame
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import Warehouse, stored

log = logging.getLogger(__name__)

DEDUP_COLUMNS = [
    "claim_id", "state", "cie10_code", "diagnosis", "occurrence_date", "payment_date", "cause",
    "payment_type", "provider_classification", "certificate_number", "accounting_month",
]
RAW_AMOUNTS = ["OCURRIDO", "PAGOS", "COASEGURO", "DEDUCIBLE"]


def claim_versions(claims: DataFrame) -> DataFrame:
    """Raw claim rows in silver shape plus the accounting month and the raw amounts."""
    return claims.select(*claim_columns(claims), F.col("CVE_MES").alias("accounting_month"), *RAW_AMOUNTS)


# Winner preference per claim id: greatest accounting month, then latest payment date, then
# greatest paid text; the remaining columns only make the choice between conflicting
# copies deterministic. Nulls are least preferred throughout.
WINNER_PREFERENCE = [
    "accounting_month", "payment_date", "PAGOS", "state", "cie10_code", "diagnosis", "occurrence_date", "cause",
    "payment_type", "provider_classification", "certificate_number", "OCURRIDO", "COASEGURO", "DEDUCIBLE",
]


def _pick_winners(versions: DataFrame) -> DataFrame:
    return latest_by_key(versions.where(F.col("claim_id").isNotNull()), ["claim_id"], WINNER_PREFERENCE)


def claim_winners(claims: DataFrame) -> DataFrame:
    """One row per non-null claim id under the winner preference; combined map-side per claim id."""
    return _pick_winners(claim_versions(claims))


def dedup_report(claims: DataFrame) -> DataFrame:
    """One row: claim rows received, claim ids kept, rows dropped, and rows dropped for a
    missing claim id. Counted per claim id first, so repeated ids combine map-side."""
    per_id = claims.groupBy("SINIESTRO").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.sum("n").alias("input_rows"),
        F.count("SINIESTRO").alias("kept_rows"),
        F.coalesce(F.sum(F.when(F.col("SINIESTRO").isNull(), F.col("n"))), F.lit(0)).alias("null_id_rows"),
    ).select(F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"), "kept_rows",
             (F.coalesce("input_rows", F.lit(0)) - F.col("kept_rows")).cast("bigint").alias("dropped_rows"),
             F.col("null_id_rows").cast("bigint"))


def deduplicate_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per claim id (corrected re-sends resolved); logs how many rows were dropped.

    The winners are stored once, so both counts come from file metadata rather than a
    second run of the deduplication.
    """
    claims = read_raw(spark, source_dir, "claims")
    winners = stored(claim_winners(claims).select(*DEDUP_COLUMNS), "claims-deduplicated")
    rows_in, kept = claims.count(), winners.count()
    log.info("deduplicate_claims: %d rows in, %d kept, %d dropped", rows_in, kept, rows_in - kept)
    return winners


def default_cutoff_month(claims: DataFrame) -> str:
    """A split month leaving roughly the last fifth of accounting months to the batch."""
    idx = yyyymm_index(F.col("CVE_MES"))
    q = claims.select(idx.alias("m")).where("m is not null").agg(F.percentile_approx("m", 0.8)).first()[0]
    return f"{(q - 1) // 12:04d}{(q - 1) % 12 + 1:02d}"


def merge_claim_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert batch rows into a deduplicated claims table (both in claim-version shape).

    The winner rule is a total preference, so merging is the same rule over the union and a
    repeated merge of one batch changes nothing.
    """
    return _pick_winners(existing.unionByName(batch))


def merge_claims_batch(spark: SparkSession, source_dir: str, cutoff_month: str | None = None,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Build the deduplicated table from months up to ``cutoff_month``, then merge the later
    rows (and rows without a month) as one batch. Each version is stored separately."""
    wh = warehouse or Warehouse.scratch(spark)
    claims = read_raw(spark, source_dir, "claims")
    cutoff = cutoff_month or default_cutoff_month(claims)
    versions = claim_versions(claims)
    in_first = F.col("accounting_month") <= F.lit(cutoff)
    wh.publish("silver", {"claims_deduplicated": claim_winners(claims.where(F.col("CVE_MES") <= F.lit(cutoff)))})
    batch = versions.where(~in_first | F.col("accounting_month").isNull())
    merged = merge_claim_batch(wh.read("silver", "claims_deduplicated"), batch)
    wh.publish("silver", {"claims_deduplicated": merged})
    return wh.read("silver", "claims_deduplicated").select(*DEDUP_COLUMNS)


def standardize_claim_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw claim columns renamed to lower snake case; values untouched."""
    claims = read_raw(spark, source_dir, "claims")
    return claims.select(*[F.col(c).alias(snake_case(c)) for c in claims.columns])


def _winners(spark, source_dir) -> DataFrame:
    return claim_winners(read_raw(spark, source_dir, "claims"))


def _lags(spark, source_dir) -> DataFrame:
    claims = silver_frame(spark, source_dir, "claims")
    return claims.where(F.col("occurrence_date").isNotNull() & F.col("payment_date").isNotNull()).select(
        "provider_classification", F.datediff("payment_date", "occurrence_date").cast("bigint").alias("lag"))


def payment_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from occurrence to payment per provider: count, mean, exact median, maximum, late share."""
    lags = _lags(spark, source_dir)
    basic = lags.groupBy("provider_classification").agg(
        F.count(F.lit(1)).alias("claims"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag"),
        F.avg(F.when(F.col("lag") > 90, 1.0).otherwise(0.0)).alias("late_share"))
    median = exact_quantiles(lags, ["provider_classification"], "lag", {"median_lag": 0.5})
    return basic.join(median, basic["provider_classification"].eqNullSafe(median["provider_classification"])).select(
        basic["provider_classification"], "claims", "mean_lag", "median_lag", "max_lag", "late_share")


def approx_payment_lag_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """50th, 90th and 99th percentile lags per provider from mergeable quantile sketches
    (rank error about 1/accuracy of the group)."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return _lags(spark, source_dir).groupBy("provider_classification").agg(
        F.count(F.lit(1)).alias("claims"), q.alias("q")).select(
        "provider_classification", "claims", *[F.col("q")[i].cast("bigint").alias(n)
                                               for i, n in enumerate(("p50", "p90", "p99"))])


def late_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accounting month: claims booked, those occurring three or more months earlier, and the maximum delay."""
    claims = read_raw(spark, source_dir, "claims")
    late = yyyymm_index(F.col("CVE_MES")) - month_index(claim_date("FECHA_OCURRIDO"))
    return claims.select("CVE_MES", late.alias("m")).groupBy(F.col("CVE_MES").alias("accounting_month")).agg(
        F.count(F.lit(1)).alias("booked"), F.count_if(F.col("m") >= 3).alias("late"),
        F.max("m").alias("max_months_late"))


def top_codes_by_state(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most claimed raw codes per region, ties included (rank over the aggregate)."""
    counts = read_raw(spark, source_dir, "claims").where(F.col("CIE10").isNotNull()).groupBy(
        F.col("STATE").alias("state"), F.col("CIE10").alias("cie10_code")).agg(F.count(F.lit(1)).alias("claims"))
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.desc("claims")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def _money(col: str):
    return F.sum(parse_amount(col)).cast(AMOUNT_TYPE)


def provider_monthly_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and incurred money and claim count per provider and accounting month (one row per claim id)."""
    return _winners(spark, source_dir).groupBy(
        "provider_classification", "accounting_month").agg(
        F.count(F.lit(1)).alias("claims"), _money("PAGOS").alias("paid"), _money("OCURRIDO").alias("incurred"))


def claim_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim counts and parsed money per provider and occurrence year (one row per claim id)."""
    return _winners(spark, source_dir).groupBy(
        "provider_classification", F.year("occurrence_date").cast("int").alias("occurrence_year")).agg(
        F.count(F.lit(1)).alias("claims"), _money("OCURRIDO").alias("incurred"), _money("PAGOS").alias("paid"),
        _money("COASEGURO").alias("coinsurance"), _money("DEDUCIBLE").alias("deductible"))


def orphan_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims reaching no member, per provider and reason, with the money paid on them."""
    claims = read_raw(spark, source_dir, "claims")
    known = read_raw(spark, source_dir, "certificates").where(F.col("numero_certificado").isNotNull()).select(
        F.col("numero_certificado").alias("NumCertificado")).distinct().withColumn("_known", F.lit(True))
    reason = F.when(F.col("NumCertificado").isNull(), "null_certificate").when(
        F.col("_known").isNull(), "unknown_certificate")
    return (
        claims.join(known, "NumCertificado", "left").select(
            F.col("CLASF_PROV").alias("provider_classification"), reason.alias("reason"), "PAGOS")
        .where(F.col("reason").isNotNull())
        .groupBy("provider_classification", "reason")
        .agg(F.count(F.lit(1)).alias("claim_rows"), _money("PAGOS").alias("paid"))
    )


def duplicate_certificates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificate numbers held by two or more members, with the claim rows they affect."""
    holders = read_raw(spark, source_dir, "certificates").where(F.col("numero_certificado").isNotNull()).groupBy(
        "numero_certificado").agg(F.array_sort(F.collect_set("id")).alias("member_ids")).where(
        F.size("member_ids") >= 2)
    claim_rows = read_raw(spark, source_dir, "claims").where(F.col("NumCertificado").isNotNull()).groupBy(
        F.col("NumCertificado").alias("numero_certificado")).agg(F.count(F.lit(1)).alias("claim_rows"))
    return holders.join(claim_rows, "numero_certificado", "left").select(
        "numero_certificado", F.size("member_ids").cast("bigint").alias("members"), "member_ids",
        F.coalesce("claim_rows", F.lit(0)).alias("claim_rows"))


def classify_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw claim code: format, normal form and chapter group, with its claim rows."""
    counts = read_raw(spark, source_dir, "claims").where(F.col("CIE10").isNotNull()).groupBy(
        F.col("CIE10").alias("raw_code")).agg(F.count(F.lit(1)).alias("rows"))
    normal = normalize_code(F.col("raw_code"))
    return counts.select("raw_code", code_format(F.col("raw_code")).alias("code_format"),
                         normal.alias("normalized_code"), chapter_group(normal).alias("chapter_group"), "rows")


def normalized_code_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim rows whose code matches the catalog exactly, only after normalisation, or not at all."""
    counts = read_raw(spark, source_dir, "claims").groupBy(F.col("CIE10").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"))
    catalog = read_raw(spark, source_dir, "pathologies").where(F.col("code").isNotNull()).select("code").distinct()
    exact = catalog.select(F.col("code").alias("raw"), F.lit(True).alias("_exact"))
    normal = catalog.select(F.col("code").alias("normal"), F.lit(True).alias("_normal"))
    status = (
        F.when(F.col("raw").isNull(), "null").when(F.col("_exact"), "exact")
        .when(F.col("_normal"), "normalized").otherwise("unmatched")
    )
    return (
        counts.join(exact, "raw", "left").withColumn("normal", normalize_code(F.col("raw")))
        .join(normal, "normal", "left")
        .groupBy(status.alias("match_status")).agg(F.sum("rows").alias("rows"))
    )


def approx_patients_per_code(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per raw code: exact claim rows and a HyperLogLog++ estimate of distinct certificates."""
    return read_raw(spark, source_dir, "claims").where(F.col("CIE10").isNotNull()).groupBy(
        F.col("CIE10").alias("cie10_code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("NumCertificado", rsd).cast("bigint").alias("est_certificates"))


def approx_frequent_codes(spark: SparkSession, source_dir: str, min_share: float = 0.05) -> DataFrame:
    """Per accounting month, the codes holding at least ``min_share`` of the month's coded claims.

    Counts per (month, code) are combined map-side, so they are exact at no extra cost
    (well within the required 1% of the month's rows).
    """
    coded = read_raw(spark, source_dir, "claims").where(F.col("CIE10").isNotNull())
    per_code = coded.groupBy(F.col("CVE_MES").alias("accounting_month"), F.col("CIE10").alias("cie10_code")).agg(
        F.count(F.lit(1)).alias("est_rows"))
    month_rows = F.sum("est_rows").over(Window.partitionBy("accounting_month"))
    return per_code.withColumn("month_rows", month_rows).where(F.col("est_rows") >= F.col("month_rows") * min_share)


def repeat_claims(winners: DataFrame, window_days: int = 30) -> DataFrame:
    """Claims repeating a certificate and exact code within ``window_days`` of an earlier one.

    The nearest prior claim is the latest earlier date (or the same date with a smaller
    claim id), taking the smallest claim id on that date. Rows are bucketed by
    ``window_days + 1``-day periods and each claim is also offered to the next bucket as a
    candidate, so every window holds at most two periods of one certificate and code.
    """
    width = window_days + 1
    base = winners.where(
        F.col("certificate_number").isNotNull() & F.col("cie10_code").isNotNull()
        & F.col("occurrence_date").isNotNull()).select(
        "claim_id", "certificate_number", "cie10_code", "occurrence_date")
    day_first = F.min("claim_id").over(Window.partitionBy("certificate_number", "cie10_code", "occurrence_date"))
    base = base.withColumn("_day_first", day_first).withColumn(
        "_bucket", F.floor(F.datediff("occurrence_date", F.lit("1970-01-01").cast("date")) / width))
    own = base.withColumn("_target", F.lit(True))
    offered = base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_target", F.lit(False))
    w = Window.partitionBy("certificate_number", "cie10_code", "_bucket").orderBy("occurrence_date", "claim_id")
    linked = own.unionByName(offered).select(
        "*", F.lag("occurrence_date").over(w).alias("_prev_date"), F.lag("_day_first").over(w).alias("_prev_first"))
    days = F.datediff("occurrence_date", "_prev_date").cast("bigint")
    return linked.where(F.col("_target") & F.col("_prev_date").isNotNull() & (days <= window_days)).select(
        "claim_id", "certificate_number", "cie10_code", "occurrence_date",
        F.col("_prev_first").alias("prior_claim_id"), days.alias("days_since_prior"))


def repeat_claims_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims repeating the same member certificate and code within thirty days."""
    return repeat_claims(_winners(spark, source_dir))


def claim_categories(winners: DataFrame) -> DataFrame:
    """Claim winners with the three-character category of their normalised code."""
    return winners.select("claim_id", "certificate_number",
                          code_category(normalize_code(F.col("cie10_code"))).alias("category"))


def paid_trend(winners: DataFrame) -> DataFrame:
    """Per provider and accounting month: claims, paid, the average over that month and the
    two preceding months present, and the change from the previous month present.

    The windows run over the monthly aggregate (one row per provider and month).
    """
    monthly = winners.groupBy("provider_classification", "accounting_month").agg(
        F.count(F.lit(1)).alias("claims"), _money("PAGOS").alias("paid"))
    w = Window.partitionBy("provider_classification").orderBy("accounting_month")
    return monthly.select(
        "provider_classification", "accounting_month", "claims", "paid",
        F.avg("paid").over(w.rowsBetween(-2, 0)).cast("decimal(18,2)").alias("paid_3m_avg"),
        (F.col("paid") - F.lag("paid").over(w)).cast("decimal(18,2)").alias("paid_change"))


def provider_paid_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly paid money per provider with a three-month rolling average (one row per claim id)."""
    return paid_trend(_winners(spark, source_dir))
