"""Landed reputation-service responses: pick one per IP and service, normalise, score.

Three services answer for a source address: a geolocation service (``ipapi``), an abuse-report
service (``abuseipdb``) and a malware-scan service (``virustotal``). Their raw responses land as rows
``(payload_id, ip, service, http_status, body, fetched_at)``; nothing here calls a service.

The heavy path is two aggregations that share one hash partitioning on ``ip``: the choice of a
response per (ip, service) and the per-ip assessment. Bodies are parsed once with an explicit schema
whose leaves are strings (numbers and booleans keep their JSON text) and then cast, so one odd field
never voids the rest of a document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailwatch.functions.ranking import with_global_position
from mailwatch.functions.text import is_json_object, py_round, py_round_sql, whole_number

GEO, ABUSE, SCAN = "ipapi", "abuseipdb", "virustotal"
SERVICES = (GEO, ABUSE, SCAN)

# Risk levels from highest to lowest, with the lowest score of each band (CLEAN is the rest).
RISK_LEVELS = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "CLEAN"]


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the threat score and the lower bounds of the risk bands."""

    abuse: float = 0.4
    scan: float = 0.4
    scan_cap: int = 100
    malicious_points: int = 10
    suspicious_points: int = 5
    proxy: float = 20 * 0.2
    hosting: float = 10 * 0.2
    critical: float = 75.0
    high: float = 50.0
    medium: float = 25.0


DEFAULT_WEIGHTS = ScoreWeights()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


ABUSE_BODY = T.StructType([T.StructField("data", _strings(
    "abuseConfidenceScore", "totalReports", "countryCode", "isp", "isWhitelisted", "usageType",
    "lastReportedAt"))])
# Abuse reports older than this don't count against an address.
REPORT_DAYS = 90

SCAN_BODY = T.StructType([T.StructField("data", T.StructType([
    T.StructField("attributes", T.StructType([
        T.StructField("last_analysis_stats",
                      _strings("malicious", "suspicious", "harmless", "undetected")),
        T.StructField("country", T.StringType()), T.StructField("asn", T.StringType()),
        T.StructField("as_owner", T.StringType()), T.StructField("reputation", T.StringType()),
    ]))]))])

GEO_BODY = _strings("status", "message", "country", "countryCode", "regionName", "city", "isp",
                    "org", "as", "proxy", "hosting", "lat", "lon", "timezone")


def responses(payloads: DataFrame) -> DataFrame:
    """Raw responses with trimmed ip, lower-cased service and the usable flag.

    Usable: HTTP 200 and a body that parses as a JSON object.
    """
    usable = F.coalesce((F.col("http_status") == 200) & is_json_object(F.col("body")),
                        F.lit(False))
    return payloads.select("payload_id", F.trim("ip").alias("ip"),
                           F.lower("service").alias("service"), "http_status", "body",
                           "fetched_at", usable.alias("usable"))


def latest_responses(payloads: DataFrame) -> DataFrame:
    """Per (ip, service): the response enrichment uses, and how many responses landed.

    The usable one with the latest ``fetched_at`` (ties to the larger ``payload_id``); if none is
    usable, the latest of all. Rows are hash-partitioned on ``ip`` first, so the per-ip assessment
    that follows reuses this partitioning instead of shuffling again.
    """
    return _chosen(payloads, "http_status", "body")


def _chosen(payloads: DataFrame, *details: str) -> DataFrame:
    pick = F.max(F.struct("usable", "fetched_at", "payload_id", *details))
    return (responses(payloads).repartition("ip")
            .groupBy("ip", "service")
            .agg(pick.alias("pick"), F.count(F.lit(1)).alias("responses"))
            .select("ip", "service", "responses", "pick.*"))


def feed_latest(payloads: DataFrame) -> DataFrame:
    """Which response was chosen; the response bodies themselves aren't shuffled."""
    return _chosen(payloads).select("ip", "service", "payload_id", "usable", "fetched_at", "responses")


def _fetch_error() -> Column:
    return (F.when(F.col("http_status").isNull(), F.lit("timeout"))
            .when(F.col("http_status") != 200,
                  F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
            .when(~F.col("usable"), F.lit("invalid body")))


def _num(col: Column, default=0) -> Column:
    return F.coalesce(whole_number(col), F.lit(default).cast("bigint"))


def _text(col: Column) -> Column:
    return F.coalesce(col, F.lit("Unknown"))


def _flag(col: Column) -> Column:
    return F.coalesce(col.try_cast("boolean"), F.lit(False))


def _status(checked: Column) -> Column:
    return F.when(checked, "checked").otherwise("error")


def _abuse_fields() -> list[Column]:
    d = F.from_json("body", ABUSE_BODY)["data"]
    ok = F.col("usable") & d.isNotNull()
    error = F.when(ok, F.lit(None).cast("string")).otherwise(
        F.coalesce(_fetch_error(), F.lit("No data returned")))
    return [_status(ok).alias("status"), error.alias("error"),
            F.when(ok, _num(d["abuseConfidenceScore"])).alias("abuse_confidence_score"),
            F.when(ok, _num(d["totalReports"])).alias("total_reports"),
            F.when(ok, _text(d["countryCode"])).alias("country"),
            F.when(ok, _text(d["isp"])).alias("isp"),
            F.when(ok, _flag(d["isWhitelisted"])).alias("is_whitelisted"),
            F.when(ok, _text(d["usageType"])).alias("usage_type")]


def _scan_fields() -> list[Column]:
    d = F.from_json("body", SCAN_BODY)["data"]
    a = d["attributes"]
    stats = a["last_analysis_stats"]
    ok = F.col("usable") & d.isNotNull()
    error = F.when(ok, F.lit(None).cast("string")).otherwise(
        F.coalesce(_fetch_error(), F.lit("No data returned")))
    return [_status(ok).alias("status"), error.alias("error"),
            *[F.when(ok, _num(stats[k])).alias(k)
              for k in ("malicious", "suspicious", "harmless", "undetected")],
            F.when(ok, _num(a["reputation"])).alias("reputation"),
            F.when(ok, _text(a["country"])).alias("country"),
            F.when(ok, _text(a["asn"])).alias("asn"),
            F.when(ok, _text(a["as_owner"])).alias("as_owner")]


def _coordinate(col: Column) -> Column:
    return F.coalesce(col.try_cast("double"), F.lit(0.0))


def _geo_fields() -> list[Column]:
    b = F.from_json("body", GEO_BODY)
    ok = F.col("usable") & F.coalesce(b["status"] == "success", F.lit(False))
    error = (F.when(ok, F.lit(None).cast("string"))
             .when(F.col("usable"), F.coalesce(b["message"], F.lit("Unknown error")))
             .otherwise(_fetch_error()))
    return [_status(ok).alias("status"), error.alias("error"),
            F.when(ok, _text(b["country"])).alias("country"),
            F.when(ok, _text(b["countryCode"])).alias("country_code"),
            F.when(ok, _text(b["regionName"])).alias("region"),
            F.when(ok, _text(b["city"])).alias("city"),
            F.when(ok, _text(b["isp"])).alias("isp"),
            F.when(ok, _text(b["org"])).alias("organization"),
            F.when(ok, _text(b["as"])).alias("as_number"),
            F.when(ok, _flag(b["proxy"])).alias("is_proxy"),
            F.when(ok, _flag(b["hosting"])).alias("is_hosting"),
            F.when(ok, _coordinate(b["lat"])).alias("latitude"),
            F.when(ok, _coordinate(b["lon"])).alias("longitude"),
            F.when(ok, _text(b["timezone"])).alias("timezone")]


def normalise_abuse(latest: DataFrame) -> DataFrame:
    """Abuse-report results per ip: status, error and the score, reports and owner fields."""
    return latest.where(F.col("service") == ABUSE).select("ip", *_abuse_fields())


def normalise_scan(latest: DataFrame) -> DataFrame:
    """Malware-scan results per ip: detection counters, reputation and network owner."""
    return latest.where(F.col("service") == SCAN).select("ip", *_scan_fields())


def normalise_geo(latest: DataFrame) -> DataFrame:
    """Geolocation results per ip: place, network, proxy and hosting flags."""
    return latest.where(F.col("service") == GEO).select("ip", *_geo_fields())


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that cannot be used (or of an unknown service), with the first reason that applies."""
    r = responses(payloads)
    reason = (F.when(~F.col("service").isin(*SERVICES), "unknown_service")
              .when(F.col("http_status").isNull(), "timeout")
              .when(F.col("http_status") != 200, "http_error")
              .when(~F.col("usable"), "invalid_body"))
    return (payloads.select("payload_id", "ip", "service", "http_status")
            .join(r.select("payload_id", reason.alias("reason")), "payload_id")
            .where(F.col("reason").isNotNull()))


def ip_assessment(payloads: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """One row per distinct trimmed ip: service statuses, score inputs, threat score, level, factors.

    The three normalised services are folded into one per-ip aggregation (no joins): each chosen
    response contributes only its own service's columns.
    """
    latest = latest_responses(payloads)
    service = F.col("service")
    per_ip = (latest
              .select("ip",
                      F.when(service == ABUSE, F.struct(*_abuse_fields(), _last_report())).alias("abuse"),
                      F.when(service == SCAN, F.struct(*_scan_fields())).alias("scan"),
                      F.when(service == GEO, F.struct(*_geo_fields())).alias("geo"))
              .groupBy("ip")
              .agg(F.max("abuse").alias("abuse"), F.max("scan").alias("scan"),
                   F.max("geo").alias("geo")))
    return score_columns(per_ip, weights)


def _last_report() -> Column:
    at = F.from_json("body", ABUSE_BODY)["data"]["lastReportedAt"]
    return at.try_cast("timestamp").cast("date").alias("last_report")


def without_old_reports(assessment: DataFrame, day: Column, days: int = REPORT_DAYS) -> DataFrame:
    """``assessment`` scored again as if abuse reports older than ``days`` before ``day`` didn't exist.

    Without a ``day`` all reports count.
    """
    abuse, none = F.col("abuse"), F.lit(0).cast("bigint")
    old = (F.date_diff(day, abuse["last_report"]) > days) & (abuse["status"] == "checked")
    cleared = abuse.withField("abuse_confidence_score", none).withField("total_reports", none)
    scored = ("raw_score", "threat_score", "risk_level", "risk_factors", "ipapi_status", "abuse_status", "vt_status")
    return score_columns(assessment.drop(*scored).withColumn("abuse", F.when(old, cleared).otherwise(abuse)))


def score_columns(per_ip: DataFrame, w: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Threat score from per-ip service structs ``abuse``, ``scan``, ``geo`` (NULL = not asked)."""
    abuse_ok = F.coalesce(F.col("abuse.status") == "checked", F.lit(False))
    scan_ok = F.coalesce(F.col("scan.status") == "checked", F.lit(False))
    geo_ok = F.coalesce(F.col("geo.status") == "checked", F.lit(False))
    abuse_n = F.col("abuse.abuse_confidence_score")
    mal, sus = F.col("scan.malicious"), F.col("scan.suspicious")
    scan_pts = F.least(F.lit(w.scan_cap).cast("bigint"),
                       mal * w.malicious_points + sus * w.suspicious_points)
    proxy = geo_ok & F.coalesce(F.col("geo.is_proxy"), F.lit(False))
    hosting = geo_ok & F.coalesce(F.col("geo.is_hosting"), F.lit(False))
    zero = F.lit(0.0)
    total = (F.when(abuse_ok, abuse_n * F.lit(w.abuse)).otherwise(zero)
             + F.when(scan_ok, scan_pts * F.lit(w.scan)).otherwise(zero)
             + F.when(proxy, F.lit(w.proxy)).otherwise(zero)
             + F.when(hosting, F.lit(w.hosting)).otherwise(zero))
    level = (F.when(F.col("raw_score") >= w.critical, "CRITICAL")
             .when(F.col("raw_score") >= w.high, "HIGH")
             .when(F.col("raw_score") >= w.medium, "MEDIUM")
             .when(F.col("raw_score") > 0, "LOW").otherwise("CLEAN"))
    factors = F.array_compact(F.array(
        F.when(abuse_ok & (abuse_n > 0),
               F.concat(F.lit("AbuseIPDB score: "), abuse_n.cast("string"))),
        F.when(scan_ok & ((mal > 0) | (sus > 0)),
               F.concat(F.lit("VirusTotal detections: "), mal.cast("string"),
                        F.lit(" malicious, "), sus.cast("string"), F.lit(" suspicious"))),
        F.when(proxy, F.lit("IP is a proxy")),
        F.when(hosting, F.lit("IP is hosting/datacenter"))))
    return (per_ip.withColumn("raw_score", total)
            .select("*", py_round(F.col("raw_score"), 2).alias("threat_score"),
                    level.alias("risk_level"), factors.alias("risk_factors"),
                    _service_status("geo").alias("ipapi_status"),
                    _service_status("abuse").alias("abuse_status"),
                    _service_status("scan").alias("vt_status")))


def _service_status(name: str) -> Column:
    return F.coalesce(F.col(name + ".status"), F.lit("skipped"))


def ip_threat_score(assessment: DataFrame) -> DataFrame:
    return assessment.select("ip", "threat_score", "risk_level", "risk_factors")


def status_counts(assessment: DataFrame) -> DataFrame:
    """IPs per (service, status), all nine combinations shown."""
    spark = assessment.sparkSession
    grid = spark.createDataFrame(
        [(s, st) for s in SERVICES for st in ("checked", "error", "skipped")],
        "service string, status string")
    counts = (assessment
              .select(F.expr(f"stack(3, '{GEO}', ipapi_status, '{ABUSE}', abuse_status, "
                             f"'{SCAN}', vt_status) AS (service, status)"))
              .groupBy("service", "status").agg(F.count(F.lit(1)).alias("ips")))
    return (F.broadcast(grid).join(counts, ["service", "status"], "left")
            .select("service", "status", F.coalesce("ips", F.lit(0).cast("bigint")).alias("ips")))


def risk_distribution(assessment: DataFrame) -> DataFrame:
    """Scored IPs per risk level (all five shown) and their share in percent, 1 decimal."""
    spark = assessment.sparkSession
    levels = spark.createDataFrame([(lvl, i) for i, lvl in enumerate(RISK_LEVELS)],
                                   "risk_level string, ord int")
    counts = assessment.groupBy("risk_level").agg(F.count(F.lit(1)).alias("ips"))
    joined = (F.broadcast(levels).join(counts, "risk_level", "left")
              .select("risk_level", "ord", F.coalesce("ips", F.lit(0).cast("bigint")).alias("ips")))
    # Five rows at most: the total over them is a tiny single-partition window by construction.
    total = F.sum("ips").over(_whole())
    pct = F.when(total > 0, py_round(F.col("ips") / total * F.lit(100.0), 1)).otherwise(F.lit(0.0))
    return joined.select("risk_level", "ips", pct.alias("pct"), "ord").orderBy("ord").drop("ord")


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def findings(assessment: DataFrame) -> DataFrame:
    """Non-clean IPs by descending score with the evidence behind each, ranked globally."""
    abuse_ok = F.coalesce(F.col("abuse.status") == "checked", F.lit(False))
    scan_ok = F.coalesce(F.col("scan.status") == "checked", F.lit(False))
    geo_ok = F.coalesce(F.col("geo.status") == "checked", F.lit(False))
    mal, sus = F.col("scan.malicious"), F.col("scan.suspicious")
    rows = assessment.where(F.col("risk_level") != "CLEAN").select(
        "ip", "threat_score", "risk_level",
        F.when(abuse_ok & (F.col("abuse.total_reports") > 0),
               F.col("abuse.total_reports")).alias("total_reports"),
        F.when(scan_ok & ((mal > 0) | (sus > 0)), mal).alias("malicious"),
        F.when(scan_ok & ((mal > 0) | (sus > 0)), sus).alias("suspicious"),
        F.when(geo_ok, F.col("geo.country")).alias("country"),
        F.when(geo_ok, F.col("geo.isp")).alias("isp"),
        F.array_join("risk_factors", ", ").alias("risk_factors"))
    ranked = with_global_position(rows, [F.col("threat_score").desc(), F.col("ip").asc()],
                                  "rank", "int")
    return ranked.select("ip", "rank", "threat_score", "risk_level", "total_reports", "malicious",
                         "suspicious", "country", "isp", "risk_factors")


def approx_score_quantiles(assessment: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of IP threat scores (rank error <= n/accuracy)."""
    qs = [0.5, 0.9, 0.99]
    est = assessment.agg(F.percentile_approx("threat_score", qs, accuracy).alias("v"))
    return (est.where(F.col("v").isNotNull())
            .select(F.posexplode("v").alias("i", "score"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    "score"))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same jobs over the landed ``feed_payloads`` view.

def _j(path: str) -> str:
    return f"json_extract_string(doc, '{path}')"


def _num_sql(path: str) -> str:
    return f"coalesce(TRY_CAST({_j(path)} AS BIGINT), 0)"


def _txt_sql(path: str) -> str:
    return f"coalesce({_j(path)}, 'Unknown')"


def _flag_sql(path: str) -> str:
    return f"coalesce(TRY_CAST({_j(path)} AS BOOLEAN), false)"


_FETCH_ERROR_SQL = ("CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN "
                    "'HTTP ' || http_status WHEN NOT usable THEN 'invalid body' END")

FEED_CTES = f"""responses AS (
  SELECT payload_id, trim(ip) AS ip, lower(service) AS service, http_status, body, fetched_at,
         coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                             ELSE false END, false) AS usable
  FROM feed_payloads),
latest AS (
  SELECT r.*, l.responses, CASE WHEN r.usable THEN r.body END AS doc FROM responses r JOIN (
    SELECT ip, service, arg_max(payload_id, (usable, fetched_at, payload_id)) AS payload_id,
           count(*) AS responses
    FROM responses GROUP BY ip, service) l USING (payload_id)),
abuse AS (
  SELECT ip, CASE WHEN ok THEN 'checked' ELSE 'error' END AS status,
         CASE WHEN ok THEN NULL ELSE coalesce({_FETCH_ERROR_SQL}, 'No data returned') END AS error,
         CASE WHEN ok THEN {_num_sql('$.data.abuseConfidenceScore')} END AS abuse_confidence_score,
         CASE WHEN ok THEN {_num_sql('$.data.totalReports')} END AS total_reports,
         CASE WHEN ok THEN {_txt_sql('$.data.countryCode')} END AS country,
         CASE WHEN ok THEN {_txt_sql('$.data.isp')} END AS isp,
         CASE WHEN ok THEN {_flag_sql('$.data.isWhitelisted')} END AS is_whitelisted,
         CASE WHEN ok THEN {_txt_sql('$.data.usageType')} END AS usage_type
  FROM (SELECT *, coalesce(json_type(doc, '$.data') = 'OBJECT', false) AS ok FROM latest
        WHERE service = 'abuseipdb')),
scan AS (
  SELECT ip, CASE WHEN ok THEN 'checked' ELSE 'error' END AS status,
         CASE WHEN ok THEN NULL ELSE coalesce({_FETCH_ERROR_SQL}, 'No data returned') END AS error,
         CASE WHEN ok THEN {_num_sql('$.data.attributes.last_analysis_stats.malicious')} END AS malicious,
         CASE WHEN ok THEN {_num_sql('$.data.attributes.last_analysis_stats.suspicious')} END AS suspicious,
         CASE WHEN ok THEN {_num_sql('$.data.attributes.last_analysis_stats.harmless')} END AS harmless,
         CASE WHEN ok THEN {_num_sql('$.data.attributes.last_analysis_stats.undetected')} END AS undetected,
         CASE WHEN ok THEN {_num_sql('$.data.attributes.reputation')} END AS reputation,
         CASE WHEN ok THEN {_txt_sql('$.data.attributes.country')} END AS country,
         CASE WHEN ok THEN {_txt_sql('$.data.attributes.asn')} END AS asn,
         CASE WHEN ok THEN {_txt_sql('$.data.attributes.as_owner')} END AS as_owner
  FROM (SELECT *, coalesce(json_type(doc, '$.data') = 'OBJECT', false) AS ok FROM latest
        WHERE service = 'virustotal')),
geo AS (
  SELECT ip, CASE WHEN ok THEN 'checked' ELSE 'error' END AS status,
         CASE WHEN ok THEN NULL WHEN usable THEN coalesce({_j('$.message')}, 'Unknown error')
              ELSE {_FETCH_ERROR_SQL} END AS error,
         CASE WHEN ok THEN {_txt_sql('$.country')} END AS country,
         CASE WHEN ok THEN {_txt_sql('$.countryCode')} END AS country_code,
         CASE WHEN ok THEN {_txt_sql('$.regionName')} END AS region,
         CASE WHEN ok THEN {_txt_sql('$.city')} END AS city,
         CASE WHEN ok THEN {_txt_sql('$.isp')} END AS isp,
         CASE WHEN ok THEN {_txt_sql('$.org')} END AS organization,
         CASE WHEN ok THEN {_txt_sql('$.as')} END AS as_number,
         CASE WHEN ok THEN {_flag_sql('$.proxy')} END AS is_proxy,
         CASE WHEN ok THEN {_flag_sql('$.hosting')} END AS is_hosting,
         CASE WHEN ok THEN coalesce(TRY_CAST({_j('$.lat')} AS DOUBLE), 0.0) END AS latitude,
         CASE WHEN ok THEN coalesce(TRY_CAST({_j('$.lon')} AS DOUBLE), 0.0) END AS longitude,
         CASE WHEN ok THEN {_txt_sql('$.timezone')} END AS timezone
  FROM (SELECT *, usable AND coalesce({_j('$.status')} = 'success', false) AS ok FROM latest
        WHERE service = 'ipapi')),
assessed AS (
  SELECT i.ip, a.status AS abuse_status_raw, v.status AS vt_status_raw, g.status AS geo_status_raw,
         a.abuse_confidence_score AS abuse_n, a.total_reports, v.malicious AS mal, v.suspicious AS sus,
         g.is_proxy, g.is_hosting, g.country AS geo_country, g.isp AS geo_isp,
         coalesce(a.status = 'checked', false) AS abuse_ok, coalesce(v.status = 'checked', false) AS scan_ok,
         coalesce(g.status = 'checked', false) AS geo_ok
  FROM (SELECT DISTINCT trim(ip) AS ip FROM feed_payloads) i
  LEFT JOIN abuse a USING (ip) LEFT JOIN scan v USING (ip) LEFT JOIN geo g USING (ip)),
scored AS (
  SELECT *, {py_round_sql('raw_score', 2)} AS threat_score,
         CASE WHEN raw_score >= 75 THEN 'CRITICAL' WHEN raw_score >= 50 THEN 'HIGH'
              WHEN raw_score >= 25 THEN 'MEDIUM' WHEN raw_score > 0 THEN 'LOW' ELSE 'CLEAN' END AS risk_level,
         list_filter([CASE WHEN abuse_ok AND abuse_n > 0 THEN 'AbuseIPDB score: ' || abuse_n END,
                      CASE WHEN scan_ok AND (mal > 0 OR sus > 0) THEN 'VirusTotal detections: ' || mal
                           || ' malicious, ' || sus || ' suspicious' END,
                      CASE WHEN geo_ok AND is_proxy THEN 'IP is a proxy' END,
                      CASE WHEN geo_ok AND is_hosting THEN 'IP is hosting/datacenter' END],
                     lambda x: x IS NOT NULL) AS risk_factors
  FROM (SELECT *, (CASE WHEN abuse_ok THEN abuse_n * 0.4 ELSE 0.0 END)
                  + (CASE WHEN scan_ok THEN least(100, mal * 10 + sus * 5) * 0.4 ELSE 0.0 END)
                  + (CASE WHEN geo_ok AND is_proxy THEN 4.0 ELSE 0.0 END)
                  + (CASE WHEN geo_ok AND is_hosting THEN 2.0 ELSE 0.0 END) AS raw_score
        FROM assessed))"""


def feed_sql(select: str) -> str:
    return f"WITH {FEED_CTES}\n{select}"


FEED_LATEST_SQL = feed_sql(
    "SELECT ip, service, payload_id, usable, fetched_at, responses FROM latest")
NORM_ABUSE_SQL = feed_sql("SELECT * FROM abuse")
NORM_VT_SQL = feed_sql("SELECT * FROM scan")
NORM_GEO_SQL = feed_sql("SELECT * FROM geo")
PAYLOAD_QUARANTINE_SQL = feed_sql(
    "SELECT payload_id, ip, service, http_status, reason FROM (SELECT f.payload_id, f.ip, f.service, "
    "f.http_status, CASE WHEN r.service NOT IN ('ipapi', 'abuseipdb', 'virustotal') THEN "
    "'unknown_service' WHEN r.http_status IS NULL THEN 'timeout' WHEN r.http_status <> 200 THEN "
    "'http_error' WHEN NOT r.usable THEN 'invalid_body' END AS reason FROM feed_payloads f JOIN "
    "responses r USING (payload_id)) WHERE reason IS NOT NULL")
IP_THREAT_SCORE_SQL = feed_sql(
    "SELECT ip, threat_score, risk_level, risk_factors FROM scored")
STATUS_COUNTS_SQL = feed_sql(
    "SELECT g.service, g.status, coalesce(c.ips, 0) AS ips FROM (SELECT * FROM (VALUES "
    "('ipapi'), ('abuseipdb'), ('virustotal')) s(service), (VALUES ('checked'), ('error'), "
    "('skipped')) t(status)) g LEFT JOIN (SELECT service, status, count(*) AS ips FROM ("
    "SELECT 'ipapi' AS service, coalesce(geo_status_raw, 'skipped') AS status FROM scored "
    "UNION ALL SELECT 'abuseipdb', coalesce(abuse_status_raw, 'skipped') FROM scored "
    "UNION ALL SELECT 'virustotal', coalesce(vt_status_raw, 'skipped') FROM scored) "
    "GROUP BY ALL) c USING (service, status)")
RISK_DISTRIBUTION_SQL = feed_sql(
    "SELECT l.risk_level, coalesce(c.ips, 0) AS ips, CASE WHEN sum(coalesce(c.ips, 0)) OVER () > 0 "
    f"THEN {py_round_sql('coalesce(c.ips, 0) / sum(coalesce(c.ips, 0)) OVER () * 100.0', 1)} "
    "ELSE 0.0 END AS pct FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('LOW'), ('CLEAN')) "
    "l(risk_level) LEFT JOIN (SELECT risk_level, count(*) AS ips FROM scored GROUP BY ALL) c "
    "USING (risk_level)")
FINDINGS_SQL = feed_sql(
    "SELECT ip, CAST(row_number() OVER (ORDER BY threat_score DESC, ip) AS INTEGER) AS rank, "
    "threat_score, risk_level, CASE WHEN abuse_ok AND total_reports > 0 THEN total_reports END "
    "AS total_reports, CASE WHEN scan_ok AND (mal > 0 OR sus > 0) THEN mal END AS malicious, "
    "CASE WHEN scan_ok AND (mal > 0 OR sus > 0) THEN sus END AS suspicious, CASE WHEN geo_ok "
    "THEN geo_country END AS country, CASE WHEN geo_ok THEN geo_isp END AS isp, "
    "array_to_string(risk_factors, ', ') AS risk_factors FROM scored WHERE risk_level <> 'CLEAN'")
