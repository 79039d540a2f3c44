"""Enriched reputation documents: flatten to the 26-column report, then filter, rank and summarise.

A document is one JSON object per run: ``{analysis_date, total_ips_analyzed, suspicious_accounts
{ip_list}, ip_analysis {ip: {ip, timestamp, ipapi{..}, abuseipdb{..}, virustotal{..},
threat_assessment{threat_score, risk_level, risk_factors[]}}}}``. It is parsed once with an explicit
schema (never inferred: IP keys would become columns) whose scalar leaves are strings, then cast to
the report types, so numbers written as integers or as text read alike and a JSON null stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailwatch.functions.ranking import with_global_position
from mailwatch.functions.text import is_json_object, py_round, py_round_sql, whole_number


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


GEO_ENTRY = T.StructType(_strings(
    "status", "error", "country", "country_code", "region", "city", "isp", "organization",
    "as_number", "is_proxy", "is_hosting", "latitude", "longitude", "timezone"))
ABUSE_ENTRY = T.StructType(_strings(
    "status", "error", "ip", "abuse_confidence_score", "total_reports", "country", "isp",
    "is_whitelisted", "usage_type"))
SCAN_ENTRY = T.StructType(_strings(
    "status", "error", "ip", "malicious", "suspicious", "harmless", "undetected", "country", "asn",
    "as_owner", "reputation"))
ASSESSMENT = T.StructType(_strings("threat_score", "risk_level")
                          + [T.StructField("risk_factors", T.ArrayType(T.StringType()))])
ENTRY = T.StructType(_strings("ip", "timestamp") + [
    T.StructField("ipapi", GEO_ENTRY), T.StructField("abuseipdb", ABUSE_ENTRY),
    T.StructField("virustotal", SCAN_ENTRY), T.StructField("threat_assessment", ASSESSMENT)])
DOCUMENT = T.StructType(_strings("analysis_date", "total_ips_analyzed") + [
    T.StructField("suspicious_accounts",
                  T.StructType([T.StructField("ip_list", T.ArrayType(T.StringType()))])),
    T.StructField("ip_analysis", T.MapType(T.StringType(), ENTRY))])

# The flat report: column name, type, and where it comes from in an analysis entry.
REPORT_COLUMNS = [
    ("ip", "string", None), ("timestamp", "timestamp", "timestamp"),
    ("country", "string", "ipapi.country"), ("country_code", "string", "ipapi.country_code"),
    ("region", "string", "ipapi.region"), ("city", "string", "ipapi.city"),
    ("isp", "string", "ipapi.isp"), ("organization", "string", "ipapi.organization"),
    ("as_number", "string", "ipapi.as_number"), ("is_proxy", "boolean", "ipapi.is_proxy"),
    ("is_hosting", "boolean", "ipapi.is_hosting"), ("latitude", "double", "ipapi.latitude"),
    ("longitude", "double", "ipapi.longitude"), ("timezone", "string", "ipapi.timezone"),
    ("abuse_confidence_score", "bigint", "abuseipdb.abuse_confidence_score"),
    ("total_reports", "bigint", "abuseipdb.total_reports"),
    ("is_whitelisted", "boolean", "abuseipdb.is_whitelisted"),
    ("usage_type", "string", "abuseipdb.usage_type"),
    ("vt_malicious", "bigint", "virustotal.malicious"),
    ("vt_suspicious", "bigint", "virustotal.suspicious"),
    ("vt_harmless", "bigint", "virustotal.harmless"),
    ("vt_undetected", "bigint", "virustotal.undetected"),
    ("vt_reputation", "bigint", "virustotal.reputation"),
    ("threat_score", "double", "threat_assessment.threat_score"),
    ("risk_level", "string", "threat_assessment.risk_level"),
    ("risk_factors", "string", "threat_assessment.risk_factors"),
]
REPORT_NAMES = [name for name, _, _ in REPORT_COLUMNS]
_TYPES = {"string": T.StringType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
          "double": T.DoubleType(), "bigint": T.LongType()}
REPORT_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t, _ in REPORT_COLUMNS])
REPORT_DDL = ", ".join(f"{name} {kind}" for name, kind, _ in REPORT_COLUMNS)


def parse_documents(reports: DataFrame) -> DataFrame:
    """``reports`` plus ``d``: the parsed document (NULL when the text is not a JSON object)."""
    return reports.withColumn("d", F.when(is_json_object(F.col("doc")), F.from_json("doc", DOCUMENT)))


def _typed(col: Column, dtype: str) -> Column:
    if dtype == "string":
        return col
    if dtype == "bigint":
        return whole_number(col)
    return col.try_cast(dtype)


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Report columns from exploded ``(ip, e)`` analysis entries; other columns are kept in front."""
    keep = [c for c in entries.columns if c not in ("ip", "e")]
    cols = []
    for name, dtype, source in REPORT_COLUMNS:
        if source is None:
            cols.append(F.col("ip"))
        elif name == "risk_factors":
            cols.append(F.coalesce(F.array_join(F.col("e.threat_assessment.risk_factors"), ", "),
                                   F.lit("")).alias(name))
        else:
            cols.append(_typed(F.col("e." + source), dtype).alias(name))
    return entries.select(*keep, *cols)


def analysis_entries(reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (document, ip key) with the entry struct ``e``."""
    keep = keep or ["report_id"]
    return (parse_documents(reports)
            .select(*keep, F.explode("d.ip_analysis").alias("ip", "e")))


def enriched_flatten(reports: DataFrame) -> DataFrame:
    """The 26-column report, one row per analysed IP of every document, with its ``report_id``."""
    return flatten_entries(analysis_entries(reports))


def by_risk(flat: DataFrame, level: str = "high") -> DataFrame:
    return (flat.where(F.col("risk_level") == F.upper(F.lit(level)))
            .select("report_id", "ip", "threat_score", "risk_level"))


def by_country(flat: DataFrame, code: str = "br") -> DataFrame:
    return (flat.where(F.col("country_code") == F.upper(F.lit(code)))
            .select("report_id", "ip", "country_code", "country", "threat_score"))


def by_score(flat: DataFrame, lo: float = 25, hi: float = 50) -> DataFrame:
    return (flat.where(F.col("threat_score").between(F.lit(float(lo)), F.lit(float(hi))))
            .select("report_id", "ip", "threat_score", "risk_level"))


def high_risk(flat: DataFrame, threshold: float = 50) -> DataFrame:
    return (flat.where(F.col("threat_score") >= F.lit(float(threshold)))
            .select("report_id", "ip", "country", "threat_score", "risk_level"))


def proxy_ips(flat: DataFrame) -> DataFrame:
    return (flat.where(F.col("is_proxy") == F.lit(True))
            .select("report_id", "ip", "country", "isp", "threat_score"))


def search_ip(flat: DataFrame, ip: str) -> DataFrame:
    """The most recent report row of one IP (exact match), ties to the larger report_id."""
    return (flat.where(F.col("ip") == F.lit(ip))
            .orderBy(F.col("timestamp").desc_nulls_last(), F.col("report_id").desc())
            .limit(1)
            .select("report_id", "ip", "timestamp", "country", "isp", "threat_score",
                    "risk_level", "risk_factors"))


def sort_by_threat(flat: DataFrame, ascending: bool = False) -> DataFrame:
    """All rows with their global position by score (highest first, or lowest; NULL last), report_id, ip."""
    score = F.col("threat_score")
    order = [score.asc_nulls_last() if ascending else score.desc_nulls_last(), F.col("report_id").asc(), F.col("ip").asc()]
    ranked = with_global_position(flat.select("report_id", "ip", "threat_score", "risk_level"),
                                  order, "pos")
    return ranked.select("pos", "report_id", "ip", "threat_score", "risk_level")


def dataset_summary(flat: DataFrame) -> DataFrame:
    return flat.agg(
        F.count(F.lit(1)).alias("total_ips"),
        F.count_if(F.col("is_proxy") == F.lit(True)).alias("proxy_ips"),
        F.count_if(F.col("is_hosting") == F.lit(True)).alias("hosting_ips"),
        py_round(F.avg("threat_score"), 2).alias("avg_threat_score"),
        py_round(F.avg("abuse_confidence_score"), 2).alias("avg_abuse_score"))


def isp_summary(flat: DataFrame) -> DataFrame:
    return (flat.where(F.col("isp").isNotNull()).groupBy("isp").agg(
        F.count("ip").alias("ip_count"),
        py_round(F.avg("threat_score"), 2).alias("avg_threat_score"),
        py_round(F.avg("abuse_confidence_score"), 2).alias("avg_abuse_score")))


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows by ``order`` (distributed top-k), numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_isps(flat: DataFrame, n: int = 10) -> DataFrame:
    top = _ranked_top(isp_summary(flat), [F.col("ip_count").desc(), F.col("isp").asc()], n)
    return top.select("rank", "isp", "ip_count", "avg_threat_score", "avg_abuse_score")


def top_countries(flat: DataFrame, n: int = 10) -> DataFrame:
    counts = (flat.where(F.col("country").isNotNull()).groupBy("country")
              .agg(F.count(F.lit(1)).alias("ips")))
    top = _ranked_top(counts, [F.col("ips").desc(), F.col("country").asc()], n)
    return top.select("rank", "country", "ips")


VERDICTS = ["malicious", "suspicious", "harmless", "undetected"]


def vt_totals(flat: DataFrame) -> DataFrame:
    sums = flat.agg(*[F.coalesce(F.sum("vt_" + v), F.lit(0).cast("bigint")).alias(v)
                      for v in VERDICTS])
    pairs = ", ".join(f"'{v}', {v}" for v in VERDICTS)
    return sums.select(F.expr(f"stack({len(VERDICTS)}, {pairs}) AS (verdict, total)"))


def score_histogram(flat: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins between the min and max score (last bin closed), with the mean.

    The bounds are one aggregate row read first; the bins are then counted in one distributed
    aggregation and completed to all ``bins`` rows with a fixed dimension of bin numbers.
    """
    spark = flat.sparkSession
    scores = flat.where(F.col("threat_score").isNotNull()).select(F.col("threat_score").alias("s"))
    stats = scores.agg(F.min("s").alias("lo"), F.max("s").alias("hi"),
                       F.avg("s").alias("mean"), F.count(F.lit(1)).alias("n")).first()
    schema = "bin int, bin_lo double, bin_hi double, scores bigint, mean_score double"
    if not stats or not stats["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edge = [lo + i * width for i in range(bins + 1)]
    raw = F.floor((F.col("s") - F.lit(lo)) / F.lit(width)).cast("int")
    guess = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    edges = F.array(*[F.lit(e) for e in edge])
    low_edge = F.element_at(edges, guess + 1)
    high_edge = F.element_at(edges, guess + 2)
    fixed = (F.when((F.col("s") < low_edge) & (guess > 0), guess - 1)
             .when((F.col("s") >= high_edge) & (guess < bins - 1), guess + 1)
             .otherwise(guess))
    counts = scores.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("scores"))
    dim = spark.createDataFrame([(i, edge[i], edge[i + 1]) for i in range(bins)],
                                "bin int, bin_lo double, bin_hi double")
    return (F.broadcast(dim).join(counts, "bin", "left")
            .select("bin", "bin_lo", "bin_hi",
                    F.coalesce("scores", F.lit(0).cast("bigint")).alias("scores"),
                    F.lit(float(stats["mean"])).alias("mean_score")))


def risk_share(flat: DataFrame) -> DataFrame:
    counts = (flat.where(F.col("risk_level").isNotNull()).groupBy("risk_level")
              .agg(F.count(F.lit(1)).alias("ips")))
    # One row per distinct level: the total over them is a tiny window by construction.
    total = F.sum("ips").over(Window.partitionBy())
    return counts.select("risk_level", "ips",
                         py_round(F.col("ips") / total * F.lit(100.0), 1).alias("pct"))


def geo_grid(flat: DataFrame, g: float = 1.0) -> DataFrame:
    rows = flat.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (rows.groupBy(F.floor(F.col("longitude") / F.lit(float(g))).cast("bigint").alias("cell_lon"),
                         F.floor(F.col("latitude") / F.lit(float(g))).cast("bigint").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("ips"), F.avg("threat_score").alias("avg_threat_score"),
                 F.max("threat_score").alias("max_threat_score")))


def report_doc_check(reports: DataFrame) -> DataFrame:
    """Per document: parses, declared vs listed vs analysed IPs, entries missing parts."""
    d = F.col("d")
    ip_list = d["suspicious_accounts"]["ip_list"]
    entries = F.map_values(d["ip_analysis"])

    def failed(e):
        return ((F.coalesce(e["ipapi"]["status"], F.lit("")) != "checked")
                & (F.coalesce(e["abuseipdb"]["status"], F.lit("")) != "checked")
                & (F.coalesce(e["virustotal"]["status"], F.lit("")) != "checked"))

    return parse_documents(reports).select(
        "report_id",
        is_json_object(F.col("doc")).alias("parses"),
        whole_number(d["total_ips_analyzed"]).alias("declared"),
        F.when(ip_list.isNotNull(), F.size(ip_list)).cast("bigint").alias("listed"),
        F.coalesce(F.size(entries), F.lit(0)).cast("bigint").alias("entries"),
        F.when(ip_list.isNotNull(), F.size(ip_list) - F.size(F.array_distinct(ip_list)))
        .cast("bigint").alias("repeats"),
        F.coalesce(F.size(F.filter(entries, lambda e: e["threat_assessment"].isNull())),
                   F.lit(0)).cast("bigint").alias("no_assessment"),
        F.coalesce(F.size(F.filter(entries, failed)), F.lit(0)).cast("bigint").alias("all_failed"))


def archive_dedup(archive: DataFrame) -> DataFrame:
    """Distinct archive rows (NULL equal to NULL) with how often each was appended."""
    return archive.groupBy(*REPORT_NAMES).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the ``threat_reports`` and ``report_archive`` views.

def _entry_sql(path: str, dtype: str) -> str:
    text = f"json_extract_string(e.value, '$.{path}')"
    sql_type = {"bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN",
                "timestamp": "TIMESTAMP"}.get(dtype)
    return f"TRY_CAST({text} AS {sql_type})" if sql_type else text


def _flat_select() -> str:
    cols = []
    for name, dtype, source in REPORT_COLUMNS:
        if source is None:
            cols.append("e.key AS ip")
        elif name == "risk_factors":
            cols.append("coalesce(array_to_string(CAST(json_extract(e.value, "
                        "'$.threat_assessment.risk_factors') AS VARCHAR[]), ', '), '') AS risk_factors")
        else:
            cols.append(f"{_entry_sql(source, dtype)} AS {name}")
    return ", ".join(cols)


FLAT_CTE = f"""docs AS (
  SELECT report_id, source_file, CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT'
                                      THEN doc END AS d FROM threat_reports),
flat AS (
  SELECT report_id, {_flat_select()}
  FROM docs, json_each(d, '$.ip_analysis') e WHERE d IS NOT NULL
    AND json_type(d, '$.ip_analysis') = 'OBJECT')"""


def report_sql(select: str) -> str:
    return f"WITH {FLAT_CTE}\n{select}"


ENRICHED_FLATTEN_SQL = report_sql("SELECT * FROM flat")
BY_RISK_SQL = report_sql(
    "SELECT report_id, ip, threat_score, risk_level FROM flat WHERE risk_level = upper('high')")
BY_COUNTRY_SQL = report_sql(
    "SELECT report_id, ip, country_code, country, threat_score FROM flat "
    "WHERE country_code = upper('br')")
BY_SCORE_SQL = report_sql(
    "SELECT report_id, ip, threat_score, risk_level FROM flat WHERE threat_score BETWEEN 25 AND 50")
HIGH_RISK_SQL = report_sql(
    "SELECT report_id, ip, country, threat_score, risk_level FROM flat WHERE threat_score >= 50")
PROXY_IPS_SQL = report_sql(
    "SELECT report_id, ip, country, isp, threat_score FROM flat WHERE is_proxy")
SORT_BY_THREAT_SQL = report_sql(
    "SELECT row_number() OVER (ORDER BY threat_score DESC NULLS LAST, report_id, ip) AS pos, "
    "report_id, ip, threat_score, risk_level FROM flat")
DATASET_SUMMARY_SQL = report_sql(
    "SELECT count(*) AS total_ips, count(*) FILTER (WHERE is_proxy) AS proxy_ips, "
    f"count(*) FILTER (WHERE is_hosting) AS hosting_ips, {py_round_sql('avg(threat_score)', 2)} "
    f"AS avg_threat_score, {py_round_sql('avg(abuse_confidence_score)', 2)} AS avg_abuse_score "
    "FROM flat")
_ISP_SUMMARY = ("SELECT isp, count(ip) AS ip_count, "
                f"{py_round_sql('avg(threat_score)', 2)} AS avg_threat_score, "
                f"{py_round_sql('avg(abuse_confidence_score)', 2)} AS avg_abuse_score "
                "FROM flat WHERE isp IS NOT NULL GROUP BY isp")
ISP_SUMMARY_SQL = report_sql(_ISP_SUMMARY)
TOP_ISPS_SQL = report_sql(
    "SELECT CAST(row_number() OVER (ORDER BY ip_count DESC, isp) AS INTEGER) AS rank, isp, "
    f"ip_count, avg_threat_score, avg_abuse_score FROM ({_ISP_SUMMARY}) "
    "ORDER BY ip_count DESC, isp LIMIT 10")
TOP_COUNTRIES_SQL = report_sql(
    "SELECT CAST(row_number() OVER (ORDER BY ips DESC, country) AS INTEGER) AS rank, country, ips "
    "FROM (SELECT country, count(*) AS ips FROM flat WHERE country IS NOT NULL GROUP BY country) "
    "ORDER BY ips DESC, country LIMIT 10")
VT_TOTALS_SQL = report_sql(
    "SELECT 'malicious' AS verdict, CAST(coalesce(sum(vt_malicious), 0) AS BIGINT) AS total FROM flat "
    "UNION ALL SELECT 'suspicious', CAST(coalesce(sum(vt_suspicious), 0) AS BIGINT) FROM flat "
    "UNION ALL SELECT 'harmless', CAST(coalesce(sum(vt_harmless), 0) AS BIGINT) FROM flat "
    "UNION ALL SELECT 'undetected', CAST(coalesce(sum(vt_undetected), 0) AS BIGINT) FROM flat")
SCORE_HISTOGRAM_SQL = report_sql(
    "SELECT b.bin, b.bin_lo, b.bin_hi, coalesce(c.scores, 0) AS scores, b.mean_score FROM ("
    "SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS bin_lo, lo + (i + 1) * w AS bin_hi, "
    "lo, w, mean_score FROM (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, "
    "(CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) "
    "/ 20 AS w, mean_score FROM (SELECT min(threat_score) AS mn, max(threat_score) AS mx, "
    "avg(threat_score) AS mean_score FROM flat WHERE threat_score IS NOT NULL) "
    "WHERE mn IS NOT NULL), range(20) r(i)) b LEFT JOIN (SELECT bin, count(*) AS scores FROM ("
    "SELECT CASE WHEN f.threat_score >= s.lo + 19 * s.w THEN 19 ELSE (SELECT max(i) FROM "
    "range(20) r(i) WHERE s.lo + i * s.w <= f.threat_score) END AS bin FROM flat f, (SELECT "
    "CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx "
    "END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / 20 AS w FROM (SELECT min(threat_score) "
    "AS mn, max(threat_score) AS mx FROM flat)) s WHERE f.threat_score IS NOT NULL) GROUP BY bin) "
    "c USING (bin)")
RISK_SHARE_SQL = report_sql(
    "SELECT risk_level, ips, " + py_round_sql("ips / sum(ips) OVER () * 100.0", 1) + " AS pct "
    "FROM (SELECT risk_level, count(*) AS ips FROM flat WHERE risk_level IS NOT NULL GROUP BY ALL)")
GEO_GRID_SQL = report_sql(
    "SELECT CAST(floor(longitude / 1.0) AS BIGINT) AS cell_lon, CAST(floor(latitude / 1.0) AS "
    "BIGINT) AS cell_lat, count(*) AS ips, avg(threat_score) AS avg_threat_score, "
    "max(threat_score) AS max_threat_score FROM flat WHERE latitude IS NOT NULL AND longitude IS "
    "NOT NULL GROUP BY ALL")
ARCHIVE_DEDUP_SQL = (
    f"SELECT {', '.join(REPORT_NAMES)}, count(*) AS copies FROM report_archive GROUP BY ALL")
