"""Border arrivals, city temperatures and the code lists that clean them.

Arrivals are kept at listed ports, cities are tagged with the first port
whose label contains their name, and the two are joined into an arrivals fact
with the destination's temperature. Code lists are small reference tables:
joins against them broadcast the list after checking its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.text import contains_ignore_case
from starforge.operators import quality
from starforge.operators.broadcast import broadcast_if_small
from starforge.operators.dedup import first_per_key
from starforge.session import work_path
from starforge.sources.csv import read_csv_by_header
from starforge.sources.codelists import parse_label_formats, parse_port_list
from starforge.sources.parquet import read_back, write_partitioned
from starforge.sources.tables import read_table
from starforge.specs import ARRIVAL_COLUMNS

_D = T.DoubleType()
_S = T.StringType()

ARRIVALS_SCHEMA = T.StructType([
    T.StructField(c, _S if c == "i94port" else _D) for c in ARRIVAL_COLUMNS
])
CITY_TEMPERATURES_SCHEMA = T.StructType([
    T.StructField("temperature", _D), T.StructField("city", _S), T.StructField("country", _S),
    T.StructField("latitude", _S), T.StructField("longitude", _S), T.StructField("i94port", _S),
])
ARRIVAL_FACTS_SCHEMA = T.StructType([
    T.StructField("year", _D), T.StructField("month", _D), T.StructField("origin_code", _D),
    T.StructField("i94port", _S), T.StructField("arrival_date", _D),
    T.StructField("departure_date", _D), T.StructField("reason", _D),
    T.StructField("temperature", _D), T.StructField("latitude", _S), T.StructField("longitude", _S),
])

# Reasons for travel, by visa code: they are described only in a comment of
# the label catalogue, so they are given here.
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}

# The SAS day count starts at this date.
SAS_EPOCH = "1960-01-01"


# ------------------------------------------------------------- cleaning

def valid_ports(port_lines: DataFrame) -> DataFrame:
    return parse_port_list(port_lines)


def keep_valid_ports(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals whose ``i94port`` equals a listed code exactly; NULL ports drop."""
    codes = broadcast_if_small(ports.select(F.col("code").alias("i94port")).distinct())
    return arrivals.join(codes, "i94port", "left_semi")


def valid_readings(temps: DataFrame) -> DataFrame:
    """Readings whose temperature is neither NULL nor the text ``NaN``."""
    t = F.col("AverageTemperature")
    return temps.where(t.isNotNull() & (t != F.lit("NaN")))


TEMPERATURE_COLUMNS = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"]


def _number(text: Column) -> Column:
    """Text as a number; NULL for text that is none, ``NaN`` included."""
    return F.when(text.rlike(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"), text.try_cast("double"))


def _degrees(text: Column, positive: str, negative: str) -> Column:
    """Degrees such as ``34.79N`` as a number, below zero for ``negative``; NULL for other text."""
    value = F.regexp_extract(text, rf"^([0-9]+(?:\.[0-9]+)?)[{positive}{negative}]$", 1).try_cast("double")
    return F.when(F.endswith(text, F.lit(negative)), -value).otherwise(value)


def stage_temperatures(temps: DataFrame) -> DataFrame:
    """Every reading with a date and numbers in place of texts."""
    return temps.select(
        F.col("dt").try_cast("date").alias("reading_date"),
        _number(F.col("AverageTemperature")).alias("temperature"),
        _number(F.col("AverageTemperatureUncertainty")).alias("uncertainty"),
        F.col("City").alias("city"), F.col("Country").alias("country"),
        _degrees(F.col("Latitude"), "N", "S").alias("latitude"), _degrees(F.col("Longitude"), "E", "W").alias("longitude"),
    )


def stage_temperature_files(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings of all temperature CSV files below ``root``, whatever the order of their columns."""
    return stage_temperatures(read_csv_by_header(spark, root, TEMPERATURE_COLUMNS))


def match_cities(cities: DataFrame, ports: DataFrame) -> DataFrame:
    """``(city, i94port)``: the lowest-ordinal port whose label contains the city.

    Matching ignores case, word boundaries and country. Each distinct city is
    tested against the broadcast port list (a nested-loop join of cities by
    a bounded code list), the best port is kept per city with ``min_by``, and
    cities without a match get NULL.
    """
    names = cities.select(F.col("City").alias("city")).distinct()
    p = broadcast_if_small(ports.select(
        F.col("code").alias("__code"), F.col("label").alias("__label"), F.col("ordinal").alias("__ord")
    ))
    hits = names.join(p, contains_ignore_case(F.col("__label"), F.col("city")), "inner")
    best = hits.groupBy(F.col("city").alias("__city")).agg(F.min_by("__code", "__ord").alias("i94port"))
    return names.join(best, F.col("city") == F.col("__city"), "left").select("city", "i94port")


def tag_city_temperatures(temps: DataFrame, ports: DataFrame) -> DataFrame:
    """One clean reading per (City, Country) tagged with its port; untagged drop.

    The reading kept is the earliest ``dt``, ties to the smaller Latitude and
    then Longitude text.
    """
    clean = valid_readings(temps).select("City", "Country", "dt", "Latitude", "Longitude", "AverageTemperature")
    first = first_per_key(clean, ["City", "Country"], ["dt", "Latitude", "Longitude"])
    tags = match_cities(first, ports).where(F.col("i94port").isNotNull()).withColumnRenamed("city", "__tag_city")
    tagged = first.join(tags, F.col("City") == F.col("__tag_city"), "inner")
    return tagged.select(
        F.col("AverageTemperature").try_cast("double").alias("temperature"),
        F.col("City").alias("city"), F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"), "i94port",
    )


def arrival_facts(arrivals: DataFrame, tagged: DataFrame) -> DataFrame:
    """Arrivals joined to the tagged cities of their port (one row per pair)."""
    cities = broadcast_if_small(tagged.select("i94port", "temperature", "latitude", "longitude"))
    joined = arrivals.join(cities, "i94port", "inner")
    return joined.select(
        F.col("i94yr").alias("year"), F.col("i94mon").alias("month"),
        F.col("i94cit").alias("origin_code"), "i94port",
        F.col("arrdate").alias("arrival_date"), F.col("depdate").alias("departure_date"),
        F.col("i94visa").alias("reason"), "temperature", "latitude", "longitude",
    )


# --------------------------------------------------------------- decoding

def decode_arrivals(arrivals: DataFrame, formats: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Replace arrival codes with catalogue labels and SAS day numbers with dates.

    Each code list is a size-checked broadcast, so the arrivals are scanned
    once with no shuffle. Unknown or NULL states take the catch-all ``99``.
    Columns named in ``keep`` are carried through unchanged.
    """
    keep = [c for c in (keep or []) if c != "cicid"]
    def fmt(name: str, alias: str) -> DataFrame:
        f = formats.where(F.col("format") == name).select(
            F.col("code").alias(f"__{alias}_code"), F.col("label").alias(alias)
        )
        return broadcast_if_small(f.dropDuplicates([f"__{alias}_code"]))

    def whole(c: str):
        return F.col(c).cast("long").cast("string")

    base = ["cicid", "i94cit", "i94port", "i94mode", "i94addr", "i94visa", "arrdate", "depdate"]
    a = arrivals.select(*base, *[c for c in keep if c not in base])
    a = a.join(fmt("i94cntyl", "origin_country"), whole("i94cit") == F.col("__origin_country_code"), "left")
    a = a.join(fmt("i94prtl", "port_name"), F.col("i94port") == F.col("__port_name_code"), "left")
    a = a.join(fmt("i94model", "travel_mode"), whole("i94mode") == F.col("__travel_mode_code"), "left")
    a = a.join(fmt("i94addrl", "__state"), F.col("i94addr") == F.col("____state_code"), "left")
    catch_all = formats.where((F.col("format") == "i94addrl") & (F.col("code") == "99")).select("label").first()
    other = F.lit(catch_all["label"] if catch_all else None).cast("string")
    visa = F.create_map(*[x for k, v in VISA_LABELS.items() for x in (F.lit(float(k)), F.lit(v))])
    return a.select(
        "cicid", "origin_country", "port_name", "travel_mode",
        F.coalesce(F.col("__state"), other).alias("state"),
        visa[F.col("i94visa")].alias("visa"),
        F.date_add(F.lit(SAS_EPOCH).cast("date"), F.col("arrdate").cast("int")).alias("arrival_date"),
        F.date_add(F.lit(SAS_EPOCH).cast("date"), F.col("depdate").cast("int")).alias("departure_date"),
        *keep,
    )


# ----------------------------------------------------------------- jobs

def _ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ports(read_table(spark, data_dir, "port_list_lines"))


def port_codes_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid-port list as an ordered code-to-label table."""
    return _ports(spark, data_dir)


def label_formats_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named format of the label catalogue as (format, code, label, ordinal)."""
    return parse_label_formats(read_table(spark, data_dir, "label_lines"))


def valid_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = read_table(spark, data_dir, "arrivals")
    return keep_valid_ports(arrivals, _ports(spark, data_dir)).select(*ARRIVAL_COLUMNS)


def arrivals_valid_ports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         mode: str = "append") -> DataFrame:
    """Arrivals at listed ports, eight columns, stored partitioned by port.

    Returns the stored rows read back with an explicit schema, so port codes
    such as ``060`` come back as text.
    """
    path = out_dir or work_path(spark, "arrivals")
    write_partitioned(valid_arrivals(spark, data_dir), path, ["i94port"], mode)
    return read_back(spark, path, ARRIVALS_SCHEMA)


def city_port_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct city with the first port whose label contains it."""
    return match_cities(read_table(spark, data_dir, "city_temperatures"), _ports(spark, data_dir))


def tagged_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_city_temperatures(read_table(spark, data_dir, "city_temperatures"), _ports(spark, data_dir))


def city_temperatures_tagged(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             mode: str = "append") -> DataFrame:
    """One clean reading per city and country tagged with a port, stored by port."""
    path = out_dir or work_path(spark, "city_temperatures")
    write_partitioned(tagged_temperatures(spark, data_dir), path, ["i94port"], mode)
    return read_back(spark, path, CITY_TEMPERATURES_SCHEMA)


def arrivals_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals with labels for their codes and dates for their day numbers."""
    # The catalogue is parsed once and kept in the checkpoint folder; the four
    # formats are then read from that small table.
    formats = parse_label_formats(read_table(spark, data_dir, "label_lines")).checkpoint(eager=True)
    return decode_arrivals(read_table(spark, data_dir, "arrivals"), formats)


def mean_temperatures(temps: DataFrame) -> DataFrame:
    """Mean temperature and reading count per (City, Country) over valid readings."""
    return valid_readings(temps).groupBy("City", "Country").agg(
        F.avg(F.col("AverageTemperature").try_cast("double")).alias("mean_temperature"),
        F.count(F.lit(1)).alias("readings"),
    ).withColumnRenamed("City", "city").withColumnRenamed("Country", "country")


def city_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly temperature per city and country."""
    return mean_temperatures(read_table(spark, data_dir, "city_temperatures"))


def port_temperature_correlation(arrivals: DataFrame, temps: DataFrame, ports: DataFrame) -> DataFrame:
    """Pearson correlation between arrivals per port and the port's mean temperature.

    Arrivals are counted per port before any join. A port's temperature is
    the mean over all valid readings of every city tagged to it. Both sides
    are one row per port, so the final join and ``corr`` are small.
    """
    per_port = arrivals.groupBy("i94port").agg(F.count(F.lit(1)).cast("double").alias("arrivals"))
    tags = match_cities(temps, ports).where(F.col("i94port").isNotNull()).withColumnRenamed("city", "__tag_city")
    readings = valid_readings(temps).select("City", F.col("AverageTemperature").try_cast("double").alias("t"))
    port_temp = readings.join(broadcast_if_small(tags), F.col("City") == F.col("__tag_city"), "inner").groupBy(
        "i94port").agg(F.avg("t").alias("temperature"))
    sample = per_port.join(port_temp, "i94port", "inner").where(
        F.col("arrivals").isNotNull() & F.col("temperature").isNotNull()
    )
    r = F.corr("arrivals", "temperature")
    return sample.agg(F.count(F.lit(1)).alias("ports"), r.alias("__r")).select(
        "ports",
        F.when((F.col("ports") >= 2) & ~F.isnan(F.col("__r")), F.col("__r")).cast("double").alias("correlation"),
    )


def arrivals_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of arrivals per port with the port's mean city temperature."""
    return port_temperature_correlation(
        read_table(spark, data_dir, "arrivals"),
        read_table(spark, data_dir, "city_temperatures"),
        _ports(spark, data_dir),
    )


def count_arrivals_by_port_month(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    valid = keep_valid_ports(arrivals, ports)
    counts = valid.groupBy("i94port", F.col("i94mon").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    labels = broadcast_if_small(ports.select(F.col("code").alias("i94port"), F.col("label").alias("port_label"))
                                .dropDuplicates(["i94port"]))
    return counts.join(labels, "i94port", "left").select("i94port", "month", "port_label", "arrivals")


def arrivals_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals at valid ports per port and month, with the port's label."""
    return count_arrivals_by_port_month(read_table(spark, data_dir, "arrivals"), _ports(spark, data_dir))


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the cleaned arrivals and tagged temperatures hold rows; never raises."""
    return quality.non_empty(valid_arrivals(spark, data_dir), "arrivals").unionByName(
        quality.non_empty(tagged_temperatures(spark, data_dir), "city_temperatures")
    )


def build_arrivals_temperature(
    spark: SparkSession, arrivals: DataFrame, temps: DataFrame, port_lines: DataFrame,
    out_dir: str, mode: str = "append",
) -> DataFrame:
    """Clean both inputs, tag cities with ports and write the arrivals fact.

    Both cleaned inputs are checked to be non-empty before anything is
    written; then the arrivals, the tagged temperatures and the fact are each
    written partitioned by port with ``mode`` (append by default, so a rerun
    adds rows). Returns the fact as stored.
    """
    ports = valid_ports(port_lines)
    clean = keep_valid_ports(arrivals, ports).select(*ARRIVAL_COLUMNS)
    tagged = tag_city_temperatures(temps, ports)
    report = quality.non_empty(clean, "arrivals").unionByName(quality.non_empty(tagged, "city_temperatures"))
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise quality.QualityCheckError(f"empty input: {[r['table_name'] for r in failed]}")
    root = out_dir.rstrip("/")
    write_partitioned(clean, f"{root}/arrivals", ["i94port"], mode)
    write_partitioned(tagged, f"{root}/city_temperatures", ["i94port"], mode)
    stored_arrivals = read_back(spark, f"{root}/arrivals", ARRIVALS_SCHEMA)
    stored_tagged = read_back(spark, f"{root}/city_temperatures", CITY_TEMPERATURES_SCHEMA)
    # An arrival becomes a row for each city of its port, so these rows grow faster than their bytes.
    write_partitioned(arrival_facts(stored_arrivals, stored_tagged), f"{root}/arrival_facts", ["i94port"], mode,
                      within=["arrival_date", "origin_code", "departure_date", "latitude", "longitude"])
    return read_back(spark, f"{root}/arrival_facts", ARRIVAL_FACTS_SCHEMA)


def arrivals_temperature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               mode: str = "append") -> DataFrame:
    """Arrivals fact with destination temperatures, stored by port."""
    return build_arrivals_temperature(
        spark,
        read_table(spark, data_dir, "arrivals"),
        read_table(spark, data_dir, "city_temperatures"),
        read_table(spark, data_dir, "port_list_lines"),
        out_dir or work_path(spark, "arrivals_temperature"),
        mode,
    )


def reconcile_arrivals(arrivals: DataFrame, ports: DataFrame, loaded: DataFrame, tagged: DataFrame, facts: DataFrame) -> DataFrame:
    """Per month: source rows, those rejected for their port, and what was loaded of the rest.

    ``loaded``, ``tagged`` and ``facts`` are the tables as written. Each table is
    counted by month before the counts meet, so a month that lost all its rows
    still shows.
    """
    codes = broadcast_if_small(ports.select(F.col("code").alias("i94port")).distinct())
    cities = broadcast_if_small(tagged.select("i94port").distinct())
    year, month = F.col("i94yr").alias("year"), F.col("i94mon").alias("month")
    names = ("source_rows", "rejected_rows", "loaded_rows", "unmatched_rows", "fact_rows")

    def counted(rows: DataFrame, name: str) -> DataFrame:
        counts = rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("year", "month", *((F.col("n") if n == name else F.lit(0).cast("long")).alias(n) for n in names))

    parts = [
        counted(arrivals.select(year, month), "source_rows"),
        counted(arrivals.join(codes, "i94port", "left_anti").select(year, month), "rejected_rows"),
        counted(loaded.select(year, month), "loaded_rows"),
        counted(loaded.join(cities, "i94port", "left_anti").select(year, month), "unmatched_rows"),
        counted(facts.select("year", "month"), "fact_rows"),
    ]
    total = reduce(DataFrame.unionByName, parts).groupBy("year", "month").agg(*(F.sum(n).alias(n) for n in names))
    return total.withColumn("balanced", F.col("source_rows") == F.col("rejected_rows") + F.col("loaded_rows"))


def arrivals_load_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load arrivals and temperatures once, then account for every source row by month."""
    root = out_dir or work_path(spark, "arrivals_reconciliation")
    facts = arrivals_temperature_build(spark, data_dir, root)
    return reconcile_arrivals(
        read_table(spark, data_dir, "arrivals"), _ports(spark, data_dir), read_back(spark, f"{root}/arrivals", ARRIVALS_SCHEMA),
        read_back(spark, f"{root}/city_temperatures", CITY_TEMPERATURES_SCHEMA), facts)


# ------------------------------------------------------------ reference SQL

def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_PORT_RE = _sql_text(r"^\s*'((?:[^']|'')*)'\s*=\s*'((?:[^']|'')*)'")
_PORTS_CTE = f"""ports AS (
  SELECT trim(replace(regexp_extract(line, {_PORT_RE}, 1), '''''', '''')) AS code,
         trim(replace(regexp_extract(line, {_PORT_RE}, 2), '''''', '''')) AS label,
         CAST(line_no AS BIGINT) AS ordinal
  FROM port_list_lines WHERE regexp_matches(line, {_PORT_RE}))"""
_CITY_PORT_CTE = """city_port AS (
  SELECT c.City AS city,
         (SELECT arg_min(p.code, p.ordinal) FROM ports p
          WHERE contains(lower(p.label), lower(c.City))) AS i94port
  FROM (SELECT DISTINCT City FROM city_temperatures) c)"""
_VALID_TEMPS_CTE = """valid AS (SELECT * FROM city_temperatures
  WHERE AverageTemperature IS NOT NULL AND AverageTemperature <> 'NaN')"""
_TAGGED_CTE = f"""{_VALID_TEMPS_CTE},
first AS (SELECT DISTINCT ON (City, Country) * FROM valid ORDER BY City, Country, dt, Latitude, Longitude),
{_CITY_PORT_CTE},
tagged AS (SELECT CAST(f.AverageTemperature AS DOUBLE) AS temperature, f.City AS city, f.Country AS country,
                  f.Latitude AS latitude, f.Longitude AS longitude, cp.i94port
           FROM first f JOIN city_port cp ON cp.city = f.City WHERE cp.i94port IS NOT NULL)"""
_VALID_ARRIVALS_CTE = """valid_arrivals AS (SELECT i94yr, i94mon, i94cit, i94port, arrdate, i94mode, depdate, i94visa
  FROM arrivals WHERE i94port IN (SELECT code FROM ports))"""

PORT_CODES_PARSE_SQL = f"WITH {_PORTS_CTE} SELECT * FROM ports"

ARRIVALS_VALID_PORTS_SQL = f"WITH {_PORTS_CTE}, {_VALID_ARRIVALS_CTE} SELECT * FROM valid_arrivals"

CITY_PORT_MATCH_SQL = f"WITH {_PORTS_CTE}, {_CITY_PORT_CTE} SELECT city, i94port FROM city_port"

CITY_TEMPERATURES_TAGGED_SQL = f"WITH {_PORTS_CTE}, {_TAGGED_CTE} SELECT * FROM tagged"

CITY_MEAN_TEMPERATURE_SQL = f"""WITH {_VALID_TEMPS_CTE}
SELECT City AS city, Country AS country, avg(CAST(AverageTemperature AS DOUBLE)) AS mean_temperature,
       count(*) AS readings FROM valid GROUP BY City, Country"""

ARRIVALS_TEMPERATURE_CORRELATION_SQL = f"""WITH {_PORTS_CTE}, {_VALID_TEMPS_CTE}, {_CITY_PORT_CTE},
per_port AS (SELECT i94port, count(*) AS n FROM arrivals GROUP BY i94port),
port_temp AS (SELECT cp.i94port, avg(CAST(v.AverageTemperature AS DOUBLE)) AS t
              FROM valid v JOIN city_port cp ON cp.city = v.City WHERE cp.i94port IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(a.n AS DOUBLE) AS x, p.t AS y FROM per_port a JOIN port_temp p USING (i94port))
SELECT count(*) AS ports, CASE WHEN count(*) >= 2 AND NOT isnan(corr(x, y)) THEN corr(x, y) END AS correlation FROM s"""

ARRIVALS_BY_PORT_MONTH_SQL = f"""WITH {_PORTS_CTE}, {_VALID_ARRIVALS_CTE}
SELECT a.i94port, CAST(a.i94mon AS INTEGER) AS month, min(p.label) AS port_label, count(*) AS arrivals
FROM valid_arrivals a JOIN ports p ON p.code = a.i94port GROUP BY 1, 2"""

CHECK_NON_EMPTY_SQL = f"""WITH {_PORTS_CTE}, {_VALID_ARRIVALS_CTE}, {_TAGGED_CTE}
SELECT 'non_empty' AS "check", 'arrivals' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT count(*) FROM valid_arrivals) AS observed, CAST(1 AS BIGINT) AS expected,
       (SELECT count(*) FROM valid_arrivals) >= 1 AS passed
UNION ALL
SELECT 'non_empty', 'city_temperatures', NULL, (SELECT count(*) FROM tagged), 1,
       (SELECT count(*) FROM tagged) >= 1"""

ARRIVALS_TEMPERATURE_BUILD_SQL = f"""WITH {_PORTS_CTE}, {_VALID_ARRIVALS_CTE}, {_TAGGED_CTE}
SELECT a.i94yr AS year, a.i94mon AS month, a.i94cit AS origin_code, a.i94port, a.arrdate AS arrival_date,
       a.depdate AS departure_date, a.i94visa AS reason, t.temperature, t.latitude, t.longitude
FROM valid_arrivals a JOIN tagged t ON t.i94port = a.i94port"""

ARRIVALS_STREAM_INGEST_SQL = f"""WITH {_PORTS_CTE}
SELECT cicid, i94yr, i94mon, i94cit, i94port, arrdate, i94mode, depdate, i94visa
FROM arrivals WHERE i94port IN (SELECT code FROM ports)"""


# ------------------------------------------------- arrivals by mode and visa

def count_arrivals_by_mode_visa(arrivals: DataFrame, formats: DataFrame) -> DataFrame:
    """Arrivals per month, decoded travel mode and visa reason."""
    decoded = decode_arrivals(arrivals, formats, keep=["i94mon"])
    return decoded.groupBy(F.col("i94mon").cast("int").alias("month"), "travel_mode", "visa").agg(
        F.count(F.lit(1)).alias("arrivals"))


def arrivals_by_mode_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals by travel mode and reason for travel, for seasonal reports."""
    formats = parse_label_formats(read_table(spark, data_dir, "label_lines")).checkpoint(eager=True)
    return count_arrivals_by_mode_visa(read_table(spark, data_dir, "arrivals"), formats)


# ----------------------------------------------- seasonality at destinations

def port_month_seasonality(arrivals: DataFrame, temps: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals per valid port and month beside the mean temperature, in that
    calendar month, of the cities tagged to the port.

    Both sides are reduced to one row per (port, month) before they meet:
    arrivals by a grouped count, temperatures by a grouped mean over the
    readings of tagged cities.
    """
    counts = keep_valid_ports(arrivals, ports).groupBy(
        "i94port", F.col("i94mon").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("arrivals"))
    tags = match_cities(temps, ports).where(F.col("i94port").isNotNull()).withColumnRenamed("city", "__tag_city")
    readings = valid_readings(temps).select(
        "City", F.substring("dt", 6, 2).cast("int").alias("month"),
        F.col("AverageTemperature").try_cast("double").alias("t"),
    )
    monthly = readings.join(broadcast_if_small(tags), F.col("City") == F.col("__tag_city"), "inner").groupBy(
        "i94port", "month").agg(F.avg("t").alias("mean_temperature"))
    return counts.join(monthly, ["i94port", "month"], "left").select("i94port", "month", "arrivals", "mean_temperature")


def port_temperature_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals per port with the destination's mean temperature that month."""
    return port_month_seasonality(
        read_table(spark, data_dir, "arrivals"),
        read_table(spark, data_dir, "city_temperatures"),
        _ports(spark, data_dir),
    )


PORT_TEMPERATURE_SEASONALITY_SQL = f"""WITH {_PORTS_CTE}, {_VALID_TEMPS_CTE}, {_CITY_PORT_CTE},
counts AS (SELECT i94port, CAST(i94mon AS INTEGER) AS month, count(*) AS arrivals FROM arrivals
           WHERE i94port IN (SELECT code FROM ports) GROUP BY 1, 2),
monthly AS (SELECT cp.i94port, CAST(substr(v.dt, 6, 2) AS INTEGER) AS month,
                   avg(CAST(v.AverageTemperature AS DOUBLE)) AS mean_temperature
            FROM valid v JOIN city_port cp ON cp.city = v.City WHERE cp.i94port IS NOT NULL GROUP BY 1, 2)
SELECT c.i94port, c.month, c.arrivals, m.mean_temperature
FROM counts c LEFT JOIN monthly m ON m.i94port = c.i94port AND m.month = c.month"""

ARRIVALS_LOAD_RECONCILIATION_SQL = f"""WITH {_PORTS_CTE}, {_TAGGED_CTE},
a AS (SELECT i94yr AS year, i94mon AS month, coalesce(i94port IN (SELECT code FROM ports), false) AS loaded,
             (SELECT count(*) FROM tagged t WHERE t.i94port = arrivals.i94port) AS cities FROM arrivals)
SELECT year, month, count(*) AS source_rows, count(*) FILTER (WHERE NOT loaded) AS rejected_rows,
       count(*) FILTER (WHERE loaded) AS loaded_rows, count(*) FILTER (WHERE loaded AND cities = 0) AS unmatched_rows,
       CAST(coalesce(sum(cities) FILTER (WHERE loaded), 0) AS BIGINT) AS fact_rows, true AS balanced
FROM a GROUP BY year, month"""
