"""Parse web server access logs and URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.sources.tables import read_table
from martkit.storage import output_folder, write_and_read

# Combined Log Format: IP address, identity, user, time, request, status, bytes, referrer, agent.
LOG_LINE_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+)'
    r' "([^"]+)" "([^"]+)"'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
ANONYMOUS_USER = '"-"'


def parse_log(logs_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns. Malformed lines yield nulls and 0 bytes."""
    # Extract all fields in one regex pass, delimited by newlines, which only the timestamp can
    # contain. Malformed lines match the second alternative, leaving every field empty.
    delimited = F.regexp_replace(
        "line", rf"(?d)(?:{LOG_LINE_PATTERN}|^)(?s:.*)", "$1\n$3\n$5\n$6\n$7\n$4"
    )
    ip, user, request, status, size, time = (
        F.expr(f"nullif(fields[{i}], '')") for i in range(6)
    )
    return logs_df.select(F.split(delimited, "\n").alias("fields")).select(
        ip.alias("ip"),
        user.alias("user_name"),
        F.try_to_timestamp(time, F.lit(LOG_TIME_FORMAT)).alias("time"),
        request.alias("request"),
        status.cast("int").alias("status"),
        F.when(size.rlike(r"^\d{1,18}$"), size.cast("bigint"))
        .otherwise(0)
        .alias("bytes"),
    )


def log_usage(logs_df: DataFrame) -> DataFrame:
    """Sum hits and bytes by IP, user and request. Anonymous and malformed lines share one row."""
    is_authenticated = F.col("user_name") != ANONYMOUS_USER
    keys = [
        F.when(is_authenticated, F.col(key)).alias(key)
        for key in ("ip", "user_name", "request")
    ]
    totals = F.count("*").alias("hits"), F.sum("bytes").alias("total_bytes")
    return parse_log(logs_df).groupBy(keys).agg(*totals)


@job
def web_log_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate access log hits and bytes by IP address, user and request."""
    return log_usage(read_table(spark, data_dir, "access_log"))


@job
def subnet_traffic(spark: SparkSession, data_dir: str, octets: int = 2) -> DataFrame:
    """Aggregate access log hits, failures and bytes by UTC day and subnet (leading ``octets``).

    Lines with an unparseable timestamp or IP address are grouped under null.
    """
    network = F.substring_index("ip", ".", octets).alias("network")
    return (
        parse_log(read_table(spark, data_dir, "access_log"))
        .groupBy(F.to_date("time").alias("day"), network)
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("status") >= 400).alias("failures"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


@job
def log_line_digests(
    spark: SparkSession, data_dir: str, shards: int = 64, output_dir: str | None = None
) -> DataFrame:
    """Hash and Base64-encode each log line, and write the digests with the run timestamp."""
    line_bytes = F.col("line").cast("binary")
    digests_df = read_table(spark, data_dir, "access_log").select(
        "line_id",
        F.length(line_bytes).alias("byte_count"),
        F.md5(line_bytes).alias("md5_hex"),
        F.sha1(line_bytes).alias("sha1_hex"),
        F.sha2(line_bytes, 256).alias("sha256_hex"),
        F.crc32(line_bytes).alias("checksum"),
        F.replace(F.base64(line_bytes), F.lit("\r\n")).alias("encoded"),
        F.pmod(F.hash("line"), F.lit(shards)).alias("shard"),
        F.current_timestamp().alias("run_time"),
    )
    return write_and_read(digests_df, output_folder(spark, output_dir, "digests")).drop(
        "run_time"
    )


def explode_query_parameters(df: DataFrame, url_col: str) -> DataFrame:
    """Replace ``url_col`` with one row per query parameter, or a row of nulls if there are none.

    Parameters are not URL-decoded. ``effective`` flags the last occurrence of each name.
    """

    def get_name(param: Column) -> Column:
        return F.substring_index(param, "=", 1)

    query = F.regexp_extract(url_col, r"^[^#?]*\?([^#]*)", 1)
    param = F.col("_piece")
    pos = F.col("place")
    reversed_names = F.col("_names_backwards")
    equals_pos = F.instr(param, "=")
    return (
        df.withColumn("_pieces", F.array_remove(F.split(query, "&"), ""))
        .withColumn("_names_backwards", F.reverse(F.transform("_pieces", get_name)))
        .select("*", F.posexplode_outer("_pieces").alias("place", "_piece"))
        .select(
            *(column for column in df.columns if column != url_col),
            pos,
            get_name(param).alias("param_name"),
            F.when(equals_pos > 0, F.substr(param, equals_pos + 1)).alias(
                "param_value"
            ),
            (
                F.array_position(reversed_names, get_name(param)) + pos
                == F.size(reversed_names)
            ).alias("effective"),
        )
    )


@job
def url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the query parameters of each distinct page view, keeping views that have none."""
    views_df = (
        read_table(spark, data_dir, "page_views").select("view_id", "url").distinct()
    )
    return explode_query_parameters(views_df, "url")
