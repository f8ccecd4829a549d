"""Read and parse word lists stored as text files with one word per line."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, count, decode, is_valid_utf8, lit, when

from tablecraft.sources.files import Locations, find_first_existing

COMMENT_PREFIX = ";"


def read_list_lines(
    spark: SparkSession, locations_by_list: Mapping[str, Locations]
) -> DataFrame:
    """Read each list from its first existing location into ``list_name`` and ``line_text`` columns.

    Lines that are not valid UTF-8 are decoded as Latin-1.
    """
    raw_line = col("value")
    decoded_line = when(is_valid_utf8(raw_line), raw_line).otherwise(
        decode(raw_line.cast("binary"), "ISO-8859-1")
    )
    list_dfs = [
        spark.read.text(find_first_existing(spark, locations), lineSep="\n").select(
            lit(name).alias("list_name"), decoded_line.alias("line_text")
        )
        for name, locations in locations_by_list.items()
    ]
    return reduce(DataFrame.unionByName, list_dfs)


def parse_word_lists(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``list_name`` and ``word``, with its occurrence count in ``copies``.

    Lines are trimmed, and blank lines and comments are skipped. Case and accents are preserved.
    """
    words_df = lines_df.select(
        "list_name", btrim("line_text", lit(" \t\r\n")).alias("word")
    )
    return (
        words_df.filter((col("word") != "") & ~col("word").startswith(COMMENT_PREFIX))
        .groupBy("list_name", "word")
        .agg(count("*").alias("copies"))
    )
