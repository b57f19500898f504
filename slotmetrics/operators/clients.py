"""Transformations of browser client data: open tab URLs and session attributes."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, min_by

from slotmetrics.functions.urls import base_domain, url_host
from slotmetrics.operators.ordering import concat_ordered


def build_cookie_strings(pairs: DataFrame) -> DataFrame:
    """Format each session's pairs as ``name=value; name=value``.

    Pairs with a null name or value are dropped, and sessions with no remaining pairs are omitted.
    """
    valid_pairs = pairs.dropna(subset=["pair_name", "pair_value"])
    pair_text = concat("pair_name", lit("="), "pair_value")
    return concat_ordered(valid_pairs, "session_id", "pair_pos", pair_text, "; ").toDF(
        "session_id", "pair_text", "pair_count"
    )


def extract_tab_domains(tabs: DataFrame) -> DataFrame:
    """Extract the host and base domain of each tab's URL."""
    hosts = tabs.select("snapshot_id", "tab_pos", url_host(col("url")).alias("host"))
    return hosts.withColumn("base_domain", base_domain(col("host")))


def first_url_match(tabs: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Return the first URL in each snapshot that contains any of ``substrings``."""
    is_match = reduce(
        or_, (col("url").contains(substring) for substring in substrings), lit(False)
    )
    first_match_aggs = [
        F.min("tab_pos").alias("tab_pos"),
        min_by("url", "tab_pos").alias("url"),
    ]
    return tabs.filter(is_match).groupBy("snapshot_id").agg(*first_match_aggs)
