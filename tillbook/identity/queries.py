"""Identity resolution queries over the collections in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.identity import cities, duplicates, linking, typos
from tillbook.operators.frames import money_as_doubles
from tillbook.sources.dataset import read_collections, read_table


def suggest_orphan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest known ids at edit distance 1 for each orphan customer id in sales."""
    return typos.suggest_orphan_matches(*read_collections(spark, data_dir))


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city report, merging spellings that differ only in case, accents or whitespace."""
    return money_as_doubles(
        cities.merge_city_spellings(*read_collections(spark, data_dir))
    )


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids transitively by shared email and compute each group's spend."""
    return money_as_doubles(
        linking.link_customer_identities(*read_collections(spark, data_dir))
    )


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of likely duplicate customers, with the strongest match evidence for each id."""
    return duplicates.match_similar_customers(
        read_table(spark, data_dir, "customer_docs")
    )
