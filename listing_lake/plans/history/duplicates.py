"""Entity resolution: group ads for the same apartment and accounts of the same business."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import all_of
from listing_lake.functions.records import first_element
from listing_lake.operators.components import with_component
from listing_lake.operators.grouping import join_null_safe
from listing_lake.operators.snapshots import get_latest_ads
from listing_lake.sources.scratch import checkpoint, materialize

MIN_PHONE_DIGITS = 8


def cluster_duplicate_ads(records: DataFrame) -> DataFrame:
    """Cluster ads into connected components linked by shared photos or the same full address."""
    address_cols = [
        F.col("listing.address.city"),
        F.col("listing.address.street"),
        F.col("listing.address.streetNumber"),
        F.col("listing.unitFloor").cast("string"),
        first_element("usableAreas"),
    ]
    has_full_address = all_of(column != "" for column in address_cols)
    photo_urls_expr = (
        "filter(medias, media -> media.type = 'IMAGE' AND media.url != '').url"
    )
    ads = materialize(
        get_latest_ads(
            records,
            F.expr("account.id AS account_id"),
            F.when(has_full_address, F.to_json(F.array(*address_cols))).alias(
                "address"
            ),
            F.expr(f"{photo_urls_expr} AS photos"),
        ),
        "ads",
    )
    links = (
        ads.selectExpr("listing_id", "explode(photos) AS url")
        .selectExpr("listing_id", "concat('photo ', url) AS link")
        .union(ads.filter("address IS NOT NULL").select("listing_id", "address"))
    )
    ad_accounts = ads.select("listing_id", "account_id")
    clustered_ads = with_component(ad_accounts, "listing_id", links, "cluster_id")
    cluster_stats = clustered_ads.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct("account_id").alias("n_advertisers"),
    )
    return join_null_safe(
        clustered_ads.drop("account_id"), cluster_stats, ["cluster_id"]
    )


def find_advertiser_networks(records: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared normalized phone numbers."""
    account_records = records.filter("account.id IS NOT NULL").withColumn(
        "account_id", F.col("account.id")
    )
    phones_expr = """
        concat(array(account.phones.primary, account.phones.mobile, listing.whatsappNumber),
               coalesce(listing.advertiserContact.phones, array()))
    """
    # The array always includes the three scalar fields, even if null, so explode drops no account.
    phones = checkpoint(
        account_records.selectExpr(
            "account_id", f"explode({phones_expr}) AS phone"
        ).distinct()
    )
    links = phones.select(
        "account_id", F.regexp_replace("phone", "[^0-9]+", "").alias("link")
    )
    accounts = with_component(
        phones.select("account_id").distinct(),
        "account_id",
        links.filter(F.length("link") >= MIN_PHONE_DIGITS),
        "network_id",
    )
    ads = account_records.selectExpr(
        "account_id", "listing.id AS listing_id"
    ).distinct()
    network_stats = (
        join_null_safe(ads, accounts, ["account_id"])
        .groupBy("network_id")
        .agg(
            F.count_distinct("account_id").alias("n_accounts"),
            F.count_distinct("listing_id").alias("n_ads"),
        )
    )
    return join_null_safe(accounts, network_stats, ["network_id"])
