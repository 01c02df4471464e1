"""Publish CSV and JSON files at stable paths for downstream tools that do not use this library.

`<output>/current/` always holds a folder of CSV files for each star schema table, and a `dashboard` folder
of JSON documents. A refresh is written to a staging folder and swapped in with two renames; the previous
version is archived under `replaced/`.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from highseason.operators.dimensions import star_tables
from highseason.plans import dashboard, load
from highseason.session import run_concurrently
from highseason.settings import DEFAULTS, Settings
from highseason.sources.csv_tables import read_csv, write_csv
from highseason.sources.dashboard_json import read_documents, write_documents
from highseason.sources.schemas import ALL_GUESTS
from highseason.sources.staging import materialize
from highseason.sources.star import Star, StarSource
from highseason.sources.storage import Folder, new_work_folder_path
from highseason.sources.tables import Source, read_table

CURRENT = "current"

# Maps each control total to its aggregate expression over the union of the published files.
_CONTROL_TOTALS = {
    "hotel_rows": "count(market_key)",
    "international_rows": "count(is_international)",
    "nights": f"sum(if(market_key = {ALL_GUESTS}, overnight_stays, NULL))",
    "tourists": "sum(tourists)",
    "dashboard_months": "count(month)",
    "dashboard_nights": "sum(month.nights)",
    "dashboard_tourists": "sum(year.tourists)",
}


def publish_star(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the star schema's CSV tables and dashboard data to `current/`, and return control totals per region.

    The totals are computed by reading back the published files.
    """
    star = Star.open(spark, source)
    run_id = uuid.uuid4().hex
    root = Folder(spark, output or new_work_folder_path(spark))
    staging_dir = f"_incoming/{run_id}"
    write_tasks = [
        partial(
            write_documents,
            dashboard.documents(star, settings),
            root / f"{staging_dir}/{dashboard.EXPORT}",
        )
    ]
    for name, table_df in star_tables(star, settings).items():
        write_tasks.append(partial(write_csv, table_df, root / f"{staging_dir}/{name}"))
    run_concurrently(spark, write_tasks)
    if root.has(CURRENT):
        root.move(CURRENT, f"replaced/{run_id}")
    root.move(staging_dir, CURRENT)
    return materialize(_control_totals(spark, root / CURRENT, star))


def publish_current_outputs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the stored star schema, replace it with one rebuilt from the exports, and return both runs' totals."""
    output = output or new_work_folder_path(spark)
    stored_totals_df = publish_star(spark, source, output, settings)
    reloaded_tables = {
        "stored_hotel": load.build_hotel_fact(spark, source),
        "stored_international": load.build_international_fact(spark, source),
        "regions": read_table(spark, source, "regions"),
    }
    reloaded_totals_df = publish_star(spark, reloaded_tables, output, settings)
    return stored_totals_df.selectExpr("1 AS run_no", "*").union(
        reloaded_totals_df.selectExpr("2", "*")
    )


def _control_totals(spark: SparkSession, folder: str, star: Star) -> DataFrame:
    hotel_df = read_csv(spark, f"{folder}/fact_hotel", star.hotel.schema)
    international_df = read_csv(
        spark, f"{folder}/fact_international", star.international.schema
    )
    documents_df = read_documents(spark, f"{folder}/{dashboard.EXPORT}")
    input_dfs = [
        star.regions.select("region_key"),
        hotel_df.select("region_key", "market_key", "overnight_stays"),
        international_df.selectExpr(
            "region_key", "tourists", "true AS is_international"
        ),
        documents_df.selectExpr("region_key", "explode(monthly) AS month"),
        documents_df.selectExpr("region_key", "explode(intl) AS year"),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs
    )
    totals_df = combined_df.groupBy("region_key").agg(
        *(expr(agg_expr).alias(name) for name, agg_expr in _CONTROL_TOTALS.items())
    )
    return totals_df.join(star.regions, "region_key", "semi")
