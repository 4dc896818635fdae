"""Summary reports on the relations in a built target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyveil.functions.money import total
from tallyveil.models.address import ADDRESS_SEED
from tallyveil.models.project import DIMENSION, FACT, MART, StoredModels
from tallyveil.operators.frames import literal_frame, union_all
from tallyveil.plans.build import BuildResult
from tallyveil.quality.suite import SuiteResult
from tallyveil.storage.target import Target

CONTROL_AMOUNTS = {
    DIMENSION.relation: "account_balance",
    FACT.relation: "net_sales_amount",
    MART.relation: "net_sales_amount",
}


def control_totals(target: Target, result: BuildResult) -> DataFrame:
    """Return row counts and totals per sales table to detect loss or duplication on restart."""
    return union_all(
        target.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            total(amount_col).alias("amount_total"),
            lit(table in result.reused).alias("reused"),
        )
        for table, amount_col in CONTROL_AMOUNTS.items()
    )


def relation_report(stored: StoredModels, suite_result: SuiteResult) -> DataFrame:
    """Report the materialization, row count and check results of each built relation.

    Row counts for checked models come from the check report, so only unchecked relations are read.
    """
    relations = [
        (ADDRESS_SEED.name, ADDRESS_SEED.name, "seed"),
        *(
            (model.name, model.relation, model.materialization)
            for model in stored.models.values()
        ),
    ]
    checked_df = suite_result.report.groupBy("model_name").agg(
        F.max("row_count").alias("row_count"),
        count("*").cast("int").alias("check_count"),
        count_if(~col("passed")).cast("int").alias("failed_checks"),
    )
    unchecked_dfs = [
        stored[name].agg(lit(name), count("*"), lit(0), lit(0))
        for name, _, _ in relations
        if name not in {check.model for check in suite_result.checks}
    ]
    schema = "model_name string, relation_name string, materialization string"
    relations_df = literal_frame(stored.target.spark, relations, schema)
    counts_df = union_all(
        df.toDF(*checked_df.columns) for df in (checked_df, *unchecked_dfs)
    )
    return relations_df.join(counts_df, "model_name").drop("model_name")
