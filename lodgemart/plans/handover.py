"""Export a result as CSV for a downstream system and load the exported files back."""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.entities.codes import get_countries
from lodgemart.sinks.csv import read_csv, write_csv
from lodgemart.sinks.folder import OwnedFolder
from lodgemart.sinks.publish import publish
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read


def csv_result_round_trip(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the contract register as CSV and load the files into a table losslessly.

    Schema inference is unsafe here: legal names contain commas, quotes and line breaks, ids have
    leading zeros, and one country's initials are ``NA``.
    """
    register = (
        read(spark, source, "contracts")
        .join(get_countries(read(spark, source, "code_lists")), "country_id", "left")
        .select(
            "id",
            "company_id",
            "churned_at",
            "business_name",
            "company_name",
            "cnpj",
            "country_id",
            "country_initials",
        )
    )
    target = resolve_target_folder(spark, target)
    table = Table(spark, f"{target}/contract_register")
    export_and_publish(register, f"{target}/exports", table)
    return table.read()


def export_and_publish(df: DataFrame, export_root: str, table: Table) -> int:
    """Write CSV to a new folder in ``export_root``, publish the files and return the row count."""
    folder = f"{OwnedFolder(df.sparkSession, export_root, 'export-').path}/csv"
    write_csv(df, folder)
    return publish(read_csv(df.sparkSession, folder, df.schema), table)
