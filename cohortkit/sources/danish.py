"""Schema mapping for pandas-written register extracts that use the original Danish table and column names."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.errors import MissingColumnError
from cohortkit.functions.dates import from_epoch_nanoseconds
from cohortkit.session import session_settings
from cohortkit.sources.catalog import COHORT_TABLES, CONTACTS, LABS, REGISTRY
from cohortkit.sources.parquet import Cohort, require_table_path
from cohortkit.sources.spec import TableSpec

# Danish table and column names for each table spec, with columns in schema order.
DANISH_NAMES = {
    REGISTRY: (
        "cancerregisteret",
        (
            "patient_id",
            "koen",
            "alder_ved_diagnose",
            "diagnosedato",
            "icd10_primær",
            "progression_speed_LATENT",
        ),
    ),
    CONTACTS: (
        "landspatientregisteret",
        ("dw_ek_kontakt", "patient_id", "dato_ind", "kontakttype", "p_diagnose"),
    ),
    LABS: (
        "klinisk_biokemi",
        (
            "patient_id",
            "proevedato",
            "analyse_kode",
            "analyse_navn",
            "resultat",
            "enhed",
        ),
    ),
}


@contextmanager
def danish_extract(spark: SparkSession, folder: str) -> Iterator[Cohort]:
    """Yield the extract with the catalog's column names and types. Use it only inside the ``with`` block.

    pandas may write nanosecond timestamps, which Spark can read only while ``nanosAsLong`` is enabled.
    """
    with session_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        yield Cohort(
            *(_read_danish_table(spark, folder, spec) for spec in COHORT_TABLES)
        )


def rename_to_danish(cohort: Cohort) -> dict[str, DataFrame]:
    """Return the tables keyed by Danish table name, with Danish column names and unchanged data."""
    return {
        DANISH_NAMES[spec][0]: df.toDF(*DANISH_NAMES[spec][1])
        for spec, df in cohort.by_spec().items()
    }


def _read_danish_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    table_name, columns = DANISH_NAMES[spec]
    path = require_table_path(spark, folder, table_name)
    raw_df = spark.read.parquet(path)
    if missing_cols := [name for name in columns if name not in raw_df.columns]:
        raise MissingColumnError(table_name, missing_cols, path)
    df = raw_df.select(*columns).toDF(*spec.columns)
    for field, (_, source_type) in zip(spec.fields, df.dtypes):
        if (field.dtype, source_type) == ("timestamp_ntz", "bigint"):
            df = df.withColumn(field.name, from_epoch_nanoseconds(field.name))
    return df.to(StructType.fromDDL(spec.schema))
