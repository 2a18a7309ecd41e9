"""Jobs that generate linked synthetic register tables of any size, with an injected progression signal.

Patients with fast progression have more contacts and a faster-rising lymphocyte count. Random values are derived from
each row's key, so the same seed produces the same tables on any cluster.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from cohortkit.functions.columns import all_not_null, explode_records, recode
from cohortkit.functions.dates import add_days
from cohortkit.functions.draws import DEFAULT_SEED, SeededRandom
from cohortkit.functions.numbers import clip_lower, clip_to_int, round_to
from cohortkit.functions.text import make_id
from cohortkit.operators.history import DAY, count_events
from cohortkit.operators.sampling import COPY_NO, number_duplicates
from cohortkit.operators.validation import validate_tables, raise_if_invalid
from cohortkit.plans.clinical import PATIENT, is_labelled, with_days_since_diagnosis
from cohortkit.sources.catalog import (
    ALC,
    B2M,
    CONTACTS,
    FAST,
    FEMALE,
    LEUKAEMIA_CODE,
    MALE,
    OUTPATIENT,
    REGISTRY,
    STABLE,
)
from cohortkit.sources.parquet import Cohort, read_table, write_tables
from cohortkit.sources.scratch import (
    resolve_output_folder,
    resolve_separate_output_folder,
)

__all__ = [
    "build_synthetic_cohort",
    "write_synthetic_cohort",
    "synth_contacts",
    "synth_labs",
]

# Synthetic population parameters. Ranges are inclusive, and normal distributions are (mean, standard deviation).
DIAGNOSIS_DATES = (date(2015, 1, 1), date(2023, 12, 30))
LABEL_SHARES = {STABLE: 0.75, FAST: 0.25}
AGE, AGE_RANGE = (70, 9), (40, 95)
SEX_SHARES = {MALE: 0.6, FEMALE: 0.4}
VISITS = {STABLE: (2, 14), FAST: (10, 29)}
VISIT_DAYS = (0, 1799)
CONTACT_NUMBERS = (100_000, 999_998)
ALC_BASELINE = (15, 5)
ALC_NOISE = (0, 2)
ALC_FLOOR = 1.0
ALC_DAILY_RISE = {STABLE: (0.0, 0.005), FAST: (0.01, 0.05)}
B2M_BASELINE = (2.5, 0.5)
B2M_PER_ALC = 0.05
B2M_FLOOR = 0.5

_PATIENTS_PER_TASK = 500_000


def build_synthetic_cohort(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic cohort with as many patients as the registry, as a substitute that is safe to share."""
    size = read_table(spark, input_dir, REGISTRY).count()
    return write_synthetic_cohort(
        spark, size, resolve_separate_output_folder(spark, input_dir, output_dir), seed
    )


def write_synthetic_cohort(
    spark: SparkSession,
    size: int,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic registry of ``size`` patients with their contacts and lab results.

    All three tables are validated before any is written. Returns the written registry with each patient's contact
    and lab row counts.
    """
    cohort = generate_cohort(spark, size, seed)
    raise_if_invalid(validate_tables(spark, cohort.by_spec()))
    stored_cohort = Cohort(
        *write_tables(
            spark, cohort.by_name(), resolve_output_folder(spark, output_dir)
        ).values()
    )
    return (
        stored_cohort.registry.join(
            count_events(stored_cohort.contacts, PATIENT, "n_contacts"), PATIENT, "left"
        )
        .join(count_events(stored_cohort.labs, PATIENT, "n_labs"), PATIENT, "left")
        .fillna(0, ["n_contacts", "n_labs"])
    )


def synth_contacts(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate follow-up contacts for each registered patient who has a label and a diagnosis date."""
    visits = generate_visits(_read_diagnosed_patients(spark, input_dir), seed)
    return visits.select(
        PATIENT, "visit_no", "contact_id", "contact_date", "contact_type", "diagnosis"
    )


def synth_labs(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an ALC and a B2M result for each recorded follow-up contact of a labelled patient."""
    contacts = read_table(spark, input_dir, CONTACTS).select(PATIENT, "contact_date")
    visits = with_days_since_diagnosis(
        contacts, _read_diagnosed_patients(spark, input_dir), "contact_date", "label"
    )
    return generate_labs(
        number_duplicates(visits.where(col(DAY) >= 0)),
        [PATIENT, "contact_date", COPY_NO],
        seed,
    )


def generate_cohort(spark: SparkSession, size: int, seed: int = DEFAULT_SEED) -> Cohort:
    """Generate a cohort with contacts sorted by patient and date. Visits retain patient columns to avoid joins."""
    registry = generate_patients(spark, size, seed)
    # Range-partitioning patients before the explode shuffles a tenth of the rows that sorting the contacts would.
    partitioned_df = registry.repartitionByRange(
        _get_num_partitions(spark, size), PATIENT
    )
    contacts = generate_visits(partitioned_df, seed).sortWithinPartitions(
        PATIENT, "contact_date", "visit_no"
    )
    labs = generate_labs(generate_visits(registry, seed), [PATIENT, "visit_no"], seed)
    return Cohort(registry, contacts.select(*CONTACTS.columns), labs)


def generate_patients(
    spark: SparkSession, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a registry of ``size`` patients with sequential ids starting at ``SYNT-00001``."""
    if size < 0:
        raise ValueError(f"the cohort size must be at least 0, got {size}")
    rng = SeededRandom(seed, ["id"])
    start_date, end_date = DIAGNOSIS_DATES
    day_offset = rng.integer("dx_date", 0, (end_date - start_date).days)
    return spark.range(
        1, size + 1, numPartitions=_get_num_partitions(spark, size)
    ).select(
        make_id("SYNT-", "id", 5).alias(PATIENT),
        rng.choice("sex", SEX_SHARES).alias("sex"),
        clip_to_int(rng.normal("age", *AGE), *AGE_RANGE).alias("age_at_dx"),
        add_days(lit(start_date).cast("timestamp_ntz"), day_offset).alias("dx_date"),
        lit(LEUKAEMIA_CODE).alias("icd10"),
        rng.choice("label", LABEL_SHARES).cast("long").alias("label"),
    )


def generate_visits(patients: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Explode patients into one row per contact, keeping ``label`` and adding ``visit_no`` and ``day``."""
    patient_rng = SeededRandom(seed, [PATIENT])
    visit_rng = SeededRandom(seed, [PATIENT, "visit_no"])
    n_visits = recode(
        "label",
        {
            label: patient_rng.integer("visits", *bounds)
            for label, bounds in VISITS.items()
        },
    )
    visits = patients.withColumn(
        "visit_no", explode(sequence(lit(1), n_visits.cast("int")))
    )
    return visits.withColumn(DAY, visit_rng.integer("day", *VISIT_DAYS)).select(
        PATIENT,
        "label",
        "visit_no",
        DAY,
        make_id("KONT-", visit_rng.integer("contact_id", *CONTACT_NUMBERS)).alias(
            "contact_id"
        ),
        add_days("dx_date", DAY).alias("contact_date"),
        lit(OUTPATIENT).alias("contact_type"),
        lit(LEUKAEMIA_CODE).alias("diagnosis"),
    )


def generate_labs(
    visits: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ALC and B2M rows for each visit, identified by ``keys``. Baseline and slope are sampled per visit."""
    rng = SeededRandom(seed, keys)
    slope = recode(
        "label",
        {
            label: rng.uniform("rise", *bounds)
            for label, bounds in ALC_DAILY_RISE.items()
        },
    )
    alc = (
        rng.normal("baseline", *ALC_BASELINE)
        + col(DAY) * slope
        + rng.normal("noise", *ALC_NOISE)
    )
    b2m = rng.normal("b2m", *B2M_BASELINE) + B2M_PER_ALC * clip_lower("alc", ALC_FLOOR)
    lab_results = explode_records(
        {
            "code": analyte.code,
            "name": analyte.name,
            "value": round_to(value, 2),
            "unit": analyte.unit,
        }
        for analyte, value in (
            (ALC, clip_lower("alc", ALC_FLOOR)),
            (B2M, clip_lower("b2m", B2M_FLOOR)),
        )
    )
    measurements = visits.withColumn("alc", alc).withColumn("b2m", b2m)
    return measurements.select(
        PATIENT, col("contact_date").alias("sample_date"), lab_results
    )


def _read_diagnosed_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, REGISTRY).where(
        is_labelled() & all_not_null("dx_date")
    )


def _get_num_partitions(spark: SparkSession, size: int) -> int:
    return max(spark.sparkContext.defaultParallelism, size // _PATIENTS_PER_TASK)
