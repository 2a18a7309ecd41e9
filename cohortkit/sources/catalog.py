"""Input table specs and the clinical codes used in them."""

from typing import NamedTuple

from cohortkit.sources.spec import Field, TableSpec


class Analyte(NamedTuple):
    """A laboratory test as recorded in the lab results table."""

    code: str
    name: str
    unit: str


# Source register values: lymphocyte count and beta-2 microglobulin, the diagnosis code for chronic lymphocytic
# leukaemia, sex codes, contact types, and progression labels with their display names.
ALC = Analyte("NPU02636", "Lymfocytter [ALC]", "10^9/L")
B2M = Analyte("NPU01358", "Beta-2-mikroglobulin", "mg/L")
LEUKAEMIA_CODE = "DC911"
MALE, FEMALE = "M", "K"
OUTPATIENT, ADMITTED = "Ambulant", "Indlagt"
STABLE, FAST = 0, 1
PROGNOSIS_NAMES = {STABLE: "Stabil (0)", FAST: "Hurtig (1)"}

BIOPSY_FEATURES = tuple(f"f{index:02d}" for index in range(1, 31))

REGISTRY = TableSpec(
    "cancer_registry",
    (
        Field("patient_id", "string"),
        Field("sex", "string", allowed=(MALE, FEMALE)),
        Field("age_at_dx", "bigint", minimum=18, maximum=120),
        Field("dx_date", "timestamp_ntz"),
        Field("icd10", "string"),
        Field("label", "bigint", allowed=(STABLE, FAST)),
    ),
)
CONTACTS = TableSpec(
    "hospital_contacts",
    (
        Field("contact_id", "string"),
        Field("patient_id", "string"),
        Field("contact_date", "timestamp_ntz"),
        Field("contact_type", "string", allowed=(OUTPATIENT, ADMITTED)),
        Field("diagnosis", "string"),
    ),
)
LABS = TableSpec(
    "lab_results",
    (
        Field("patient_id", "string"),
        Field("sample_date", "timestamp_ntz"),
        Field("code", "string"),
        Field("name", "string"),
        Field("value", "double", minimum=0),
        Field("unit", "string"),
    ),
)
COHORT_TABLES = (REGISTRY, CONTACTS, LABS)

_SENT_AT = Field("sent_at", "timestamp_ntz")
REGISTRY_FEED = TableSpec(
    "registry_feed", (Field("report_id", "bigint"), _SENT_AT, *REGISTRY.fields)
)
CONTACT_FEED = TableSpec(
    "contact_feed", (Field("message_id", "bigint"), _SENT_AT, *CONTACTS.text_fields)
)
LAB_FEED = TableSpec(
    "lab_feed", (Field("message_id", "bigint"), _SENT_AT, *LABS.text_fields)
)

BIOPSIES = TableSpec(
    "biopsies",
    (
        Field("biopsy_id", "bigint"),
        Field("measurements", "array<double>"),
        Field("target", "bigint", required=False, allowed=(0, 1)),
    ),
)
RISK_MODELS = TableSpec(
    "risk_models",
    (
        Field("model_name", "string"),
        Field("feature", "string"),
        Field("fill_value", "double"),
        Field("center", "double"),
        Field("spread", "double"),
        Field("weight", "double"),
    ),
)
PREPROCESSOR_STATISTICS = TableSpec(
    "preprocessor_statistics",
    (
        Field("feature", "string"),
        Field("n_missing", "bigint"),
        Field("fill_value", "double", required=False),
        Field("center", "double", required=False),
        Field("spread", "double", required=False),
    ),
)

RUNS = TableSpec(
    "experiment_runs",
    (
        Field("run_id", "string"),
        Field("experiment", "string"),
        Field("run_name", "string", required=False),
        Field("start_time", "timestamp_ntz"),
        Field("end_time", "timestamp_ntz", required=False),
        Field("status", "string"),
        Field("model_path", "string", required=False),
    ),
)
RUN_PARAMS = TableSpec(
    "run_params",
    (Field("run_id", "string"), Field("param", "string"), Field("value", "string")),
)
RUN_METRICS = TableSpec(
    "run_metrics",
    (
        Field("run_id", "string"),
        Field("metric", "string"),
        Field("ts", "timestamp_ntz"),
        Field("value", "double"),
        Field("step", "bigint"),
    ),
)
HOLDOUT_SCORES = TableSpec(
    "holdout_scores",
    (
        Field("run_id", "string"),
        Field("case_id", "bigint"),
        Field("label", "bigint", required=False),
        Field("prediction", "bigint", required=False),
        Field("score", "double", required=False),
    ),
)

# Sales tables, with only the columns that the customer features use.
CUSTOMERS = TableSpec(
    "customer", (Field("c_custkey", "bigint"), Field("c_mktsegment", "string"))
)
ORDERS = TableSpec(
    "orders",
    (
        Field("o_orderkey", "bigint"),
        Field("o_custkey", "bigint"),
        Field("o_orderdate", "timestamp_ntz"),
    ),
)
ORDER_LINES = TableSpec(
    "lineitem",
    (
        Field("l_orderkey", "bigint"),
        Field("l_quantity", "double"),
        Field("l_returnflag", "string"),
        Field("l_shipdate", "timestamp_ntz"),
    ),
)
