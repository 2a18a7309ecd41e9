"""Small test tables in which almost every row is an edge case.

All data is synthetic, including the patients and the deliberately malformed dates and numbers.
"""

import random
from datetime import datetime, timedelta

from cohortkit.sources import catalog
from cohortkit.sources.catalog import ALC, B2M
from tests.support import INF, NAN, add_file

HOT_PATIENT = "P-000"
PATIENTS = [f"P-{i:03d}" for i in range(120)] + ["", "p-001", "Å", "￮", "\U0001f9ea"]
DATE_STRINGS = [
    *(
        "2026-01-05",
        "2026-01-05 14:10:00",
        "2026-01-05T23:59:59",
        "2024-02-29",
        "2026-03-29 02:30:00",
    )
    * 6,
    *(
        "2026-02-30",
        "2025-02-29",
        "2026-03",
        "05.01.2026",
        "2026-1-5",
        " 2026-01-05",
        "2026-01-05\n",
        "0000-01-01",
    ),
    *(
        "2026-01-05 24:00:00",
        "2026-01-05 10:00:60",
        "2026-01-05 10:00",
        "2026-01-05T10:00:00Z",
        "today",
        "",
        None,
    ),
]
NUMBER_STRINGS = [
    *(
        "12.5",
        " 3.96 ",
        "+3.75",
        "3.22E+00",
        "7.",
        ".5",
        "0",
        "-0",
        "1",
        "10",
        "100",
        "500",
        "0.25",
    )
    * 2,
    *(
        "-1",
        "501",
        "29,92",
        "<0.5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_000",
        "\t1",
        "1\n",
        "٣",
        ".",
        "e3",
    ),
    *("None", " None ", "none", "", "9" * 30),
]


def write_all(folder):
    """Write every table to ``folder``, with its rows shuffled and split across three files."""
    rng = random.Random(7)
    for spec, rows in _make_tables(rng).items():
        rng.shuffle(rows)
        for part in range(3):
            add_file(folder, spec, rows[part::3])
    return str(folder)


def write_empty(folder):
    """Write an empty version of every table to ``folder``."""
    for spec in _make_tables(random.Random(0)):
        add_file(folder, spec, [])
    return str(folder)


def _make_tables(rng):
    return (
        _make_register_tables(rng)
        | _make_feeds(rng)
        | _make_model_tables(rng)
        | _make_experiment_tables(rng)
        | _make_sales_tables(rng)
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _random_timestamp(rng):
    """Return a nullable timestamp around the Danish DST gap in March 2020, or up to two years later."""
    offset = timedelta(
        days=rng.choice([-31, -1, 0, 0, 1, 89, 90, 364, 365, 700]),
        hours=rng.choice([0, 0, 1, 22]),
    )
    return _maybe_null(
        rng,
        datetime(2020, 3, 29, 2, 30)
        + offset
        + timedelta(microseconds=rng.choice([-1, 0, 0])),
    )


def _random_patient_id(rng):
    return rng.choice(
        [
            HOT_PATIENT,
            rng.choice(PATIENTS),
            rng.choice([*PATIENTS[:90], None, None, "P-001 ", "P-999"]),
        ]
    )


def _value(rng):
    edge_case = rng.choice(
        [None, NAN, INF, -INF, 0.0, -0.0, -1.0, -5.0, 5.0, -1e-20, 1e4]
    )
    return (
        edge_case
        if rng.random() < 0.15
        else round(rng.lognormvariate(2, 0.6), rng.choice([0, 2]))
    )


def _record(rng):
    return (
        rng.choice([*"MKMKMKMK", "F", "m", "K ", "", "all", None]),
        rng.choice([*range(55, 85), -1, -5, 17, 18, 120, 121, None]),
        _random_timestamp(rng),
        rng.choice(["DC911", "DC911", "DC911", "dc911", "", None]),
        rng.choice([0, 0, 0, 0, 0, 1, 1, 1, 2, None]),
    )


def _random_contact(rng):
    return (
        _maybe_null(rng, f"C-{rng.randrange(3000)}"),
        _random_patient_id(rng),
        _random_timestamp(rng),
        rng.choice(
            [
                "Ambulant",
                "Ambulant",
                "Ambulant",
                "Indlagt",
                "Indlagt",
                "ambulant",
                "Akut",
                None,
            ]
        ),
        rng.choice(["DC911", "DC911", "DC911", "", "x" * 3000, None]),
    )


def _random_lab(rng):
    rare_analyte = (f"LOK{rng.randrange(40)}", rng.choice(["Jernå", "Jernå", ""]), "")
    code, name, unit = (
        _maybe_null(rng, field)
        for field in rng.choice([ALC, ALC, ALC, B2M, B2M, rare_analyte])
    )
    return (
        _random_patient_id(rng),
        _random_timestamp(rng),
        code,
        name,
        _value(rng),
        unit,
    )


def _make_register_tables(rng):
    diagnosed_at = datetime(2020, 3, 28, 2, 30)
    patients = [
        (HOT_PATIENT, "K", 70, diagnosed_at, "DC911", 1),
        ("P-new", "X", 50, diagnosed_at, "DC999", None),
    ]
    patients += [(patient_id, *_record(rng)) for patient_id in PATIENTS[1:]]
    duplicate_contact = ("C-1", HOT_PATIENT, datetime(2020, 6, 1), "Ambulant", "DC911")
    duplicate_lab = (
        HOT_PATIENT,
        datetime(2020, 6, 1),
        ALC.code,
        ALC.name,
        9.5,
        ALC.unit,
    )
    return {
        catalog.REGISTRY: patients,
        catalog.CONTACTS: [_random_contact(rng) for _ in range(3000)]
        + [duplicate_contact] * 1500,
        catalog.LABS: [_random_lab(rng) for _ in range(4000)] + [duplicate_lab] * 2000,
    }


def _make_feeds(rng):
    def make_feed(payloads):
        sent_times = [
            datetime(2026, rng.randint(1, 3), rng.choice([1, 28]), rng.choice([0, 23]))
            for _ in payloads
        ]
        messages = [
            (i, sent_at, *payload)
            for i, (sent_at, payload) in enumerate(zip(sent_times, payloads))
        ]
        return messages + rng.sample(messages, 40) + messages[:1] * 100

    contacts = [_random_contact(rng) for _ in range(300)]
    labs = [_random_lab(rng) for _ in range(600)]
    return {
        catalog.REGISTRY_FEED: make_feed(
            [
                (rng.choice([_random_patient_id(rng), "P-998"]), *_record(rng))
                for _ in range(400)
            ]
        ),
        catalog.CONTACT_FEED: make_feed(
            [(*row[:2], rng.choice(DATE_STRINGS), *row[3:]) for row in contacts]
        ),
        catalog.LAB_FEED: make_feed(
            [
                (
                    row[0],
                    rng.choice(DATE_STRINGS),
                    *row[2:4],
                    rng.choice([*NUMBER_STRINGS, None]),
                    row[5],
                )
                for row in labs
            ]
        ),
    }


def _make_model_tables(rng):
    def make_biopsy(index):
        target = rng.choice([0, 0, 0, 1, 1, 1, 1, -1, None])
        features = [
            round(rng.lognormvariate((target == 1) * (position < 10), 1), 1)
            for position in range(29)
        ] + [0.1]
        if rng.random() < 0.15:
            features[rng.randrange(30)] = rng.choice([None, NAN, INF])
        return (
            7 * index - 50,
            rng.choice([features] * 30 + [None, [], features[:29], features + [1.0]]),
            target,
        )

    terms = [
        ("score_card_labs", "intercept", 1.0, 0.0, 1.0, -1.3),
        ("score_card_labs", "value_max", 24.0, 32.0, 30.0, 1.5),
        ("score_card_labs", "slope", 0.003, 0.008, -0.04, 0.7),
        ("score_card_labs", "age_at_dx", 71.0, 70.0, 10.0, 0.2),
        ("score_card_labs", "value_min", 12.0, 13.0, 0.0, 5.0),
        ("score_card_labs", "n_readings", NAN, 9.0, 7.0, 0.3),
        ("leaky", "label", 0.5, 0.0, 1.0, 2.0),
        ("leaky", "sex_m", 1.0, 0.0, 1.0, -1.0),
        ("unusable", "n_events", 8.0, 10.0, 8.0, INF),
    ]
    return {
        catalog.BIOPSIES: [make_biopsy(i) for i in range(240)],
        catalog.RISK_MODELS: terms,
    }


def _make_experiment_tables(rng):
    ids = [f"{i:032x}" for i in range(80)]
    times = [
        datetime(2024, 3, 31, hour, 30, 0, microsecond)
        for hour in (1, 2, 3)
        for microsecond in (0, 250)
    ]
    statuses = ["FINISHED", "FINISHED", "FINISHED", "FAILED"]
    runs = [
        (
            run_id,
            rng.choice(["a", "A", "b"]),
            rng.choice(["forest", "logistic", None]),
            rng.choice(times),
        )
        + (
            rng.choice([*times, None]),
            rng.choice(statuses),
            _maybe_null(rng, f"models/{run_id}"),
        )
        for run_id in ids[:70]
    ]
    param_names = [
        "n_estimators",
        "max_depth",
        "min_samples_split",
        "C",
        "c",
        "max_iter",
        "test_size",
        "random_state",
    ]
    params = [
        (run_id, name, rng.choice(NUMBER_STRINGS))
        for run_id in ids[5:]
        for name in rng.sample(param_names, 6)
    ]
    metric_names = ["accuracy", "cv_best_score", *["fold_accuracy"] * 10]
    values = [0.8, 0.9, 0.9, 0.9, 0.9 + 1e-12, NAN, INF]
    metrics = [
        (
            rng.choice(ids[3:]),
            rng.choice(metric_names),
            rng.choice(times),
            rng.choice(values),
            rng.randint(-1, 5),
        )
        for _ in range(3000)
    ]

    def make_score_row(run_id, score):
        return (
            run_id,
            rng.randrange(500),
            rng.choice([0, 0, 0, 1, 1, 2, None]),
            rng.choice([0, 0, 1, 1, -3, None]),
            score,
        )

    scores = [make_score_row(ids[0], rng.random()) for _ in range(1500)]
    scores += [
        make_score_row(
            rng.choice(ids[4:]), rng.choice([0.0, -0.0, 0.5, 1.0, -7.0, NAN, INF, None])
        )
        for _ in range(700)
    ]
    scores += [
        (ids[1], 1, None, None, None),
        (ids[2], 1, 1, 1, 0.5),
        (ids[3], 1, 1, 0, 0.5),
        (ids[3], 2, 0, 0, 0.5),
    ]
    return {
        catalog.RUNS: runs,
        catalog.RUN_PARAMS: params,
        catalog.RUN_METRICS: metrics,
        catalog.HOLDOUT_SCORES: scores,
    }


def _make_sales_tables(rng):
    def random_skewed_key(n_keys):
        return _maybe_null(
            rng, rng.choice([0, rng.randrange(n_keys), rng.randrange(n_keys)])
        )

    flags = ["R", "R", "R", "R", "r", "N", None]
    return {
        catalog.CUSTOMERS: [
            (customer_id, rng.choice(["BUILDING", None])) for customer_id in range(80)
        ],
        catalog.ORDERS: [
            (order_id, random_skewed_key(90), _random_timestamp(rng))
            for order_id in range(200)
        ],
        catalog.ORDER_LINES: [
            (
                random_skewed_key(2000),
                _value(rng),
                rng.choice(flags),
                _random_timestamp(rng),
            )
            for _ in range(8000)
        ],
    }
