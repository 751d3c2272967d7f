"""Small tables covering the edge cases the declared schemas allow. All people and values are synthetic.

Required keys are always populated; any other value may be null, extreme or malformed. Each large table is skewed,
with about a third of its rows on one hot key, and some rows are duplicated.
"""

import datetime
import math
import random

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "None",
    'say "hi", twice',
    "two\nlines ",
    "back\\slash",
    "Ünï",
    "\U0001f48a",
    "￮",
]
RX_NAMES = [
    *(
        "tramadol",
        "Tramadol HCL",
        " TRAMADOL ",
        "BUPERNORPHINE",
        "buprenorphine tablet",
        "buprenorphine",
    ),
    *(
        "butorphanol",
        "dihydrocodeine-acetaminophin-caff",
        "tramadol/butorphanol",
        "tramadol\t",
        "aspirin",
    ),
    *("None", "", None),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return (
        _generate_clinic_tables(rng)
        | _generate_report_tables(rng)
        | _generate_registry_tables(rng)
        | _prescriptions(rng)
        | _generate_dispensing_tables(rng)
    )


def _key(rng: random.Random, num_keys: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_date(rng: random.Random, start: str, num_days: int) -> datetime.date:
    return datetime.date.fromisoformat(start) + datetime.timedelta(
        rng.randrange(num_days)
    )


def _generate_clinic_tables(rng: random.Random) -> dict[str, list[dict]]:
    measurements = [
        {
            "patient_id": patient_id,
            "snapshot_no": snapshot_no,
            "age": rng.choice([None, 59, 60, 61, 61]),
            "height_cm": rng.choice(
                [*NULL_AND_NON_FINITE_VALUES, 0.0, -1.0, 1.7, *[100.0] * 12, 170.0]
            ),
            "weight_kg": rng.choice(
                [
                    *NULL_AND_NON_FINITE_VALUES,
                    0.0,
                    29.994,
                    29.996,
                    30.0,
                    34.995,
                    35.0,
                    90.0,
                    90.0,
                    120.0,
                ]
            ),
        }
        for patient_id in range(150)
        for snapshot_no in (1, 2, 3)
        if rng.random() < 0.85
    ]
    contacts = [
        {
            "patient_id": rng.choice([None, *[_key(rng, 170)] * 9]),
            "snapshot_no": rng.choice([1, 2, 3]),
            "phone_no": rng.choice([None, "", "0015550100"]),
            "address": rng.choice(EDGE_CASE_STRINGS),
        }
        for _ in range(700)
    ]
    return {
        "height_weight": _with_duplicates(rng, measurements),
        "contacts": _with_duplicates(rng, contacts),
    }


def _generate_report_tables(rng: random.Random) -> dict[str, list[dict]]:
    products = [
        *(
            "PHENYTOIN",
            "Fosphenytoin Sodium",
            "ALPHA \\ phenytoin\\\\alpha",
            "PHENYLEPHRINE",
        ),
        *("ALPHA", " alpha", "BETA\\GAMMA", "DELTA", "\\", " ", None),
    ]
    periods = ["2019Q3", "2019Q4", "2020Q3", "2020Q4", "2020Q5", "2020Q1\n", ""]
    rows = []
    for _ in range(500):
        case_id = _key(rng, 120)
        rows.append(
            {
                "primaryid": 10 * case_id + rng.randrange(3),
                "caseid": case_id,
                "drug_seq": rng.randrange(1, 3),
                "role_cod": rng.choice(["PS", "ps", "C", None]),
                "drugname": rng.choice(EDGE_CASE_STRINGS),
                "prod_ai": rng.choice(products),
                "report_period": rng.choice(periods),
            }
        )
    return {"drug_reports": _with_duplicates(rng, rows)}


def _generate_registry_tables(rng: random.Random) -> dict[str, list[dict]]:
    codes = [
        "309.81",
        "F43.10",
        "F43.11",
        "F43.12",
        "309981",
        "309.810",
        " F43.10",
        "f43.10",
        "F43\n10",
        "001",
        "",
    ]
    descriptions = [
        None,
        "Post-TRAUMATIC Stress",
        "Fundamental traumatic stress",
        "other",
    ]

    def random_score(low: int, high: int) -> float | None:
        return (
            rng.choice([*NULL_AND_NON_FINITE_VALUES, -1.0, 99.0, 0.25])
            if rng.random() < 0.1
            else float(rng.randint(low, high))
        )

    return {
        "diagnoses": [
            {
                "row_no": i,
                "patient_id": _key(rng, 150),
                "icd_code": rng.choice([*codes, None]),
                "age": rng.choice([None, 17, 18, 40]),
            }
            for i in range(500)
        ],
        "icd_codes": [
            {
                "icd_code": code,
                "code_system": system,
                "long_description": rng.choice(descriptions),
                "short_description": rng.choice(descriptions),
            }
            for code in [*codes, "Z99"]
            for system in ("ICD-9", "ICD-10")
        ],
        "study_cohort": [
            {
                "uid": f"U{i}",
                "patient_id": rng.choice([None, _key(rng, 300), _key(rng, 300)]),
                **{
                    f"ptsd_q{item}_6mo": rng.choice([None, -1, 0, 1, 2, 4, 2**31 - 1])
                    for item in range(1, 21)
                },
                "phq_q9_6mo": random_score(0, 1),
                "age": random_score(18, 70),
                "time_first_diagnosis_months": rng.choice([12.0] * 9 + [None]),
                "alc_abuse": random_score(0, 1),
                "beck_anxiety_bl": random_score(0, 63),
                "income_cat": rng.choice(
                    ["<125% FPL", "400%+ FPL", "400%+ fpl", "", None]
                ),
                "social_support": random_score(40, 44),
                "ptsd_rx": rng.choice(
                    ["sertraline", "sertraline ", "midazolam", "a.b`c", None]
                ),
            }
            for i in range(400)
        ],
    }


def _prescriptions(rng: random.Random) -> dict[str, list[dict]]:
    def generate_row(duration_column: str, unit_column: str) -> dict:
        is_near_max_date = rng.random() < 0.05
        visit_date = (
            _random_date(rng, "9999-12-01", 31)
            if is_near_max_date
            else _random_date(rng, "2018-01-01", 120)
        )
        return {
            "visit_date": rng.choice([None, *[visit_date] * 12]),
            "medication": rng.choice(RX_NAMES),
            "medication_dose": rng.choice(
                [
                    *NULL_AND_NON_FINITE_VALUES,
                    -2.0,
                    0.0,
                    0.1,
                    2.0,
                    2.0,
                    4.0,
                    600.0,
                    1200.0,
                    12000.0,
                ]
            ),
            "medication_dose_unit": rng.choice(
                [*["mg"] * 6, "mcg", "MG", " None", None]
            ),
            duration_column: rng.choice(
                [None, -1, 0, 1, 2, 5, 30, 2**31 - 1 if is_near_max_date else 3]
            ),
            unit_column: rng.choice(
                ["Day", "Day", "Week", "Week", "Month", "day", None]
            ),
        }

    def format_patient_id(patient_id: int) -> str | None:
        text = f"000-00-{patient_id:04d}"
        malformed = [
            None,
            "",
            text + "\n",
            text + "0",
            text.replace("-", "–"),
            text.replace("0", "٠"),
        ]
        return rng.choice(
            malformed
            if rng.random() < 0.1
            else [text, text, f" {text} ", text.replace("-", "")]
        )

    rx_first = [
        generate_row("medication_duration_value", "medication_duration_unit")
        | {
            "patient_id": (
                rng.choice([None, -5, 10**9]) if rng.random() < 0.05 else _key(rng, 60)
            ),
            "age": rng.choice([None, math.nan, 50.0]),
            "deceased": rng.choice([None, 0, 0, 0, 0, 0, 1, 2]),
        }
        for _ in range(400)
    ]
    rx_second = [
        generate_row("medication_duration", "duration_unit")
        | {"patient_id": format_patient_id(_key(rng, 90))}
        for _ in range(300)
    ]
    return {
        "rx_first": _with_duplicates(rng, rx_first),
        "rx_second": _with_duplicates(rng, rx_second),
    }


def _generate_dispensing_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = [
        "alpha",
        "Alpha",
        "beta",
        *(f"drug {i}" for i in range(9)),
        *EDGE_CASE_STRINGS,
    ]
    base_timestamp = datetime.datetime(2020, 3, 8, 12, tzinfo=datetime.UTC)
    dispense_log = []
    for i in range(1200):
        is_hot_key = rng.random() < 1 / 3
        dispense_log.append(
            {
                "transaction_id": f"T{i}",
                "machine_id": 1 if is_hot_key else rng.randrange(8),
                "line_no": rng.randrange(3),
                "txn_day": _random_date(
                    rng, rng.choice(["2019-12-28", "2020-02-26", "2020-12-27"]), 8
                ),
                "medication": "alpha" if is_hot_key else rng.choice(names),
                "txn_type": rng.choice(
                    ["Withdrawal", "Withdrawal", "Refill", "Refill", "REFILL", None]
                ),
                "amt_remaining": rng.choice([None, -1, 0, 0, 0, 1, 7, 20]),
                "uploaded_at": base_timestamp
                + datetime.timedelta(milliseconds=500 * rng.randrange(40)),
            }
        )
    machines = [
        {
            "machine_id": rng.randrange(1, 10),
            "department": rng.choice([None, "", "ICU", "Élan", "\U0001f48a", "￮"]),
        }
        for _ in range(16)
    ]
    formulary = [{"med_name": "alpha", "emergency_status": "Yes"}] + [
        {"med_name": name, "emergency_status": rng.choice(["Yes", "No", "yes", None])}
        for name in [*names[2:11], ""]
    ]
    return {
        "dispense_log": _with_duplicates(rng, dispense_log),
        "machines": _with_duplicates(rng, machines),
        "medications": formulary,
    }
