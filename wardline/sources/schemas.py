"""Declared schemas for all input tables. A schema is an ordered mapping of column names to Spark type names."""

from collections.abc import Mapping

Schema = Mapping[str, str]

DRUG_LINE_SCHEMA = {
    "primaryid": "bigint",
    "caseid": "bigint",
    "drug_seq": "int",
    "role_cod": "string",
    "drugname": "string",
    "prod_ai": "string",
    "route": "string",
    "dose_text": "string",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "height_weight": {
        "patient_id": "bigint",
        "snapshot_no": "int",
        "age": "int",
        "height_cm": "double",
        "weight_kg": "double",
    },
    "contacts": {
        "patient_id": "bigint",
        "snapshot_no": "int",
        "phone_no": "string",
        "address": "string",
    },
    "drug_reports": {**DRUG_LINE_SCHEMA, "report_period": "string"},
    "diagnoses": {
        "row_no": "bigint",
        "patient_id": "bigint",
        "icd_code": "string",
        "age": "int",
    },
    "icd_codes": {
        "icd_code": "string",
        "code_system": "string",
        "long_description": "string",
        "short_description": "string",
    },
    "study_cohort": {
        "uid": "string",
        "patient_id": "bigint",
        **{f"ptsd_q{item}_6mo": "int" for item in range(1, 21)},
        "phq_q9_6mo": "double",
        "age": "double",
        "time_first_diagnosis_months": "double",
        "alc_abuse": "double",
        "beck_anxiety_bl": "double",
        "income_cat": "string",
        "social_support": "double",
        "ptsd_rx": "string",
    },
    "rx_first": {
        "patient_id": "bigint",
        "visit_date": "date",
        "age": "double",
        "height": "double",
        "weight": "double",
        "medication": "string",
        "medication_dose": "double",
        "medication_dose_unit": "string",
        "medication_duration_value": "int",
        "medication_duration_unit": "string",
        "deceased": "int",
    },
    "rx_second": {
        "patient_id": "string",
        "medication": "string",
        "medication_dose_unit": "string",
        "medication_dose": "double",
        "medication_duration": "int",
        "duration_unit": "string",
        "visit_date": "date",
    },
    "dispense_log": {
        "transaction_id": "string",
        "machine_id": "bigint",
        "line_no": "bigint",
        "txn_day": "date",
        "medication": "string",
        "txn_type": "string",
        "amt_remaining": "int",
        "uploaded_at": "timestamp",
    },
    "machines": {"machine_id": "bigint", "department": "string"},
    "medications": {
        "med_name": "string",
        "note": "string",
        "emergency_status": "string",
    },
    "inbox_files": {
        "file_path": "string",
        "received_at": "timestamp",
        "content": "binary",
    },
}

# Source header names that differ from the column name by more than case and punctuation.
HEADER_ALIASES = {
    "patient_id": "ID",
    "machine_id": "Machine",
    "txn_day": "Day",
    "txn_type": "Type",
    "department": "Department/Location",
}
# Columns that a CSV file may omit. POSITION_COLUMNS default to the row index, OPTIONAL_COLUMNS to null.
POSITION_COLUMNS = ("row_no", "line_no")
OPTIONAL_COLUMNS = {
    "study_cohort": ("patient_id",),
    "rx_first": ("deceased",),
    "dispense_log": ("uploaded_at",),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
