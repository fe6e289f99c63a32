"""Explicit schemas of the landed surveillance tables.

Every reader passes one of these to ``spark.read.schema`` so that a file with
an unexpected layout fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Symptom columns of the patient line list, in table order.
SYMPTOM_COLUMNS = [
    "fever_new", "headache_new", "abdominal_pain", "vomiting_new", "diarrhea_new",
    "sore_throat", "muscle_pain", "fatigue_weakness", "chest_pain", "cough_new",
    "difficulty_breathing", "jaundice_new", "bleeding_gums", "nose_bleeding",
    "blood_in_stool", "bleeding_bruising", "conjunctivities_red_eyes",
    "anorexia_loss_of_appetite", "joint_pain_arthritis", "backache_new",
    "bleeding_injection_site", "bleeding_from_eyes", "bleeding_from_vagina",
    "blood_urine", "bloody_black_stool", "chills_sweats", "confused_disoriented",
    "coughing_out_blood", "dark_urine", "digested_blood_coffee", "fresh_blood_vomit",
    "hiccups_new", "malaise_new", "nausea_new", "oedema_face_neck", "pain_behind_eyes",
    "side_pain", "acute_hearing_loss", "alteered_consciousness",
]

# Exposure columns of the patient line list.
EXPOSURE_COLUMNS = [
    "rodents_excreta", "burial_of_case", "contact_with_source_case_new",
    "direct_contact_probable_case",
]

LINE_LIST_TEXT_COLUMNS = [
    "date_report_years", "date_report_months", "case_classification_recode",
    "outcome_case", "State_new", "age_group2", "sex_new2", "area_type_new",
    "geopolitical_zone",
]

FILE_ENTRY = T.StructType([
    T.StructField("filename", S), T.StructField("content_type", S),
    T.StructField("size", L), T.StructField("file_id", S),
])

SCHEMAS: dict[str, T.StructType] = {
    "states": _struct(("state", S), ("zone", S), ("latitude", D), ("longitude", D),
                      ("hotspot", B)),
    "recipients": _struct(("name", S), ("role", S), ("email", S)),
    "weekly_reports": _struct(("disease", S), ("epi_year", D), ("epi_week", D),
                              ("confirmed_cases", D), ("suspected_cases", D), ("deaths", D)),
    "weekly_counts": _struct(("disease", S), ("date", S), ("year", I), ("week", I),
                             ("state", S), ("lga", S), ("suspected", L), ("confirmed", L),
                             ("deaths", L), ("is_outbreak", I)),
    "line_list": _struct(("serial", L),
                         *[(c, S) for c in LINE_LIST_TEXT_COLUMNS],
                         *[(c, S) for c in SYMPTOM_COLUMNS],
                         *[(c, S) for c in EXPOSURE_COLUMNS]),
    "daily_reports": _struct(("location", S), ("disease", S), ("date", S),
                             ("new_cases", D), ("new_deaths", D)),
    "weather_payloads": _struct(("location", S), ("state", S), ("latitude", D),
                                ("longitude", D), ("requested_at", TS), ("body", S)),
    "case_registrations": _struct(("case_id", S), ("report_date", DT), ("state", S),
                                  ("lga", S), ("disease", S), ("age_group", S), ("sex", S),
                                  ("symptoms", T.ArrayType(S)), ("rodent_contact", I),
                                  ("known_contact", I), ("flooding", I),
                                  ("rodent_activity", I), ("travel", I),
                                  ("temperature", D), ("rainfall", D), ("created_at", TS)),
    "case_records": _struct(("case_id", S), ("clinical_notes", S),
                            ("lab_info", T.MapType(S, S)), ("created_at", TS),
                            ("files", T.ArrayType(FILE_ENTRY))),
    "case_events": _struct(("seq", L), ("case_id", S), ("ts", S), ("state", S), ("lga", S),
                           ("disease", S), ("risk_level", S), ("symptoms", S),
                           ("report_date", S)),
    "notifications": _struct(("id", S), ("ts", TS), ("disease", S), ("location", S),
                             ("severity", S), ("message", S), ("recipient", S),
                             ("method", S), ("status", S), ("acknowledged", I)),
    "acknowledgements": _struct(("notification_id", S), ("acked_at", TS), ("acked_by", S)),
}

# JSON layout of one weather payload body.
WEATHER_BODY = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(S)),
        T.StructField("temperature_2m_mean", T.ArrayType(D)),
        T.StructField("precipitation_sum", T.ArrayType(D)),
    ])),
])
